"""Publish the lake's current rows as a fact table and a product dimension for SQL users."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakewake import storage
from lakewake.functions.times import timestamp_to_date
from lakewake.operators.state import live_rows
from lakewake.sources.lake import quote_identifier, quote_literal

FACT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "price",
    "user_id",
    "user_session",
)
PRODUCT_ATTRIBUTES = ("category_id", "category_code", "brand")


class StarSchema(NamedTuple):
    """The catalog names of the fact and dimension tables."""

    facts: str
    products: str


def build_product_dimension(events_df: DataFrame) -> DataFrame:
    """Aggregate event statistics and the latest non-empty value of each attribute per product."""
    attribute_exprs = [
        f"max_by({name}, struct(event_time, id)) FILTER (WHERE string({name}) <> '') AS {name}"
        for name in PRODUCT_ATTRIBUTES
    ]
    stats_exprs = [
        "count(*) AS events",
        "min(event_time) AS first_seen",
        "max(event_time) AS last_seen",
    ]
    by_product = events_df.filter("product_id IS NOT NULL").groupBy("product_id")
    return by_product.agg(*map(expr, attribute_exprs + stats_exprs))


def find_unmatched_products(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the product ids in ``facts_df`` that are missing or duplicated in ``products_df``."""
    referenced_df = facts_df.select("product_id").dropna().distinct()
    unique_products_df = products_df.groupBy("product_id").count().filter("count = 1")
    return referenced_df.join(unique_products_df, "product_id", "left_anti")


def write_star_schema(changes_df: DataFrame, folder: str, database: str) -> StarSchema:
    """Write both tables under ``folder``, register them in ``database``, and validate the join key.

    Neither table may already exist. The change log is reduced to its current rows only once.
    """
    spark = changes_df.sparkSession
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(folder)}"
    )

    def write_table(df: DataFrame, table: str, *partition_by: str) -> str:
        full_name = f"{quote_identifier(database)}.{table}"
        location = storage.create_unique_folder(spark, table, folder)
        df.write.saveAsTable(
            full_name, "parquet", partitionBy=partition_by or None, path=location
        )
        return full_name

    current_df = live_rows(changes_df, *FACT_COLUMNS, *PRODUCT_ATTRIBUTES)
    with storage.scratch_table(spark, current_df, "current_rows") as events_df:
        facts_df = events_df.select(
            "id", *FACT_COLUMNS, timestamp_to_date("event_time").alias("date")
        )
        tables = StarSchema(
            write_table(facts_df.hint("rebalance", "date"), "fact_events", "date"),
            write_table(build_product_dimension(events_df), "dim_products"),
        )
    if unmatched := find_unmatched_products(*map(spark.table, tables)).first():
        raise RuntimeError(
            f"product {unmatched.product_id} has not exactly one row in {tables.products}"
        )
    return tables
