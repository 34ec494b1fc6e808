"""Plans that create, query and maintain the lake's catalog table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lakewake import storage
from lakewake.jobs import maintenance
from lakewake.jobs.ingest import IngestJob
from lakewake.jobs.star_schema import write_star_schema
from lakewake.plans.workspace import Workspace
from lakewake.sources.lake import (
    NULL_PARTITION,
    LakeTable,
    quote_identifier,
    quote_literal,
    with_date,
)
from lakewake.sources.topics import TableTopic

SCAN_FROM = date(2024, 2, 28)
SCAN_THROUGH = date(2024, 3, 1)
KEEP_FROM = date(2024, 2, 15)
LEAST_FRAGMENTS = 100

ACCEPTANCE_TOTALS = """
    SELECT count(*) AS total_rows,
           count(DISTINCT kafka_partition, kafka_offset) AS distinct_messages,
           count(*) - count(DISTINCT kafka_partition, kafka_offset) AS duplicate_rows,
           count(DISTINCT id) AS distinct_ids
    FROM f_events
"""
CHANGES_PER_DATE_AND_OP = (
    "SELECT date, op, count(*) AS changes FROM f_events GROUP BY date, op"
)


def create_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog table over existing date partitions, e.g. after losing the catalog.

    This runs twice because every scheduled run repeats it, so it must be idempotent. Returns the
    row count of each registered partition, read through the catalog table.
    """
    space = Workspace(spark, data_dir, "create_table")
    lake = space.lake
    lake.write_files(space.table("lake_events"))
    for _ in range(2):
        lake.create()
        lake.discover()

    partition_expr = (
        f"concat('date=', coalesce(string(date), '{NULL_PARTITION}')) AS partition_name"
    )
    counts = (
        lake.read()
        .groupBy("date")
        .count()
        .selectExpr(partition_expr, "count AS row_count")
    )
    return lake.partition_names().join(counts, "partition_name", "left").fillna(0)


def lake_adhoc_sql(
    spark: SparkSession, data_dir: str, text: str = CHANGES_PER_DATE_AND_OP
) -> DataFrame:
    """Run an ad hoc SQL query against the lake, which is exposed as ``f_events``.

    If ``text`` is omitted, counts the changes per date and op.
    """
    return Workspace(spark, data_dir, "sql").import_lake().sql(text)


def lake_sql_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the lake for the control totals used to validate a load.

    Returns one row of counts: total rows, distinct messages, duplicate rows and distinct ids.
    """
    return lake_adhoc_sql(spark, data_dir, ACCEPTANCE_TOTALS)


def lake_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = SCAN_FROM,
    last: date = SCAN_THROUGH,
) -> DataFrame:
    """Read the lake rows dated ``first`` through ``last`` inclusive, without deduplicating.

    Partition pruning avoids listing or reading other dates, so the cost does not grow with the
    lake's history.
    """
    lake = Workspace(spark, data_dir, "date_range").import_lake()
    return lake.read().filter(col("date").between(first, last))


def lake_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that frequent appends leave in the lake.

    Replayed rows are deduplicated, and each partition stays readable throughout. Returns each
    date's row counts before and after compaction, and its resulting file count.
    """
    space = Workspace(spark, data_dir, "compaction")
    lake = space.lake
    lake_events = with_date(space.table("lake_events"))
    small_file_options = {
        "maxRecordsPerFile": max(1, lake_events.count() // LEAST_FRAGMENTS)
    }
    storage.write_rows(
        lake_events, lake.location, partition_by=["date"], options=small_file_options
    )
    lake.create()

    before = _rows_per_date(lake)
    maintenance.compact(lake)
    return _compare_partition_counts(before, lake)


def partition_retention(
    spark: SparkSession, data_dir: str, keep_from: date = KEEP_FROM
) -> DataFrame:
    """Enforce retention by dropping the partitions dated before ``keep_from``, after a dry run.

    Rows with a null date are kept, and no other files are modified. Returns the outcome per date.
    """
    lake = Workspace(spark, data_dir, "retention").import_lake()
    before = _rows_per_date(lake)
    maintenance.drop_expired(lake, keep_from, dry_run=True)
    dropped_dates = maintenance.drop_expired(lake, keep_from).days
    action = when(expr("string(date)").isin(dropped_dates), "dropped").otherwise("kept")
    counts = _compare_partition_counts(before, lake)
    return counts.select("date", action.alias("action"), "rows_before", "rows_after")


def purge_deleted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the lake's earlier versions of rows that were deleted in the source.

    Only the delete record is kept, and only affected partitions are rewritten. Returns each date's
    original, removed and remaining row counts.
    """
    lake = Workspace(spark, data_dir, "purge").import_lake()
    before = _rows_per_date(lake)
    maintenance.purge_deleted(lake)
    return _compare_partition_counts(before, lake).selectExpr(
        "date", "rows_before", "rows_before - rows_after AS rows_removed", "rows_after"
    )


def share_lake_after_upkeep(
    spark: SparkSession, data_dir: str, keep_from: date = KEEP_FROM
) -> DataFrame:
    """Show that other SQL engines can still read the whole lake after maintenance and ingestion.

    Compacts and purges the lake, drops partitions before ``keep_from``, then ingests new messages.
    The Hive DDL is written next to the lake. Returns the rows of a new external table over the
    partition directories, after checking them against a direct Parquet read and the lake table.
    """
    space = Workspace(spark, data_dir, "shared_lake")
    lake = space.import_lake()
    maintenance.compact(lake)
    maintenance.purge_deleted(lake)
    maintenance.drop_expired(lake, keep_from)
    topic = TableTopic(space.table("topic_messages"))
    IngestJob(topic, space.registry, space.outputs, space.path("ingest")).run()
    storage.write_text(spark, space.path("declaration.hql"), lake.hive_declaration())

    table_name = f"{quote_identifier(lake.database)}.shared_events"
    schema = lake.read().schema
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING PARQUET"
        f" PARTITIONED BY (date) LOCATION {quote_literal(lake.location)}"
    )
    spark.catalog.recoverPartitions(table_name)
    dfs = (
        spark.table(table_name),
        spark.read.schema(schema).parquet(lake.location),
        lake.read(),
    )
    if len(set(map(_fingerprint, dfs))) > 1:
        raise RuntimeError(f"readers of {lake.location} do not all find the same rows")
    return spark.table(table_name)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current rows into a fact table and a product dimension, for SQL users.

    Both are catalog tables, and the fact table is partitioned by date. Each product takes the
    latest non-empty category and brand from its events. Returns the dimension.
    """
    space = Workspace(spark, data_dir, "star_schema")
    star_schema = write_star_schema(
        space.table("lake_events"), space.folder, storage.unique_name("star")
    )
    return spark.table(star_schema.products)


def _fingerprint(rows: DataFrame) -> tuple:
    """Return an order-independent fingerprint: the row count and the sum of the row hashes."""
    return tuple(
        rows.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(38)))").first()
    )


def _rows_per_date(lake: LakeTable) -> DataFrame:
    return storage.checkpoint(
        lake.read().groupBy("date").agg(expr("count(*) AS rows_before"))
    )


def _compare_partition_counts(before: DataFrame, lake: LakeTable) -> DataFrame:
    """Return each date partition's previous row count with its current row and file counts."""
    rows_per_file = lake.read().groupBy("date", "_metadata.file_name").count()
    return (
        before.unionByName(rows_per_file, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            expr("sum(rows_before) AS rows_before"),
            expr("coalesce(sum(count), 0) AS rows_after"),
            expr("count(file_name) AS files_after"),
        )
    )
