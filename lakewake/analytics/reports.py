"""Traffic, revenue and retention reports over the change log's current rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from lakewake.functions.money import sum_money
from lakewake.operators.state import live_rows

IS_PURCHASE = "event_type = 'purchase'"


def daily_summary(changes: DataFrame) -> DataFrame:
    """Compute daily event counts by type, distinct users and sessions, and revenue."""
    columns = (
        "date(event_time) AS date",
        "event_type",
        "user_id",
        "user_session",
        "price",
    )
    return (
        live_rows(changes, *columns)
        .groupBy("date")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(event_type = 'view') AS views"),
            expr("count_if(event_type = 'cart') AS carts"),
            expr("count_if(event_type = 'remove_from_cart') AS removals"),
            expr(f"count_if({IS_PURCHASE}) AS purchases"),
            expr("count(DISTINCT user_id) AS users"),
            expr("count(DISTINCT nullif(user_session, '')) AS sessions"),
            sum_money("price", where=IS_PURCHASE).alias("revenue"),
        )
    )


def category_rollup(changes: DataFrame) -> DataFrame:
    """Roll up purchases, buyers and revenue to every dotted category level, including the root."""
    max_depth = "if(category_code <> '', size(split(category_code, '[.]')), 0)"
    return (
        live_rows(changes, "category_code", "user_id", "price", where=IS_PURCHASE)
        .withColumn("depth", expr(f"explode(sequence(0, {max_depth}))"))
        .withColumn(
            "category_path", expr("nvl(substring_index(category_code, '.', depth), '')")
        )
        .groupBy("depth", "category_path")
        .agg(
            expr("count(*) AS purchases"),
            expr("count(DISTINCT user_id) AS buyers"),
            sum_money("price").alias("revenue"),
        )
    )


def top_products(changes: DataFrame, places: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product id.

    Spark pushes the limit below the window's shuffle, so large categories do not cause skew.
    """
    purchase_filter = (
        f"{IS_PURCHASE} AND category_id IS NOT NULL AND product_id IS NOT NULL"
    )
    rank_window = Window.partitionBy("category_id").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        live_rows(changes, "category_id", "product_id", "price", where=purchase_filter)
        .groupBy("category_id", "product_id")
        .agg(expr("count(*) AS purchases"), sum_money("price").alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {places}")
        .select("category_id", "place", "product_id", "purchases", "revenue")
    )


def cohort_retention(changes: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first active week.

    Each user's collected set and each cohort's window partition are bounded by the number of weeks.
    """
    week_expr = "date_sub(date(event_time), weekday(date(event_time))) AS week"
    event_filter = "user_id IS NOT NULL AND event_time IS NOT NULL"
    return (
        live_rows(changes, "user_id", week_expr, where=event_filter)
        .groupBy("user_id")
        .agg(expr("min(week) AS cohort_week"), expr("collect_set(week) AS weeks"))
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            expr("int(date_diff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(expr("count(*) AS active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )
