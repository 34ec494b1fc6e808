"""Approximate metrics from bounded-size sketches, where exact ones are too costly to refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, lit, percentile_approx

from lakewake.functions.times import (
    timestamp_to_date,
    epoch_millis_to_date,
    epoch_millis,
)
from lakewake.schemas import POSITION

# 2^14 registers give a standard error of 0.8% in at most 16 kB per date.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many values bounds each count's error to 0.1% of the total row count.
_MAX_TRACKED_ITEMS = 3_000
_SKETCH_MERGE_GROUPS = 512


def daily_user_sketches(changes: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user ids per event date."""
    return (
        changes.dropna(subset=["user_id", "event_time"])
        .groupBy(timestamp_to_date("event_time").alias("date"))
        .agg(hll_sketch_agg("user_id", _HLL_PRECISION).alias("sketch"))
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users for each date with a sketch and for the 7 calendar days ending on it."""
    return (
        sketches.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date_add(date, age) AS date"))
        .agg(
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS daily_users"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS weekly_users"),
        )
        .filter("daily_users IS NOT NULL")
    )


def capture_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 event-to-capture lag of inserts for each capture date."""
    capture_date = epoch_millis_to_date("ts_ms").alias("capture_date")
    lag = (col("ts_ms") - epoch_millis("event_time")).alias("lag")
    quantiles = percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        changes.filter("op = 'c' AND event_time IS NOT NULL AND ts_ms IS NOT NULL")
        .select(*POSITION, capture_date, lag)
        .distinct()
        .groupBy("capture_date")
        .agg(expr("count(*) AS inserts"), quantiles.alias("ms"))
        .selectExpr(
            "capture_date", "inserts", "ms[0] p50_ms", "ms[1] p95_ms", "ms[2] p99_ms"
        )
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that make up at least 1% of a column, with estimated counts, in a single scan.

    The threshold is set to 0.75% so that sketch error cannot cause false negatives. Sketches are
    merged in two stages so that no single task receives a sketch from every partition.
    """
    partial_sketches = df.groupBy(
        expr(f"pmod(spark_partition_id(), {_SKETCH_MERGE_GROUPS}) AS merger")
    ).agg(
        expr("count(*) AS total"),
        *(
            expr(f"approx_top_k_accumulate({name}, {_MAX_TRACKED_ITEMS}) {name}")
            for name in columns
        ),
    )
    # Grouping by a constant yields no row for an empty table, where there is no sketch to merge.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        expr("sum(total) AS total"),
        *(
            expr(f"approx_top_k_combine({name}, {_MAX_TRACKED_ITEMS}) {name}")
            for name in columns
        ),
    )
    top_k_exprs = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, 200)" for name in columns
    )
    return (
        merged_sketches.selectExpr(
            "total", f"stack({len(columns)}, {top_k_exprs}) AS (key_column, leaders)"
        )
        .selectExpr(
            "total", "key_column", "inline(leaders) AS (key_value, estimated_rows)"
        )
        .filter("key_value IS NOT NULL AND estimated_rows >= 0.0075 * total")
        .drop("total")
    )
