"""Build flat change records from CDC envelopes or source table snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lakewake.feed import Feed
from lakewake.operators.state import IS_LIVE, latest_changes, with_lake_price
from lakewake.schemas import EVENT_COLUMNS, SOURCE_ROW

# Insert, snapshot read, update and delete.
KNOWN_OPS = "('c', 'r', 'u', 'd')"

_ROW_IMAGE_EXPR = "if(envelope.op = 'd', envelope.before, envelope.after)"
_SKIP_REASON_EXPR = f"""
    CASE WHEN (envelope.op IN {KNOWN_OPS}) IS NOT TRUE THEN 'unknown_op'
         WHEN {_ROW_IMAGE_EXPR} IS NULL THEN 'no_image'
         WHEN {_ROW_IMAGE_EXPR}.id IS NULL THEN 'no_id' END
"""


def op_counts() -> list[Column]:
    """Return aggregate expressions that count total changes, inserts, updates and deletes."""
    return [
        expr("count(*) AS changes"),
        expr("count_if(op = 'c') AS inserts"),
        expr("count_if(op = 'u') AS updates"),
        expr("count_if(op = 'd') AS deletes"),
    ]


def _filter_feed_records(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the feed's source table and drop the tombstones that follow deletes."""
    return envelopes_df.filter(
        (col("source_schema") == feed.source_schema)
        & (col("source_table") == feed.source_table)
        & isnotnull("envelope")
    )


def extract_row_images(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the after image from each valid envelope, or the before image for a delete."""
    return (
        _filter_feed_records(envelopes_df, feed)
        .filter(f"{_SKIP_REASON_EXPR} IS NULL")
        .withColumn("image", expr(_ROW_IMAGE_EXPR))
        .select("record_no", "image.*", "envelope.op", "envelope.ts_ms", "envelope.lsn")
    )


def unwrap(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Flatten each valid envelope into the change record that the feed publishes."""
    return with_lake_price(extract_row_images(envelopes_df, feed)).drop("lsn")


def find_invalid_envelopes(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's non-tombstone records that ``unwrap`` skips, each with a ``reason``."""
    flagged_df = _filter_feed_records(envelopes_df, feed).withColumn(
        "reason", expr(_SKIP_REASON_EXPR)
    )
    return flagged_df.filter("reason IS NOT NULL")


def to_change_records(source_df: DataFrame, op: str, ts_ms: int) -> DataFrame:
    """Convert source rows to change records with the given op and capture time."""
    records_df = with_lake_price(source_df.select(*SOURCE_ROW.names))
    return records_df.withColumns({"op": lit(op), "ts_ms": lit(ts_ms).cast("bigint")})


def snapshot_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old snapshot into the new one."""
    event = struct(*EVENT_COLUMNS)
    return _diff_rows(
        old_df.select("id", event.alias("old")), new_df.select("id", event.alias("new"))
    )


def repairs(source_df: DataFrame, landed_df: DataFrame, ts_ms: int) -> DataFrame:
    """Return the changes needed to reconcile the lake's current state with the source.

    Each is timestamped at ``ts_ms``, or just after the latest change for its id if that is later.
    """
    event = struct(*EVENT_COLUMNS)
    live_event = when(expr(IS_LIVE), event)
    lake_df = latest_changes(landed_df).select("id", live_event.alias("old"), "ts_ms")
    diff_df = _diff_rows(
        lake_df, with_lake_price(source_df).select("id", event.alias("new")), "ts_ms"
    )
    return diff_df.withColumn(
        "ts_ms", expr(f"greatest({ts_ms}L, ts_ms, try_add(ts_ms, 1))")
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        old_df.join(new_df, "id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "*",
            "coalesce(new, old) AS event",
            "CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END AS op",
        )
        .select("id", "event.*", "op", *extra_columns)
    )


def net_changes(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Compact changes in log order to one per id, omitting rows inserted and then deleted."""
    log_order = struct("lsn", "record_no")
    net_op = "CASE WHEN last.op = 'd' THEN 'd' WHEN first_op = 'c' THEN 'c' ELSE 'u' END AS net_op"
    return (
        extract_row_images(envelopes_df, feed)
        .groupBy("id")
        .agg(
            min_by("op", log_order).alias("first_op"),
            max_by(struct(*EVENT_COLUMNS, "op", "lsn"), log_order).alias("last"),
        )
        .filter("NOT (first_op = 'c' AND last.op = 'd')")
        .selectExpr(
            "id", *(f"last.{name}" for name in EVENT_COLUMNS), net_op, "last.lsn"
        )
    )


def transaction_sizes(envelopes_df: DataFrame) -> DataFrame:
    """Count deduplicated changes per source transaction across all tables."""
    return (
        envelopes_df.select(
            "envelope.tx_id",
            "envelope.lsn",
            "envelope.op",
            "source_schema",
            "source_table",
        )
        .dropna(subset=["tx_id", "lsn"])
        .distinct()
        .groupBy("tx_id")
        .agg(
            *op_counts(),
            expr("count(DISTINCT source_schema, source_table) AS tables_touched"),
            expr("min(lsn) AS first_lsn"),
            expr("max(lsn) AS last_lsn"),
        )
    )
