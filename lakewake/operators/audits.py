"""Data quality checks for the lake and source table: duplicates, gaps, profiling and late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_diff, expr, lit, struct, xxhash64
from pyspark.sql.types import StringType

from lakewake.functions.times import timestamp_to_date, epoch_millis_to_date
from lakewake.operators.changes import op_counts
from lakewake.operators.offsets import OffsetRange, mark_pending
from lakewake.operators.ordered import OrderedGroups, preceding_max, group_aggregate
from lakewake.operators.skew import salted_join
from lakewake.schemas import EVENT_COLUMNS, LAKE_ROW, POSITION
from lakewake.small_tables import create_local_df
from lakewake.storage import checkpoint


def duplicate_positions(landed: DataFrame) -> DataFrame:
    """Return the messages that were written to the lake more than once."""
    return (
        landed.groupBy(*POSITION, "id", timestamp_to_date("event_time").alias("date"))
        .agg(expr("count(*) AS copies"))
        .filter("copies > 1")
    )


def resent_changes(landed: DataFrame) -> DataFrame:
    """Return changes published at multiple Kafka positions, each with its lowest position.

    A scan of four narrow columns first finds the (id, capture time) pairs that occur at more than
    one position. Full rows are compared only for those candidates.
    """
    hashed_df = landed.withColumn("_stamp", xxhash64("id", "ts_ms"))
    positions_differ = " OR ".join(f"min({name}) < max({name})" for name in POSITION)
    candidates_df = (
        hashed_df.groupBy("_stamp")
        .agg(expr(positions_differ).alias("spread"))
        .filter("spread")
    )
    return (
        salted_join(hashed_df, candidates_df, ["_stamp"], "left_semi")
        .groupBy("id", *EVENT_COLUMNS, "op", "ts_ms")
        .agg(
            F.min(struct(*POSITION)).alias("first"),
            count_distinct(*POSITION).alias("positions"),
        )
        .filter("positions > 1")
        .select("first.*", "id", "op", "ts_ms", "positions")
    )


def split_rows(landed: DataFrame) -> DataFrame:
    """Return ids whose changes span multiple Kafka partitions and cannot be ordered by offset."""
    return (
        landed.groupBy("id")
        .agg(
            expr("count(DISTINCT kafka_partition) AS partitions"),
            expr("min(ts_ms) AS first_ts_ms"),
            expr("max(ts_ms) AS last_ts_ms"),
        )
        .filter("partitions > 1")
    )


def audit_deliveries(
    sent_df: DataFrame, landed: DataFrame, offset_range: OffsetRange
) -> DataFrame:
    """Summarize the delivery status of the decoded messages in ``sent_df`` by partition.

    The messages must lie within ``offset_range``. A message is ``landed`` if the lake row at its
    position matches, or ``altered`` if the values differ. A message missing from the lake is
    ``lost`` if a later one has landed, and ``pending`` otherwise.
    """
    row = struct(*LAKE_ROW.names)
    stored_df = (
        offset_range.select(landed).distinct().select(*POSITION, row.alias("stored"))
    )
    status_expr = """
        CASE WHEN stored IS NOT NULL THEN if(stored <=> sent, 'landed', 'altered')
             WHEN pending THEN 'pending' ELSE 'lost' END AS status
    """
    return (
        mark_pending(sent_df.select(*POSITION, row.alias("sent")), landed)
        .join(stored_df, list(POSITION), "left")
        .groupBy("kafka_partition", expr(status_expr))
        .agg(
            expr("count(*) AS messages"),
            expr("min(kafka_offset) AS first_offset"),
            expr("max(kafka_offset) AS last_offset"),
        )
    )


def find_offset_gaps(landed: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Find gaps between landed offsets and count the missing messages still in the topic."""
    ranges_df = checkpoint(_build_offset_ranges(landed, messages_df))
    by_partition = OrderedGroups.of(ranges_df, ["kafka_partition"], ["first"])
    # The topic-only ranges in a gap and the landed range that ends it share the same gap_start.
    return (
        by_partition.scan(gap_start=preceding_max(expr("if(landed, last + 1, NULL)")))
        .rows.filter("first > gap_start OR (first = gap_start AND NOT landed)")
        .groupBy("kafka_partition", "gap_start")
        .agg(
            expr("max(first - 1) FILTER (WHERE landed) AS gap_end"),
            expr("sum(if(landed, 0, last - first + 1)) AS still_in_topic"),
        )
        .filter("gap_end IS NOT NULL")
        .withColumn("missing", expr("gap_end - gap_start + 1"))
        .select("kafka_partition", "gap_start", "gap_end", "missing", "still_in_topic")
    )


def _build_offset_ranges(landed: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Collapse the offsets of both inputs into disjoint ranges, each with a ``landed`` flag.

    Offsets are packed into 64-bit masks before the shuffle. Each run of set bits becomes one row.
    """
    word_expr = "shiftleft(shiftright(kafka_offset, 6), 6) AS word"
    bit_expr = "shiftleft(1L, int(kafka_offset & 63))"
    masks_df = (
        landed.selectExpr(
            "kafka_partition", word_expr, f"{bit_expr} AS in_lake", "0L AS in_topic"
        )
        .union(messages_df.selectExpr("kafka_partition", word_expr, "0L", bit_expr))
        .groupBy("kafka_partition", "word")
        .agg(expr("bit_or(in_lake) AS in_lake"), expr("bit_or(in_topic) AS in_topic"))
        .selectExpr(
            "*", "stack(2, true, in_lake, false, in_topic & ~in_lake) AS (landed, mask)"
        )
        .filter("mask <> 0")
    )
    # Adding 1 clears exactly the trailing ones. It overflows only if there are 63 of them.
    run_length = "coalesce(bit_count(rest & ~try_add(rest, 1)), 63)"
    return (
        masks_df.withColumn(
            "bit", expr("explode(if(mask = -1, array(0), sequence(0, 63)))")
        )
        .filter("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
        .withColumn("rest", expr("shiftrightunsigned(mask, bit)"))
        .selectExpr(
            "kafka_partition",
            "word + bit AS first",
            f"word + (bit + {run_length} - 1) AS last",
            "landed",
        )
    )


def find_duplicate_events(source_df: DataFrame) -> DataFrame:
    """Return source rows whose event columns all match those of a row with a lower id."""
    return (
        OrderedGroups.of(source_df, EVENT_COLUMNS, ["id"])
        .scan(
            original_id=group_aggregate(F.min, "id"),
            copies=group_aggregate(F.sum, lit(1)),
        )
        .rows.filter("id > original_id")
        .select("id", "original_id", "copies")
    )


def late_arrivals(landed: DataFrame) -> DataFrame:
    """Count deduplicated changes by event date and capture delay in calendar days."""
    event_date = timestamp_to_date("event_time")
    days_late = date_diff(epoch_millis_to_date("ts_ms"), event_date)
    return (
        landed.dropna(subset=["event_time", "ts_ms"])
        .select(*POSITION, "op", event_date.alias("date"), days_late.alias("days_late"))
        .distinct()
        .groupBy("date", "days_late")
        .agg(*op_counts())
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null and exact distinct counts, plus string statistics.

    String columns also get an empty-string count and a maximum length. The input is unpivoted in a
    single scan, with one value column per data type, and equal values are pre-aggregated before
    the shuffle.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in rows.dtypes)]))
    value_cols = ["text", *(f"slot_{i}" for i in range(1, len(dtypes)))]
    stack_args = []
    for i, (name, col_type) in enumerate(rows.dtypes):
        values = (
            f"`{name}`" if dtype == col_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        stack_args.append(f"{i}, `{name}` IS NULL, {', '.join(values)}")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, is_null, {', '.join(value_cols)})"

    stats_df = (
        rows.selectExpr(stack_expr)
        .groupBy("number", "is_null", *value_cols)
        .count()
        .groupBy("number")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE is_null) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("sum(count) FILTER (WHERE text = '') AS empty_count"),
            expr("max(length(text)) AS max_length"),
        )
    )
    columns_df = create_local_df(
        rows.sparkSession,
        [
            (i, field.name, field.dataType == StringType())
            for i, field in enumerate(rows.schema)
        ],
        "number int, column_name string, is_text boolean",
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        columns_df.join(stats_df, "number", "left")
        .fillna(0, [*count_cols, "empty_count"])
        .withColumn("empty_count", expr("if(is_text, empty_count, NULL)"))
        .select("column_name", *count_cols, "empty_count", "max_length")
    )
