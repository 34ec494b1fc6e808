"""Monitor the feed upstream of the lake: replication lag, schema usage and dead letters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    from_json,
    get_json_object,
    lit,
    sort_array,
)

from lakewake.functions.barrier import pushdown_barrier
from lakewake.functions.frames import extract_schema_id
from lakewake.functions.times import timestamp_to_date
from lakewake.functions.wal import parse_lsn, format_bytes
from lakewake.operators.ordered import OrderedGroups, preceding_max

# A replication slot is lagging when it is more than 100 MB behind the current WAL position.
LAG_LIMIT_BYTES = 104857600


def slot_lag(samples: DataFrame) -> DataFrame:
    """Compute ``lag_bytes`` for each sample in which both LSNs are well-formed."""
    lag = parse_lsn("current_wal_lsn") - parse_lsn("confirmed_flush_lsn")
    lag_bytes = pushdown_barrier(lag.try_cast("bigint")).alias("lag_bytes")
    return samples.select("slot_name", "sampled_at", lag_bytes).filter(
        "lag_bytes IS NOT NULL"
    )


def lag_alerts(samples: DataFrame, limit_bytes: int = LAG_LIMIT_BYTES) -> DataFrame:
    """Return the distinct samples in which a slot's lag exceeds ``limit_bytes``."""
    return (
        slot_lag(samples)
        .filter(f"lag_bytes > {limit_bytes}")
        .distinct()
        .withColumn("lag_text", format_bytes(col("lag_bytes")))
    )


def daily_throughput(samples: DataFrame) -> DataFrame:
    """Compute WAL bytes written, bytes confirmed and peak lag per slot and day.

    Each delta is measured from the slot's highest LSN on earlier days, or from its first sample,
    so the daily values sum to the overall total. Malformed LSNs are treated as null.
    """
    lsns = samples.select(
        "slot_name",
        timestamp_to_date("sampled_at").alias("date"),
        parse_lsn("current_wal_lsn").alias("head"),
        parse_lsn("confirmed_flush_lsn").alias("confirmed"),
    )
    daily_stats = lsns.groupBy("slot_name", "date").agg(
        *(expr(f"min({name}) AS first_{name}") for name in ("head", "confirmed")),
        *(expr(f"max({name}) AS {name}") for name in ("head", "confirmed")),
        expr("try_cast(max(head - confirmed) AS BIGINT) AS peak_lag_bytes"),
    )

    def build_delta_sql(name: str) -> str:
        prior_days = "ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        baseline = f"coalesce(max({name}) OVER (PARTITION BY slot_name {prior_days}), first_{name})"
        return f"try_cast({name} - least({baseline}, {name}) AS BIGINT)"

    return daily_stats.selectExpr(
        "slot_name",
        "date",
        f"{build_delta_sql('head')} AS written_bytes",
        f"{build_delta_sql('confirmed')} AS confirmed_bytes",
        "peak_lag_bytes",
    )


def daily_stalls(
    lag_samples: DataFrame, limit_bytes: int = LAG_LIMIT_BYTES
) -> DataFrame:
    """Summarize each run of samples above the lag limit, and its recovery, per slot and ``day``.

    A day's first healthy sample is included even if it ends no stall on that day (with
    ``samples`` = 0), because it may end a stall from an earlier day.
    """
    group_keys = ["slot_name", "day"]
    flagged = lag_samples.withColumn("behind", col("lag_bytes") > limit_bytes)
    by_day = OrderedGroups.of(flagged, group_keys, ["sampled_at"]).without_copies()
    # Group by the previous healthy sample, which a stall's samples and its recovery sample share.
    return (
        by_day.scan(healthy_at=preceding_max(expr("if(behind, NULL, sampled_at)")))
        .rows.groupBy(*group_keys, "healthy_at")
        .agg(
            expr("min(sampled_at) AS started_at"),
            expr("max(sampled_at) FILTER (WHERE NOT behind) AS recovered_at"),
            expr("count_if(behind) AS samples"),
            expr("max(lag_bytes) AS peak_lag_bytes"),
        )
        .filter("samples > 0 OR healthy_at IS NULL")
        .drop("healthy_at")
    )


def lag_episodes(stalls: DataFrame) -> DataFrame:
    """Merge consecutive ``daily_stalls`` with no healthy sample between them into episodes."""
    return (
        OrderedGroups.of(stalls, ["slot_name"], ["started_at"])
        .scan(healthy_at=preceding_max("recovered_at"))
        .rows.groupBy("slot_name", "healthy_at")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(recovered_at) AS recovered_at"),
            expr("sum(samples) AS samples"),
            expr("max(peak_lag_bytes) AS peak_lag_bytes"),
        )
        .filter("samples > 0")
        .drop("healthy_at")
    )


def schema_usage(
    messages: DataFrame, registry_entries: DataFrame, pinned_fields: Sequence[str]
) -> DataFrame:
    """Report when each schema id was used and how its fields differ from the pinned schema."""
    usage = (
        messages.select(extract_schema_id("msg_value").alias("schema_id"), "msg_time")
        .filter("schema_id IS NOT NULL")
        .groupBy("schema_id")
        .agg(
            expr("count(*) AS messages"),
            expr("min(msg_time) AS first_seen"),
            expr("max(msg_time) AS last_seen"),
        )
    )
    schema = get_json_object("response", "$.schema")
    fields = from_json(schema, "fields array<struct<name: string>>")["fields"]["name"]
    pinned = lit(list(pinned_fields))

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    registered = registry_entries.select(
        "schema_id",
        "subject",
        "schema_version",
        format_difference(fields, pinned).alias("added_fields"),
        format_difference(pinned, fields).alias("missing_fields"),
    )
    return usage.join(registered, "schema_id", "left")


def dead_letter_duplicate_counts(dead_letters: DataFrame) -> DataFrame:
    """Count distinct dead letters and their sends by first rejection date and schema id."""
    return (
        dead_letters.groupBy("msg_key", "msg_value")
        .agg(expr("date(min(msg_time)) AS first_date"), expr("count(*) AS sent"))
        .groupBy("first_date", extract_schema_id("msg_value").alias("schema_id"))
        .agg(
            expr("count(*) AS messages"),
            expr("sum(sent) AS sends"),
            expr("max(sent) AS max_sends"),
        )
    )
