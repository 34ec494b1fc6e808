"""Track Kafka offsets: where to resume, what is pending, and what has already been stored."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from lakewake.concurrency import run_concurrently
from lakewake.schemas import POSITION
from lakewake.small_tables import collect_bounded, create_local_df

# Kafka reader values for starting at the earliest offset: for one partition, and for all of them.
EARLIEST_OFFSET = -2
EARLIEST = "earliest"

_NO_LOWER_BOUND = -(2**63)
# Codegen evaluates all predicate terms in a single method. A few dozen terms push that method
# past the JVM's 8,000-byte JIT compilation limit, and the scan then runs interpreted.
_MAX_PREDICATE_TERMS = 8

# Schema of the offset bounds table, and the condition for joining rows to it.
_BOUNDS_SCHEMA = "_number int, _start bigint, _end bigint"
_IN_BOUNDS = (
    "kafka_partition = _number AND kafka_offset >= _start AND kafka_offset < _end"
)


def next_offsets(rows: DataFrame) -> dict[int, int]:
    """Return the maximum offset plus one for each partition in ``rows``."""
    max_offsets = rows.groupBy("kafka_partition").agg(F.max("kafka_offset"))
    return {
        partition: offset + 1
        for partition, offset in collect_bounded(max_offsets, "log partitions")
    }


@dataclass(frozen=True)
class OffsetRange:
    """Offsets from ``start`` (inclusive) to ``end`` (exclusive) for each partition in ``end``.

    A partition missing from ``start`` is read from its earliest offset.
    """

    start: Mapping[int, int]
    end: Mapping[int, int]

    @classmethod
    def spanning(cls, rows: DataFrame) -> OffsetRange:
        """Return the smallest range that covers all offsets in ``rows``."""
        bounds_df = rows.groupBy("kafka_partition").agg(
            F.min("kafka_offset"), F.max("kafka_offset")
        )
        bounds = collect_bounded(bounds_df, "log partitions")
        return cls(
            {partition: min_offset for partition, min_offset, _ in bounds},
            {partition: max_offset + 1 for partition, _, max_offset in bounds},
        )

    @classmethod
    def from_json(cls, data: Mapping[str, Mapping[str, int]]) -> OffsetRange:
        start, end = (
            {int(partition): offset for partition, offset in data[bound].items()}
            for bound in ("start", "end")
        )
        return cls(start, end)

    def bounds(self) -> list[tuple[int, int, int]]:
        """Return ``(partition, start, end)`` for each partition with a non-empty range."""
        partition_ranges = (
            (partition, self.start.get(partition, _NO_LOWER_BOUND), end)
            for partition, end in sorted(self.end.items())
        )
        return [
            (partition, start, end)
            for partition, start, end in partition_ranges
            if start < end
        ]

    def following(self) -> dict[int, int]:
        """Return the start offsets of the next range."""
        return {**self.start, **{partition: end for partition, _, end in self.bounds()}}

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to this offset range without a shuffle.

        The bounds are always pushed down to a Parquet scan. To keep the predicate short, adjacent
        partitions may share one term, and a broadcast semi join then removes the false positives.
        """
        bounds = self.bounds()
        partitions_per_term = max(math.ceil(len(bounds) / _MAX_PREDICATE_TERMS), 1)
        terms = []
        for i in range(0, len(bounds), partitions_per_term):
            partitions, starts, ends = zip(
                *bounds[i : i + partitions_per_term], strict=True
            )
            terms.append(
                f"kafka_partition >= {partitions[0]} AND kafka_partition <= {partitions[-1]}"
                f" AND kafka_offset >= {min(starts)} AND kafka_offset < {max(ends)}"
            )
        rows = rows.filter(" OR ".join(terms) or "false")
        if partitions_per_term == 1:
            return rows
        bounds_df = create_local_df(rows.sparkSession, bounds, _BOUNDS_SCHEMA)
        return rows.join(broadcast(bounds_df), expr(_IN_BOUNDS), "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows outside this range, including those with a null partition or offset."""
        bounds_df = create_local_df(rows.sparkSession, self.bounds(), _BOUNDS_SCHEMA)
        return rows.join(broadcast(bounds_df), expr(_IN_BOUNDS), "left_anti")


def assign_runs(rows: DataFrame, ranges: Mapping[int, OffsetRange]) -> DataFrame:
    """Join each row to the ``run_no`` of every range containing it, in one pass over ``rows``."""
    bounds = [
        (run_no, *bound)
        for run_no, run_range in ranges.items()
        for bound in run_range.bounds()
    ]
    bounds_df = create_local_df(
        rows.sparkSession, bounds, f"run_no int, {_BOUNDS_SCHEMA}"
    )
    return rows.join(broadcast(bounds_df), expr(_IN_BOUNDS)).select(
        *rows.columns, "run_no"
    )


def pending_range(landed: DataFrame, messages: DataFrame) -> OffsetRange:
    """Return the range after each partition's last landed offset, up to the end of ``messages``."""
    tasks = (partial(next_offsets, rows) for rows in (landed, messages))
    return OffsetRange(*run_concurrently(landed.sparkSession, *tasks))


def start_offsets(landed: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the maximum landed offset and the resume offset for each partition in either input."""
    return (
        landed.select(*POSITION)
        .unionByName(partitions.select("kafka_partition"), allowMissingColumns=True)
        .groupBy("kafka_partition")
        .agg(F.max("kafka_offset").alias("max_offset"))
        .withColumn(
            "start_offset", expr(f"coalesce(max_offset + 1, {EARLIEST_OFFSET})")
        )
    )


def format_offsets_option(
    topic: str, offsets: Mapping[int, int], partitions: Iterable[int]
) -> str:
    """Format offsets for Spark's Kafka reader. Partitions without one default to earliest."""
    if not offsets:
        return EARLIEST
    by_partition = {
        partition: offsets.get(partition, EARLIEST_OFFSET)
        for partition in sorted(partitions)
    }
    return json.dumps({topic: by_partition})


def exclude_stored_offsets(
    rows: DataFrame, stored: DataFrame, repeats: bool = True
) -> DataFrame:
    """Drop rows whose (partition, offset) is already in ``stored``, making replays idempotent.

    Only rows between a partition's minimum and maximum stored offset can match, so only those are
    shuffled for the anti join. Both inputs are read twice and should be materialized tables.

    Offsets in ``stored`` are deduplicated before the shuffle to avoid skew. If they are already
    unique, pass ``repeats=False`` to skip that step; the result is the same.
    """
    stored_offsets = stored.select(*POSITION).dropna()
    stored_range = OffsetRange.spanning(stored_offsets)
    if repeats:
        stored_offsets = stored_offsets.distinct()
    new_in_range = stored_range.select(rows).join(
        stored_offsets, list(POSITION), "left_anti"
    )
    return stored_range.exclude(rows).unionByName(new_in_range)


def mark_pending(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Add the partition's maximum ``landed_offset`` and a ``pending`` flag to each message."""
    max_offsets = [
        (partition, offset - 1) for partition, offset in next_offsets(landed).items()
    ]
    offsets_df = create_local_df(
        landed.sparkSession, max_offsets, "kafka_partition int, landed_offset bigint"
    )
    joined = messages.join(broadcast(offsets_df), "kafka_partition", "left")
    return joined.withColumn(
        "pending", expr("(kafka_offset > landed_offset) IS NOT FALSE")
    )


def consumer_lag(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the messages and bytes pending beyond the landed offset of each partition."""
    size_sql = "coalesce(length(msg_key), 0L) + coalesce(length(msg_value), 0L)"
    return (
        mark_pending(messages, landed)
        .groupBy("kafka_partition")
        .agg(
            expr("max(kafka_offset) AS head_offset"),
            expr("max(landed_offset) AS landed_offset"),
            expr("count_if(pending) AS pending_messages"),
            expr(f"sum(if(pending, {size_sql}, 0)) AS pending_bytes"),
            expr("min(msg_time) FILTER (WHERE pending) AS oldest_pending"),
        )
    )
