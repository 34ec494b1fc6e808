"""Mix data sources using weights that change over the course of training.

Training runs from time 0 to time 1. The area under a source's weight schedule determines its share
of the budget, and the area up to a given time is its cumulative demand at that time. A source's
documents are concatenated in a seeded random order, once per epoch, and each is scheduled at the
time when the source's cumulative demand reaches the document's midpoint.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from lakewake import storage
from lakewake.small_tables import collect_bounded, create_local_df

# A piecewise linear schedule of (time, weight) points, from time 0 to time 1.
Schedule = Sequence[tuple[float, float]]

MAX_SOURCES = 100_000

_BUCKETS_PER_PARTITION = 4
_PLAN_SCHEMA = (
    "source struct<name string>, source_size bigint, target double, "
    "phases array<struct<due double, begins double, ends double, rate double, slope double>>"
)


class _Phase(NamedTuple):
    """A linear segment of a schedule normalized to unit area. ``due`` is the area before it."""

    due: float
    begins: float
    ends: float
    rate: float
    slope: float


def schedule_documents(
    docs_df: DataFrame,
    size: Column,
    schedules: Mapping[str | None, Schedule],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each document is used in training.

    The mix samples ``budget`` times the total ``size``, capped per source at ``max_epochs`` times
    its size; any shortfall is redistributed among the other sources by weight. Each input row
    yields one output row: ``document`` (a struct of all input columns, to avoid name collisions),
    its ``size``, its source's ``source_size`` and ``target``, its random sort key ``draw``, and
    ``positions``, the training time of each use. Documents are never split, so a target is missed
    by at most half a document.

    A null source is treated like any other. Sources without a schedule are not sampled, nor are
    documents with a null or non-positive size, which counts as 0. The order within a source is
    determined by ``seed``, the size and the ``identity`` columns, including nulls, so results are
    reproducible regardless of partitioning. Tied rows still get distinct offsets. Empty input
    yields empty output. ``docs_df`` is read twice and shuffled once, with every source distributed
    across all tasks.
    """
    spark = docs_df.sparkSession
    num_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    size = greatest(size.cast("bigint"), lit(0))
    bucketed_df = (
        docs_df.select(
            struct("*").alias("document"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(col(source_col).cast("string").alias("name")).alias("source"),
            xxhash64(lit(seed), *identity).alias("draw"),
            size.alias("size"),
        )
        .withColumn("draw", expr("shiftrightunsigned(xxhash64(draw, size), 1)"))
        .withColumn("bucket", expr(f"draw DIV {2**63 // num_buckets}"))
    )
    bucket_sizes_df = bucketed_df.groupBy("source", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_sizes_df = storage.save_table(bucket_sizes_df, "bucket_sizes")

    source_sizes_df = bucket_sizes_df.groupBy("source.name").agg(F.sum("size"))
    sizes = dict(collect_bounded(source_sizes_df, "sources", MAX_SOURCES))
    source_schedules = {name: schedules.get(name, [(0, 0), (1, 0)]) for name in sizes}
    weights = {
        name: sum(_segment_areas(schedule))
        for name, schedule in source_schedules.items()
    }
    targets = allocate_budget(sizes, weights, budget * sum(sizes.values()), max_epochs)
    plans = [
        ((name,), sizes[name], targets[name], _build_phases(source_schedules[name]))
        for name in sizes
    ]

    starts_df = bucket_sizes_df.select(
        "source", "bucket", _before(["source"], ["bucket"]).alias("start")
    )
    offset = col("start") + _before(["source", "bucket"], ["draw", "size"])
    epochs = expr("sequence(0, int(target / greatest(source_size, 1)))")
    midpoints = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected, lambda midpoint: _inverse_cumulative_demand(midpoint / col("target"))
    )
    return (
        bucketed_df.join(starts_df, ["source", "bucket"])
        .withColumn("middle", offset + col("size") / 2)
        .join(broadcast(create_local_df(spark, plans, _PLAN_SCHEMA)), "source")
        .select(
            "document",
            "size",
            "source_size",
            "target",
            "draw",
            positions.alias("positions"),
        )
    )


def training_order(scheduled_df: DataFrame) -> DataFrame:
    """Return one row per use of a ``document`` with its ``epoch``, range-sorted by ``position``."""
    exploded_df = scheduled_df.selectExpr(
        "document", "draw", "posexplode(positions) AS (epoch, position)"
    )
    return exploded_df.orderBy("position", "draw").drop("draw")


def allocate_budget(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: float,
    max_epochs: float,
) -> dict[str | None, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size."""
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they reach their cap, so unused budget goes to the rest.
    active_sources = [name for name in sizes if weights[name] > 0]
    active_sources.sort(
        key=lambda name: (sizes[name] / weights[name], weights[name], repr(name))
    )
    remaining_weights = list(
        accumulate(weights[name] for name in reversed(active_sources))
    )
    for name, remaining_weight in zip(
        active_sources, reversed(remaining_weights), strict=True
    ):
        targets[name] = float(
            min(max_epochs * sizes[name], budget * weights[name] / remaining_weight)
        )
        budget -= targets[name]
    return targets


def _segment_areas(schedule: Schedule) -> list[float]:
    times = [time for time, _ in schedule]
    if times[:1] != [0] or times[-1] != 1 or times != sorted(times):
        raise ValueError("a schedule's times must ascend from 0 to 1")
    if any(weight < 0 for _, weight in schedule):
        raise ValueError("weights must not be negative")
    return [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(schedule)]


def _build_phases(schedule: Schedule) -> list[_Phase]:
    areas = _segment_areas(schedule)
    total_area = sum(areas)
    prior_areas = accumulate(areas, initial=0)
    return [
        _Phase(
            prior_area / total_area,
            t0,
            t1,
            w0 / total_area,
            (w1 - w0) / (t1 - t0) / total_area,
        )
        for ((t0, w0), (t1, w1)), area, prior_area in zip(
            pairwise(schedule), areas, prior_areas, strict=False
        )
        if area > 0
    ]


def _before(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Return the total size of the preceding rows in the window partition."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Invert the source's cumulative demand, which is quadratic within each phase."""
    phase = element_at(F.filter("phases", lambda phase: phase["due"] <= fraction), -1)
    remainder = fraction - phase["due"]
    current_rate = sqrt(
        greatest(phase["rate"] ** 2 + 2 * phase["slope"] * remainder, lit(0))
    )
    elapsed = coalesce(try_divide(2 * remainder, phase["rate"] + current_rate), lit(0))
    return least(phase["begins"] + elapsed, phase["ends"])
