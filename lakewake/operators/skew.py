"""Detect hot groups, which are too large for one task, and spread them across many tasks.

Hot groups are detected in a small random sample. The sample only affects how work is partitioned:
every row is still processed, and results do not depend on it. The detected groups are checkpointed
so that every task attempt, including retries, partitions the work in the same way. There is no
limit on the number of hot groups or slices.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from lakewake.functions.barrier import pushdown_barrier
from lakewake.storage import checkpoint

SLICE = "_slice"

SLICE_ROWS_SETTING = "spark.lakewake.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Each pass splits a group into about this many slices. Slices that are still hot are split again.
FAN_OUT = 1024
# Maximum number of groups or slice boundaries to broadcast.
MAX_BROADCAST_ENTRIES = 512 * FAN_OUT

_SAMPLES_PER_SLICE = 16
_SAMPLE_SEED = 1
_LEAST_SHARE = 128


def target_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate number of rows from one group that a single task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _samples_per_slice(spark: SparkSession) -> int:
    return min(_SAMPLES_PER_SLICE, target_rows_per_slice(spark))


def _sample(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Sample a few rows per slice. Given the row ``count``, cap slices at half a task's rows."""
    spark = rows.sparkSession
    rows_per_slice = target_rows_per_slice(rows.sparkSession)
    if count is not None:
        rows_per_task = count / int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_slice = min(rows_per_slice, max(rows_per_task, _LEAST_SHARE) / 2)
    return rows.sample(_samples_per_slice(spark) / rows_per_slice, _SAMPLE_SEED)


def _salt_hash(rows: DataFrame) -> Column:
    """Build a hash that also spreads duplicate rows. Unlike a random salt, it is retry-safe."""
    return F.hash(spark_partition_id(), *rows.columns)


class _HotTable(NamedTuple):
    """Checkpointed lookup table from each hot ``_key_hash`` to ``_slices`` and optional ``_cuts``."""

    rows: DataFrame
    entries: int
    most_entries: int
    most_slices: int

    @classmethod
    def store(cls, rows: DataFrame, entries: str) -> "_HotTable":
        metrics = [f"sum({entries})", f"max({entries})", "max(_slices)"]
        observation = Observation()
        checkpointed = checkpoint(rows.observe(observation, *map(expr, metrics)))
        return cls(checkpointed, *(value or 0 for value in observation.get.values()))

    def attach(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join this table to ``rows``; the added columns are null outside hot groups."""
        keyed = rows.withColumn("_key_hash", xxhash64(*keys))
        if self.entries <= MAX_BROADCAST_ENTRIES:
            return keyed.join(broadcast(self.rows), "_key_hash", "left")

        # Broadcast only the largest groups. Each remaining group is small enough for a shuffle
        # join to stream, and rows of the largest are salted so that they do not skew that join.
        packed = self.rows.select(
            "_key_hash", expr("struct(* EXCEPT (_key_hash)) AS _rest")
        )
        largest = packed.orderBy(desc("_rest._slices"), "_key_hash").toDF(
            "_key_hash", "_largest"
        )
        largest = largest.limit(MAX_BROADCAST_ENTRIES // self.most_entries)
        salt = when(col("_largest").isNull(), 0).otherwise(_salt_hash(rows))
        zero_salt_lookup = packed.withColumn("_lane", pushdown_barrier(lit(0)))
        return (
            keyed.join(broadcast(largest), "_key_hash", "left")
            .withColumn("_lane", salt)
            .join(zero_salt_lookup, ["_key_hash", "_lane"], "left")
            .withColumn("_rest", coalesce("_largest", "_rest"))
            .select(*keyed.columns, "_rest.*")
        )


def _find_hot_groups(sample: DataFrame, keys: Sequence[str]) -> _HotTable:
    samples_per_slice = _samples_per_slice(sample.sparkSession)
    hot_groups = (
        sample.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(f"count >= {2 * samples_per_slice}")
        .selectExpr("_key_hash", f"int(round(count / {samples_per_slice})) AS _slices")
    )
    return _HotTable.store(hot_groups, entries="1")


def has_hot_groups(rows: DataFrame, keys: Sequence[str]) -> bool:
    return _find_hot_groups(_sample(rows.select(*keys)), keys).entries > 0


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Rows with a hot key are salted, and only their matching lookup rows are replicated per salt.
    ``how`` is inner, left, left_semi or left_anti. Sampling costs one extra scan of ``skewed_df``,
    or of ``like``: a cheaper table in which the keys are at least as frequent. If its row ``count``
    is given, smaller keys that would still overload a task are also salted.
    """
    hot_groups = _find_hot_groups(
        _sample((skewed_df if like is None else like).select(*keys), count), keys
    )
    if not hot_groups.entries:
        return skewed_df.join(lookup_df, list(keys), how)

    salt = pmod(_salt_hash(skewed_df), expr("coalesce(_slices, 1)"))
    all_salts = expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    salted = hot_groups.attach(skewed_df, keys).select(
        *skewed_df.columns, salt.alias("_salt")
    )
    replicated = hot_groups.attach(lookup_df, keys).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def slice_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame | None:
    """Range-partition each hot group into slices by ``order``. Return None if no group is hot.

    The added SLICE column is positive and ascending within a hot group, and 0 elsewhere. A single
    sample determines both the hot groups and the slice boundaries. It is drawn from ``like`` if
    given: a cheaper-to-scan superset of ``rows`` with the same columns.
    """
    sample = _sample(
        (rows if like is None else like).select(*dict.fromkeys([*keys, *order]))
    )
    sample = checkpoint(sample.withColumn(SLICE, expr("0L")))
    sliced = rows.withColumn(SLICE, expr("0L"))
    slice_keys = [*keys, SLICE]
    hot_groups = _find_hot_groups(sample, slice_keys)
    if not hot_groups.entries:
        return None

    sort_key = f"struct({', '.join(order)})"
    for remaining_passes in reversed(
        range(math.ceil(math.log(hot_groups.most_slices, FAN_OUT)))
    ):
        boundaries = _choose_slice_boundaries(
            hot_groups.attach(sample, slice_keys), sort_key
        )
        sliced = _assign_slices(sliced, boundaries, slice_keys, sort_key)
        if remaining_passes:
            sample = checkpoint(
                _assign_slices(sample, boundaries, slice_keys, sort_key)
            )
            hot_groups = _find_hot_groups(sample, slice_keys)
    return sliced


def _choose_slice_boundaries(sample: DataFrame, sort_key: str) -> _HotTable:
    """Choose evenly spaced boundaries per hot group, downsampling to about ``FAN_OUT`` slices."""
    stride = _samples_per_slice(sample.sparkSession)
    sorted_keys = f"sort_array(collect_list({sort_key}))"
    boundaries = (
        sample.filter(rand(_SAMPLE_SEED + 1) * col("_slices") < FAN_OUT)
        .groupBy("_key_hash", "_slices")
        .agg(
            expr(
                f"filter({sorted_keys}, (cut, i) -> pmod(i + 1, {stride}) = 0) AS _cuts"
            )
        )
    )
    return _HotTable.store(boundaries, entries="size(_cuts) + 1")


def _assign_slices(
    rows: DataFrame, boundaries: _HotTable, keys: Sequence[str], sort_key: str
) -> DataFrame:
    """Refine SLICE by binary search over the group's boundaries, using one projection per step."""
    indexed = boundaries.attach(rows, keys).withColumn(
        "_part", expr("if(_cuts IS NULL, 0, 1)")
    )
    for power in reversed(range(boundaries.most_entries.bit_length())):
        step = 2**power
        above_boundary = (
            f"try_element_at(_cuts, greatest(_part, 1) + {step - 1}) < {sort_key}"
        )
        indexed = indexed.withColumn(
            "_part", expr(f"if({above_boundary}, _part + {step}, _part)")
        )
    slice_id = pushdown_barrier(
        col(SLICE) * (boundaries.most_entries + 1) + col("_part")
    )
    return indexed.select(*rows.drop(SLICE).columns, slice_id.alias(SLICE))
