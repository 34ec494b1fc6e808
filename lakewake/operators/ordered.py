"""Window calculations that stay parallel on skewed data.

A plain window sends each group to one task. Here a hot group is range-partitioned into slices by
its sort order, each slice is windowed independently, and a one-row summary per slice propagates
state across slice boundaries. Without hot groups the plan is a plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from lakewake.operators.skew import SLICE, slice_hot_groups, target_rows_per_slice
from lakewake.small_tables import create_local_df
from lakewake.storage import checkpoint, save_table

# Wrapping the keys in a struct makes joins null-safe; leading with their hash makes sorting cheap.
_GROUP_HASH = "_group_hash"
_GROUP = "_group"
_SLICE_KEY = [_GROUP_HASH, SLICE, _GROUP]
_IS_HOT = f"{SLICE} > 0"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation split into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the group's previous row, or null for its first row."""
    row = struct(*columns)
    return WindowMeasure(
        within_slice=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        from_other_slices=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the group's next row, or null for its last row."""
    row = struct(*columns)
    return WindowMeasure(
        within_slice=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        from_other_slices=lambda summary, window: lead(summary).over(window),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Count the group's rows that match ``condition``, up to and including the current row."""
    return WindowMeasure(
        within_slice=lambda window: count_if(condition).over(
            _cumulative_window(window)
        ),
        summary=lambda sort_key: count_if(condition),
        from_other_slices=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Get the maximum non-null ``value`` over the group's preceding rows."""
    return WindowMeasure(
        within_slice=lambda window: F.max(value).over(_before(window)),
        summary=lambda sort_key: F.max(value),
        from_other_slices=lambda summary, window: F.max(summary).over(_before(window)),
        combine=greatest,
    )


def group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Aggregate ``value`` over the whole group with ``F.min``, ``F.max`` or ``F.sum``."""
    return WindowMeasure(
        within_slice=lambda window: agg_func(value).over(_unbounded_window(window)),
        summary=lambda sort_key: agg_func(value),
        from_other_slices=lambda summary, window: agg_func(summary).over(
            _unbounded_window(window)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a group, except for duplicates that ``without_copies`` drops.
    Successive scans share one shuffle.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # The rows that belong to hot groups, or None if no group is hot.
    _hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df``, detecting hot groups in it or in ``like``, a cheaper-to-scan superset."""
        sliced = slice_hot_groups(df, keys, order, like)
        if sliced is None:
            return cls(df, keys, order)
        # Materialize the rows so that the slice summaries do not recompute the input.
        sliced = save_table(sliced, "sliced")
        sliced = sliced.withColumns(
            {_GROUP_HASH: xxhash64(*keys), _GROUP: struct(*keys)}
        )
        return cls(sliced, keys, order, sliced.filter(_IS_HOT))

    @property
    def sliced(self) -> bool:
        return self._hot is not None

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(*_SLICE_KEY)

    def without_copies(self) -> OrderedGroups:
        """Deduplicate identical rows."""
        df, hot_df = self._rows, None
        if self.sliced:
            # Duplicates always share a slice, so deduplicate hot groups before the shuffle.
            hot_df = self._hot.distinct()
            df = df.filter(f"NOT {_IS_HOT}").unionByName(hot_df)
        sort_key = struct(*self.order)
        flagged = df.withColumn(
            "_copy", lag(sort_key).over(self._window()).eqNullSafe(sort_key)
        )
        return replace(
            self, _rows=flagged.filter("NOT _copy").drop("_copy"), _hot=hot_df
        )

    def scan(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure, named after its keyword argument."""
        window = self._window()
        local_values = {
            name: measure.within_slice(window) for name, measure in measures.items()
        }
        if not self.sliced:
            return replace(self, _rows=self._rows.withColumns(local_values))

        carry_names = {name: f"_carried_{name}" for name in measures}
        sort_key = struct(*self.order)
        summaries = self._hot.groupBy(*_SLICE_KEY).agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        summary_window = Window.partitionBy(_GROUP).orderBy(SLICE)
        carry_df = summaries.withColumns(
            {
                carry_names[name]: measures[name].from_other_slices(
                    name, summary_window
                )
                for name in measures
            }
        ).drop(*measures)
        combined = self._rows.join(carry_df, _SLICE_KEY, "left").withColumns(
            {
                name: measures[name].combine(local_values[name], col(carry_names[name]))
                for name in measures
            }
        )
        df = combined.drop(*carry_names.values())
        return replace(self, _rows=df, _hot=df.filter(_IS_HOT))

    def _window(self) -> WindowSpec:
        partition_keys = _SLICE_KEY if self.sliced else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)


def number_rows(
    df: DataFrame,
    order_col: str,
    output_col: str,
    first: int = 1,
    within: tuple[str, int] | None = None,
) -> DataFrame:
    """Assign consecutive row numbers ordered by ``order_col``, a unique integer column.

    ``within`` gives an integer column and its cardinality; numbering then restarts for each value.
    The result is deterministic regardless of input partitioning. ``df`` is read twice.
    """
    series_col, series_count = within or (lit(0), 1)
    weighted = df.select("*", series_col, lit(1)).toDF(
        *df.columns, "_series", "_weight"
    )
    prefix_sums = _exclusive_prefix_sum(weighted, order_col, series_count)
    return prefix_sums.withColumn(output_col, col("_before") + first).drop(
        "_series", "_weight", "_before"
    )


def _exclusive_prefix_sum(
    df: DataFrame, order_col: str, series_count: int
) -> DataFrame:
    """Add ``_before``: the exclusive prefix sum of ``_weight`` per ``_series``, by ``order_col``.

    Because ``order_col`` is unique, a block of consecutive values has a bounded size. Block totals
    are accumulated on the driver if there are few of them, and recursively otherwise.
    """
    block_size = max(2, target_rows_per_slice(df.sparkSession))
    block_keys = ["_series", "_block"]
    with_block = df.withColumn("_block", expr(f"{order_col} DIV {block_size}"))
    totals = (
        with_block.groupBy(*block_keys)
        .agg(F.sum("_weight"))
        .toDF("_series", "_number", "_weight")
    )

    collected_totals = sorted(totals.limit(block_size + series_count).collect())
    if len(collected_totals) < block_size + series_count:
        running_totals, offset_rows = Counter(), []
        for series, block_id, weight in collected_totals:
            offset_rows.append((series, block_id, running_totals[series]))
            running_totals[series] += weight
        schema = "_series int, _block bigint, _start bigint"
        block_offsets = broadcast(create_local_df(df.sparkSession, offset_rows, schema))
    else:
        block_offsets = _exclusive_prefix_sum(
            checkpoint(totals), "_number", series_count
        )
        block_offsets = block_offsets.selectExpr(
            "_series", "_number AS _block", "_before AS _start"
        )

    local_sum = F.sum("_weight").over(
        _cumulative_window(Window.partitionBy(*block_keys).orderBy(order_col))
    )
    prefix_sum = col("_start") + local_sum - col("_weight")
    return with_block.join(block_offsets, block_keys).select(
        *df.columns, prefix_sum.alias("_before")
    )
