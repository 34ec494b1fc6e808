"""Test Kafka offset filtering for correctness and query plan efficiency on large topics."""

import re

import pytest

from lakewake.operators.offsets import OffsetRange, assign_runs, exclude_stored_offsets
from lakewake.schemas import LAKE_ROW
from lakewake.storage import save_table
from tests.support.rows import change, make_df, plan_text, values

HUGE_METHOD_LIMIT = 8000


def make_lake_rows(spark, positions):
    """Save and return one lake row per (partition, offset) pair, using its index as the id."""
    rows = (
        change(offset, index, kafka_partition=partition)
        for index, (partition, offset) in enumerate(positions)
    )
    return save_table(make_df(spark, LAKE_ROW, rows), "rows")


@pytest.mark.parametrize("partitions", [8, 40, 64, 1000])
def test_range_filter_codegen_stays_below_jit_method_size_limit(
    spark, capsys, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    starts = {partition: 2**32 + partition for partition in range(partitions)}
    offset_range = OffsetRange(
        starts, {partition: start + 9 for partition, start in starts.items()}
    )
    offset_range.select(make_lake_rows(session, [(0, 0)])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize("partitions", [0, 6, 12, 60])
def test_range_filter_keeps_duplicates_and_excludes_null_positions(spark, partitions):
    ends = {
        partition: 3 + partition % 4
        for partition in range(partitions)
        if partition != 3
    }
    starts = {partition: partition % 5 for partition in ends if partition != 1}
    positions = [
        (partition, offset)
        for partition in range(partitions + 1)
        for offset in range(-1, 8)
    ]
    df = make_lake_rows(
        spark, [*positions, *positions, (None, 1), (0, None), (None, None)]
    )
    assert values(OffsetRange(starts, ends).select(df), "id") == [
        index
        for index, (partition, offset) in enumerate(positions * 2)
        if partition in ends
        and starts.get(partition, offset) <= offset < ends[partition]
    ]


def test_assign_runs_matches_range_filters(spark):
    positions = [(partition, offset) for partition in range(3) for offset in range(6)]
    df = make_lake_rows(spark, [*positions, (0, 1), (None, 1), (0, None)])
    ranges = {
        1: OffsetRange({0: 1}, {0: 3, 1: 2}),
        2: OffsetRange({0: 3, 1: 2}, {0: 2}),
        3: OffsetRange({0: 2, 1: 3}, {0: 5, 1: 6}),
    }
    expected = [
        (run, row_id)
        for run, offset_range in ranges.items()
        for row_id in values(offset_range.select(df), "id")
    ]
    assert values(assign_runs(df, ranges), "run_no", "id") == expected
    assert assign_runs(df, {2: ranges[2]}).isEmpty()


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [(0, None), (None, 1), (None, None)],
        [(0, 1), (0, 1), (0, 4), (0, None), (1, 0), (2, 5), (99, 2)],
        [
            (partition, partition % 3 + step)
            for partition in range(20)
            if partition != 4
            for step in (0, 2)
        ],
    ],
)
@pytest.mark.parametrize("repeats", [True, False])
def test_exclude_stored_offsets_removes_only_stored_positions(spark, stored, repeats):
    valid_positions = [
        (partition, offset) for partition in range(21) for offset in range(6)
    ]
    positions = [*valid_positions, *valid_positions, (None, 1), (0, None), (None, None)]
    result_df = exclude_stored_offsets(
        make_lake_rows(spark, positions), make_lake_rows(spark, stored), repeats
    )
    assert result_df.schema == LAKE_ROW
    assert values(result_df, "id") == [
        index
        for index, position in enumerate(positions)
        if None in position or position not in stored
    ]


def test_exclude_stored_offsets_shuffles_only_rows_in_stored_offset_range(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = make_lake_rows(session, [(0, offset) for offset in range(20)])
    plan = plan_text(
        exclude_stored_offsets(df, make_lake_rows(session, [(0, 3), (0, 6)]))
    )
    (shuffle_plan,) = (
        part for part in plan.split("Exchange hashpartitioning")[1:] if "brand" in part
    )
    assert "GreaterThanOrEqual(kafka_offset,3)" in shuffle_plan
    assert "LessThan(kafka_offset,7)" in shuffle_plan
    assert "Exchange" not in plan_text(
        exclude_stored_offsets(df, make_lake_rows(session, []))
    )
