"""Tests for source and lake table plans whose output is not fully determined by their input."""

from bisect import bisect_left
from collections import Counter
from decimal import Decimal

import pytest

from lakewake.plans import lake as lake_plans
from lakewake.plans import live, source, state
from lakewake.schemas import EVENT_TYPES, SOURCE_ROW
from tests.support import expected
from tests.support.expected import (
    round_to_cents,
    dated,
    group_rows,
    to_epoch_micros,
    position,
)
from tests.support.rows import assert_same_rows, values, drop_columns


@pytest.mark.parametrize("plan", [source.sample_source_rows])
def test_sample_has_exact_size_and_uniform_coverage(dataset, result):
    by_id = {row["id"]: row for row in dataset.table("source_events")}
    assert len(result) == len(group_rows(result, "id")) == min(500, len(by_id))
    assert all(row == by_id[row["id"]] for row in result)

    ids = sorted(by_id)
    quartile_counts = Counter(
        4 * bisect_left(ids, row["id"]) // len(ids) for row in result
    )
    assert all(
        0.15 * len(result) <= quartile_counts[i] <= 0.35 * len(result) for i in range(4)
    )


@pytest.mark.parametrize("plan", [source.random_update_source])
def test_random_update_changes_only_price_and_event_type_of_sampled_rows(
    spark, dataset, result
):
    before = {row["id"]: row for row in dataset.table("source_events")}
    assert sorted(row["id"] for row in result) == sorted(before)
    sampled_ids = set(values(source.sample_source_rows(spark, dataset.folder), "id"))

    for row in result:
        old = before[row["id"]]
        low, high = sorted(
            round_to_cents((old["price"] or 0) * Decimal(f)) for f in ("0.85", "1.15")
        )
        if row["updates_applied"]:
            assert row["id"] in sampled_ids and row["event_type"] in EVENT_TYPES
            assert (
                row["price"] is None
                if old["price"] is None
                else low <= row["price"] <= high
            )
            changes = {
                "price": row["price"],
                "event_type": row["event_type"],
                "updates_applied": 1,
            }
        else:
            # A sampled row is left unchanged only if its new price would overflow.
            assert row["id"] not in sampled_ids or high >= 10**8
            changes = {"updates_applied": 0}
        assert row == {**old, **changes}


@pytest.mark.parametrize("plan", [source.source_initial_snapshot])
def test_snapshot_emits_one_read_record_per_row(dataset, result):
    expected_records = [
        {
            **row,
            "event_time_us": row["event_time"] and to_epoch_micros(row["event_time"]),
            "price": row["price"] and float(row["price"]),
            "op": "r",
        }
        for row in dataset.table("source_events")
    ]
    assert_same_rows(
        drop_columns(result, "ts_ms"), drop_columns(expected_records, "event_time")
    )
    assert all(row["ts_ms"] for row in result)


@pytest.mark.parametrize("plan", [live.live_database_transfer])
def test_database_contains_existing_and_newly_loaded_rows(dataset, result):
    existing_rows = dataset.table("source_events")
    saved_offset = max(
        (row["last_offset"] for row in dataset.table("load_progress")), default=0
    )
    first_id = max((row["id"] for row in existing_rows), default=0) + 1
    assert_same_rows(result, existing_rows + dataset.csv_rows(saved_offset, first_id))


@pytest.mark.parametrize("plan", [lake_plans.lake_dedup_compaction])
def test_compaction_deduplicates_and_writes_one_file_per_small_partition(
    dataset, result
):
    expected_stats = [
        {
            "date": date,
            "rows_before": len(rows),
            "rows_after": len(set(map(position, rows))),
            "files_after": 1,
        }
        for date, rows in group_rows(
            map(dated, dataset.table("lake_events")), "date"
        ).items()
    ]
    assert_same_rows(result, expected_stats)


@pytest.mark.parametrize("plan", [state.lake_drift_repair])
def test_repair_reconciles_lake_with_source_and_touches_only_drifted_rows(
    dataset, result
):
    def index_by_id(rows):
        events = ({name: row[name] for name in SOURCE_ROW.names} for row in rows)
        return {
            row["id"]: {**row, "price": row["price"] and float(row["price"])}
            for row in events
        }

    lake_rows = dataset.table("lake_events")
    source_by_id = index_by_id(dataset.table("source_events"))
    repair_rows = [{**row, "kafka_partition": 0, "kafka_offset": 0} for row in result]
    assert index_by_id(expected.live(lake_rows + repair_rows)) == source_by_id

    before = index_by_id(dataset.live_rows)
    drifted_ids = (
        key
        for key in before.keys() | source_by_id.keys()
        if before.get(key) != source_by_id.get(key)
    )
    assert sorted(row["id"] for row in result) == sorted(drifted_ids)
