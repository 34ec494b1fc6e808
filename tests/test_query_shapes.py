"""Check the physical plan properties that the jobs need to scale to large datasets."""

import pytest
from lakewake.operators.messages import decode_valid_changes
from lakewake.operators.offsets import OffsetRange
from lakewake.plans import health, ingest, shop, state
from lakewake.sources.tables import read_table
from tests.support import wire
from tests.support.rows import plan_text


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session that prints query plans without truncating metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def data_dir(dataset_named):
    return dataset_named("sf0.001").folder


def test_reads_only_messages_in_offset_range_and_decodes_once(session, data_dir):
    pending_df = OffsetRange({0: 5}, {0: 9}).select(
        read_table(session, data_dir, "topic_messages")
    )
    plan = plan_text(decode_valid_changes(pending_df, wire.SCHEMAS).filter("op = 'c'"))
    assert "GreaterThanOrEqual(kafka_offset,5)" in plan and "msg_key" not in plan
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_offset_bounds_are_pushed_down_with_many_partitions(session, folder):
    position_exprs = ["int(id % 500) AS kafka_partition", "id DIV 500 AS kafka_offset"]
    session.range(5_000).selectExpr(*position_exprs).write.parquet(f"{folder}/topic")
    start_offsets = {partition: 5 + partition % 3 for partition in range(1, 500)}
    offset_range = OffsetRange(start_offsets, dict.fromkeys(start_offsets, 9))
    selected_df = offset_range.select(session.read.parquet(f"{folder}/topic"))
    assert "GreaterThanOrEqual(kafka_offset,5)" in plan_text(selected_df)
    assert selected_df.count() == sum(9 - start for start in start_offsets.values())


def test_successive_runs_report_scans_outputs_once(session, data_dir):
    plan = plan_text(ingest.ingest_successive_runs(session, data_dir))
    assert plan.count("FileScan parquet spark_catalog") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(kafka_offset" in plan


def test_backfill_reads_back_only_newly_written_files(session, data_dir):
    lines = plan_text(ingest.replay_guard_backfill(session, data_dir)).splitlines()
    lake_scans = [line for line in lines if "FileScan parquet spark_catalog" in line]
    assert lake_scans and all("file_modification_time" in scan for scan in lake_scans)


@pytest.mark.parametrize(
    "aggregation", [state.current_state, health.duplicate_offset_audit]
)
def test_partial_aggregation_precedes_single_shuffle(session, data_dir, aggregation):
    _, map_side_plan = plan_text(aggregation(session, data_dir)).split("Exchange")
    assert "partial_" in map_side_plan


def test_ranking_prunes_columns_and_applies_limit_before_shuffle(session, data_dir):
    plan = plan_text(shop.top_products_per_category(session, data_dir))
    assert "row_number(), 10, Partial" in plan and "user_session" not in plan
