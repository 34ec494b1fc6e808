import json
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from lakewake import storage
from lakewake.jobs import ingest, maintenance
from lakewake.jobs.ingest import IngestJob, IngestRun, Outputs
from lakewake.jobs.progress import RunInProgress
from lakewake.jobs.recovery import RecoveryJob
from lakewake.plans.live import live_broker_ingest
from lakewake.schemas import LAKE_ROW, MESSAGE, REGISTRY_ENTRY
from lakewake.sources.journal import ConcurrentChange
from lakewake.sources.registry import TableRegistry, UnknownSchema
from lakewake.sources.staging import RouteCounts, Staging
from lakewake.sources.topics import FolderTopic, TableTopic
from tests.support import wire
from tests.support.rows import (
    NOON,
    change,
    make_df,
    encode_insert,
    local,
    make_message,
    values,
)

# Synthetic messages: two valid, then one per failure type at the end of the partition.
MESSAGE_VALUES = [
    encode_insert(1),
    encode_insert(2, days_later=1),
    wire.encode_framed_record(5, {"id": 3}),
    None,
    encode_insert(4)[:-2],
]
EXPECTED_ROUTES = list(enumerate(["lake", "lake", "dlq", "unreadable", "undecodable"]))


def make_topic(spark, message_values):
    return TableTopic(
        make_df(
            spark,
            MESSAGE,
            (make_message(*entry) for entry in enumerate(message_values)),
        )
    )


def stored(job):
    return values(job.outputs.stored_positions(), "kafka_offset", "route")


def staged(job) -> list[Path]:
    return list(local(job.folder).glob("staging/*"))


@pytest.fixture
def job(spark, folder, lake, registry):
    return IngestJob(
        make_topic(spark, MESSAGE_VALUES), registry, Outputs.under(folder, lake), folder
    )


def test_invalid_messages_at_end_of_partition_are_rejected_only_once(spark, job):
    first, second = job.run(), job.run()
    assert first.routes == RouteCounts(
        read_count=5, valid_count=3, dlq_count=1, unreadable_count=1
    )
    assert second.routes == RouteCounts()
    assert values(job.outputs.dead_letters.read(), "msg_key", "msg_value") == [
        (b"key", MESSAGE_VALUES[2])
    ]

    replace(job, topic=make_topic(spark, [*MESSAGE_VALUES, encode_insert(5)])).run()
    assert stored(job) == [*EXPECTED_ROUTES, (5, "lake")]
    assert staged(job) == []


@pytest.mark.parametrize("steps", [0, 1, 2, 4])
def test_next_run_resumes_run_interrupted_after_any_step(spark, job, steps):
    interrupted = IngestRun(replace(job, lease_seconds=0))
    run_steps = (
        interrupted.retrieve,
        interrupted.validate,
        interrupted.create_table,
        interrupted.populate,
    )
    for step in run_steps[:steps]:
        step()
    if steps:
        job = replace(job, topic=make_topic(spark, []))

    assert job.run().run_no == 1
    assert stored(job) == EXPECTED_ROUTES
    assert staged(job) == []
    with pytest.raises(ConcurrentChange):
        interrupted.populate()


def test_retry_completes_partial_append(job, monkeypatch):
    write_files = job.outputs.lake.write_files

    def write_one_partition_and_fail(df):
        write_files(df.filter("id = 1"))
        raise OSError("the store went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.outputs.lake, "write_files", write_one_partition_and_fail)
        job.run()
    report = job.run()
    assert (report.already_landed, report.landing.landed) == (1, 1)
    assert stored(job) == EXPECTED_ROUTES


def test_concurrent_runs_are_rejected(job):
    IngestRun(job)
    with pytest.raises(RunInProgress):
        job.run()


def test_maintenance_is_rejected_during_run_and_does_not_rewind_resume_offsets(
    spark, job
):
    lake = job.outputs.lake
    lake.create()
    lake.append(make_df(spark, LAKE_ROW, [change(0, 1)]))
    maintenance.drop_expired(lake, date.max)
    active_run = IngestRun(job)
    with pytest.raises(RunInProgress):
        maintenance.compact(lake)
    active_run.complete()
    assert stored(job) == EXPECTED_ROUTES[1:]


def test_rows_from_another_writer_are_not_duplicated(spark, job):
    job.run()
    job.outputs.lake.append(make_df(spark, LAKE_ROW, [change(5, 5)]))
    replace(
        job,
        topic=make_topic(spark, [*MESSAGE_VALUES, encode_insert(5), encode_insert(6)]),
    ).run()
    assert stored(job) == [*EXPECTED_ROUTES, (5, "lake"), (6, "lake")]


def test_warns_when_storage_lacks_atomic_rename(job, monkeypatch, caplog):
    assert storage.renames_atomically(job.folder) and not storage.renames_atomically(
        "s3a://b/lake"
    )
    monkeypatch.setattr(storage, "renames_atomically", lambda path: False)
    IngestRun(job)
    assert f"cannot be ruled out in {job.outputs.lake.location}" in caplog.text


@pytest.mark.parametrize("run", [IngestJob.run, IngestJob.backfill])
def test_payloads_are_decoded_once_in_batch_with_invalid_messages(
    spark, job, monkeypatch, run
):
    decode_frames = ingest.decode_frames
    decoded_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            decoded_count.add(len(batch))
            yield batch

    def count_and_decode(frames_df, *args):
        if any(local(job.folder).name in path for path in frames_df.inputFiles()):
            frames_df = frames_df.mapInArrow(count_rows, frames_df.schema)
        return decode_frames(frames_df, *args)

    monkeypatch.setattr(ingest, "decode_frames", count_and_decode)
    assert run(job).routes.valid_count == decoded_count.value == 3
    assert stored(job) == EXPECTED_ROUTES


def test_dead_letters_are_sent_once_across_timed_triggers_and_rerun(
    spark, folder, dataset_named
):
    dataset = dataset_named("sf0.001")
    start_time = time.monotonic()
    assert not live_broker_ingest(
        spark, dataset.folder, folder, 3, triggers=2
    ).isEmpty()
    assert time.monotonic() - start_time >= 3
    assert live_broker_ingest(spark, dataset.folder, folder).isEmpty()
    dlq_offsets = [
        message["kafka_offset"]
        for message in dataset.pending
        if message["route"] == "dlq"
    ]
    assert values(spark.read.parquet(f"{folder}/dlq"), "source_kafka_offset") == sorted(
        dlq_offsets
    )


def test_missing_schema_fails_run_without_data_loss(job, registry):
    with pytest.raises(UnknownSchema):
        replace(
            job, registry=TableRegistry(registry.entries.filter("schema_id <> 7"))
        ).run()
    job.run()
    assert stored(job) == EXPECTED_ROUTES


def test_unreadable_lake_fails_run_instead_of_resetting_offsets(job):
    # Write a deliberately corrupt data file.
    partition_dir = local(job.outputs.lake.location) / "date=2024-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        job.run()
    assert job.outputs.dead_letters.read().isEmpty()


def test_resumes_from_files_after_catalog_entry_is_dropped(spark, job):
    job.run()
    spark.sql(f"DROP TABLE {job.outputs.lake.name}")
    assert job.run().routes.read_count == 0
    assert stored(job) == EXPECTED_ROUTES


def test_backfill_fills_gaps_idempotently_and_advances_resume_offsets(spark, job):
    existing_row = change(1, 2, event_time=NOON + timedelta(days=1))
    job.outputs.lake.write_files(make_df(spark, LAKE_ROW, [existing_row]))
    report = job.backfill()
    assert (report.landing.landed, report.already_landed, report.bad) == (1, 1, 3)
    assert job.backfill().landing.landed == job.run().routes.read_count == 0
    assert stored(job) == EXPECTED_ROUTES


def test_extreme_and_null_event_times_are_written_to_matching_date_partitions(
    spark, job
):
    event_times = [2**63 - 1, -(2**62), None]
    message_values = [
        wire.encode_framed_record(7, {"id": 1, "event_time": ts}) for ts in event_times
    ]
    replace(job, topic=make_topic(spark, message_values)).run()
    matching_df = job.outputs.lake.read().filter("date <=> date(event_time)")
    assert values(matching_df, "kafka_offset") == [0, 1, 2]


def test_forwarded_dead_letters_use_dlq_topic_offsets(spark, folder, job):
    dlq_topic = FolderTopic(spark, f"{folder}/dlq", "refused", partitions=1)
    job = replace(job, outputs=Outputs.under(folder, job.outputs.lake, dlq_topic))
    job.run()
    replace(job, topic=make_topic(spark, [*MESSAGE_VALUES, wire.header(8)])).run()
    assert values(
        dlq_topic.messages(), "kafka_offset", "topic", "msg_key", "msg_value"
    ) == [
        (0, "refused", b"key", MESSAGE_VALUES[2]),
        (1, "refused", b"key", wire.header(8)),
    ]


def test_staging_write_overwrites_existing_data(spark):
    staging = Staging.create(spark)
    staging.write_raw(make_topic(spark, MESSAGE_VALUES).messages)
    assert (
        staging.write_raw(make_topic(spark, MESSAGE_VALUES[:2]).messages)
        == staging.raw().count()
        == 2
    )


def test_only_messages_with_nested_schema_version_are_quarantined(
    spark, folder, registry
):
    nested_schema = json.dumps(
        {"fields": [{"name": "tags", "type": {"type": "array", "items": "long"}}]}
    )
    response = json.dumps({"schema": nested_schema})
    entry = {
        "schema_id": 99,
        "subject": wire.SUBJECTS_BY_SCHEMA_ID[7],
        "response": response,
    }
    entries_df = registry.entries.union(make_df(spark, REGISTRY_ENTRY, [entry]))
    recovery = RecoveryJob(spark, folder, TableRegistry(entries_df))
    assert (
        recovery.decode(
            make_topic(spark, [encode_insert(1), wire.header(99) + b"\0"]).messages
        )
        == 1
    )
    assert values(recovery.quarantine(), "schema_id", "reason") == [(99, "undecodable")]


def test_dead_letter_replay_is_idempotent(spark, folder, registry):
    recovery = RecoveryJob(spark, folder, registry)
    assert recovery.replay(make_topic(spark, MESSAGE_VALUES[2:] * 2).messages) == 1
    assert recovery.replay(make_topic(spark, MESSAGE_VALUES[:1:-1]).messages) == 0
    assert values(recovery.rows(), "id", "kafka_offset", "schema_id") == [(3, 0, 5)]
    assert values(recovery.quarantine(), "msg_value") == MESSAGE_VALUES[3:]
