"""Kafka-to-lake ingest plans: the full job, its individual steps and rejected message recovery."""

import time
from contextlib import suppress
from dataclasses import astuple, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.feed import SHOP_EVENTS
from lakewake.functions.money import sum_money
from lakewake.jobs.ingest import IngestJob, IngestRun, populate, retrieve, validate
from lakewake.jobs.progress import RunInProgress
from lakewake.jobs.recovery import RecoveryJob
from lakewake.operators.messages import (
    VALID,
    find_frame_errors,
    route_by_header,
    parse_frames,
)
from lakewake.operators.offsets import (
    OffsetRange,
    assign_runs,
    next_offsets,
    exclude_stored_offsets,
    pending_range,
)
from lakewake.plans.workspace import Workspace
from lakewake.schemas import POSITION
from lakewake.small_tables import create_local_df
from lakewake.sources.lake import PartitionStats
from lakewake.sources.staging import RouteCounts, Staging
from lakewake.sources.tables import read_table
from lakewake.sources.topics import FolderTopic, TableTopic
from lakewake.streaming.landing import StreamingIngest

# Topic cutoff times for the first two successive runs.
RUN_TIMES = ("2024-03-08", "2024-03-11")
# Columns added by later versions of the event schema.
NEW_COLUMNS = "currency string, quantity int, is_gift boolean"


def _job(space: Workspace, messages: DataFrame | None = None) -> IngestJob:
    topic = TableTopic(space.table("topic_messages") if messages is None else messages)
    return IngestJob(topic, space.registry, space.outputs, space.path("ingest"))


def _messages_as_of(messages: DataFrame, cutoff: str) -> DataFrame:
    """Return each partition's messages up to the last one timestamped before ``cutoff``."""
    end_offsets = next_offsets(messages.filter(f"msg_time < TIMESTAMP_NTZ '{cutoff}'"))
    return OffsetRange({}, end_offsets).select(messages)


def ingest_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled incremental ingest from the topic to the lake once.

    The job resumes after the lake's maximum offset in each partition. Messages with another schema
    are dead-lettered, malformed ones are quarantined, and the rest are decoded and appended to
    their event date partition. Returns the rows added by the run.
    """
    space = Workspace(spark, data_dir, "ingest")
    lake = space.import_lake()
    report = _job(space).run()
    return report.offsets.select(lake.read(report.landing.days))


def ingest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that the initial load is idempotent by starting with no lake and running the job twice.

    The first run reads from the earliest offsets and the second is a no-op. Returns the row count,
    distinct id count, duplicate count and total price per date.
    """
    space = Workspace(spark, data_dir, "first_run")
    _job(space).run()
    _job(space).run()
    return (
        space.lake.read()
        .groupBy("date")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT id) AS ids"),
            expr(
                "count(*) - count(DISTINCT kafka_partition, kafka_offset) AS duplicate_rows"
            ),
            sum_money("price").alias("price_total"),
        )
    )


def ingest_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that successive runs on a growing topic process each message exactly once.

    The first two runs read the topic as of ``RUN_TIMES``, and the third reads to the end.
    Returns the stored message count and offset range per run, partition and route.
    """
    space = Workspace(spark, data_dir, "successive_runs")
    space.import_lake()
    messages = space.table("topic_messages")
    reports = [
        _job(space, _messages_as_of(messages, cutoff)).run() for cutoff in RUN_TIMES
    ]
    reports.append(_job(space).run())

    processed_range = OffsetRange(
        reports[0].offsets.start, reports[-1].offsets.following()
    )
    stored_positions = processed_range.select(space.outputs.stored_positions())
    return (
        assign_runs(
            stored_positions, {report.run_no: report.offsets for report in reports}
        )
        .groupBy("run_no", "kafka_partition", "route")
        .agg(
            expr("count(*) AS messages"),
            expr("min(kafka_offset) AS first_offset"),
            expr("max(kafka_offset) AS last_offset"),
        )
    )


def ingest_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch from batch to streaming ingestion and back without writing duplicates.

    The first two phases read the topic as of ``RUN_TIMES``, and the third reads to the end. A batch
    run attempted during the streaming phase must be rejected. Returns each new message's route, the
    phase that first stored it (``turn_no``) and its final number of copies in the outputs.
    """
    space = Workspace(spark, data_dir, "handover")
    space.import_lake()
    messages = space.table("topic_messages")
    pending_offsets = pending_range(space.table("lake_events"), messages)

    def run_stream() -> None:
        topic = FolderTopic(
            spark, space.path("topic"), SHOP_EVENTS.topic, SHOP_EVENTS.partitions
        )
        storage.write_rows(_messages_as_of(messages, RUN_TIMES[1]), topic.folder)
        job = StreamingIngest(space.path("stream"), space.registry, space.outputs)
        stream = topic.read_stream(job.start_offsets())
        with suppress(RunInProgress):
            _job(space).run()
            raise RuntimeError(
                "a scheduled run was let in while the stream held the lake"
            )
        job.run(stream)

    phases = (
        _job(space, _messages_as_of(messages, RUN_TIMES[0])).run,
        run_stream,
        _job(space).run,
    )
    snapshots = []
    for phase_no, run_phase in enumerate(phases, 1):
        run_phase()
        stored_positions = pending_offsets.select(space.outputs.stored_positions())
        snapshots.append(
            space.save(stored_positions.withColumn("turn_no", lit(phase_no)), "stored")
        )
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy(*POSITION)
        .agg(
            expr("min(route) AS route"),
            expr("min(turn_no) AS turn_no"),
            expr(f"count_if(turn_no = {len(phases)}) AS copies"),
        )
    )


def lake_schema_migration(
    spark: SparkSession, data_dir: str, columns: str = NEW_COLUMNS
) -> DataFrame:
    """Handle source schema evolution by adding ``columns`` to the lake and resuming ingestion.

    No files are rewritten, so the new columns are null for existing rows. The run then ingests all
    registered versions of the event schema, matching fields by name. Returns the full table.
    """
    space = Workspace(spark, data_dir, "migration")
    space.import_lake().add_columns(StructType.fromDDL(columns))
    replace(_job(space), feed=replace(SHOP_EVENTS, every_version=True)).run()
    return space.lake.read()


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after a run has written its files, then restart the job.

    This is the worst-case failure point: the files exist, but neither the catalog nor the job's
    progress has been updated. Returns each pending message's route and number of stored copies.
    """
    space = Workspace(spark, data_dir, "restart")
    space.import_lake()
    interrupted_run = IngestRun(replace(_job(space), lease_seconds=0))
    interrupted_run.retrieve()
    interrupted_run.validate()
    interrupted_run.create_table()
    interrupted_run.populate()

    report = _job(space).run()
    return (
        report.offsets.select(space.outputs.stored_positions())
        .groupBy(*POSITION)
        .agg(expr("min(route) AS route"), expr("count(*) AS copies"))
    )


def replay_guard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill offset gaps in the lake by replaying the whole topic.

    An incremental run never reads below the maximum ingested offset, so it cannot recover messages
    missing there. Offsets already in the lake are skipped. Returns the added rows.
    """
    space = Workspace(spark, data_dir, "backfill")
    lake = space.import_lake()
    topic_range = OffsetRange.spanning(space.table("topic_messages"))
    stored_positions = space.save(
        topic_range.select(lake.read()).select(*POSITION).distinct(), "known_positions"
    )
    start_time = time.time()
    write_result = _job(space).backfill().landing
    written_df = lake.read_back(
        PartitionStats(write_result.landed, write_result.days), start_time
    )
    return exclude_stored_offsets(
        topic_range.select(written_df), stored_positions, repeats=False
    )


def retrieve_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the retrieve step: copy pending messages to staging.

    Later steps read the staged copy, so they can be retried without the broker. Returns the staged
    messages with hex-encoded keys and values.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    pending_offsets = pending_range(
        read_table(spark, data_dir, "lake_events"), messages
    )
    staging = Staging.create(spark)
    retrieve(TableTopic(messages), pending_offsets, staging)
    return staging.raw().selectExpr(
        *POSITION,
        "topic",
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
        "msg_time",
        "msg_time_type",
    )


def validate_staged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the validate step on the whole topic: route messages by their header's schema id.

    The pinned schema id is ``valid``, any other is ``dlq``, and a value too short for a header is
    ``unreadable``. Returns each message as read back from the output it was routed to.
    """
    space = Workspace(spark, data_dir, "validate")
    staging = Staging.create(spark, space.folder)
    validate(
        space.table("topic_messages"),
        staging,
        space.outputs,
        [SHOP_EVENTS.value_schema_id],
    )

    valid_df = staging.routed(VALID).withColumn("reason", lit(VALID))
    rejected_df = space.outputs.dead_letters.read().union(
        space.outputs.quarantine.read()
    )
    return valid_df.unionByName(parse_frames(rejected_df)).selectExpr(
        *POSITION, "schema_id", "reason AS route", "hex(payload) AS payload_hex"
    )


def route_counts_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the topic by route and count the messages per route in a single pass.

    The write tasks collect the counts, which avoids a second scan. Returns the counts as one row.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    routed_df = route_by_header(messages, SHOP_EVENTS.value_schema_id)
    counts = Staging.create(spark).write_routed(routed_df)
    schema = ", ".join(f"{field.name} bigint" for field in fields(RouteCounts))
    return create_local_df(spark, [astuple(counts)], schema)


def populate_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the populate step: decode the valid staged messages into an empty lake.

    Payloads that fail to decode are quarantined, so one corrupt message cannot block the feed.
    Staging is cleared once the date partitions are registered. Returns the lake's rows.
    """
    space = Workspace(spark, data_dir, "populate")
    pinned_id = SHOP_EVENTS.value_schema_id
    staging = Staging.create(spark, space.folder)
    staging.write_routed(route_by_header(space.table("topic_messages"), pinned_id))

    space.lake.create()
    write_result = populate(staging, space.registry.schemas(pinned_id), space.outputs)
    space.lake.register(write_result.days)
    staging.clear()
    return space.lake.read()


def strict_frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message against the full wire format to find misbehaving producers.

    Unlike the ingest job, this checks the magic byte and whether the schema is registered. Invalid
    messages are quarantined unchanged. Returns the first failed check for each of them.
    """
    space = Workspace(spark, data_dir, "strict_frames")
    pinned_id = SHOP_EVENTS.value_schema_id
    schema = space.registry.schemas(pinned_id)[pinned_id]
    invalid_df = find_frame_errors(
        space.table("topic_messages"), pinned_id, schema, space.registry.ids()
    )
    space.outputs.quarantine.append(invalid_df, col("reason"))
    return space.outputs.quarantine.read().selectExpr(
        *POSITION, "schema_id", "reason", "length(msg_value) AS value_bytes"
    )


def decode_evolved_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic using every registered version of the event schema.

    Fields are matched by name: missing fields become null and unknown fields are dropped.
    All other messages are quarantined. Returns the decoded lake rows, each with its writer
    schema id.
    """
    space = Workspace(spark, data_dir, "evolved_schemas")
    recovery = RecoveryJob(spark, space.path("decoded"), space.registry)
    recovery.decode(space.table("topic_messages"))
    return recovery.rows()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters that were rejected only for using a different schema version.

    Duplicate messages are recovered only once. The rows are written to a separate table because
    their partitions and offsets refer to the dead-letter topic. Returns that table.
    """
    space = Workspace(spark, data_dir, "dead_letter_replay")
    recovery = RecoveryJob(spark, space.path("recovered"), space.registry)
    recovery.replay(space.table("dead_letters"))
    return recovery.rows()
