"""CDC feed health checks: lag, resume offsets, duplicates, offset gaps and data quality."""

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.feed import SHOP_EVENTS
from lakewake.functions.avro import record_fields
from lakewake.operators import audits, monitoring, offsets
from lakewake.operators.messages import decode_valid_changes, find_key_errors
from lakewake.small_tables import collect_bounded, create_local_df
from lakewake.sources.registry import TableRegistry
from lakewake.sources.tables import read_table


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Kafka partition's starting offset from the offsets stored in the lake.

    The starting offset is the maximum ingested offset plus one, or -2 (earliest) if nothing has
    been ingested. The offsets are also saved as ``startingOffsets`` JSON for Spark's Kafka reader.
    """
    expected = spark.range(SHOP_EVENTS.partitions).selectExpr(
        "int(id) AS kafka_partition"
    )
    observed = read_table(spark, data_dir, "topic_messages").select("kafka_partition")
    offsets_df = offsets.start_offsets(
        read_table(spark, data_dir, "lake_events"), expected.union(observed)
    )
    rows = collect_bounded(offsets_df, "log partitions")

    start_offsets = {
        row.kafka_partition: row.start_offset
        for row in rows
        if row.max_offset is not None
    }
    offsets_json = offsets.format_offsets_option(
        SHOP_EVENTS.topic, start_offsets, (row.kafka_partition for row in rows)
    )
    storage.write_text(
        spark,
        f"{storage.create_unique_folder(spark, 'resume')}/start_offsets.json",
        offsets_json,
    )
    return create_local_df(spark, rows, offsets_df.schema)


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consumer lag between the topic and the lake to check that ingestion keeps up.

    Returns the latest and last ingested offsets per partition, with the count, size in bytes and
    oldest timestamp of the pending messages.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    return offsets.consumer_lag(messages, read_table(spark, data_dir, "lake_events"))


def replication_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples in which replication slot lag exceeds 100 MB.

    The database must retain all WAL that a slot has not confirmed, so a stalled consumer fills its
    disk. Lag is reported in bytes and as a human-readable size.
    """
    return monitoring.lag_alerts(read_table(spark, data_dir, "slot_samples"))


def replication_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare WAL bytes written with WAL bytes confirmed, per slot and day.

    A consumer that consistently confirms less than is written needs more capacity well before an
    alert fires. Also reports each day's peak lag.
    """
    return monitoring.daily_throughput(read_table(spark, data_dir, "slot_samples"))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid messages whose key is missing, is unreadable or does not match the row id.

    Messages are partitioned by key, so a bad key can cause a row's changes to arrive out of order.
    The ingest job ignores keys and would not detect this.
    """
    registry = TableRegistry(read_table(spark, data_dir, "schema_registry"))
    writer_schemas = registry.schemas(
        SHOP_EVENTS.key_schema_id, SHOP_EVENTS.value_schema_id
    )
    return find_key_errors(
        read_table(spark, data_dir, "topic_messages"), SHOP_EVENTS, writer_schemas
    )


def schema_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which writer schemas occur in the topic and when, to explain a rise in dead letters.

    Registered schemas include their subject, version, and the fields added or missing relative to
    the pinned schema.
    """
    registry_df = read_table(spark, data_dir, "schema_registry")
    (pinned_schema,) = (
        TableRegistry(registry_df).schemas(SHOP_EVENTS.value_schema_id).values()
    )
    pinned_fields = [field.name for field in record_fields(pinned_schema)]
    return monitoring.schema_usage(
        read_table(spark, data_dir, "topic_messages"), registry_df, pinned_fields
    )


def dead_letter_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages and duplicate sends in the dead-letter topic.

    Messages with the same key and value are duplicates. Returns distinct messages, total sends and
    maximum sends per message, grouped by first rejection date and schema id.
    """
    return monitoring.dead_letter_duplicate_counts(
        read_table(spark, data_dir, "dead_letters")
    )


def duplicate_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that were ingested more than once, e.g. by a replayed run.

    Returns each duplicate (partition, offset) with its id, date and count; empty if there are none.
    """
    return audits.duplicate_positions(read_table(spark, data_dir, "lake_events"))


def resent_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes that were published at multiple offsets, e.g. after a connector restart.

    Their Kafka positions differ, so ``duplicate_offset_audit`` cannot detect them. Each is reported
    at its lowest (partition, offset), with the number of positions.
    """
    return audits.resent_changes(read_table(spark, data_dir, "lake_events"))


def split_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids whose changes span more than one Kafka partition.

    Offsets order changes only within a partition, so the current state of these rows depends on the
    capture timestamp alone. Returns each id's partition count and first and last capture time.
    """
    return audits.split_rows(read_table(spark, data_dir, "lake_events"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every valid message still in the topic against the lake.

    Returns message counts and offset ranges per partition and status: ``landed`` (unchanged),
    ``altered``, ``lost`` or ``pending``. Lost messages must be backfilled before topic retention
    deletes them.
    """
    registry = TableRegistry(read_table(spark, data_dir, "schema_registry"))
    messages = read_table(spark, data_dir, "topic_messages")
    topic_changes = decode_valid_changes(
        messages, registry.schemas(SHOP_EVENTS.value_schema_id)
    )
    topic_range = offsets.OffsetRange.spanning(messages)
    return audits.audit_deliveries(
        topic_changes, read_table(spark, data_dir, "lake_events"), topic_range
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between ingested offsets.

    ``still_in_topic`` counts the messages in each gap that the broker still retains, which is an
    upper bound on what a backfill could recover.
    """
    lake_events = read_table(spark, data_dir, "lake_events")
    return audits.find_offset_gaps(
        lake_events, read_table(spark, data_dir, "topic_messages")
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every lake column to detect when a producer stops populating one.

    Returns null and exact distinct counts per column, plus the empty-string count and maximum
    length for string columns.
    """
    return audits.column_profile(read_table(spark, data_dir, "lake_events"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving changes to help decide when a date partition is complete.

    Returns deduplicated change counts by operation, per event date and capture delay in days.
    """
    return audits.late_arrivals(read_table(spark, data_dir, "lake_events"))


def repeated_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events with different ids, e.g. after a resend or a file loaded twice.

    Returns every occurrence except the first, along with the original's id, so deleting the
    returned ids deduplicates the events.
    """
    return audits.find_duplicate_events(read_table(spark, data_dir, "source_events"))
