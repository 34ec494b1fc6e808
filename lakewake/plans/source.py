"""Source-side plans: CSV loading, row updates and change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakewake import storage
from lakewake.feed import SHOP_EVENTS
from lakewake.functions.money import sum_money
from lakewake.functions.times import epoch_micros
from lakewake.jobs import capture
from lakewake.jobs.ingest import IngestJob
from lakewake.jobs.load import batch_summary, load_csv
from lakewake.jobs.update import DEFAULT_SAMPLE_SIZE, update_random_rows, update_rows
from lakewake.operators import changes
from lakewake.operators.csv_lines import parse_lines, rejected_lines
from lakewake.operators.updates import sample_rows
from lakewake.plans.workspace import Workspace
from lakewake.schemas import POSITION
from lakewake.sources.tables import read_table
from lakewake.sources.topics import FolderTopic

SAMPLE_SEED = 42

_ACCEPTANCE_FIGURES = """
    SELECT (SELECT count(*) FROM {source}) AS source_rows,
           count(*) AS lake_rows,
           count(*) - count(DISTINCT kafka_partition, kafka_offset) AS duplicates,
           (SELECT count(*) FROM {dead_letters}) AS dead_letters
    FROM {lake}
"""


class AcceptanceCheckError(RuntimeError):
    """Rows were lost, duplicated or rejected between the source table and the lake."""


def load_csv_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the CSV load from the saved offset so that no line is loaded twice.

    Valid lines become typed source rows, with ids assigned in line order after the table's maximum
    id. Invalid lines are quarantined with their line numbers. The rows and the new offset are
    committed atomically. Returns the appended rows.
    """
    space = Workspace(spark, data_dir, "load")
    first_new_id = space.clone_source().position().next_id
    load_csv(space.source, space.table("csv_lines"))
    return space.source.rows().filter(f"id >= {first_new_id}")


def load_csv_stop_and_restart(
    spark: SparkSession, data_dir: str, batch_size: int = 50, max_batches: int = 2
) -> DataFrame:
    """Load up to ``max_batches`` batches, then finish in a second run using only saved progress.

    This allows a large file to be loaded without overloading the change feed. Returns one row per
    batch with its run number, line range, and loaded and rejected counts.
    """
    space = Workspace(spark, data_dir, "load_in_two_runs")
    store = space.clone_source(events=False)
    lines = space.table("csv_lines")
    first_run = load_csv(store, lines, batch_size, max_batches)
    load_csv(store, lines, batch_size)
    return batch_summary(
        store.read("events"), store.read("rejects"), batch_size
    ).selectExpr(
        "batch_no",
        f"if(last_line <= {first_run.saved_offset}, 1, 2) AS run_no",
        "first_line",
        "last_line",
        "loaded",
        "rejected",
    )


def load_csv_strict(
    spark: SparkSession, data_dir: str, batch_size: int = 50
) -> DataFrame:
    """Load until the first malformed line, for files whose errors must be fixed, not skipped.

    The batch containing that line is discarded, and all earlier batches are committed. Returns one
    row with the failed line number (if any), loaded row count, saved offset and total price of the
    loaded rows.
    """
    space = Workspace(spark, data_dir, "strict_load")
    space.clone_source(events=False)
    report = load_csv(space.source, space.table("csv_lines"), batch_size, strict=True)
    return space.source.rows().agg(
        lit(report.failed_line).cast("bigint").alias("failed_line"),
        count("*").alias("loaded_rows"),
        lit(space.source.position().last_offset).cast("bigint").alias("saved_offset"),
        sum_money("price").alias("price_total"),
    )


def reset_and_reload_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the source table, reset its load progress and reload the full CSV.

    Ids restart at 1 and the saved offset is discarded. Returns the source table.
    """
    space = Workspace(spark, data_dir, "reload")
    space.clone_source().reset()
    load_csv(space.source, space.table("csv_lines"))
    return space.source.rows()


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a CSV before loading it so that errors can be reported to the data provider.

    Saves and returns the lines that a load would reject. The reason is ``too_few_cells`` or the
    name of the first column whose value is invalid for its type.
    """
    parsed = parse_lines(read_table(spark, data_dir, "csv_lines"))
    return storage.save_table(rejected_lines(parsed), "rejected_lines")


def bulk_update_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending update requests to the source table in one commit.

    A request scales the price, rounds it to cents and sets the event type. Requests for the same
    row are applied cumulatively in request id order, skipping any that would overflow the price.
    Returns the full table with the number of updates applied to each row.
    """
    space = Workspace(spark, data_dir, "update")
    update_rows(space.clone_source(progress=False), space.table("update_requests"))
    return space.source.updated_rows()


def sample_source_rows(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample the rows that the random update job would select.

    The sample has an exact size and depends only on the seed and the ids, so it is reproducible on
    any cluster.
    """
    return sample_rows(read_table(spark, data_dir, "source_events"), size, seed)


def random_update_source(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Randomly update the price and event type of sampled rows to generate load on the feed.

    Prices change by at most 15%. Returns the full table; ``updates_applied`` marks updated rows.
    """
    space = Workspace(spark, data_dir, "random_update")
    update_random_rows(space.clone_source(progress=False), seed, size)
    return space.source.updated_rows()


def source_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a change feed by emitting each existing row as a snapshot read.

    The table is read by name. The saved records use the wire format types, with event times in
    epoch microseconds and prices as doubles, and all share the snapshot timestamp.
    """
    view_name = storage.unique_name(SHOP_EVENTS.source_table)
    read_table(spark, data_dir, "source_events").createTempView(view_name)
    try:
        records = capture.snapshot(spark.table(view_name))
        wire_records = records.withColumn("event_time", epoch_micros("event_time"))
        renamed = wire_records.withColumnRenamed("event_time", "event_time_us")
        return storage.save_table(renamed, "snapshot")
    finally:
        spark.catalog.dropTempView(view_name)


def snapshot_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two table snapshots to derive changes for a period that the feed did not capture.

    Returns one insert, update or delete per id that differs between the backup and the current
    table. Deletes carry the old values; inserts and updates carry the new values.
    """
    backup = read_table(spark, data_dir, "source_backup")
    return changes.snapshot_diff(backup, read_table(spark, data_dir, "source_events"))


def unwrap_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event table's CDC envelopes into the topic's record format.

    Each record is the after image, or the before image for a delete. Other tables and tombstones
    are ignored. Envelopes with an unknown op or no row id are quarantined without failing the run.
    """
    space = Workspace(spark, data_dir, "unwrap")
    envelopes = space.table("change_envelopes")
    return capture.unwrap_or_quarantine(
        envelopes, SHOP_EVENTS, space.path("quarantine")
    )


def net_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact captured changes to one net change per row, reducing work for downstream replicas.

    The first and last changes in log order determine the net op, and the last supplies the values.
    A row that was inserted and then deleted produces no output.
    """
    return changes.net_changes(
        read_table(spark, data_dir, "change_envelopes"), SHOP_EVENTS
    )


def source_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each captured transaction to identify bulk commits that delay the feed.

    Returns change counts by operation, the number of affected tables and the LSN range. Duplicate
    records are counted once.
    """
    return changes.transaction_sizes(read_table(spark, data_dir, "change_envelopes"))


def publish_changes_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured changes to a new topic as framed Avro messages.

    Messages are keyed and partitioned by row id, which preserves per-row ordering. Invalid
    envelopes are quarantined. Returns the stored messages with hex-encoded keys and values.
    """
    space = Workspace(spark, data_dir, "publish")
    envelopes = space.table("change_envelopes")
    topic = _topic(space)
    records = capture.unwrap_or_quarantine(
        envelopes, SHOP_EVENTS, space.path("quarantine")
    )
    capture.publish(records, "record_no", topic, space.registry, SHOP_EVENTS)
    return spark.read.parquet(topic.folder).selectExpr(
        "record_no",
        "topic",
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
        *POSITION,
    )


def csv_to_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance check: load a CSV through the source table and topic into an empty lake.

    Raises AcceptanceCheckError unless the lake has one row per source row, with no duplicates and
    no dead letters. Returns the lake table.
    """
    space = Workspace(spark, data_dir, "csv_to_lake")
    load_csv(space.source, space.table("csv_lines"))
    return _publish_and_ingest(space, space.source.rows(), op="c")


def update_to_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update acceptance check: apply the requests and ingest the result into an empty lake.

    Each updated row is published once, with its final values. Row counts are validated as in
    ``csv_to_lake_end_to_end``. Returns the lake table.
    """
    space = Workspace(spark, data_dir, "update_to_lake")
    update_rows(space.clone_source(progress=False), space.table("update_requests"))
    return _publish_and_ingest(
        space, space.source.updated_rows().filter("updates_applied > 0"), op="u"
    )


def _publish_and_ingest(
    space: Workspace, changed_rows: DataFrame, op: str
) -> DataFrame:
    """Publish and ingest one change per row, validate the counts and return the lake table."""
    topic = _topic(space)
    capture.publish(
        capture.snapshot(changed_rows, op), "id", topic, space.registry, SHOP_EVENTS
    )
    IngestJob(topic, space.registry, space.outputs, space.path("ingest")).run()

    counts = space.spark.sql(
        _ACCEPTANCE_FIGURES,
        source=changed_rows,
        lake=space.lake.read(),
        dead_letters=space.outputs.dead_letters.read(),
    ).first()
    if (
        counts.lake_rows != counts.source_rows
        or counts.duplicates
        or counts.dead_letters
    ):
        raise AcceptanceCheckError(str(counts.asDict()))
    return space.lake.read()


def _topic(space: Workspace) -> FolderTopic:
    return FolderTopic(
        space.spark, space.path("topic"), SHOP_EVENTS.topic, SHOP_EVENTS.partitions
    )
