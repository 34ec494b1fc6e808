"""CLI command handlers. Each handler's docstring is used as the command's help text.

A handler returns its exit code, or None on success.
"""

import inspect
import random
from argparse import Namespace as Options
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.analytics import accounts, estimates, journeys, reports, segments
from lakewake.feed import Feed
from lakewake.jobs import capture, maintenance
from lakewake.jobs.ingest import IngestJob, Outputs
from lakewake.jobs.load import load_csv, load_csv_paced
from lakewake.jobs.recovery import RecoveryJob
from lakewake.jobs.update import update_random_rows, update_rows
from lakewake.operators import audits, history, monitoring, state
from lakewake.plans.catalog import PLANS
from lakewake.schemas import CHANGE_ENVELOPE, LAKE_ROW, SLOT_SAMPLE, UPDATE_REQUEST
from lakewake.sources.csv_file import read_csv_lines
from lakewake.sources.database import SourceDatabase
from lakewake.sources.lake import LakeTable
from lakewake.sources.registry import (
    HttpRegistry,
    Registry,
    TableRegistry,
    initial_registry_entries,
)
from lakewake.sources.source_store import Source, SourceStore
from lakewake.sources.topics import FolderTopic, KafkaTopic
from lakewake.streaming.landing import StreamingIngest

# Exit code for a command that succeeded but left folders that need manual cleanup.
EXIT_CLEANUP_INCOMPLETE = 3

# Reports whose only input is the lake table, keyed by plan name.
LAKE_REPORTS = {
    "duplicate_offset_audit": audits.duplicate_positions,
    "resent_change_audit": audits.resent_changes,
    "split_row_audit": audits.split_rows,
    "lake_column_profile": audits.column_profile,
    "late_arrival_profile": audits.late_arrivals,
    "current_state": state.live_rows,
    "row_version_history": history.row_versions,
    "column_change_log": history.column_changes,
    "change_sequence_anomalies": history.sequence_anomalies,
    "approx_capture_lag_quantiles": estimates.capture_lag_quantiles,
    "daily_event_summary": reports.daily_summary,
    "category_revenue_rollup": reports.category_rollup,
    "top_products_per_category": reports.top_products,
    "weekly_cohort_retention": reports.cohort_retention,
    "session_summary": journeys.session_summaries,
    "session_funnel": journeys.brand_funnel,
    "abandoned_carts": journeys.left_in_cart,
    "purchase_last_view": journeys.purchases_with_last_view,
    "linked_user_groups": accounts.linked_groups,
    "user_segments": segments.segment_users,
}

# Parsers for plan arguments, keyed by the parameter's type annotation.
_PARSERS = {str: str, str | None: str, int: int, float: float, date: date.fromisoformat}


def create(spark: SparkSession, options: Options) -> None:
    """Create the source table and its progress table in a database."""
    _open_database(spark, options.url, options).create_tables()


def load(spark: SparkSession, options: Options) -> int:
    """Append CSV lines to the source table, resuming from the saved offset."""
    source = _open_source(spark, options)
    lines = read_csv_lines(spark, options.file)
    load_args = (options.batch_size, options.max_batches, options.strict)
    if options.pause:
        result = load_csv_paced(source, lines, options.pause, *load_args)
    else:
        result = load_csv(source, lines, *load_args)
    return 0 if result.failed_line is None else 1


def update(spark: SparkSession, options: Options) -> None:
    """Update the price and event type of the requested source rows, or of random rows."""
    source = _open_source(spark, options)
    if options.requests:
        update_rows(source, spark.read.schema(UPDATE_REQUEST).parquet(options.requests))
    else:
        seed = random.getrandbits(31) if options.seed is None else options.seed
        update_random_rows(source, seed, options.rows)


def reset(spark: SparkSession, options: Options) -> None:
    """Truncate the source table and reset its load progress."""
    _open_source(spark, options).reset()


def lag(spark: SparkSession, options: Options) -> int:
    """Show replication slots that exceed the lag limit, and exit with 1 if there are any."""
    if options.readings.startswith("jdbc:"):
        samples = _open_database(spark, options.readings, options).slot_samples()
    else:
        samples = spark.read.schema(SLOT_SAMPLE).parquet(options.readings)
    alerts = monitoring.lag_alerts(samples, options.limit)
    if alerts.isEmpty():
        return 0
    _write_or_show(alerts, options)
    return 1


def register(spark: SparkSession, options: Options) -> None:
    """Create a schema registry table with the feed's key and value schemas."""
    initial_registry_entries(spark, _feed(options)).write.parquet(options.registry)


def snapshot(spark: SparkSession, options: Options) -> None:
    """Publish every source row as a snapshot read to a folder-backed topic."""
    _publish(
        spark,
        options,
        capture.snapshot(_open_source(spark, options).rows()),
        order="id",
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Publish a Parquet table of change envelopes to a folder-backed topic."""
    envelopes = spark.read.schema(CHANGE_ENVELOPE).parquet(options.envelopes)
    changes = capture.unwrap_or_quarantine(
        envelopes, _feed(options), options.quarantine
    )
    _publish(spark, options, changes, order="record_no")


def repair(spark: SparkSession, options: Options) -> None:
    """Publish the changes that reconcile the lake with the source. Run ingest first."""
    lake_df = _open_registered_lake(spark, options).read()
    changes = capture.build_drift_corrections(
        _open_source(spark, options).rows(), lake_df
    )
    with storage.scratch_table(spark, changes, "repairs") as materialized_df:
        _publish(spark, options, materialized_df, order="id")


def ingest(spark: SparkSession, options: Options) -> int:
    """Ingest the topic's new messages into the lake as one batch. Intended for schedulers."""
    topic, outputs = _open_topic_and_outputs(spark, options)
    registry = _registry(spark, options)
    folder = _ingest_folder(options)
    job = IngestJob(topic, registry, outputs, folder, _feed(options), options.lease)
    result = job.backfill() if options.backfill else job.run()
    return _report_leftover_folders(result.leftover_folders)


def stream(spark: SparkSession, options: Options) -> None:
    """Stream the topic's new messages into the lake."""
    topic, outputs = _open_topic_and_outputs(spark, options)
    registry = _registry(spark, options)
    folder = _ingest_folder(options)
    in_order = bool(options.kafka) or not options.max_per_batch
    job = StreamingIngest(
        folder, registry, outputs, _feed(options), options.lease, in_order
    )
    try:
        messages = topic.read_stream(job.start_offsets(), options.max_per_batch)
    except Exception:
        job.release()
        raise
    job.run(messages, every=None if options.once else options.every)


def recover(spark: SparkSession, options: Options) -> None:
    """Replay dead letters using all registered schema versions and show the recovered rows."""
    folder = _ingest_folder(options)
    dead_letters = Outputs.under(folder, _lake(spark, options)).dead_letters
    recovery = RecoveryJob(
        spark, f"{folder}/recovered", _registry(spark, options), _feed(options)
    )
    recovery.replay(dead_letters.read())
    _write_or_show(recovery.rows(), options)


def sql(spark: SparkSession, options: Options) -> None:
    """Run SQL against the lake."""
    _write_or_show(_open_registered_lake(spark, options).sql(options.text), options)


def report(spark: SparkSession, options: Options) -> None:
    """Run an audit or a shop report against the lake."""
    changes = _open_registered_lake(spark, options).read().select(*LAKE_ROW.names)
    _write_or_show(LAKE_REPORTS[options.name](changes), options)


def declaration(spark: SparkSession, options: Options) -> None:
    """Print the DDL that registers the lake in a Hive-compatible metastore."""
    print(_open_registered_lake(spark, options).hive_declaration(), end="")


def migrate(spark: SparkSession, options: Options) -> None:
    """Add columns to the lake without rewriting its files."""
    _open_registered_lake(spark, options).add_columns(
        StructType.fromDDL(options.columns)
    )


def compact(spark: SparkSession, options: Options) -> int:
    """Compact each date partition and deduplicate replayed rows; print the folders left to delete."""
    lake = _open_registered_lake(spark, options)
    result = maintenance.compact(lake, options.rows_per_file, options.since)
    return _report_leftover_folders(result.leftover_folders)


def retain(spark: SparkSession, options: Options) -> int:
    """Drop date partitions older than a cutoff; print the folders left to delete."""
    lake = _open_registered_lake(spark, options)
    result = maintenance.drop_expired(lake, options.keep_from, options.dry_run)
    return _report_leftover_folders(result.leftover_folders)


def purge(spark: SparkSession, options: Options) -> int:
    """Remove the earlier versions of deleted rows; print the folders left to delete."""
    result = maintenance.purge_deleted(_open_registered_lake(spark, options))
    return _report_leftover_folders(result.leftover_folders)


def plan(spark: SparkSession, options: Options) -> None:
    """Run a plan over a folder of Parquet tables."""
    plan_fn = PLANS[options.name]
    raw_args = dict(options.set)
    optional_params = list(inspect.signature(plan_fn).parameters.values())[2:]
    parsers = {param.name: _PARSERS[param.annotation] for param in optional_params}
    if unknown := raw_args.keys() - parsers.keys():
        raise SystemExit(
            f"{options.name} takes {sorted(parsers)}, not {sorted(unknown)}"
        )
    kwargs = {name: parsers[name](text) for name, text in raw_args.items()}
    _write_or_show(plan_fn(spark, options.data_dir, **kwargs), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _report_leftover_folders(folders: list[str]) -> int:
    for folder in folders:
        print(folder)
    return EXIT_CLEANUP_INCOMPLETE if folders else 0


def _publish(
    spark: SparkSession, options: Options, changes: DataFrame, order: str
) -> None:
    topic = _open_folder_topic(spark, options)
    capture.publish(changes, order, topic, _registry(spark, options), _feed(options))


def _feed(options: Options) -> Feed:
    return Feed(
        source_table=options.table,
        key_schema_id=options.key_schema_id,
        value_schema_id=options.schema_id,
        partitions=options.partitions,
        every_version=options.every_version,
    )


def _registry(spark: SparkSession, options: Options) -> Registry:
    if options.registry.startswith(("http://", "https://")):
        return HttpRegistry(options.registry)
    return TableRegistry(spark.read.parquet(options.registry))


def _open_database(
    spark: SparkSession, url: str, options: Options, rejects: str | None = None
) -> SourceDatabase:
    text = Path(options.jdbc_properties).read_text() if options.jdbc_properties else ""
    entries = (
        line.split("=", 1)
        for line in text.splitlines()
        if "=" in line.partition("#")[0]
    )
    properties = {name.strip(): value.strip() for name, value in entries}
    return SourceDatabase(spark, url, rejects, properties=properties)


def _open_source(spark: SparkSession, options: Options) -> Source:
    if options.source.startswith("jdbc:"):
        return _open_database(spark, options.source, options, options.rejects)
    return SourceStore(spark, options.source)


def _open_folder_topic(spark: SparkSession, options: Options) -> FolderTopic:
    feed = _feed(options)
    return FolderTopic(spark, options.topic_folder, feed.topic, feed.partitions)


def _lake(spark: SparkSession, options: Options) -> LakeTable:
    return LakeTable(spark, options.warehouse, options.database, options.table)


def _open_registered_lake(spark: SparkSession, options: Options) -> LakeTable:
    lake = _lake(spark, options)
    if not (lake.exists() or lake.has_folder()):
        raise SystemExit(f"there is no lake at {lake.location}")
    lake.create()
    return lake


def _ingest_folder(options: Options) -> str:
    """Return the folder for the ingest job's progress and rejected messages."""
    return f"{options.warehouse}/ingest/{options.database}/{options.table}"


def _open_topic_and_outputs(
    spark: SparkSession, options: Options
) -> tuple[KafkaTopic | FolderTopic, Outputs]:
    feed = _feed(options)
    folder = _ingest_folder(options)
    lake = _lake(spark, options)
    if not options.kafka:
        return _open_folder_topic(spark, options), Outputs.under(folder, lake)
    dlq_topic = KafkaTopic(spark, options.kafka, feed.dead_letter_topic)
    return KafkaTopic(spark, options.kafka, feed.topic), Outputs.under(
        folder, lake, dlq_topic
    )
