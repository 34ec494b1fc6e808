"""Plans that derive the source table's state, history and incremental updates from the change log."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakewake import storage
from lakewake.feed import SHOP_EVENTS
from lakewake.functions.money import sum_money
from lakewake.jobs.capture import build_drift_corrections
from lakewake.jobs.derived import CurrentState, DailyTotals
from lakewake.operators import history, state
from lakewake.operators.messages import decode_valid_changes
from lakewake.operators.offsets import pending_range
from lakewake.plans.workspace import Workspace
from lakewake.sources.tables import read_table

BACKUP_DAY = date(2024, 2, 26)
RESTORE_UNTIL = date(2024, 3, 2)
TOTALS_STORED_ON = date(2024, 2, 26)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source table's current rows from the change log.

    Each id is decided by its last change, by capture time and then position, and is absent if that
    is a delete. Values are never filled in from earlier changes.
    """
    return state.live_rows(read_table(spark, data_dir, "lake_events"))


def merge_changes_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a current-state table without rescanning the history.

    Initializes the table from the lake, then merges the valid pending messages in one commit. Stale
    changes neither overwrite newer rows nor restore deleted ones. Returns the table.
    """
    space = Workspace(spark, data_dir, "merge")
    lake_events = space.table("lake_events")
    messages = space.table("topic_messages")
    table = CurrentState(spark, space.path("state"))
    table.merge(lake_events)

    pending = pending_range(lake_events, messages).select(messages)
    table.merge(
        decode_valid_changes(
            pending, space.registry.schemas(SHOP_EVENTS.value_schema_id)
        )
    )
    return table.read()


def restore_to_point_in_time(
    spark: SparkSession,
    data_dir: str,
    backup_day: date = BACKUP_DAY,
    until: date = RESTORE_UNTIL,
) -> DataFrame:
    """Restore the source table to a point in time, for example before a faulty update.

    Rolls the backup forward by replaying the changes captured from the start of ``backup_day`` to
    the start of ``until``. Saves and returns the result.
    """
    space = Workspace(spark, data_dir, "restore")
    backup = space.table("source_backup")
    lake_events = space.table("lake_events")
    restored = state.restore(
        backup, lake_events, _midnight_epoch_ms(backup_day), _midnight_epoch_ms(until)
    )
    return space.save(restored, "restored")


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an SCD Type 2 history table for point-in-time queries.

    Each non-delete change creates a numbered version that is valid until the id's next change.
    """
    versions = history.row_versions(read_table(spark, data_dir, "lake_events"))
    return storage.save_table(versions, "row_versions")


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with the old and new price.

    Messages have no before image, so old values come from the id's previous change. Updates with no
    previous change, or directly after a delete, are excluded.
    """
    return history.column_changes(read_table(spark, data_dir, "lake_events"))


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid or suspicious change sequences that suggest loss, duplicates or bad timestamps.

    Examples include an update without an insert, a change after a delete, and a capture time that
    conflicts with offset order. Each change is reported under the first rule it violates.
    """
    return history.sequence_anomalies(read_table(spark, data_dir, "lake_events"))


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source table with the lake's current state and return the mismatched ids.

    Reports which side is missing the row or, if both have it, which columns differ. This detects
    changes that the feed never captured.
    """
    source = read_table(spark, data_dir, "source_events")
    return state.reconcile(source, read_table(spark, data_dir, "lake_events"))


def lake_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corrective changes that resync the lake's current state with the source table.

    Publishing them fixes the mismatches found by ``source_lake_reconciliation`` at a much lower
    cost than a new snapshot. Matching rows produce no changes.
    """
    source = read_table(spark, data_dir, "source_events")
    corrections = build_drift_corrections(
        source, read_table(spark, data_dir, "lake_events")
    )
    return storage.save_table(corrections, "repairs")


def incremental_daily_totals(
    spark: SparkSession, data_dir: str, stored_on: date = TOTALS_STORED_ON
) -> DataFrame:
    """Incrementally maintain totals per date and event type as updates and deletes arrive.

    Totals are materialized as of the start of ``stored_on``. Each later change retracts its row's
    previous contribution and adds the new one. Returns the totals before and after.
    """
    lake_events = read_table(spark, data_dir, "lake_events")
    totals = DailyTotals(spark, storage.create_unique_folder(spark, "daily_totals"))
    totals.apply(
        lake_events.filter(f"ts_ms IS NULL OR ts_ms < {_midnight_epoch_ms(stored_on)}")
    )
    before = totals.read().withColumn("earlier", lit(True))
    totals.apply(lake_events.filter(f"ts_ms >= {_midnight_epoch_ms(stored_on)}"))
    after = totals.read().withColumn("earlier", lit(False))
    return (
        before.union(after)
        .groupBy("date", "event_type")
        .agg(
            expr("sum(if(earlier, events, 0)) AS events_before"),
            sum_money("amount", where="earlier").alias("amount_before"),
            expr("sum(if(earlier, 0, events)) AS events_after"),
            sum_money("amount", where="NOT earlier").alias("amount_after"),
        )
    )


def _midnight_epoch_ms(day: date) -> int:
    return int(datetime.combine(day, time.min, UTC).timestamp()) * 1000
