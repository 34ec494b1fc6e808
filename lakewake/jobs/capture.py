"""The capture job: publish source changes as framed, keyed messages to a partitioned topic."""

import logging
import time

from pyspark.sql import DataFrame

from lakewake import storage
from lakewake.feed import Feed
from lakewake.operators.changes import (
    to_change_records,
    repairs,
    find_invalid_envelopes,
    unwrap,
)
from lakewake.operators.messages import encode_changes
from lakewake.sources.registry import Registry
from lakewake.sources.topics import FolderTopic

log = logging.getLogger(__name__)


def unwrap_or_quarantine(
    envelopes: DataFrame, feed: Feed, quarantine_folder: str
) -> DataFrame:
    """Unwrap the feed's envelopes, quarantining invalid ones with a reason instead of failing."""
    invalid_count = storage.write_rows(
        find_invalid_envelopes(envelopes, feed), quarantine_folder
    )["rows"]
    if invalid_count:
        log.warning(
            "skipped %d unusable change records; see %s",
            invalid_count,
            quarantine_folder,
        )
    return unwrap(envelopes, feed)


def snapshot(source_df: DataFrame, op: str = "r") -> DataFrame:
    """Convert source rows to change records at the current time. ``op`` defaults to snapshot read."""
    return to_change_records(source_df, op, _now_ms())


def build_drift_corrections(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Build the change records that reconcile the lake's current state with the source.

    Corrections use the current time. If clock skew has put a row's latest change in the future,
    its correction is timestamped just after that change instead.
    """
    return repairs(source_df, lake_df, _now_ms())


def publish(
    changes: DataFrame,
    order_col: str,
    topic: FolderTopic,
    registry: Registry,
    feed: Feed,
) -> int:
    """Publish one message per change and return the message count.

    All changes to a row go to the same partition, ordered by the unique column ``order_col``.
    That column is stored alongside each message for traceability.
    """
    writer_schemas = registry.schemas(feed.key_schema_id, feed.value_schema_id)
    messages = encode_changes(
        topic.place(changes, "id", [order_col]), feed, writer_schemas
    )
    count = topic.append(messages, order_col)
    log.info("published %d messages to %s", count, topic.name)
    return count


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
