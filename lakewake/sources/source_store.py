"""Parquet storage for the source table, its load progress and rejected CSV lines."""

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType

from lakewake.concurrency import run_concurrently
from lakewake.schemas import LOAD_PROGRESS, REJECTED_LINE, SOURCE_ROW, build_schema
from lakewake.small_tables import create_local_df
from lakewake.sources.journal import ConcurrentChange
from lakewake.sources.versioned import Upserts, Version, VersionedTables

PROGRESS_ROW_ID = 1

# Stored rows include their source CSV line number. Edited rows also record which update wrote
# them and how many of that update's requests were applied to them.
_STORED_ROW = build_schema(SOURCE_ROW, line_no=LongType())
_EDITED_ROW = build_schema(
    _STORED_ROW, updates_applied=LongType(), update_no=LongType()
)
_EDITS = Upserts("edits", ["id"], ["update_no"])


class LoadPosition(NamedTuple):
    """A load checkpoint: the last CSV line read and the next row id to assign."""

    last_offset: int
    next_id: int


class UpdateCounts(NamedTuple):
    total_rows: int
    updated_rows: int


class Source(Protocol):
    """The source table interface used by the load and update jobs."""

    def rows(self) -> DataFrame:
        """Read the source table."""

    def position(self) -> LoadPosition:
        """Return the last committed load position."""

    def commit_load(
        self,
        events_df: DataFrame,
        rejected_df: DataFrame,
        start: LoadPosition,
        end: LoadPosition,
    ) -> None:
        """Atomically append ``events_df`` and advance the position from ``start`` to ``end``."""

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> UpdateCounts:
        """Commit the result of ``transform``, in which ``updates_applied`` marks changed rows."""

    def reset(self) -> None:
        """Truncate the table, clear the load progress and restart ids at 1."""


class SourceStore(VersionedTables):
    """A transactional store for the ``events``, ``edits``, ``progress`` and ``rejects`` tables.

    Updates are merge-on-read: only changed rows are written to ``edits``, overriding ``events``.
    Once ``edits`` has half as many rows as ``events``, the next update compacts it into ``events``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_schemas = {
            "events": _STORED_ROW,
            "progress": LOAD_PROGRESS,
            "rejects": REJECTED_LINE,
        }
        super().__init__(spark, folder, {**table_schemas, "edits": _EDITED_ROW})

    def rows(self) -> DataFrame:
        return _read_merged_events(self.current()).select(*SOURCE_ROW.names)

    def updated_rows(self) -> DataFrame:
        """Read the source table with each row's ``updates_applied`` count from the last update."""
        return _read_merged_events(self.current()).select(
            *SOURCE_ROW.names, "updates_applied"
        )

    def position(self) -> LoadPosition:
        return _read_load_position(self.current())

    def clone_tables(
        self, events: str | None = None, progress: str | None = None
    ) -> None:
        """Seed the events or progress table from the given paths. New ids start at max(id) + 1."""
        with self.transaction() as version:
            if events:
                version.clear("edits")
                metrics = version.clone(
                    "events", events, last_id="coalesce(max(id), 0)"
                )
                version.notes["next_id"] = metrics["last_id"] + 1
            if progress:
                metrics = version.clone(
                    "progress", progress, saved="coalesce(max(last_offset), 0)"
                )
                version.notes["last_offset"] = metrics["saved"]

    def commit_load(
        self,
        events_df: DataFrame,
        rejected_df: DataFrame,
        start: LoadPosition,
        end: LoadPosition,
    ) -> None:
        progress_df = create_local_df(
            self.spark, [(PROGRESS_ROW_ID, end.last_offset)], LOAD_PROGRESS
        )
        with self.transaction() as version:
            if _read_load_position(version) != start:
                raise ConcurrentChange(f"another load has written to {self.folder}")
            run_concurrently(
                self.spark,
                lambda: version.append("events", events_df),
                lambda: version.append("rejects", rejected_df),
                lambda: version.replace("progress", progress_df),
            )
            version.notes.update(end._asdict())

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> UpdateCounts:
        with self.transaction() as version:
            event_count, edit_count = (
                _row_count(version, name) for name in ("events", "edits")
            )
            if 2 * edit_count >= event_count > 0:
                version.replace("events", _read_merged_events(version))
                version.clear("edits")
            changed_df = transform(_read_merged_events(version)).filter(
                "updates_applied > 0"
            )
            version.notes["update_no"] = update_no = (
                version.notes.get("update_no", 0) + 1
            )
            upserted_df = _EDITS.merge(
                version, changed_df.withColumn("update_no", lit(update_no))
            )
        return UpdateCounts(event_count, upserted_df.count())

    def reset(self) -> None:
        with self.transaction() as version:
            for table_name in self.schemas:
                version.clear(table_name)
            version.notes.clear()


def _row_count(version: Version, table_name: str) -> int:
    return sum(part.rows for part in version.parts[table_name])


def _read_merged_events(version: Version) -> DataFrame:
    events_df = version.read("events").withColumn("updates_applied", expr("0L"))
    if not version.parts["edits"]:
        return events_df
    updates_applied_expr = (
        f"if(update_no = {version.notes['update_no']}, updates_applied, 0)"
    )
    edits_df = _EDITS.read(version).selectExpr(*_STORED_ROW.names, updates_applied_expr)
    return events_df.join(version.read("edits"), "id", "left_anti").union(edits_df)


def _read_load_position(version: Version) -> LoadPosition:
    """Read the position from commit metadata, which mirrors ``progress`` to avoid a Spark job."""
    return LoadPosition(
        version.notes.get("last_offset", 0), version.notes.get("next_id", 1)
    )
