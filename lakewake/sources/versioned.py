"""Versioned Parquet tables with atomic multi-table commits.

New rows are written to new folders, and a single journal entry then records which folders make up
each table. If a job fails before writing that entry, none of its changes are visible to readers.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.operators.state import latest_per_key
from lakewake.small_tables import create_local_df
from lakewake.sources.journal import Journal


class Part(NamedTuple):
    """One data folder of a table. A ``borrowed`` part is externally owned and read-only."""

    folder: str
    rows: int
    borrowed: bool = False


class Version:
    """The latest committed snapshot of the tables, plus this object's uncommitted changes."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._journal = Journal(spark, f"{folder}/_commits")
        manifest = self._journal.entry.get("parts", {})
        self.parts = {
            name: [Part(*part) for part in manifest.get(name, [])] for name in schemas
        }
        self.notes: dict = dict(self._journal.entry.get("notes", {}))
        self._superseded: list[str] = []

    def read(self, name: str, first_part: int = 0) -> DataFrame:
        folders = [part.folder for part in self.parts[name][first_part:]]
        if not folders:
            return create_local_df(self._spark, [], self._schemas[name])
        return self._spark.read.schema(self._schemas[name]).parquet(*folders)

    def append(self, name: str, rows: DataFrame, **metrics: str) -> dict:
        """Append ``rows`` to a table and return the metrics from ``storage.write_rows``."""
        folder = storage.create_unique_folder(
            self._spark, "part", f"{self._folder}/{name}"
        )
        stats = storage.write_rows(rows.to(self._schemas[name]), folder, **metrics)
        if stats["rows"]:
            self.parts[name].append(Part(folder, stats["rows"]))
        else:
            storage.discard(self._spark, folder)
        return stats

    def appended(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and read the appended rows back."""
        first_new_part = len(self.parts[name])
        self.append(name, rows)
        return self.read(name, first_new_part)

    def clone(self, name: str, path: str, **metrics: str) -> dict:
        """Replace a table with a shallow clone of the Parquet data at ``path``.

        No files are copied, so the source must remain in place. Later changes are written to new
        folders and never modify it.
        """
        source_df = self._spark.read.schema(self._schemas[name]).parquet(path)
        metric_exprs = (f"{sql} AS {alias}" for alias, sql in metrics.items())
        stats = source_df.selectExpr("count(*) AS rows", *metric_exprs).first().asDict()
        self.clear(name)
        self.parts[name].append(
            Part(storage.qualify_path(self._spark, path), stats["rows"], True)
        )
        return stats

    def clear(self, name: str, first_part: int = 0) -> None:
        removed_parts = self.parts[name][first_part:]
        self._superseded.extend(
            part.folder for part in removed_parts if not part.borrowed
        )
        del self.parts[name][first_part:]

    def replace(self, name: str, rows: DataFrame, **metrics: str) -> dict:
        """Overwrite a table with ``rows``, which may be derived from the same table."""
        self.clear(name)
        return self.append(name, rows, **metrics)

    def takes_batch(self, batch_id: int) -> bool:
        """Record a micro-batch ID in this version, or return False if it was already committed."""
        if batch_id <= self.notes.get("batch_id", -1):
            return False
        self.notes["batch_id"] = batch_id
        return True

    def commit(self) -> None:
        """Commit the changes. The previous version remains readable until the next commit."""
        expired_folders = self._journal.entry.get("superseded", [])
        self._journal.amend(
            parts=self.parts, notes=self.notes, superseded=self._superseded
        )
        self._superseded = []
        for folder in expired_folders:
            storage.discard(self._spark, folder)


@dataclass(frozen=True)
class VersionedTables:
    """A set of named, initially empty tables stored under one folder."""

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType]

    def current(self) -> Version:
        return Version(self.spark, self.folder, self.schemas)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Version]:
        """Yield the current version and commit it if the block exits without an exception."""
        version = self.current()
        yield version
        version.commit()


_MAX_LAYERS = 8


@dataclass(frozen=True)
class Upserts:
    """Merge-on-read upserts for table ``name``, keeping the latest row per key by ``order``.

    A merge appends only the incoming rows as a new layer, and reads deduplicate by key, so merges
    are idempotent and order-independent. When there are too many layers, the small recent ones are
    compacted; a large layer is rewritten only once the newer layers add up to half its size.
    Compacted layers are sorted by key, so a filter on the first key column skips most of their
    data.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, version: Version, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the key values in ``only``."""
        df = version.read(self.name)
        if only is not None:
            df = df.join(only, only.columns, "left_semi").select(*df.columns)
        return df if len(version.parts[self.name]) <= 1 else self._winners(df)

    def merge(self, version: Version, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and read them back from storage."""
        appended_df = version.appended(self.name, rows)
        sizes = [part.rows for part in version.parts[self.name]]
        if len(sizes) > _MAX_LAYERS:
            candidates = (
                i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
            )
            first_part = next(candidates, len(sizes) - 2)
            compacted_df = self._winners(version.read(self.name, first_part)).orderBy(
                *self.keys
            )
            version.clear(self.name, first_part)
            version.append(self.name, compacted_df)
        return appended_df

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order)


class KeyedTable:
    """A single table updated by upserts, with one commit per upsert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._tables = VersionedTables(spark, folder, {"rows": schema})
        self._upserts = Upserts("rows", keys, order)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        return self._upserts.read(self._tables.current(), only)

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``batch_id`` is already committed."""
        version = self._tables.current()
        if batch_id is None or version.takes_batch(batch_id):
            self._upserts.merge(version, rows)
            version.commit()
        else:
            # Upstream stateful operators commit only after their output is fully consumed.
            rows.write.format("noop").mode("append").save()
