"""The lake table: an external, Snappy-compressed Parquet table partitioned by event date."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_seconds
from pyspark.sql.types import StructField, StructType

from lakewake import storage
from lakewake.functions.times import timestamp_to_date
from lakewake.schemas import LAKE_ROW, build_schema
from lakewake.small_tables import collect_bounded
from lakewake.sources.journal import ConcurrentChange, Journal

DEFAULT_DATABASE = "ecommerce"
DEFAULT_TABLE = "f_events"

# Placeholder for a null date in directory and partition names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition dates are strings because a corrupt timestamp can fall outside Python's date range.
Day = str | None

# Disable dictionary encoding for these high-cardinality columns, where it only adds overhead.
_WRITER_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False
    for name in ("id", "event_time", "ts_ms", "kafka_offset")
}

_current_database_lock = threading.Lock()


class PartitionStats(NamedTuple):
    """A total row count and the partition dates those rows belong to."""

    rows: int
    days: list[Day]


def with_date(rows: DataFrame, schema: StructType = LAKE_ROW) -> DataFrame:
    """Conform ``rows`` to ``schema`` and append the ``date`` partition column.

    Only columns added through schema evolution may be missing from ``rows``.
    """
    added_cols = (
        name for name in rows.columns if name in schema.names[len(LAKE_ROW) :]
    )
    return (
        rows.select(*LAKE_ROW.names, *added_cols)
        .to(schema)
        .withColumn("date", timestamp_to_date("event_time"))
    )


def compute_partition_stats(rows: DataFrame) -> PartitionStats:
    counts_df = (
        with_date(rows).groupBy("date").count().selectExpr("string(date)", "count")
    )
    counts_by_day = dict(collect_bounded(counts_df, "dates"))
    return PartitionStats(sum(counts_by_day.values()), list(counts_by_day))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(fields: Iterable[StructField], separator: str = ", ") -> str:
    return separator.join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString().upper()}"
        for field in fields
    )


def _partition_spec(day: Day) -> str:
    return f"PARTITION (date = {quote_literal(day)})"


def _day(partition_value: str) -> Day:
    return None if partition_value == NULL_PARTITION else partition_value


def _partition_value(day: Day) -> str:
    return day or NULL_PARTITION


def _partition_path(base_path: str, day: Day) -> str:
    return f"{base_path}/date={_partition_value(day)}"


def _date_filter(days: Collection[Day]) -> Column:
    date_literals = ", ".join(f"DATE {quote_literal(day)}" for day in days if day)
    conditions = [f"date IN ({date_literals})"] if date_literals else []
    if None in days:
        conditions.append("date IS NULL")
    return expr(" OR ".join(conditions) or "false")


class LakeTable:
    """The external table ``database.table``, stored under ``warehouse/database/table``.

    Partitions use Hive-style ``date=YYYY-MM-DD`` directories, so any engine can read the table.
    Directories with a leading underscore hold internal state and are ignored by readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        database: str = DEFAULT_DATABASE,
        table: str = DEFAULT_TABLE,
    ):
        warehouse = storage.qualify_path(spark, warehouse)
        self.spark = spark
        self.database = database
        self.name = f"{quote_identifier(database)}.{quote_identifier(table)}"
        self.location = f"{warehouse}/{database}/{table}"
        self._database_location = f"{warehouse}/databases/{database}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def has_folder(self) -> bool:
        return storage.exists(self.spark, self.location)

    def create(self) -> None:
        """Create the database and table if missing, recovering any existing partitions."""
        if self.exists():
            return
        storage.ensure_folder(self.spark, self.location)
        schema_ddl = f"{_columns_ddl(self.columns())}, date DATE"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}"
            f" LOCATION {quote_literal(self._database_location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING PARQUET"
            f" OPTIONS (compression 'snappy') PARTITIONED BY (date)"
            f" LOCATION {quote_literal(self.location)}"
        )
        self.discover()

    def hive_declaration(self) -> str:
        """Return the DDL that registers the table in a Hive-compatible metastore."""
        schema_ddl = _columns_ddl(self.columns(), ",\n  ").replace(
            "TIMESTAMP_NTZ", "TIMESTAMP"
        )
        return (
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.name} (\n  {schema_ddl}\n)\n"
            f"PARTITIONED BY (`date` DATE)\nSTORED AS PARQUET\nLOCATION {quote_literal(self.location)}\n"
            f"TBLPROPERTIES ('parquet.compression' = 'SNAPPY');\nMSCK REPAIR TABLE {self.name};\n"
        )

    def columns(self) -> StructType:
        """Return the data file schema: the base columns followed by any added columns."""
        return build_schema(LAKE_ROW, self.added_columns())

    def added_columns(self) -> StructType:
        return StructType.fromJson(
            {"fields": self._layout().entry.get("added_columns", [])}
        )

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns without rewriting files. They read as null for existing rows."""
        self.create()
        existing_types = {field.name: field.dataType for field in self.columns()}
        for field in schema:
            if (
                field.name == "date"
                or existing_types.get(field.name, field.dataType) != field.dataType
            ):
                raise ValueError(
                    f"{self.name} already has a different column {field.name}"
                )
        if new_fields := [
            field for field in schema.toNullable() if field.name not in existing_types
        ]:
            added_fields = [
                field.jsonValue() for field in (*self.added_columns(), *new_fields)
            ]
            self._layout().amend(added_columns=added_fields)
        if unregistered_fields := [
            field for field in schema if field.name not in self.read().columns
        ]:
            self._alter(f"ADD COLUMNS ({_columns_ddl(unregistered_fields)})")

    def discover(self) -> None:
        """Recover all partitions. Unlike ``register``, this lists the entire table directory."""
        if self.has_folder():
            self._finish_switch()
            self.spark.catalog.recoverPartitions(self.name)

    def register(self, days: Collection[Day]) -> None:
        """Add the partitions for ``days`` to the catalog so that queries can read their files."""
        if days:
            specs = (
                f"{_partition_spec(day)} LOCATION {quote_literal(self._folder(day))}"
                for day in days
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(specs)}")

    def partition_names(self) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").toDF("partition_name")

    def days(self) -> list[Day]:
        partitions = collect_bounded(self.partition_names(), "partitions")
        return [_day(name.removeprefix("date=")) for (name,) in partitions]

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, pruning to the partitions in ``days`` if given."""
        self._finish_switch()
        df = self.spark.table(self.name)
        return df if days is None else df.filter(_date_filter(days))

    def read_back(self, write_stats: PartitionStats, since: float) -> DataFrame:
        """Read at least the rows written after ``since`` (epoch seconds), skipping older files.

        File modification times come from the storage system and are subject to clock skew. If the
        row count of the newer files differs from ``write_stats``, the partitions are read in full.
        """
        df = self.read(write_stats.days)
        modified_at = col("_metadata.file_modification_time")
        recent_df = df.filter(modified_at >= timestamp_seconds(lit(since)))
        return recent_df if recent_df.count() == write_stats.rows else df

    def sql(self, query: str) -> DataFrame:
        """Run ``query`` in this table's database, so the table name can be unqualified."""
        self._finish_switch()
        catalog = self.spark.catalog
        with _current_database_lock:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(quote_identifier(self.database))
            try:
                return self.spark.sql(query)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def ingest_journal(self) -> Journal:
        """Return the progress journal shared by all jobs that ingest into this table."""
        return Journal(self.spark, f"{self.location}/_ingest")

    def write_files(self, rows: DataFrame) -> PartitionStats:
        """Append ``rows`` to their date partitions. New partitions are invisible until registered.

        The rebalance hint yields one file per small partition and splits large ones across tasks.
        """
        self._finish_switch()
        rebalanced_df = with_date(rows, self.columns()).hint("rebalance", "date")
        return self._write_dates(rebalanced_df, self.location)

    def append(self, rows: DataFrame) -> PartitionStats:
        """Append rows outside the ingest job, making its next run check the lake's offsets."""
        if (journal := self.ingest_journal()).entry:
            journal.amend(covers_lake=False)
        write_stats = self.write_files(rows)
        self.register(write_stats.days)
        return write_stats

    def replace_days(
        self, days: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions for ``days`` with the result of applying ``transform`` to them.

        New files are fully written before any directory is swapped, so an interruption loses no
        data. Pause other jobs while this runs: a concurrent append to one of these partitions is
        detected before the swap and aborts the rewrite.
        """
        if not days:
            return
        self._finish_switch()
        size_before = self._size_of(days)

        self.spark.catalog.refreshTable(self.name)
        existing_df = self.read(days)
        temp_dir = storage.create_unique_folder(self.spark, "_rewrite", self.location)
        written_days = self._write_dates(
            transform(existing_df).select(*existing_df.columns), temp_dir
        ).days
        if self._size_of(days) != size_before:
            storage.discard(self.spark, temp_dir)
            raise ConcurrentChange(
                f"{self.name} received rows while it was being rewritten"
            )

        self._switch(
            dict.fromkeys(days)
            | {day: _partition_path(temp_dir, day) for day in written_days}
        )
        storage.discard(self.spark, temp_dir)

    def drop_days(self, days: Collection[Day]) -> None:
        """Drop the partitions for ``days`` and retire their directories.

        This keeps direct readers, late-arriving data or a rebuilt catalog from exposing old rows.
        """
        if days:
            self._finish_switch()
            self._switch(dict.fromkeys(days))

    def retired_folders(self) -> list[str]:
        """Return the directories of replaced or dropped files that are pending deletion."""
        retired_dirs = self._layout().entry.get("retired", [])
        return [path for path in retired_dirs if storage.exists(self.spark, path)]

    def _switch(self, replacements: dict[Day, str | None]) -> None:
        """Swap in each partition's replacement directory, or drop the partition if it has none."""
        retired_dirs = [
            *self.retired_folders(),
            f"{self.location}/{storage.unique_name('_retired')}",
        ]
        self._layout().amend(switching=list(replacements.items()), retired=retired_dirs)
        self._finish_switch()

    def _finish_switch(self) -> None:
        """Complete the partition swap recorded in the journal, resuming any interrupted attempt.

        Old directories are retired, and deleted only if this process created the entire lake.
        """
        journal = self._layout()
        if not (replacements := dict(journal.entry.get("switching", []))):
            return
        retired_dir = journal.entry["retired"][-1]
        storage.ensure_folder(self.spark, retired_dir)
        for day, replacement_dir in replacements.items():
            if replacement_dir and not storage.exists(self.spark, replacement_dir):
                continue
            if storage.exists(self.spark, self._folder(day)):
                storage.rename(
                    self.spark, self._folder(day), _partition_path(retired_dir, day)
                )
            if replacement_dir:
                storage.rename(self.spark, replacement_dir, self._folder(day))
        if self.exists():
            self.register([day for day in replacements if replacements[day]])
            if dropped_days := [day for day in replacements if not replacements[day]]:
                self._alter(
                    f"DROP IF EXISTS {', '.join(map(_partition_spec, dropped_days))}"
                )
        journal.amend(switching=[])
        storage.discard(self.spark, retired_dir)

    def _layout(self) -> Journal:
        return Journal(self.spark, f"{self.location}/_layout")

    def _alter(self, clause: str) -> None:
        """Run ALTER TABLE, which also invalidates the session's cached file listing."""
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _folder(self, day: Day) -> str:
        return _partition_path(self.location, day)

    def _size_of(self, days: Iterable[Day]) -> int:
        existing_dirs = (
            path for path in map(self._folder, days) if storage.exists(self.spark, path)
        )
        return sum(storage.size_in_bytes(self.spark, path) for path in existing_dirs)

    @staticmethod
    def _write_dates(df: DataFrame, path: str) -> PartitionStats:
        partition_values_expr = (
            f"collect_set(coalesce(string(date), '{NULL_PARTITION}'))"
        )
        metrics = storage.write_rows(
            df,
            path,
            partition_by=["date"],
            options=_WRITER_OPTIONS,
            names=partition_values_expr,
        )
        return PartitionStats(
            metrics["rows"], [_day(value) for value in metrics["names"]]
        )
