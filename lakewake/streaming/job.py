"""Shared streaming utilities: job lifecycle, deduplication, and updatable result tables.

None of the jobs sets a watermark, because events can arrive days late and must not be dropped.
State is therefore unbounded, and is stored in RocksDB or in tables rather than on the heap.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructType

from lakewake.functions.times import timestamp_to_date
from lakewake.schemas import build_schema
from lakewake.small_tables import collect_bounded
from lakewake.sources.versioned import KeyedTable

EVERY_MINUTE = "1 minute"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset.

        ``state_partitions`` takes effect only on the first start and defaults to the session's
        number of shuffle partitions.
        """
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).trigger(**trigger)
        with _temporary_settings(stream.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the query, await termination, and release the job's resources."""
        try:
            query = self.start(stream, every, state_partitions)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        finally:
            self.release()

    def release(self) -> None:
        """Release resources that block other jobs after the query ends. No-op by default."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with its sink."""


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the settings at startup, so they can be restored as soon as it has started.
    """
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per ``keys`` (default: all columns), however late duplicates arrive.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the
    shuffle toward one task. Each Arrow batch is therefore deduplicated locally first.
    """
    keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp to days since the Unix epoch, which works even for corrupt timestamps."""
    return unix_date(timestamp_to_date(timestamp_col))


def collect_distinct_days(df: DataFrame) -> list[int]:
    return [day for (day,) in collect_bounded(df.select("day").distinct(), "dates")]


class RevisableTable:
    """A result table whose rows can be updated or deleted by later batches."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        table_schema = build_schema(
            StructType.fromDDL(schema), standing=BooleanType(), batch_id=LongType()
        )
        self._table = KeyedTable(spark, folder, table_schema, keys, ["batch_id"])
        self._keys = list(keys)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        return self._table.read(only).filter("standing").drop("standing", "batch_id")

    def revise(
        self, df: DataFrame, batch_id: int, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, unless ``batch_id`` is already committed.

        If ``replaced`` is given, write only the differences, with tombstones for removed keys.
        """
        changes_df = df.withColumn("standing", lit(True))
        if replaced is not None:
            value_struct = struct(*replaced.drop(*self._keys).columns)
            changes_df = (
                df.select(*self._keys, value_struct.alias("new"))
                .join(
                    replaced.select(*self._keys, value_struct.alias("old")),
                    self._keys,
                    "full",
                )
                .filter("NOT new <=> old")
                .selectExpr(*self._keys, "new.*", "new IS NOT NULL AS standing")
            )
        self._table.merge(changes_df.withColumn("batch_id", lit(batch_id)), batch_id)
