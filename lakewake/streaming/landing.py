"""Streaming ingestion into the lake, the current state, a deduplicated log or a typed table."""

import logging
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.concurrency import run_concurrently
from lakewake.feed import SHOP_EVENTS, Feed
from lakewake.jobs.derived import CurrentState
from lakewake.jobs.ingest import Outputs, get_accepted_schemas, populate, validate
from lakewake.jobs.progress import DEFAULT_LEASE_SECONDS, Progress, RunInProgress
from lakewake.operators.csv_lines import good_lines, parse_lines, rejected_lines
from lakewake.operators.messages import decode_valid_changes
from lakewake.operators.offsets import OffsetRange
from lakewake.schemas import LAKE_ROW, POSITION, REJECTED_LINE, SOURCE_ROW
from lakewake.sources.registry import Registry
from lakewake.sources.staging import Staging
from lakewake.sources.versioned import Upserts, VersionedTables
from lakewake.streaming.job import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCounts:
    """Message counts by route for one micro-batch."""

    batch_id: int
    lake: int = 0
    dlq: int = 0
    unreadable: int = 0
    undecodable: int = 0


class StreamingIngest(StreamJob):
    """Runs each micro-batch through the same steps as the scheduled ingest job.

    Both jobs share the lake's offset checkpoint, so either can resume from the other. The stream
    acquires the lease at startup and renews it with each batch. A batch is deduplicated against the
    existing outputs only if it overlaps offsets that some job has already started writing.

    Set ``in_order`` to False if later batches may contain earlier offsets, such as when a rate
    limit splits a folder's files across batches. The resume offsets are then not advanced, so no
    messages are skipped.
    """

    def __init__(
        self,
        folder: str,
        registry: Registry,
        outputs: Outputs,
        feed: Feed = SHOP_EVENTS,
        lease_seconds: float = DEFAULT_LEASE_SECONDS,
        in_order: bool = True,
    ):
        super().__init__(outputs.lake.spark, folder)
        self._registry = registry
        self._outputs = outputs
        self._feed = feed
        self._lease_seconds = lease_seconds
        self._in_order = in_order
        self._holder = storage.unique_name("stream")
        self.last_batch: BatchCounts | None = None

    def start_offsets(self) -> dict[int, int]:
        """Acquire the lease and return the offsets below which all messages are already stored."""
        checkpoint = self._progress()
        committed_offsets = checkpoint.reached()
        checkpoint.claim(committed_offsets, {})
        return committed_offsets

    def release(self) -> None:
        with suppress(RunInProgress):
            self._progress().release()

    def result(self) -> DataFrame:
        return self._outputs.lake.read()

    def _progress(self) -> Progress:
        return Progress(self._outputs.lake, self._holder, self._lease_seconds)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.start_offsets()
        self._outputs.lake.create()
        return stream.writeStream.foreachBatch(self._land)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        writer_schemas = get_accepted_schemas(self._registry, self._feed)
        with storage.scratch_folder(self.spark, "staging") as folder:
            staging = Staging(self.spark, folder)
            staging.write_raw(batch_df)
            offset_range = OffsetRange.spanning(staging.raw())
            checkpoint = self._progress()
            checkpoint.claim(checkpoint.reached(), {})
            dedup_range = (
                offset_range if checkpoint.may_be_stored(offset_range) else None
            )
            checkpoint.claim({}, offset_range.end)

            route_counts = validate(
                staging.raw(), staging, self._outputs, writer_schemas, dedup_range
            )
            load_result = populate(staging, writer_schemas, self._outputs, dedup_range)
        self._outputs.lake.register(load_result.days)
        if self._in_order:
            checkpoint.advance(offset_range.end)
        self.last_batch = BatchCounts(
            batch_id,
            lake=route_counts.valid_count - load_result.undecodable,
            dlq=route_counts.dlq_count,
            unreadable=route_counts.unreadable_count,
            undecodable=load_result.undecodable,
        )
        log.info("%s", self.last_batch)


class StreamingUpsert(StreamJob):
    """Upserts a stream of change messages into the current-state table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        feed: Feed = SHOP_EVENTS,
    ):
        super().__init__(spark, folder)
        self._writers = registry.schemas(feed.value_schema_id)
        self._state = CurrentState(spark, f"{folder}/state")

    def result(self) -> DataFrame:
        return self._state.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return decode_valid_changes(stream, self._writers).writeStream.foreachBatch(
            self._state.merge
        )


class StreamingDedup(StreamJob):
    """Deduplicates a stream of lake rows by Kafka partition and offset.

    Replays can produce duplicates at any time, so seen offsets never expire. They are tracked in
    bitmasks of 64 consecutive offsets each. A batch reads only the bitmasks in its offset range,
    and commits its rows and the updated bitmasks atomically.
    """

    _MASK = "kafka_partition int, kafka_offset bigint, mask bigint, batch_id bigint"
    _SEEN = Upserts("seen", POSITION, ["batch_id"])

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {"rows": LAKE_ROW, "seen": StructType.fromDDL(self._MASK)}
        self._tables = VersionedTables(spark, f"{folder}/tables", schemas)

    def result(self) -> DataFrame:
        return self._tables.read("rows")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*LAKE_ROW.names).writeStream.foreachBatch(self._pass_on)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._tables.current()
        mask_keys = ["kafka_partition", "first_offset"]
        if not version.takes_batch(batch_id):
            return
        with_bits_df = batch_df.selectExpr(
            "*",
            "kafka_offset & -64 AS first_offset",
            "1L << int(kafka_offset & 63) AS bit",
        )
        masks_df = (
            with_bits_df.groupBy(*mask_keys)
            .agg(bit_or("bit"))
            .toDF(*POSITION, "arrived")
        )
        masks_df = storage.checkpoint(masks_df)
        existing_masks_df = OffsetRange.spanning(masks_df).select(
            self._SEEN.read(version)
        )
        updates_df = storage.checkpoint(
            masks_df.join(existing_masks_df, list(POSITION), "left")
            .fillna(0, ["mask"])
            .selectExpr(
                *POSITION, "arrived & ~mask AS unseen", "arrived | mask AS mask"
            )
            .filter("unseen <> 0")
        )
        unseen_masks_df = updates_df.withColumnRenamed("kafka_offset", "first_offset")
        candidates_df = with_bits_df.dropDuplicates(list(POSITION)).join(
            unseen_masks_df, mask_keys
        )
        run_concurrently(
            self.spark,
            lambda: version.append("rows", candidates_df.filter("unseen & bit <> 0")),
            lambda: self._SEEN.merge(
                version, updates_df.withColumn("batch_id", lit(batch_id))
            ),
        )
        version.commit()


class StreamingCsvLoad(StreamJob):
    """Parses a stream of CSV lines into a typed table, using the line number as the ID."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {"events": SOURCE_ROW, "rejects": REJECTED_LINE}
        self._tables = VersionedTables(spark, f"{folder}/tables", schemas)

    def result(self) -> DataFrame:
        return self._tables.read("events")

    def rejects(self) -> DataFrame:
        return self._tables.read("rejects")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_lines(stream).writeStream.foreachBatch(self._load)

    def _load(self, parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = good_lines(parsed_df).withColumnRenamed("line_no", "id")
        with self._tables.transaction() as version:
            if version.takes_batch(batch_id):
                run_concurrently(
                    self.spark,
                    lambda: version.append("events", valid_df),
                    lambda: version.append("rejects", rejected_lines(parsed_df)),
                )
