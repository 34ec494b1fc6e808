"""Partitioned message topics backed by Kafka, Parquet files or a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, current_timestamp, expr, lit, unix_micros

from lakewake import storage
from lakewake.functions.times import from_epoch_micros
from lakewake.operators.messages import assign_partitions_and_offsets
from lakewake.operators.offsets import OffsetRange, next_offsets, format_offsets_option
from lakewake.schemas import MESSAGE, POSITION
from lakewake.small_tables import create_local_df

# Kafka's LogAppendTime timestamp type: the timestamp is set when the message is appended.
_LOG_APPEND_TIME = 1


class Topic(Protocol):
    def end_offsets(self) -> dict[int, int]:
        """Return the next offset to be assigned in each partition."""

    def read(self, offsets: OffsetRange) -> DataFrame:
        """Read the messages in the offset range, with the columns of ``schemas.MESSAGE``."""


class TopicSink(Protocol):
    def forward(self, messages: DataFrame) -> None:
        """Republish messages from another topic with their keys and values unchanged."""


@dataclass(frozen=True)
class TableTopic:
    """A topic backed by a DataFrame of messages."""

    messages: DataFrame

    def end_offsets(self) -> dict[int, int]:
        return next_offsets(self.messages)

    def read(self, offsets: OffsetRange) -> DataFrame:
        return offsets.select(self.messages)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files in ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str
    name: str
    partitions: int

    def messages(self) -> DataFrame:
        return storage.read_rows(self.spark, MESSAGE, self.folder)

    def end_offsets(self) -> dict[int, int]:
        return (
            next_offsets(self.messages())
            if storage.exists(self.spark, self.folder)
            else {}
        )

    def read(self, offsets: OffsetRange) -> DataFrame:
        return offsets.select(self.messages())

    def read_stream(
        self, start_offsets: dict[int, int], max_per_batch: int | None = None
    ) -> DataFrame:
        """Stream from ``start_offsets`` as files arrive. ``max_per_batch`` is a file count."""
        rate_limit_options = (
            {"maxFilesPerTrigger": max_per_batch} if max_per_batch else {}
        )
        offsets_df = create_local_df(
            self.spark, start_offsets.items(), "_number int, _start bigint"
        )
        is_before_start = expr("kafka_partition = _number AND kafka_offset < _start")
        messages = (
            self.spark.readStream.options(**rate_limit_options)
            .schema(MESSAGE)
            .parquet(self.folder)
        )
        return messages.join(broadcast(offsets_df), is_before_start, "left_anti")

    def place(
        self, records_df: DataFrame, key_col: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Assign each record a partition and offset, continuing from the current end offsets."""
        return assign_partitions_and_offsets(
            records_df, key_col, order_by, self.partitions, self.end_offsets()
        )

    def append(self, records_df: DataFrame, *extra_columns: str) -> int:
        """Append records that have a key, value, partition and offset, and return the row count."""
        messages = records_df.withColumns(
            {
                "topic": lit(self.name),
                "msg_time": from_epoch_micros(unix_micros(current_timestamp())),
                "msg_time_type": lit(_LOG_APPEND_TIME),
            }
        ).select(*MESSAGE.names, *extra_columns)
        return storage.write_rows(
            messages, self.folder, options=storage.HANDOVER_FILES
        )["rows"]

    def forward(self, messages: DataFrame) -> None:
        source_cols = [f"source_{name}" for name in POSITION]
        records_df = messages.select("msg_key", "msg_value", *POSITION)
        assigned_df = self.place(
            records_df.toDF("msg_key", "msg_value", *source_cols),
            "msg_key",
            source_cols,
        )
        self.append(assigned_df, *source_cols)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the spark-sql-kafka package on the classpath.

    ``client_settings`` are Kafka client properties, such as those for authentication.
    """

    spark: SparkSession
    servers: str
    name: str
    client_settings: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def end_offsets(self) -> dict[int, int]:
        jvm = self.spark._jvm
        deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
        consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
            self._client_properties(), deserializer, deserializer
        )
        try:
            partitions = [
                jvm.org.apache.kafka.common.TopicPartition(
                    self.name, partition_info.partition()
                )
                for partition_info in consumer.partitionsFor(self.name)
            ]
            end_offsets = consumer.endOffsets(partitions)
            return {
                partition.partition(): end_offsets[partition]
                for partition in partitions
            }
        finally:
            consumer.close()

    def read(self, offsets: OffsetRange) -> DataFrame:
        kafka_df = self.spark.read.load(
            format=self.connector,
            startingOffsets=format_offsets_option(
                self.name, offsets.start, offsets.end
            ),
            endingOffsets=format_offsets_option(self.name, offsets.end, offsets.end),
            **self._reader_options(),
        )
        return _as_messages(kafka_df)

    def read_stream(
        self, start_offsets: dict[int, int], max_per_batch: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream. ``start_offsets`` is ignored once a checkpoint exists."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": max_per_batch} if max_per_batch else {}
        )
        kafka_df = self.spark.readStream.load(
            format=self.connector,
            startingOffsets=format_offsets_option(
                self.name, start_offsets, self.end_offsets()
            ),
            **self._reader_options(),
            **rate_limit_options,
        )
        return _as_messages(kafka_df)

    def forward(self, messages: DataFrame) -> None:
        """Publish at least once, with source partition and offset headers for deduplication."""
        headers = ", ".join(
            f"named_struct('key', 'source_{name}', 'value', CAST(string({name}) AS BINARY))"
            for name in POSITION
        )
        kafka_df = messages.selectExpr(
            "msg_key AS key", "msg_value AS value", f"array({headers}) AS headers"
        )
        kafka_df.write.save(
            format=self.connector,
            mode="append",
            topic=self.name,
            **self._client_options(),
        )

    def _client_properties(self) -> dict[str, str]:
        return {"bootstrap.servers": self.servers, **self.client_settings}

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value for name, value in self._client_properties().items()
        }

    def _reader_options(self) -> dict:
        # minPartitions lets Spark split a Kafka partition with a large backlog across tasks.
        min_partitions = self.spark.sparkContext.defaultParallelism
        return {
            "subscribe": self.name,
            "minPartitions": min_partitions,
            **self._client_options(),
        }


def _as_messages(kafka_df: DataFrame) -> DataFrame:
    msg_time = from_epoch_micros(unix_micros("timestamp"))
    columns = [
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        msg_time,
        "timestampType",
    ]
    return kafka_df.select(*columns).toDF(*MESSAGE.names)
