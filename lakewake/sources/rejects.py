"""Storage for rejected messages: the dead-letter queue and the quarantine."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType

from lakewake import storage
from lakewake.operators.offsets import OffsetRange, exclude_stored_offsets
from lakewake.schemas import MESSAGE, build_schema
from lakewake.sources.topics import TopicSink

REJECTED_MESSAGE = build_schema(MESSAGE, schema_id=LongType(), reason=StringType())


@dataclass(frozen=True)
class RejectLog:
    """A log of rejected messages with their original key, value, partition, offset and a reason.

    If ``topic`` is set, messages are published to it before being stored. Delivery is
    at-least-once: a failure between the two steps can duplicate a message in the topic but
    cannot lose it.
    """

    spark: SparkSession
    folder: str
    topic: TopicSink | None = None

    def read(self) -> DataFrame:
        return storage.read_rows(self.spark, REJECTED_MESSAGE, self.folder)

    def append(
        self,
        messages: DataFrame,
        reason: Column | str,
        dedup_range: OffsetRange | None = None,
    ) -> int:
        """Append ``messages`` not already stored in ``dedup_range``; return the count written."""
        rejected_df = messages.withColumn("reason", lit(reason)).select(
            *REJECTED_MESSAGE.names
        )
        if dedup_range:
            rejected_df = exclude_stored_offsets(
                rejected_df, dedup_range.select(self.read())
            )
        if self.topic:
            self.topic.forward(rejected_df)
        return storage.write_rows(rejected_df.hint("rebalance"), self.folder)["rows"]
