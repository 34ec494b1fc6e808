"""Recover change events from messages written with other registered schema versions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import LongType

from lakewake import storage
from lakewake.concurrency import run_concurrently
from lakewake.feed import SHOP_EVENTS, Feed
from lakewake.functions.avro import supported_schemas
from lakewake.operators.messages import (
    UNDECODABLE,
    UNREADABLE,
    decode_frames,
    deduplicate_messages,
    lake_rows,
    parse_frames,
    undecodable_messages,
)
from lakewake.schemas import DATED_LAKE_ROW, MESSAGE, build_schema
from lakewake.sources.registry import Registry
from lakewake.sources.rejects import REJECTED_MESSAGE
from lakewake.sources.versioned import Version, VersionedTables

log = logging.getLogger(__name__)

_TABLE_SCHEMAS = {
    "rows": build_schema(DATED_LAKE_ROW, schema_id=LongType()),
    "quarantine": REJECTED_MESSAGE,
    "replayed": MESSAGE,
}


class RecoveryJob:
    """Decodes messages into a separate table, using every version of the feed's schema.

    Recovered rows are not written to the lake because their positions may belong to another topic
    and would shift the offsets from which ingestion resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        feed: Feed = SHOP_EVENTS,
    ):
        self._tables = VersionedTables(spark, folder, _TABLE_SCHEMAS)
        self._registry = registry
        self._feed = feed

    def rows(self) -> DataFrame:
        return self._tables.read("rows")

    def quarantine(self) -> DataFrame:
        """Return the messages that no schema version can decode, with key and value unchanged."""
        return self._tables.read("quarantine")

    def decode(self, messages_df: DataFrame) -> int:
        """Append a row for each decodable message and return the number of rows appended."""
        with self._tables.transaction() as version:
            return self._decode_into(version, messages_df)

    def replay(self, dead_letters_df: DataFrame) -> int:
        """Like ``decode``, but idempotent: skip duplicate and previously replayed messages."""
        content = struct("msg_key", "msg_value").alias("content")
        with self._tables.transaction() as version:
            replayed_df = version.read("replayed").select(content)
            deduplicated_df = deduplicate_messages(dead_letters_df).select("*", content)
            new_df = deduplicated_df.join(replayed_df, "content", "left_anti").drop(
                "content"
            )
            return self._decode_into(version, version.appended("replayed", new_df))

    def _decode_into(self, version: Version, messages_df: DataFrame) -> int:
        writer_schemas = self._registry.versions(self._feed.value_subject)
        reason = (
            when(isnull("schema_id"), UNREADABLE)
            .when(col("schema_id").isin(list(writer_schemas)), UNDECODABLE)
            .otherwise("foreign_schema")
        )
        spark = messages_df.sparkSession
        decoded_df = decode_frames(
            parse_frames(messages_df), supported_schemas(writer_schemas)
        )
        with storage.scratch_table(spark, decoded_df, "decoded") as staged_df:
            rejected_df = undecodable_messages(staged_df).withColumn("reason", reason)
            num_recovered, num_quarantined = run_concurrently(
                spark,
                lambda: version.append("rows", lake_rows(staged_df, "schema_id"))[
                    "rows"
                ],
                lambda: version.append("quarantine", rejected_df)["rows"],
            )
        log.info(
            "decoded %d messages and quarantined %d", num_recovered, num_quarantined
        )
        return num_recovered
