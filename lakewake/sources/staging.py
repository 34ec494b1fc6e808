"""Staging area for the intermediate outputs of an ingest run."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.operators.messages import ROUTE_COUNTS, parse_frames
from lakewake.schemas import MESSAGE


@dataclass(frozen=True)
class RouteCounts:
    read_count: int = 0
    valid_count: int = 0
    dlq_count: int = 0
    unreadable_count: int = 0


@dataclass(frozen=True)
class Staging:
    """Staging storage for raw messages, messages partitioned by route and decoded valid messages.

    Each step reads the previous step's output, so an interrupted run can resume without the broker.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, parent_dir: str | None = None) -> Staging:
        return cls(spark, storage.create_unique_folder(spark, "staging", parent_dir))

    def write_raw(self, messages: DataFrame) -> int:
        """Overwrite the raw messages and return the row count."""
        return self._replace("raw", messages.select(*MESSAGE.names))["rows"]

    def has_raw(self) -> bool:
        return storage.exists(self.spark, f"{self.folder}/raw/_SUCCESS")

    def raw(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(f"{self.folder}/raw")

    def write_routed(self, routed_df: DataFrame) -> RouteCounts:
        """Overwrite the routed messages, writing and counting all routes in a single pass."""
        routed_df = routed_df.select(*MESSAGE.names, "route")
        metrics = self._replace(
            "routed", routed_df, partition_by=["route"], **ROUTE_COUNTS
        )
        counts = RouteCounts(read_count=metrics.pop("rows"), **metrics)
        storage.write_text(self.spark, self._counts_file(), json.dumps(asdict(counts)))
        return counts

    def counts(self) -> RouteCounts:
        """Return the staged message count per route without scanning the messages."""
        return RouteCounts(
            **json.loads(storage.read_text(self.spark, self._counts_file()))
        )

    def routed(self, route: str) -> DataFrame:
        """Read the messages for ``route`` with their parsed schema id and payload."""
        if not storage.exists(self.spark, self._counts_file()):
            raise FileNotFoundError(
                f"no validated messages are staged in {self.folder}"
            )
        route_dir = f"{self.folder}/routed/route={route}"
        return parse_frames(storage.read_rows(self.spark, MESSAGE, route_dir))

    def write_decoded(self, decoded_df: DataFrame) -> tuple[DataFrame, int]:
        """Overwrite the decoded messages; return the staged DataFrame and decode failure count."""
        failed_count = self._replace(
            "decoded", decoded_df, failed="count(undecodable)"
        )["failed"]
        return (
            storage.read_rows(self.spark, decoded_df.schema, f"{self.folder}/decoded"),
            failed_count,
        )

    def clear(self) -> bool:
        return storage.discard(self.spark, self.folder)

    def _counts_file(self) -> str:
        return f"{self.folder}/routed/_counts.json"

    def _replace(self, name: str, messages: DataFrame, **kwargs) -> dict:
        return storage.write_rows(
            messages,
            f"{self.folder}/{name}",
            replace=True,
            options=storage.HANDOVER_FILES,
            **kwargs,
        )
