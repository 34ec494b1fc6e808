"""Streaming jobs that monitor feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import DataStreamWriter

from lakewake import storage
from lakewake.feed import SHOP_EVENTS, Feed
from lakewake.operators.messages import ROUTE_COUNTS, route_by_header
from lakewake.operators.monitoring import (
    LAG_LIMIT_BYTES,
    daily_stalls,
    lag_episodes,
    slot_lag,
)
from lakewake.operators.skew import salted_join
from lakewake.streaming.job import (
    RevisableTable,
    StreamJob,
    epoch_day,
    collect_distinct_days,
)


class RouteRates(StreamJob):
    """Counts messages per minute and route. A spike in the DLQ rate indicates a breaking change."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = SHOP_EVENTS):
        super().__init__(spark, folder)
        self._feed = feed
        count_fields = ", ".join(f"{name} bigint" for name in ROUTE_COUNTS)
        schema = f"window_start timestamp_ntz, {count_fields}"
        self._minutes = RevisableTable(
            spark, f"{folder}/minutes", schema, ["window_start"]
        )

    def result(self) -> DataFrame:
        dlq_share = expr(f"dlq_count / ({' + '.join(ROUTE_COUNTS)})")
        return self._minutes.read().withColumn("dlq_share", dlq_share)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        counts_df = (
            route_by_header(stream, self._feed.value_schema_id)
            .groupBy(window("msg_time", "1 minute"))
            .agg(*(expr(sql).alias(name) for name, sql in ROUTE_COUNTS.items()))
            .selectExpr("window.start AS window_start", *ROUTE_COUNTS)
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._minutes.revise
        )


class LagEpisodes(StreamJob):
    """Detects replication slot stalls in a stream of samples, producing one row per episode.

    Samples are retained because a late one can split an episode. Samples and stalls are stored by
    day, so a batch recomputes only the (day, slot) pairs it contains, regardless of stall duration.
    Stalls that span midnight are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_bytes: int = LAG_LIMIT_BYTES
    ):
        super().__init__(spark, folder)
        self._limit_bytes = limit_bytes
        self._stalls = RevisableTable(
            spark,
            f"{folder}/stalls",
            "day int, slot_name string, started_at timestamp_ntz, recovered_at timestamp_ntz,"
            " samples bigint, peak_lag_bytes bigint",
            ["day", "slot_name", "started_at"],
        )

    def result(self) -> DataFrame:
        return lag_episodes(self._stalls.read())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        samples_df = slot_lag(stream).withColumn("day", epoch_day("sampled_at"))
        return samples_df.writeStream.foreachBatch(self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        history_path = f"{self.folder}/readings"
        keys = ["day", "slot_name"]
        if not storage.write_rows(
            batch_df.distinct(), history_path, partition_by=["day"]
        )["rows"]:
            return
        affected_df = batch_df.select(*keys).distinct()
        with storage.scratch_table(self.spark, affected_df, "slot_days") as affected_df:
            days = collect_distinct_days(affected_df)
            reader = self.spark.read.schema(batch_df.schema).option(
                "basePath", history_path
            )
            history_df = reader.parquet(*(f"{history_path}/day={day}" for day in days))
            stalls_df = daily_stalls(
                salted_join(history_df, affected_df, keys), self._limit_bytes
            )
            existing_df = self._stalls.read(only=affected_df).filter(
                col("day").isin(days)
            )
            self._stalls.revise(stalls_df, batch_id, replaced=existing_df)
