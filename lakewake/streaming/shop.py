"""Streaming analytics on user behavior, computed from CDC inserts of shop events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.analytics.journeys import merge_activity_intervals
from lakewake.functions.money import sum_money
from lakewake.functions.times import epoch_millis
from lakewake.streaming.job import (
    RevisableTable,
    StreamJob,
    epoch_day,
    collect_distinct_days,
    deduplicate_stream,
)

_IS_NEW_EVENT = "op = 'c' AND event_time IS NOT NULL"


class SlidingRevenue(StreamJob):
    """Aggregates deduplicated purchases and revenue per category over a sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._length = length
        self._slide = slide
        self._windows = RevisableTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp_ntz, category_id bigint, purchases bigint,"
            " revenue decimal(20,2)",
            ["window_start", "category_id"],
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        purchases_df = stream.filter(f"{_IS_NEW_EVENT} AND event_type = 'purchase'")
        # The state store compares doubles bitwise, so normalize -0.0 and NaN values.
        price_expr = "nanvl(price + 0D, double('NaN')) AS price"
        revenue_df = (
            deduplicate_stream(
                purchases_df.selectExpr("id", "event_time", "category_id", price_expr)
            )
            .groupBy(window("event_time", self._length, self._slide), "category_id")
            .agg(expr("count(*) AS purchases"), sum_money("price").alias("revenue"))
            .selectExpr(
                "window.start AS window_start", "category_id", "purchases", "revenue"
            )
        )
        return revenue_df.writeStream.outputMode("update").foreachBatch(
            self._windows.revise
        )


class UserVisits(StreamJob):
    """Groups each user's events into sessions that end after ``gap_minutes`` of inactivity.

    New events are pre-aggregated into tumbling windows as long as the gap, since events in such a
    window always share a session. Stored sessions are split at midnight, so a batch is merged only
    with sessions for the same user and day, and only changed sessions are written. Sessions that
    span midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._visits = RevisableTable(
            spark,
            f"{folder}/visits",
            "day int, user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,"
            " events bigint",
            ["day", "user_id", "started_at"],
        )

    def result(self) -> DataFrame:
        sessions_df = self._visits.read().selectExpr("*", "'table' AS origin")
        return merge_activity_intervals(sessions_df, self._gap_minutes)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events_df = stream.filter(f"{_IS_NEW_EVENT} AND user_id IS NOT NULL")
        deduplicated_df = deduplicate_stream(
            events_df.select("id", "user_id", "event_time")
        )
        return deduplicated_df.writeStream.foreachBatch(self._extend)

    def _extend(self, events_df: DataFrame, batch_id: int) -> None:
        keys = ["day", "user_id"]
        windowed_df = (
            events_df.withColumn("day", epoch_day("event_time"))
            .groupBy(*keys, window("event_time", f"{self._gap_minutes} minutes"))
            .agg(
                expr("min(event_time) AS started_at"),
                expr("max(event_time) AS ended_at"),
                expr("count(*) AS events"),
            )
            .drop("window")
        )
        with storage.scratch_table(self.spark, windowed_df, "new_activity") as new_df:
            existing_df = self._visits.read(only=new_df.select(*keys).distinct())
            existing_df = existing_df.filter(
                col("day").isin(collect_distinct_days(new_df))
            )
            intervals_df = new_df.selectExpr("*", "'batch' origin").union(
                existing_df.selectExpr("*", "'table'")
            )
            sessions_df = merge_activity_intervals(
                intervals_df, self._gap_minutes, keys
            )
            self._visits.revise(sessions_df, batch_id, replaced=existing_df)


class CartPurchases(StreamJob):
    """Joins each cart event to the user's purchases of that product within ``within_minutes``.

    The join key includes a time bucket, so a high-volume user's rows are spread across many state
    keys and each row is compared only with rows close in time. To handle skew within a bucket, cart
    events are salted across ``salts`` keys and purchases are replicated to every salt.
    """

    _PAIR = (
        "cart_id bigint, purchase_id bigint, user_id bigint, product_id bigint,"
        " carted_at timestamp_ntz, purchased_at timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, folder: str, within_minutes: int = 60, salts: int = 8
    ):
        super().__init__(spark, folder)
        self._salts = salts
        self._within_minutes = within_minutes

    def result(self) -> DataFrame:
        return storage.read_rows(
            self.spark, StructType.fromDDL(self._PAIR), f"{self.folder}/pairs"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        keys = ["user_id", "product_id"]
        time_bucket = floor(
            epoch_millis("event_time") / (self._within_minutes * 60_000)
        )

        def prepare_events(event_type: str) -> DataFrame:
            df = stream.filter(f"{_IS_NEW_EVENT} AND event_type = '{event_type}'")
            deduplicated_df = deduplicate_stream(
                df.select("id", *keys, "event_time").dropna()
            )
            return deduplicated_df.withColumn("own_period", time_bucket)

        carts_df = prepare_events("cart").selectExpr(
            *keys,
            "explode(array(own_period, own_period + 1)) AS period",
            f"pmod(hash(id, event_time), {self._salts}) AS salt",
            "id AS cart_id",
            "event_time AS carted_at",
        )
        purchases_df = prepare_events("purchase").selectExpr(
            *keys,
            "own_period AS period",
            f"explode(sequence(0, {self._salts - 1})) AS salt",
            "id AS purchase_id",
            "event_time AS purchased_at",
        )
        window_end = f"carted_at + INTERVAL {self._within_minutes} MINUTES"
        pairs_df = (
            carts_df.join(purchases_df, [*keys, "period", "salt"])
            .filter(f"purchased_at >= carted_at AND purchased_at <= {window_end}")
            .select(*StructType.fromDDL(self._PAIR).names)
        )
        return pairs_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )
