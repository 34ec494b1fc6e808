"""Plans that run each streaming job until it has consumed an entire input table.

Ingestion jobs receive the table in several chunks and restart between them. The other jobs read
the table in place, in bounded micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.plans.workspace import Workspace
from lakewake.sources.tables import TABLE_SCHEMAS, table_path
from lakewake.streaming.job import StreamJob
from lakewake.streaming.landing import (
    StreamingCsvLoad,
    StreamingDedup,
    StreamingIngest,
    StreamingUpsert,
)
from lakewake.streaming.monitors import LagEpisodes, RouteRates
from lakewake.streaming.replay import replay_parquet, replay
from lakewake.streaming.shop import CartPurchases, SlidingRevenue, UserVisits

CSV_ROWS_PER_BATCH = 2_500_000


def stream_ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion into an empty lake, restarting between input chunks.

    Routing and outputs match the scheduled job, but no scheduler is needed. Returns the lake table.
    """
    space = Workspace(spark, data_dir, "stream_ingest")
    job = StreamingIngest(
        space.path("ingest"), space.registry, space.outputs, in_order=False
    )
    return replay(space.table("topic_messages"), job)


def stream_dedup_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed lake rows in a stream by Kafka partition and offset.

    Duplicates are detected regardless of lateness, even across restarts. Returns the unique rows.
    """
    space = Workspace(spark, data_dir, "stream_dedup")
    return replay(space.table("lake_events"), StreamingDedup(spark, space.folder))


def stream_upsert_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes directly from the topic into a current-state table and return it.

    Each micro-batch is one commit. Stale changes and replayed batches have no effect.
    """
    space = Workspace(spark, data_dir, "stream_upsert")
    job = StreamingUpsert(spark, space.folder, space.registry)
    return replay(space.table("topic_messages"), job)


def stream_csv_replay(
    spark: SparkSession, data_dir: str, rows_per_batch: int = CSV_ROWS_PER_BATCH
) -> DataFrame:
    """Stream the CSV into a typed table with rate limiting, resuming after each restart.

    Each micro-batch has at most ``rows_per_batch`` lines. Line numbers are used as row ids, and
    invalid lines are quarantined. Returns the table.
    """
    space = Workspace(spark, data_dir, "stream_csv")
    job = StreamingCsvLoad(spark, space.folder)
    lines = space.table("csv_lines")
    return replay(lines, job, arrival="line_no", rows_per_batch=rows_per_batch)


def stream_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming topic messages per minute and route.

    A breaking schema change appears immediately as a spike in ``dlq_share``.
    """
    job = RouteRates(spark, storage.create_unique_folder(spark, "stream_rates"))
    return _stream_table(data_dir, "topic_messages", job)


def stream_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group replication lag samples into one alert per high-lag episode instead of per sample.

    Returns each episode's start time, sample count, peak lag and recovery time; an episode with no
    recovery time is ongoing. Late samples may extend or split an episode.
    """
    job = LagEpisodes(spark, storage.create_unique_folder(spark, "stream_lag"))
    return _stream_table(data_dir, "slot_samples", job)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue per category over one-hour windows sliding every 15 minutes.

    Only deduplicated inserts are counted, so later updates and deletes do not affect the results.
    """
    job = SlidingRevenue(spark, storage.create_unique_folder(spark, "stream_revenue"))
    return _stream_table(data_dir, "lake_events", job)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming events, splitting on inactivity gaps of over 30 minutes.

    The source's session ids are ignored. A late event may merge two sessions.
    """
    job = UserVisits(spark, storage.create_unique_folder(spark, "stream_visits"))
    return _stream_table(data_dir, "lake_events", job)


def stream_cart_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming cart events to purchases with the same user and product within the next hour.

    Each pair is emitted once, regardless of arrival order or lateness.
    """
    job = CartPurchases(spark, storage.create_unique_folder(spark, "stream_carts"))
    return _stream_table(data_dir, "lake_events", job)


def _stream_table(data_dir: str, name: str, job: StreamJob) -> DataFrame:
    return replay_parquet(table_path(data_dir, name), TABLE_SCHEMAS[name], job)
