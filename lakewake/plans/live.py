"""Plans that run against the live services configured in the Spark session.

If a service is not configured, a local fallback built from the input tables is used instead, so the
same code can run without external services.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakewake import storage
from lakewake.feed import SHOP_EVENTS
from lakewake.jobs.ingest import IngestJob, Outputs
from lakewake.jobs.load import load_csv_paced
from lakewake.operators.offsets import OffsetRange
from lakewake.plans.workspace import Workspace
from lakewake.sources.database import SourceDatabase, embedded_database
from lakewake.sources.registry import HttpRegistry
from lakewake.sources.topics import FolderTopic, KafkaTopic, TableTopic

log = logging.getLogger(__name__)

BROKER_SETTING = "spark.lakewake.kafka.servers"
REGISTRY_SETTING = "spark.lakewake.registry.url"
DATABASE_SETTING = "spark.lakewake.jdbc.url"

LINES_PER_TRANSACTION = 250_000


def live_broker_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every_seconds: float = 60,
    triggers: int = 1,
) -> DataFrame:
    """Run the ingest job at an interval, publishing dead letters to the dead-letter topic.

    The lake, job progress and rejected messages are stored in ``folder`` (a new one by default), so
    a later call can resume from it. A new lake is seeded with the previously ingested rows. Returns
    the number of messages processed across all ``triggers``, per partition and route.
    """
    space = Workspace(spark, data_dir, "live_ingest", folder)
    feed = SHOP_EVENTS
    if servers := spark.conf.get(BROKER_SETTING, None):
        topic = KafkaTopic(spark, servers, feed.topic)
        dlq_topic = KafkaTopic(spark, servers, feed.dead_letter_topic)
    else:
        log.info("%s is not set: using stored topics", BROKER_SETTING)
        topic = TableTopic(space.table("topic_messages"))
        dlq_topic = FolderTopic(
            spark, space.path("dlq"), feed.dead_letter_topic, feed.partitions
        )
    registry_url = spark.conf.get(REGISTRY_SETTING, None)
    registry = HttpRegistry(registry_url) if registry_url else space.registry

    if not space.lake.has_folder():
        space.import_lake()
    outputs = Outputs.under(space.folder, space.lake, dlq_topic)
    job = IngestJob(topic, registry, outputs, space.path("ingest"))
    reports = job.run_every(every_seconds, triggers)
    processed_range = OffsetRange(
        reports[0].offsets.start, reports[-1].offsets.following()
    )
    stored_positions = processed_range.select(outputs.stored_positions())
    return stored_positions.groupBy("kafka_partition", "route").agg(
        expr("count(*) AS messages")
    )


def live_database_transfer(
    spark: SparkSession,
    data_dir: str,
    lines_per_transaction: int = LINES_PER_TRANSACTION,
) -> DataFrame:
    """Copy the source data into new database tables, resume the CSV load and read the rows back.

    Each batch of lines is committed with the load progress in its own transaction. The fallback is
    an embedded Derby database, which only works in local mode.
    """
    space = Workspace(spark, data_dir, "database")
    database = SourceDatabase(
        spark,
        spark.conf.get(DATABASE_SETTING, None)
        or embedded_database(spark, space.path("derby")),
        space.path("rejected_lines"),
        table=storage.unique_name("f_events"),
        progress_table=storage.unique_name("offset_metadata"),
    )
    database.create_tables()
    database.import_tables(space.table("source_events"), space.table("load_progress"))
    load_csv_paced(database, space.table("csv_lines"), 0, lines_per_transaction)
    return database.rows()
