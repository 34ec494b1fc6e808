"""SparkSession factory with the default configuration for lakewake jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch uses the same few hundred generated classes. These two settings keep them cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "lakewake",
    master: str | None = None,
    metastore_uri: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession.

    Without ``metastore_uri`` the catalog is in-memory, so each process re-registers the lake table
    from its files. Pass object store endpoints and credentials through ``settings``.
    The library also works with an externally created session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore_uri:
        builder = builder.config("spark.hadoop.hive.metastore.uris", metastore_uri)
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
