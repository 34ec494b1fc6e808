"""Read input tables with explicit schemas from a data directory, one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from lakewake import schemas

TABLE_SCHEMAS = {
    "csv_lines": schemas.CSV_LINE,
    "load_progress": schemas.LOAD_PROGRESS,
    "source_events": schemas.SOURCE_ROW,
    "source_backup": schemas.SOURCE_ROW,
    "update_requests": schemas.UPDATE_REQUEST,
    "slot_samples": schemas.SLOT_SAMPLE,
    "change_envelopes": schemas.CHANGE_ENVELOPE,
    "schema_registry": schemas.REGISTRY_ENTRY,
    "topic_messages": schemas.MESSAGE,
    "dead_letters": schemas.MESSAGE,
    "lake_events": schemas.LAKE_ROW,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
