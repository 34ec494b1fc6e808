"""Replay stored data through a streaming job to simulate live input."""

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.streaming.job import StreamJob

IN_FILE_ORDER = "_metadata.row_index"

_BYTES_PER_CORE_AND_BATCH = 128 * 2**20
_MAX_ROWS_PER_FILE = 250_000
_BYTES_PER_STATE_PARTITION = 32 * 2**20
_MAX_STATE_PARTITIONS = 32_768


def replay_parquet(
    path: str,
    schema: StructType,
    job: StreamJob,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet data directly from ``path`` into ``job`` and return the job's result.

    Each batch reads whole files up to ``max_bytes_per_batch``, which defaults to 128 MB per core.
    """
    # The file source accepts only folders, but a glob pattern can also match a single file.
    parent, name = posixpath.split(path)
    reader = job.spark.readStream.options(
        **_rate_limit_options(job.spark, max_bytes_per_batch)
    )
    stream = reader.schema(schema).parquet(f"{parent}/{{{name}}}")
    job.run(stream, state_partitions=_state_partitions(job.spark, path))
    return job.result()


def replay(
    df: DataFrame,
    job: StreamJob,
    portions: int = 3,
    arrival: str = IN_FILE_ORDER,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """Replay ``df`` through ``job`` in ``portions`` chunks and return the job's result.

    Chunks are equal-width ranges of the integer column ``arrival``. Each is split into batches of
    at most ``rows_per_batch`` rows or, if unset, by size as in ``replay_parquet``. The job stops
    after each chunk and resumes from its checkpoint, so a replay also exercises recovery.
    """
    spark = df.sparkSession
    write_options = storage.HANDOVER_FILES
    read_options = _rate_limit_options(spark, None)
    if rows_per_batch is not None:
        if rows_per_batch < 1:
            raise ValueError("rows_per_batch must be positive")
        # Batches consist of whole files, so the number of rows per file must be capped too.
        files_per_batch = math.ceil(rows_per_batch / _MAX_ROWS_PER_FILE)
        write_options = {
            **write_options,
            "maxRecordsPerFile": rows_per_batch // files_per_batch,
        }
        read_options = {"maxFilesPerTrigger": files_per_batch}
    arrival_df = df.withColumn("_arrival", col(arrival))
    lower, upper = arrival_df.selectExpr(
        "nvl(min(_arrival), 0)", "nvl(max(_arrival), 0)"
    ).first()
    chunk_expr = (
        f"least(width_bucket(_arrival, {lower}, {upper} + 1D, {portions}), {portions})"
    )

    with storage.scratch_folder(spark, "replay") as folder:
        staging_path = f"{folder}/waiting"
        input_path = storage.create_unique_folder(spark, "inbox", folder)
        chunks_df = arrival_df.withColumn("portion", expr(chunk_expr)).drop("_arrival")
        storage.write_rows(
            chunks_df, staging_path, partition_by=["portion"], options=write_options
        )
        state_partitions = _state_partitions(spark, staging_path)

        stream = (
            spark.readStream.options(**read_options)
            .schema(df.schema)
            .parquet(f"{input_path}/*")
        )
        for chunk in range(1, portions + 1):
            if storage.exists(spark, f"{staging_path}/portion={chunk}"):
                storage.rename(
                    spark, f"{staging_path}/portion={chunk}", f"{input_path}/{chunk}"
                )
            job.run(stream, state_partitions=state_partitions)
    return job.result()


def _rate_limit_options(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> dict[str, int]:
    default_max_bytes = (
        _BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    return {"maxBytesPerTrigger": max_bytes_per_batch or default_max_bytes}


def _state_partitions(spark: SparkSession, path: str) -> int:
    """Return a partition count sized for the full input, as state cannot be repartitioned later."""
    num_partitions = math.ceil(
        storage.size_in_bytes(spark, path) / _BYTES_PER_STATE_PARTITION
    )
    return max(
        min(num_partitions, _MAX_STATE_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )
