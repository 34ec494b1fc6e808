"""Utilities for folders and small files on the cluster's shared storage.

All deletes and overwrites go through this module, which restricts them to folders created by
``create_unique_folder`` in this process. Other paths are left in place for manual cleanup.
"""

import atexit
import logging
import posixpath
import secrets
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakewake.small_tables import create_local_df

log = logging.getLogger(__name__)

# Writer options for intermediate files that are read once. Small row groups let the next step use
# more tasks than the writer did, and dictionary encoding would cost more time than it saves.
HANDOVER_FILES = {"parquet.block.size": 8 * 2**20, "parquet.enable.dictionary": False}

# The fully qualified name resolves in one JVM call; chained attribute access takes one per segment.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"

# File systems with a hierarchical namespace; object stores only emulate directories.
_ATOMIC_SCHEMES = {"abfs", "abfss", "file", "hdfs", "viewfs", "webhdfs"}

_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lakewake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so that it resolves identically in every process and catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_unique_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a uniquely named folder under ``parent``, which defaults to the shared folder."""
    folder = qualify_path(
        spark, f"{parent or shared_folder(spark)}/{unique_name(label)}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    _owned_folders.add(folder)
    return folder


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it does not exist, without taking the ownership needed to delete it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def is_owned_path(path: str) -> bool:
    """Return whether ``path`` is, or is inside, a folder owned by this process."""
    parts = path.split("/")
    ancestors = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
    return ".." not in parts and not _owned_folders.isdisjoint(ancestors)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this process owns it. Return True if the path no longer exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if is_owned_path(path):
        fs.delete(hadoop_path, True)
    if fs.exists(hadoop_path):
        log.warning("%s is no longer needed and can be deleted", path)
        return False
    _owned_folders.discard(path)
    return True


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def renames_atomically(path: str) -> bool:
    """Return whether a qualified path's file system supports atomic rename without overwrite."""
    return path.partition(":")[0] in _ATOMIC_SCHEMES


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not exist.

    An unowned path cannot be moved into an owned folder, where ``discard`` could delete it.
    """
    if is_owned_path(target) and not is_owned_path(path):
        raise PermissionError(f"{path} was not made by this process")
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file at ``path``, which must not exist."""
    with scratch_folder(spark, "_draft", posixpath.dirname(path)) as temp_folder:
        fs, temp_path = _resolve_hadoop_path(spark, f"{temp_folder}/text")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        rename(spark, f"{temp_folder}/text", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_rows(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read Parquet from ``folder``, or return an empty DataFrame if the folder does not exist."""
    if not exists(spark, folder):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder)


def write_rows(
    rows: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    options: Mapping[str, object] | None = None,
    **metrics: str,
) -> dict:
    """Write Snappy Parquet and return the row count and the SQL aggregates in ``metrics``.

    Metrics are observed during the write, so they need no second pass and retried tasks are counted
    once. Rows are appended unless ``replace`` is set; replacing an existing folder that this
    process does not own raises an error. ``options`` are passed to the Parquet writer.
    """
    mode = "append"
    if replace:
        mode = "overwrite" if is_owned_path(folder) else "errorifexists"
    exprs = [
        expr(f"{sql} AS {alias}")
        for alias, sql in {"rows": "count(*)", **metrics}.items()
    ]
    # The output committer publishes all task output under its attempt ID. With the default of 0,
    # that would include orphaned files left in the folder by a killed writer.
    attempt_conf = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    observation = Observation()
    rows.observe(observation, *exprs).write.options(
        **attempt_conf, **(options or {})
    ).parquet(
        folder, mode=mode, partitionBy=list(partition_by) or None, compression="snappy"
    )
    return observation.get


def save_table(rows: DataFrame, label: str, parent: str | None = None) -> DataFrame:
    """Materialize ``rows`` in a new folder and read them back.

    The result survives executor loss, truncates the lineage, and gives the optimizer its size.
    """
    spark = rows.sparkSession
    folder = create_unique_folder(spark, label, parent)
    rows.write.parquet(folder, mode="append", compression="snappy")
    return spark.read.schema(rows.schema).parquet(folder)


def save_table_with_metrics(
    rows: DataFrame, label: str, parent: str | None = None, **metrics: str
) -> tuple[DataFrame, dict]:
    """Like ``save_table``, but also return the metrics collected by ``write_rows``."""
    folder = create_unique_folder(rows.sparkSession, label, parent)
    stats = write_rows(rows, folder, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), stats


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder. This is cheaper than ``save_table``."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and delete it on exit."""
    folder = create_unique_folder(spark, label, parent)
    try:
        yield folder
    finally:
        discard(spark, folder)


@contextmanager
def bucketed_table(rows: DataFrame, buckets: int, *keys: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table bucketed by ``keys``, so joins on them skip its shuffle."""
    spark = rows.sparkSession
    name = unique_name("bucketed")
    with scratch_folder(spark, "bucketed") as folder:
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        writer.saveAsTable(f"default.{name}", "parquet", path=folder)
        try:
            yield spark.table(f"default.{name}")
        finally:
            spark.sql(f"DROP TABLE default.{name}")


@contextmanager
def scratch_table(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary folder and yield them as read back by ``spark``."""
    with scratch_folder(spark, label) as folder:
        rows.write.parquet(folder, mode="append", compression="snappy")
        yield read_rows(spark, rows.schema, folder)
