"""Input tables and an isolated output folder for a single plan run."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.jobs.ingest import Outputs
from lakewake.sources.lake import DEFAULT_DATABASE, LakeTable
from lakewake.sources.registry import TableRegistry
from lakewake.sources.source_store import SourceStore
from lakewake.sources.tables import read_table, table_path


class Workspace:
    """A dedicated folder and database that isolate a plan run from other runs.

    Creates a new folder unless an existing one is passed to resume an earlier run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, label: str, folder: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder or storage.create_unique_folder(spark, label)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        return storage.save_table(rows, name, self.folder)

    @cached_property
    def registry(self) -> TableRegistry:
        return TableRegistry(self.table("schema_registry"))

    @cached_property
    def source(self) -> SourceStore:
        return SourceStore(self.spark, self.path("source"))

    @cached_property
    def lake(self) -> LakeTable:
        database = f"{DEFAULT_DATABASE}_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        return LakeTable(self.spark, self.path("warehouse"), database)

    @cached_property
    def outputs(self) -> Outputs:
        return Outputs.under(self.folder, self.lake)

    def clone_source(self, events: bool = True, progress: bool = True) -> SourceStore:
        """Initialize the source store from the previously loaded rows, saved offset, or both."""
        self.source.clone_tables(
            events=table_path(self.data_dir, "source_events") if events else None,
            progress=table_path(self.data_dir, "load_progress") if progress else None,
        )
        return self.source

    def import_lake(self) -> LakeTable:
        """Create this workspace's lake table and populate it with the previously ingested rows."""
        self.lake.create()
        self.lake.append(self.table("lake_events"))
        return self.lake
