"""Durable job state as a commit log of numbered JSON files. The latest holds the current state."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from lakewake import storage

_ENTRIES_PER_FOLDER = 10_000


class ConcurrentChange(RuntimeError):
    """Raised when another writer modified the stored state after this job read it."""


class Journal:
    """A commit log in ``folder`` that loads its latest entry on construction.

    Adding an entry is a job's commit point. Commits use optimistic concurrency control: if two jobs
    start from the same entry, only one can write the next sequence number. This requires a file
    system such as HDFS, where renaming to an existing path fails atomically. On other file
    systems, run one job at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._number = self._newest_number()
        self.entry: dict = {}
        if self._number:
            self.entry = json.loads(storage.read_text(spark, self._file(self._number)))

    def add(self, entry: dict) -> None:
        entry_json = json.dumps(entry)
        try:
            storage.write_text(self._spark, self._file(self._number + 1), entry_json)
        except FileExistsError as error:
            raise ConcurrentChange(
                f"another job has written to {self._folder}"
            ) from error
        self._number += 1
        self.entry = json.loads(entry_json)

    def amend(self, **changes) -> None:
        """Commit a copy of the latest entry with ``changes`` applied."""
        self.add({**self.entry, **changes})

    def _file(self, seq_no: int) -> str:
        return f"{self._folder}/{seq_no // _ENTRIES_PER_FOLDER:08d}/{seq_no:012d}.json"

    def _newest_number(self) -> int:
        """Find the latest sequence number by exponential search, avoiding a directory listing.

        This relies on sequence numbers being contiguous.
        """

        def is_unused(seq_no: int) -> bool:
            return not storage.exists(self._spark, self._file(seq_no))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
