"""Offset checkpointing and the writer lease for jobs that ingest a topic into a lake."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from lakewake import storage
from lakewake.operators.offsets import OffsetRange, next_offsets
from lakewake.sources.journal import ConcurrentChange
from lakewake.sources.lake import LakeTable

log = logging.getLogger(__name__)

DEFAULT_LEASE_SECONDS = 3600


class RunInProgress(RuntimeError):
    """Another job still holds the lease."""


class Progress:
    """One job's view of the checkpoint shared by all jobs that write to ``lake``.

    The checkpoint is stored with the lake. It tracks the committed offsets (``reached``), the upper
    bound of offsets that may have been written (``touched``), and the lease holder. Opening it
    raises RunInProgress if a job other than ``holder`` holds the lease. Updates fail once another
    job has written to the checkpoint.
    """

    def __init__(self, lake: LakeTable, holder: str, lease_seconds: float):
        self._lake = lake
        self._holder = holder
        self._lease_seconds = lease_seconds
        self._journal = lake.ingest_journal()
        if (
            self.notes.get("lease_until", 0) > time.time()
            and self.notes["holder"] != holder
        ):
            raise RunInProgress(
                f"{self.notes['holder']} is still writing to {lake.location}"
            )
        if self.notes.get("holder") != holder and not storage.renames_atomically(
            lake.location
        ):
            log.warning("overlapping runs cannot be ruled out in %s", lake.location)

    @property
    def notes(self) -> dict:
        return self._journal.entry

    def reached(self) -> dict[int, int]:
        """Return the offsets to resume from.

        Only a missing or empty lake starts from the beginning; errors propagate. The checkpoint
        avoids a scan and also covers bad messages at the end of a partition. If the lake has rows
        that were not written by an ingest job, its maximum offsets are merged in too.
        """
        committed = dict(self.notes.get("reached", []))
        if self.notes.get("covers_lake") or not (
            self._lake.exists() or self._lake.has_folder()
        ):
            return committed
        self._lake.create()
        self._lake.discover()
        return _merge_max_offsets(committed, next_offsets(self._lake.read()))

    def may_be_stored(self, offsets: OffsetRange) -> bool:
        """Return whether any job has started writing messages in this offset range."""
        touched = dict(self.notes.get("touched", []))
        return any(
            start < touched.get(partition, start)
            for partition, start, _ in offsets.bounds()
        )

    def claim(
        self, reached: Mapping[int, int], end_offsets: Mapping[int, int], **notes
    ) -> None:
        """Acquire or renew the lease. Call before writing any messages below ``end_offsets``."""
        self._journal.amend(
            **notes,
            reached=self._raised("reached", reached),
            touched=self._raised("touched", _merge_max_offsets(reached, end_offsets)),
            covers_lake=True,
            holder=self._holder,
            lease_until=time.time() + self._lease_seconds,
        )

    def advance(self, reached: Mapping[int, int], **notes) -> None:
        self._journal.amend(**notes, reached=self._raised("reached", reached))

    def release(self) -> None:
        with suppress(ConcurrentChange):
            self._journal.amend(lease_until=0)

    def _raised(self, key: str, offsets: Mapping[int, int]) -> list[tuple[int, int]]:
        return sorted(
            _merge_max_offsets(dict(self.notes.get(key, [])), offsets).items()
        )


@contextmanager
def ingest_paused(lake: LakeTable) -> Iterator[None]:
    """Hold the lease for the duration of the block so that no ingest job writes to the lake.

    Resume offsets are checkpointed first, as the block may remove the rows with the highest offsets.
    """
    checkpoint = Progress(lake, storage.unique_name("upkeep"), DEFAULT_LEASE_SECONDS)
    checkpoint.claim(checkpoint.reached(), {})
    try:
        yield
    finally:
        checkpoint.release()


def _merge_max_offsets(
    left: Mapping[int, int], right: Mapping[int, int]
) -> dict[int, int]:
    return dict(sorted([*left.items(), *right.items()]))
