"""The scheduled job that ingests new messages from the topic into the lake exactly once.

A run claims a fixed offset range in the lake's checkpoint, retrieves and validates the messages,
then creates and populates the table. An interrupted run leaves its claim in place. The next run
resumes the same range and deduplicates every write against the existing outputs.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewake import storage
from lakewake.concurrency import run_concurrently
from lakewake.feed import SHOP_EVENTS, Feed
from lakewake.functions.avro import supported_schemas
from lakewake.jobs.progress import DEFAULT_LEASE_SECONDS, Progress
from lakewake.operators.messages import (
    DEAD_LETTER,
    LAKE,
    UNDECODABLE,
    UNREADABLE,
    VALID,
    decode_frames,
    lake_rows,
    route_by_header,
    undecodable_messages,
)
from lakewake.operators.offsets import OffsetRange, exclude_stored_offsets
from lakewake.schemas import POSITION
from lakewake.sources.lake import Day, LakeTable, compute_partition_stats
from lakewake.sources.registry import Registry
from lakewake.sources.rejects import RejectLog
from lakewake.sources.staging import RouteCounts, Staging
from lakewake.sources.topics import Topic, TopicSink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """The three sinks that a message can be routed to."""

    lake: LakeTable
    dead_letters: RejectLog
    quarantine: RejectLog

    @classmethod
    def under(
        cls, folder: str, lake: LakeTable, dead_letter_topic: TopicSink | None = None
    ) -> Outputs:
        return cls(
            lake,
            RejectLog(lake.spark, f"{folder}/dead_letters", dead_letter_topic),
            RejectLog(lake.spark, f"{folder}/quarantine"),
        )

    def stored_positions(self) -> DataFrame:
        """Return the topic position and ``route`` of every message in the outputs."""
        lake_df = self.lake.read().select(*POSITION, lit(LAKE).alias("route"))
        rejected_df = self.dead_letters.read().union(self.quarantine.read())
        return lake_df.union(rejected_df.select(*POSITION, "reason"))


@dataclass(frozen=True)
class Landing:
    """Counts of written and undecodable messages, and the date partitions written to."""

    landed: int = 0
    undecodable: int = 0
    days: list[Day] = field(default_factory=list, repr=False)


@dataclass(frozen=True)
class RunReport:
    """Metrics for a run, with step durations in ``seconds``. A copy is saved in the journal."""

    run_no: int
    offsets: OffsetRange = field(repr=False)
    routes: RouteCounts
    landing: Landing
    seconds: dict[str, float]
    # Staging folders from other processes' interrupted runs, which need manual cleanup.
    leftover_folders: list[str] = field(default_factory=list)

    @property
    def already_landed(self) -> int:
        return self.routes.valid_count - self.landing.undecodable - self.landing.landed

    @property
    def bad(self) -> int:
        return (
            self.routes.dlq_count
            + self.routes.unreadable_count
            + self.landing.undecodable
        )


def retrieve(topic: Topic, offsets: OffsetRange, staging: Staging) -> int:
    """Copy an offset range to raw staging without validation and return the message count."""
    count = staging.write_raw(topic.read(offsets))
    log.info("staged %d messages", count)
    return count


def get_accepted_schemas(registry: Registry, feed: Feed) -> dict[int, str]:
    """Fetch the currently registered writer schemas that the feed accepts."""
    versions = registry.versions(feed.value_subject) if feed.every_version else {}
    return supported_schemas(versions) | registry.schemas(feed.value_schema_id)


def validate(
    raw: DataFrame,
    staging: Staging,
    outputs: Outputs,
    accepted_ids: Collection[int],
    dedup_range: OffsetRange | None = None,
) -> RouteCounts:
    """Stage messages with an accepted schema id, and dead-letter or quarantine the rest.

    ``dedup_range`` covers offsets that may already have been written. Messages in that range are
    skipped if they already exist in the outputs.
    """
    counts = staging.write_routed(route_by_header(raw, *accepted_ids))
    reject_routes = [
        (DEAD_LETTER, counts.dlq_count, outputs.dead_letters),
        (UNREADABLE, counts.unreadable_count, outputs.quarantine),
    ]
    reject_writes = (
        partial(sink.append, staging.routed(route), route, dedup_range)
        for route, count, sink in reject_routes
        if count
    )
    run_concurrently(staging.spark, *reject_writes)
    log.info("validated: %s", counts)
    return counts


def populate(
    staging: Staging,
    writer_schemas: Mapping[int, str],
    outputs: Outputs,
    dedup_range: OffsetRange | None = None,
) -> Landing:
    """Decode the staged valid messages, write them to the lake and quarantine decode failures.

    Each payload is decoded once. The caller must register the written date partitions.
    """
    lake = outputs.lake
    decoded_df = decode_frames(
        staging.routed(VALID), writer_schemas, lake.added_columns()
    )
    staged_df, undecodable_count = staging.write_decoded(decoded_df)
    rows = lake_rows(staged_df)
    if dedup_range:
        # A message always decodes to the same date, so only these partitions can hold duplicates.
        # Register them first, in case an interrupted run wrote files there.
        days = compute_partition_stats(rows).days
        lake.register(days)
        rows = exclude_stored_offsets(rows, dedup_range.select(lake.read(days)))

    writes = [partial(lake.write_files, rows)]
    if undecodable_count:
        undecodable_df = undecodable_messages(staged_df)
        writes.append(
            partial(outputs.quarantine.append, undecodable_df, UNDECODABLE, dedup_range)
        )
    write_stats, *_ = run_concurrently(staging.spark, *writes)
    return Landing(write_stats.rows, undecodable_count, write_stats.days)


@dataclass(frozen=True)
class IngestJob:
    """Batch ingest job. Call ``run`` from any scheduler.

    Staging data is stored in ``folder``, and the checkpoint is stored with the lake.

    A run is rejected while another run or a stream is writing to the lake. A killed run blocks
    later runs until ``lease_seconds`` after its last step began, so the lease must be longer than
    any single step.
    """

    topic: Topic
    registry: Registry
    outputs: Outputs
    folder: str
    feed: Feed = SHOP_EVENTS
    lease_seconds: float = DEFAULT_LEASE_SECONDS

    def run(self) -> RunReport:
        """Resume an interrupted run if there is one; otherwise ingest the topic's new messages."""
        return IngestRun(self).complete()

    def run_every(self, seconds: float, triggers: int) -> list[RunReport]:
        """Run ``triggers`` times at an interval of ``seconds``. An overrun delays the next run."""
        reports, next_run_at = [], time.monotonic()
        for _ in range(triggers):
            time.sleep(max(next_run_at - time.monotonic(), 0))
            next_run_at = time.monotonic() + seconds
            reports.append(self.run())
        return reports

    def backfill(self) -> RunReport:
        """Reprocess the topic from the earliest offsets, writing only the missing messages."""
        run = IngestRun(self, from_earliest=True)
        if run.resumed:
            run.complete()
            run = IngestRun(self, from_earliest=True)
        return run.complete()


class IngestRun:
    """A single job run. The constructor claims the offsets; step methods are in execution order."""

    def __init__(self, job: IngestJob, from_earliest: bool = False):
        self._job = job
        self._lake = job.outputs.lake
        self._progress = Progress(
            self._lake, storage.unique_name("run"), job.lease_seconds
        )
        saved_state = self._progress.notes

        self.resumed = bool(saved_state.get("open_range"))
        self.run_no = saved_state.get("run_no", 0) + (not self.resumed)
        if self.resumed:
            self._reached = self._progress.reached()
            self.offsets = OffsetRange.from_json(saved_state["open_range"])
        else:
            bounds = run_concurrently(
                self._lake.spark, self._progress.reached, job.topic.end_offsets
            )
            self._reached, end_offsets = bounds
            self.offsets = OffsetRange(
                {} if from_earliest else self._reached, end_offsets
            )
        self._rereads = from_earliest or self._progress.may_be_stored(self.offsets)
        self._writers: dict[int, str] = {}
        self._guard: OffsetRange | None = None

        self._staging = Staging.create(self._lake.spark, f"{job.folder}/staging")
        prior_staging = [
            Staging(self._lake.spark, folder)
            for folder in saved_state.get("staging", [])
        ]
        self._all_staging = [*prior_staging, self._staging]
        self._raw = next(
            (staging for staging in prior_staging if staging.has_raw()), None
        )
        self._routes = RouteCounts()
        self._landing = Landing()
        self._seconds: dict[str, float] = {}
        self._claim()

    def complete(self) -> RunReport:
        steps = [self.retrieve, self.validate, self.create_table, self.populate]
        try:
            for step in steps if self.offsets.bounds() else [self.create_table]:
                start_time = time.monotonic()
                step()
                self._seconds[step.__name__] = round(time.monotonic() - start_time, 3)
            return self.finish()
        except Exception:
            self._progress.release()
            raise

    def retrieve(self) -> None:
        if self._raw is None:
            retrieve(self._job.topic, self.offsets, self._staging)
            self._raw = self._staging

    def validate(self) -> None:
        self._claim()
        job, raw = self._job, self._raw.raw()
        if self._rereads:
            self._guard = OffsetRange.spanning(raw)
        self._writers = get_accepted_schemas(job.registry, job.feed)
        self._routes = validate(
            raw, self._staging, job.outputs, self._writers, self._guard
        )

    def create_table(self) -> None:
        self._lake.create()

    def populate(self) -> None:
        self._claim()
        self._landing = populate(
            self._staging, self._writers, self._job.outputs, self._guard
        )

    def finish(self) -> RunReport:
        """Register the new files, commit the offsets, and only then clean up staging."""
        self._lake.register(self._landing.days)
        report = RunReport(
            self.run_no, self.offsets, self._routes, self._landing, self._seconds
        )
        final_state = {"open_range": None, "staging": [], "lease_until": 0}
        self._progress.advance(
            self.offsets.following(), last_run=asdict(report), **final_state
        )
        report.leftover_folders.extend(
            staging.folder for staging in self._all_staging if not staging.clear()
        )
        log.info(
            "%s: %d already landed, %d bad", report, report.already_landed, report.bad
        )
        return report

    def _claim(self) -> None:
        """Acquire or renew the lease. Fails if another job has taken it over."""
        self._progress.claim(
            self._reached,
            self.offsets.end,
            run_no=self.run_no,
            open_range=asdict(self.offsets),
            staging=[staging.folder for staging in self._all_staging],
        )
