"""Lake maintenance jobs: compaction, retention, and purging the history of deleted rows.

Files written by another process are never deleted. They are moved out of readers' view, and each
job returns the folders where such files still await manual cleanup. A job holds the ingest lease
while it modifies the lake, and fails if an ingest job already holds it.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    pmod,
    struct,
)

from lakewake import storage
from lakewake.jobs.progress import ingest_paused
from lakewake.operators.skew import has_hot_groups, salted_join
from lakewake.operators.state import latest_changes
from lakewake.schemas import CHANGE_ORDER, POSITION
from lakewake.small_tables import collect_bounded, create_local_df
from lakewake.sources.lake import Day, LakeTable

log = logging.getLogger(__name__)

DEFAULT_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class MaintenanceResult:
    """The date partitions a job changed (or would change in a dry run) and any leftover folders."""

    days: list[Day]
    leftover_folders: list[str]


class PartitionStats(NamedTuple):
    day: Day
    rows: int
    messages: int
    files: int


def collect_partition_stats(
    lake: LakeTable, since: date | None = None
) -> list[PartitionStats]:
    """Count rows, distinct messages and data files per date, starting at ``since`` if given."""
    df = lake.read().select("date", *POSITION, "_metadata.file_name")
    if since:
        df = df.filter(col("date") >= since)
    stats_df = df.groupBy(expr("string(date)")).agg(
        count("*"), count_distinct(*POSITION), count_distinct("file_name")
    )
    return [PartitionStats(*row) for row in collect_bounded(stats_df, "dates")]


def compact(
    lake: LakeTable,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    since: date | None = None,
) -> MaintenanceResult:
    """Rewrite the date partitions that contain duplicate messages or too many files."""
    target_file_counts = {}
    for stats in collect_partition_stats(lake, since):
        num_files = min(stats.files, math.ceil(stats.messages / rows_per_file))
        if num_files < stats.files or stats.messages < stats.rows:
            target_file_counts[stats.day] = num_files
    with ingest_paused(lake):
        lake.replace_days(
            target_file_counts,
            lambda df: _deduplicate_and_repartition(df, target_file_counts),
        )
    return _log_and_build_result("compacted", list(target_file_counts), lake)


def _deduplicate_and_repartition(
    df: DataFrame, file_counts: Mapping[Day, int]
) -> DataFrame:
    """Deduplicate messages and sort them by position, with one task per output file.

    A single shuffle both assigns rows to files and co-locates duplicates. A separate deduplication
    shuffle runs first only if a message has enough duplicates to cause skew.
    """
    if has_hot_groups(df, POSITION):
        df = df.distinct()
    first_file_ids = accumulate(file_counts.values(), initial=0)
    targets_df = create_local_df(
        df.sparkSession,
        zip(file_counts, file_counts.values(), first_file_ids, strict=False),
        "_day string, _files int, _first_file int",
    )
    file_id = col("_first_file") + pmod(F.hash(*POSITION), "_files")
    position = struct(*POSITION)
    prev_position = lag(position).over(
        Window.partitionBy("date", "_file").orderBy(*POSITION)
    )
    return (
        df.join(broadcast(targets_df), expr("date <=> date(_day)"))
        .select(*df.columns, file_id.alias("_file"))
        .repartitionById(sum(file_counts.values()), "_file")
        .withColumn("_copy", prev_position.eqNullSafe(position))
        .filter("NOT _copy")
    )


def drop_expired(
    lake: LakeTable, keep_from: date, dry_run: bool = False
) -> MaintenanceResult:
    """Drop partitions before ``keep_from`` without rewriting files. The null partition is kept."""
    days_df = create_local_df(lake.spark, [(day,) for day in lake.days()], "day string")
    expired_df = days_df.filter(expr("date(day)") < keep_from)
    expired_days = [day for (day,) in collect_bounded(expired_df, "dates")]
    if dry_run:
        return _log_and_build_result("would drop", expired_days, lake)
    with ingest_paused(lake):
        lake.drop_days(expired_days)
    return _log_and_build_result("dropped", expired_days, lake)


def purge_deleted(lake: LakeTable) -> MaintenanceResult:
    """Purge all rows of each deleted id except its tombstone, rewriting only affected partitions.

    The tombstone is kept so that readers still see the delete and an interrupted purge can resume.
    """
    position_expr = f"struct({', '.join(POSITION)})"
    purge_condition = f"{position_expr} <> deleted_at"
    with storage.scratch_folder(lake.spark, "purge") as scratch_dir:
        latest_df = latest_changes(lake.read().select("id", "op", *CHANGE_ORDER))
        deletes_df = latest_df.filter("op = 'd'").selectExpr(
            "id", f"{position_expr} AS deleted_at"
        )
        deletes_df = storage.save_table(deletes_df, "deletes", scratch_dir)

        def drop_purged_rows(df: DataFrame) -> DataFrame:
            joined_df = salted_join(df, deletes_df, ["id"], "left")
            return joined_df.filter(f"({purge_condition}) IS NOT TRUE").hint(
                "rebalance", "date"
            )

        purge_df = salted_join(
            lake.read().select("id", "date", *POSITION), deletes_df, ["id"]
        ).filter(purge_condition)
        affected_days_df = purge_df.select("date").distinct().selectExpr("string(date)")
        days = [day for (day,) in collect_bounded(affected_days_df, "dates")]
        with ingest_paused(lake):
            lake.replace_days(days, drop_purged_rows)
    return _log_and_build_result("purged", days, lake)


def _log_and_build_result(
    action: str, days: list[Day], lake: LakeTable
) -> MaintenanceResult:
    log.info("%s %d dates: %s", action, len(days), sorted(days, key=str))
    return MaintenanceResult(days, lake.retired_folders())
