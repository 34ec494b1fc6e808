"""Derive the current table state from the append-only change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from lakewake.schemas import CHANGE_ORDER, EVENT_COLUMNS

# A row is live after any change other than a delete, including one with an unknown op.
IS_LIVE = "op IS DISTINCT FROM 'd'"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _latest"
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(latest).selectExpr(*columns)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, including deletes."""
    return latest_per_key(changes, ["id"], CHANGE_ORDER)


def live_rows(changes: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Return ``id`` and ``columns`` (all by default) for the current rows matching ``where``.

    The SQL predicate cannot be applied first, because a change that fails it still supersedes
    older ones. Such changes are shuffled as tombstones, without their data columns.
    """
    columns = columns or [name for name in changes.columns if name != "id"]
    row_sql = f"CASE WHEN {IS_LIVE} AND ({where}) THEN struct({', '.join(columns)}) END"
    latest = expr(f"max_by({row_sql}, struct({', '.join(CHANGE_ORDER)})) AS _latest")
    return (
        changes.groupBy("id")
        .agg(latest)
        .filter("_latest IS NOT NULL")
        .select("id", "_latest.*")
    )


def with_lake_price(source: DataFrame) -> DataFrame:
    """Cast the source's decimal price to the nearest double, matching the feed."""
    return source.withColumn("price", expr("CAST(price AS DOUBLE)"))


def differing_columns(left: str, right: str) -> Column:
    """Return the comma-separated event columns that differ between two structs (null-safe)."""
    diff_exprs = (
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')"
        for name in EVENT_COLUMNS
    )
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def restore(
    backup: DataFrame, changes: DataFrame, backup_ms: int, until_ms: int
) -> DataFrame:
    """Roll a backup taken at ``backup_ms`` forward by the changes captured before ``until_ms``."""
    changes_to_replay = changes.filter(f"ts_ms >= {backup_ms} AND ts_ms < {until_ms}")
    # Backup rows have a null capture time, so any change to the same id supersedes them.
    change_log = changes_to_replay.unionByName(
        with_lake_price(backup), allowMissingColumns=True
    )
    return live_rows(change_log, *EVENT_COLUMNS)


def reconcile(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ids whose source row differs from the state derived from ``changes``."""
    event = struct(*EVENT_COLUMNS)
    source_state = with_lake_price(source).select("id", event.alias("source"))
    lake_state = latest_changes(changes).select(
        "id", event.alias("lake"), expr(IS_LIVE).alias("live")
    )
    status_sql = """
        CASE WHEN lake IS NULL THEN 'never_landed'
             WHEN source IS NULL THEN if(live, 'not_in_source', NULL)
             WHEN NOT live THEN 'deleted_in_lake'
             WHEN differing <> '' THEN 'different' END
    """
    return (
        source_state.join(lake_state, "id", "full")
        .withColumn("differing", differing_columns("source", "lake"))
        .withColumn("status", expr(status_sql))
        .filter("status IS NOT NULL")
        .selectExpr(
            "id",
            "status",
            "if(status = 'different', differing, NULL) differing_columns",
        )
    )
