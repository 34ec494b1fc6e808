"""Change history analysis: row versions, column-level changes and sequence anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from lakewake.operators.changes import KNOWN_OPS
from lakewake.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_count,
)
from lakewake.operators.state import IS_LIVE, differing_columns
from lakewake.schemas import CHANGE_ORDER, EVENT_COLUMNS, POSITION


def _group_changes_by_id(
    changes: DataFrame, columns: Sequence[str] = ()
) -> OrderedGroups:
    """Group changes by id in the order they take effect, dropping duplicate messages."""
    selected_df = changes.select("id", "op", *CHANGE_ORDER, *columns)
    return OrderedGroups.of(selected_df, ["id"], CHANGE_ORDER).without_copies()


def row_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the id's next change."""
    return (
        _group_changes_by_id(changes, EVENT_COLUMNS)
        .scan(version_no=running_count(expr(IS_LIVE)), successor=next_row("ts_ms"))
        .rows.filter(IS_LIVE)
        .selectExpr(
            "id",
            *EVENT_COLUMNS,
            "version_no",
            "ts_ms AS valid_from_ms",
            "successor.ts_ms AS valid_to_ms",
            "successor IS NULL AS is_current",
        )
    )


def column_changes(changes: DataFrame) -> DataFrame:
    """Return the columns changed by each update, compared with the row's previous version."""
    return (
        _group_changes_by_id(changes, EVENT_COLUMNS)
        .scan(old=previous_row("op", *EVENT_COLUMNS))
        .rows.filter("op = 'u' AND old IS NOT NULL AND old.op IS DISTINCT FROM 'd'")
        .withColumn("new", struct(*EVENT_COLUMNS))
        .select(
            *POSITION,
            "id",
            "ts_ms",
            differing_columns("old", "new").alias("changed_columns"),
            expr("old.price AS old_price"),
            expr("new.price AS new_price"),
        )
    )


def sequence_anomalies(changes: DataFrame) -> DataFrame:
    """Return invalid or out-of-sequence changes, each with the first rule it violates."""
    anomaly_expr = f"""
        CASE WHEN (op IN {KNOWN_OPS}) IS NOT TRUE THEN 'unknown_op'
             WHEN ts_ms IS NULL THEN 'no_timestamp'
             WHEN prior IS NULL THEN if(op IN ('u', 'd'), 'no_insert', NULL)
             WHEN prior.op = 'd' THEN 'after_delete'
             WHEN op = 'c' THEN 'repeated_insert'
             WHEN prior.kafka_partition = kafka_partition AND prior.kafka_offset > kafka_offset
                  THEN 'offset_reversed' END AS anomaly
    """
    return (
        _group_changes_by_id(changes)
        .scan(prior=previous_row("op", *POSITION))
        .rows.selectExpr(*POSITION, "id", anomaly_expr)
        .filter("anomaly IS NOT NULL")
    )
