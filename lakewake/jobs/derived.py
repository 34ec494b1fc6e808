"""Derived tables maintained incrementally from the change feed, without rescanning the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructType

from lakewake.functions.money import MONEY_TYPE, sum_money
from lakewake.functions.times import timestamp_to_date
from lakewake.operators.state import IS_LIVE, latest_changes
from lakewake.schemas import CHANGE_ORDER, DATED_LAKE_ROW, LAKE_ROW, build_schema
from lakewake.sources.versioned import KeyedTable, Upserts, VersionedTables


class CurrentState:
    """The materialized current state of the source table.

    Deletes are retained as tombstones, so that an older, late-arriving change cannot restore a
    deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._changes = KeyedTable(spark, folder, LAKE_ROW, ["id"], CHANGE_ORDER)

    def read(self) -> DataFrame:
        return self._changes.read().filter(IS_LIVE)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply inserts, updates and deletes in one commit. Stale changes have no effect."""
        self._changes.merge(latest_changes(changes.select(*LAKE_ROW.names)), batch_id)


_GROUP_KEYS = ("date", "event_type")
_CONTRIBUTION_SCHEMA = StructType(
    [
        DATED_LAKE_ROW[name]
        for name in ("id", *CHANGE_ORDER, "op", *_GROUP_KEYS, "price")
    ]
)
_TOTALS_SCHEMA = build_schema(
    date=DateType(),
    event_type=StringType(),
    events=LongType(),
    amount=DecimalType(20, 2),
)


class DailyTotals:
    """The count and total price of current rows, per date and event type.

    Messages have no before image, so each id's latest contribution is stored alongside the totals.
    A change retracts that contribution and adds its own.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = VersionedTables(
            spark, folder, {"totals": _TOTALS_SCHEMA, "counted": _CONTRIBUTION_SCHEMA}
        )
        self._counted = Upserts("counted", ["id"], CHANGE_ORDER)

    def read(self) -> DataFrame:
        return self._tables.read("totals")

    def apply(self, changes: DataFrame) -> None:
        """Apply ``changes`` to the totals in one commit. Stale changes have no effect."""
        contributions = changes.withColumn(
            "date", timestamp_to_date("event_time")
        ).select(*_CONTRIBUTION_SCHEMA.names)
        with self._tables.transaction() as txn:
            committed_version = self._tables.current()
            incoming_df = self._counted.merge(txn, latest_changes(contributions))
            existing_df = self._counted.read(
                committed_version, only=incoming_df.select("id")
            )
            totals = (
                txn.read("totals")
                .unionByName(_compute_deltas(incoming_df, existing_df))
                .groupBy(*_GROUP_KEYS)
                .agg(
                    expr("sum(events) events"),
                    expr(f"CAST(sum(amount) AS {MONEY_TYPE}) amount"),
                )
                .filter("events > 0")
            )
            txn.replace("totals", totals)


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the net change per group: incoming contributions minus the ones they replace."""

    def to_signed_contributions(df: DataFrame, alias: str, sign: int) -> DataFrame:
        contribution = (
            f"struct({sign} AS sign, op, {', '.join(_GROUP_KEYS)}, price) AS {alias}"
        )
        return df.selectExpr(
            "id", contribution, f"struct({', '.join(CHANGE_ORDER)}) AS {alias}_rank"
        )

    return (
        to_signed_contributions(incoming_df, "new", 1)
        .join(to_signed_contributions(existing_df, "old", -1), "id", "left")
        .filter("old IS NULL OR new_rank > old_rank")
        .selectExpr("inline(array_compact(array(new, old)))")
        .filter(IS_LIVE)
        .groupBy(*_GROUP_KEYS)
        .agg(expr("sum(sign) AS events"), sum_money("sign * price").alias("amount"))
    )
