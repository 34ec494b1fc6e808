"""Helpers for building small DataFrames from dictionaries and comparing rows regardless of order."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewake.small_tables import create_local_df
from tests.support import wire

NOON = datetime(2024, 3, 1, 12)
NOON_MICROS = 1_709_294_400_000_000
DAY_MICROS = 86_400_000_000


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_message(
    offset: int, value: bytes | None, partition: int = 0, **overrides
) -> dict:
    return {
        "msg_key": b"key",
        "msg_value": value,
        "topic": "cdc.public.f_events",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "msg_time": NOON,
        "msg_time_type": 0,
        **overrides,
    }


def encode_insert(row_id: int, days_later: int = 0) -> bytes:
    event_time = NOON_MICROS + days_later * DAY_MICROS
    return wire.encode_framed_record(
        7, {"id": row_id, "event_time": event_time, "__op": "c", "__ts_ms": 1}
    )


def csv_line(user_id: int) -> str:
    return f"{NOON} UTC,view,1,2,a.b,acme,10.00,{user_id},session"


def change(offset: int, row_id: int, op: str | None = "c", **overrides) -> dict:
    return {
        "id": row_id,
        "event_time": NOON,
        "op": op,
        "ts_ms": offset,
        "kafka_partition": 0,
        "kafka_offset": offset,
        **overrides,
    }


def registry_entries() -> list[dict]:
    return [
        {
            "schema_id": schema_id,
            "subject": wire.SUBJECTS_BY_SCHEMA_ID[schema_id],
            "schema_version": schema_id,
            "response": json.dumps({"schema": schema}),
        }
        for schema_id, schema in wire.SCHEMAS.items()
    ]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task reading it fails its first attempt after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.coalesce(2).mapInArrow(fail_once, df.schema)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def plan_text(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def comparable(row: dict) -> tuple:
    return tuple(
        (name, "NaN" if isinstance(value, float) and math.isnan(value) else value)
        for name, value in sorted(row.items())
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual_counts = Counter(map(comparable, actual))
    expected_counts = Counter(map(comparable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus, such as {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
