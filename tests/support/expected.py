"""Row-by-row reference implementation of the change feed logic in pure Python."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from json import loads

import pyarrow.parquet as pq

from lakewake.schemas import EVENT_COLUMNS
from tests.support import wire

EPOCH = datetime(1970, 1, 1)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def sum_prices(prices: Iterable[float | None]) -> Decimal:
    finite_prices = (
        price for price in prices if price is not None and math.isfinite(price)
    )
    return sum(
        (round_to_cents(Decimal(repr(price))) for price in finite_prices), Decimal(0)
    )


def position(row: dict) -> tuple[int, int]:
    return row["kafka_partition"], row["kafka_offset"]


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in key_columns)
        groups[key if len(key_columns) > 1 else key[0]].append(row)
    return groups


def dated(row: dict) -> dict:
    return {**row, "date": row["event_time"] and row["event_time"].date()}


def live(changes: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return -math.inf if row["ts_ms"] is None else row["ts_ms"], position(row)

    latest_changes = (
        max(rows, key=sort_key) for rows in group_rows(changes, "id").values()
    )
    return [row for row in latest_changes if row["op"] != "d"]


def decode_lake_row(message: dict, schemas: dict[int, str]) -> dict | None:
    schema = schemas.get(wire.schema_id(message["msg_value"]))
    record = schema and wire.decode(schema, message["msg_value"][5:])
    if not record:
        return None
    row = {column: record.get(column) for column in ("id", *EVENT_COLUMNS)}
    if row["event_time"] is not None:
        row["event_time"] = EPOCH + timedelta(microseconds=row["event_time"])
    row.update(op=record.get("__op"), ts_ms=record.get("__ts_ms"))
    row["kafka_partition"], row["kafka_offset"] = position(message)
    return dated(row)


def parse_csv_event(line: str) -> dict | str:
    """Parse a CSV line into an event, or return the rejection reason if it is invalid."""
    cells = next(csv.reader([line]), [])
    if len(cells) < len(EVENT_COLUMNS):
        return "too_few_cells"
    event = dict(zip(EVENT_COLUMNS, cells, strict=False))
    try:
        event_time = datetime.strptime(cells[0], "%Y-%m-%d %H:%M:%S UTC")
    except ValueError:
        return "event_time"
    if f"{event_time} UTC" != cells[0]:
        return "event_time"
    event["event_time"] = event_time
    for column in ("product_id", "category_id", "price", "user_id"):
        trimmed = event[column].strip(" ")
        if not event[column]:
            event[column] = None
        elif column == "price" and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)", trimmed, re.ASCII
        ):
            event[column] = round_to_cents(Decimal(trimmed))
            if abs(event[column]) >= 10**8:
                return column
        elif (
            re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII)
            and -(2**63) <= int(trimmed) < 2**63
        ):
            event[column] = int(trimmed)
        else:
            return column
    return event


class Dataset:
    """The tables in a data directory, loaded as lists of dictionaries."""

    def __init__(self, folder: str):
        self.folder = folder
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    def schemas(self, subject: str | None = None) -> dict[int, str]:
        return {
            entry["schema_id"]: loads(entry["response"])["schema"]
            for entry in self.table("schema_registry")
            if subject in (None, entry["subject"])
        }

    @cached_property
    def messages(self) -> list[dict]:
        """Topic messages with their ``route`` and, if routed to the lake, their decoded ``row``."""
        pinned_schemas = {7: self.schemas()[7]}
        routed_messages = []
        for message in self.table("topic_messages"):
            row = decode_lake_row(message, pinned_schemas)
            routes_by_schema_id = {
                None: "unreadable",
                7: "lake" if row else "undecodable",
            }
            route = routes_by_schema_id.get(wire.schema_id(message["msg_value"]), "dlq")
            routed_messages.append({**message, "route": route, "row": row})
        return routed_messages

    @cached_property
    def pending(self) -> list[dict]:
        max_ingested_offsets = dict(sorted(map(position, self.table("lake_events"))))
        return [
            message
            for message in self.messages
            if message["kafka_offset"]
            > max_ingested_offsets.get(message["kafka_partition"], -1)
        ]

    @cached_property
    def live_rows(self) -> list[dict]:
        return live(self.table("lake_events"))

    def csv_rows(self, after_line: int = 0, first_id: int = 1) -> list[dict]:
        lines = sorted(self.table("csv_lines"), key=lambda line: line["line_no"])
        parsed = (
            parse_csv_event(line["line_text"])
            for line in lines
            if line["line_no"] > after_line
        )
        events = (event for event in parsed if isinstance(event, dict))
        return [
            {"id": row_id, **event} for row_id, event in enumerate(events, first_id)
        ]
