"""A small synthetic test dataset with deliberately corrupt bytes and malformed text.

Values are sampled from short lists, so ties, duplicates and hot keys are common: one id, user,
product, session, slot and partition each account for about a third of their table.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakewake.sources.tables import TABLE_SCHEMAS
from tests.support import wire
from tests.support.expected import to_epoch_micros
from tests.support.rows import make_message, registry_entries

_DAYS = [datetime(2024, 2, day) for day in (14, 15, 27, 28)] + [datetime(2024, 3, 1)]
_EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 27, 23, 59, 59, 999999),
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2042, 11, 19, 8, 53, 20, 3),
]
_EDGE_CASE_TEXTS = [None, "", " ", "null", 'a "b", c\\', "é🛒", "é", "x" * 1500]
_PRICES = [None, "0.00", "0.03", "-8.12", "19.99", "250.00", "99999999.99"]
_PARTITIONS = [0, 1, 2, 9]

_CSV_CELLS = [
    (
        [
            "2024-03-10 02:30:00 UTC",
            '"2024-02-29 23:59:59 UTC"',
            "1969-12-31 23:59:59 UTC",
        ],
        [
            "",
            "2023-02-29 00:00:00 UTC",
            "2024-03-01 24:00:00 UTC",
            "2024-3-1 1:00:00 UTC",
            "2024-03-01 10:00:00",
            " 2024-03-01 10:00:00 UTC",
            "0000-01-01 00:00:00 UTC",
        ],
    ),
    (["view", " Cart", "", '""', "null"], []),
    (
        ["7", " +8 ", "", '"9"', "-9223372036854775808"],
        ["9223372036854775808", " ", "1.0", "٣"],
    ),
    (["3400000000000000169", "007", ""], ["3.4E+18", "1_000", "+", "\t5"]),
    (["a.b", "back\\", '"back\\"', 'in"side', '"then"more"', " padded "], []),
    (
        ['"one, two"', '"the ""best"""', "é🛒", '"' + 'long ""cell"", ' * 400 + '"'],
        ['"open'],
    ),
    (
        ["1.005", "-8.125", "17", " 64.9 ", "5.", ".5", "", "99999999.994"],
        ["99999999.995", '"12,50"', "1e3", "NaN", "."],
    ),
    (["700000001", ""], ["null", "1 2"]),
    (["s1", "", '""', "s2,extra,cells"], []),
]


class _RandomDataGenerator(random.Random):
    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def mostly(self, common_values, rare_values):
        return self.choice(
            rare_values if rare_values and self.random() < 0.12 else common_values
        )

    def event(self) -> dict:
        event_time = self.choice(_DAYS) + timedelta(
            minutes=self.choice([0, 1, 30, 60, 61, 91, 150])
        )
        price = self.choice(_PRICES)
        return {
            "event_time": self.mostly([event_time], _EDGE_CASE_TIMES),
            "event_type": self.mostly(
                ["view", "view", "cart", "purchase"],
                ["remove_from_cart", "View", "", None],
            ),
            "product_id": self.hot(100, [None, -5, *range(95, 112)]),
            "category_id": self.choice([None, 1, 1, 1, 3400000000000000169]),
            "category_code": self.mostly(
                ["a.b.c", "a.b", "a", "b..c", ".a", "a."], _EDGE_CASE_TEXTS
            ),
            "brand": self.mostly(["acme", "Acme", "acme "], _EDGE_CASE_TEXTS),
            "price": price and Decimal(price),
            "user_id": self.hot(1, [None, *range(2, 40)]),
            "user_session": self.hot("busy", [None, "", "Busy", *map(str, range(120))]),
        }

    def change(self) -> dict:
        event = self.event()
        price = event["price"] if event["price"] is None else float(event["price"])
        captured_at = self.choice([*_DAYS, datetime(2024, 2, 26), datetime(2024, 3, 2)])
        return {
            "id": self.hot(1, range(2, 900)),
            **event,
            "price": self.mostly([price], [float("nan"), -0.0, 1.005, 2.675]),
            "op": self.mostly(["c", "c", "c", "u", "u", "d"], ["r", "D", "t", None]),
            "ts_ms": self.mostly(
                [to_epoch_micros(captured_at) // 1000 - self.randrange(2)], [None, -1]
            ),
        }

    def value(self) -> bytes | None:
        change = self.change()
        event_micros = change["event_time"] and to_epoch_micros(change["event_time"])
        record = {
            **change,
            "event_time": event_micros,
            "__op": change["op"],
            "__ts_ms": change["ts_ms"],
        }
        encoded = wire.encode_framed_record(7, record)
        edge_cases = [
            *(None, b"", encoded[:4], encoded[:5], encoded[:-3], b'{"id": 1}'),
            b"\x01" + encoded[1:],
            encoded + b"trailing",
            wire.header(7)
            + wire.encode_varint(1)
            + wire.encode_varint(2)
            + encoded[7:],
            wire.header(2**31 + 7) + encoded[5:],
            wire.encode_framed_record(9, record)[:-2],
            *(wire.encode_framed_record(schema_id, record) for schema_id in (3, 5, 9)),
        ]
        return encoded if self.random() < 0.7 else self.choice(edge_cases)


def _lake_events(rng: _RandomDataGenerator) -> list[dict]:
    offsets = {0: 0, 1: 2**32 - 40, 2: 5, 7: 0}
    rows = []
    for _ in range(1200):
        partition = rng.hot(0, list(offsets))
        offsets[partition] += rng.mostly([1], [2, 3, 140]) if partition else 1
        position = {"kafka_partition": partition, "kafka_offset": offsets[partition]}
        rows.append({**rng.change(), **position})
    return rows + rng.choices(rows, k=60) + [rows[3]] * 100


def _topic_messages(rng: _RandomDataGenerator, lake_rows: list[dict]) -> list[dict]:
    """Generate messages that partly overlap the lake, plus many small partitions not yet ingested."""
    offsets = {
        row["kafka_partition"]: row["kafka_offset"] - 40 for row in lake_rows[:1200]
    }
    rows = []
    for index in range(500):
        partition = 100 + index if index < 70 else rng.hot(0, _PARTITIONS)
        offsets[partition] = offsets.get(partition, -1) + rng.mostly([1], [2])
        sent_at = datetime(2024, 3, 6) + timedelta(
            hours=index // 3, seconds=rng.choice([0, 59, 60])
        )
        sent_at = rng.mostly([sent_at], [sent_at - timedelta(days=1)])
        key = rng.mostly([b"key"], [None, b""])
        value = rng.value()
        rows.append(
            make_message(
                offsets[partition], value, partition, msg_time=sent_at, msg_key=key
            )
        )
    return rows


def _dead_letters(rng: _RandomDataGenerator) -> list[dict]:
    key_value_pairs = [
        (rng.choice([None, b"", b"key"]), rng.value()) for _ in range(60)
    ]
    rows = []
    for offset in range(150):
        key, value = rng.hot(key_value_pairs[0], key_value_pairs)
        sent_at = rng.choice(_DAYS)
        rows.append(
            make_message(
                offset, value, rng.choice([0, 1]), msg_key=key, msg_time=sent_at
            )
        )
    return rows


def _change_envelopes(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for record_no in rng.sample(range(1000), 300):
        row_id = rng.mostly([rng.hot(1, range(2, 70))], [None, -(2**63), 2**63 - 1])
        before, after = (
            rng.mostly([{"id": row_id, **rng.event()}], [None, {"id": row_id}])
            for _ in range(2)
        )
        envelope = {
            "before": before,
            "after": after,
            "op": rng.mostly(["c", "u", "d"], ["r", "t", "C", None]),
            "ts_ms": rng.mostly([record_no], [None]),
            "lsn": rng.mostly(range(40), [None]),
            "tx_id": rng.mostly(range(6), [None]),
        }
        rows.append(
            {
                "record_no": record_no,
                "source_schema": rng.mostly(["public"], ["Public"]),
                "source_table": rng.mostly(["f_events"], ["f_events ", "other"]),
                "row_key": row_id,
                "envelope": rng.mostly([envelope], [None]),
            }
        )
    return rows


def _source_events(rng: _RandomDataGenerator, lake_rows: list[dict]) -> list[dict]:
    """Generate source rows: most match a lake change with the same id, and many repeat one event."""
    duplicate_event, rows_by_id = rng.event(), {}
    for change in lake_rows[:700]:
        price = next(
            (text for text in _PRICES if text and float(text) == change["price"]), None
        )
        rows_by_id[change["id"]] = {**change, "price": price and Decimal(price)}
    for row_id in range(850, 1100):
        rows_by_id[row_id] = {
            **rng.mostly([duplicate_event], [{}, rng.event()]),
            "id": row_id,
        }
    return list(rows_by_id.values())


def _csv_lines(rng: _RandomDataGenerator) -> list[dict]:
    """Generate CSV lines with numbering gaps. The first two batches after the saved offset are valid."""
    header = ",".join(TABLE_SCHEMAS["source_events"].names[1:])
    rows = [{"line_no": 0, "line_text": header}]
    for index in range(1, 500):
        allow_invalid = index > 140
        cells = [
            rng.mostly(valid, invalid if allow_invalid else [])
            for valid, invalid in _CSV_CELLS
        ]
        line = rng.mostly(
            [",".join(cells)],
            ["", header, ",".join(cells[:8])] if allow_invalid else [],
        )
        rows.append({"line_no": index + index // 30 * 1000, "line_text": line})
    return rng.sample(rows, len(rows))


def _update_requests(rng: _RandomDataGenerator, source_rows: list[dict]) -> list[dict]:
    max_price_id = next(
        row["id"] for row in source_rows if row.get("price") == Decimal(_PRICES[-1])
    )
    return [
        {
            "request_id": request_id,
            "id": rng.hot(max_price_id, [1, 1, 5000, *range(2, 40)]),
            "price_factor": Decimal(rng.randint(8500, 11500)) / 10000,
            "event_type": rng.choice(["view", "cart", "purchase"]),
        }
        for request_id in rng.sample(range(1000), 120)
    ]


def _slot_samples(rng: _RandomDataGenerator) -> list[dict]:
    lag_limit = 100 * 2**20
    lags = [
        -1,
        0,
        lag_limit,
        lag_limit + 1,
        10 * 2**30 - 2**19 - 1,
        10 * 2**30 - 2**19,
        2**45,
        2**55,
    ]
    rows = []
    for minute in range(240):
        current_lsn = 2**63 + rng.randrange(2**40)
        lsn_strings = [
            "%X/%x" % divmod(lsn, 2**32)
            for lsn in (current_lsn, current_lsn - rng.choice(lags))
        ]
        rows.append(
            {
                "slot_name": rng.hot("busy", ["a", "b", "A"]),
                "sampled_at": datetime(2024, 3, 10, 1) + timedelta(minutes=minute),
                "current_wal_lsn": rng.mostly(lsn_strings[:1], ["1/2/3", "G/1"]),
                "confirmed_flush_lsn": rng.mostly(
                    lsn_strings[1:], [None, "", "10/", "1/1 "]
                ),
            }
        )
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    lake_rows = _lake_events(rng)
    source_rows = _source_events(rng, lake_rows)
    backup_rows = [
        row | rng.mostly([{}], [{"brand": None}, {"brand": ""}])
        for row in source_rows[:300]
    ]
    return {
        "lake_events": lake_rows,
        "topic_messages": _topic_messages(rng, lake_rows),
        "dead_letters": _dead_letters(rng),
        "schema_registry": registry_entries(),
        "change_envelopes": _change_envelopes(rng),
        "source_events": source_rows,
        "source_backup": [*backup_rows, {"id": 2000}, {"id": 2001, **rng.event()}],
        "csv_lines": _csv_lines(rng),
        "load_progress": [{"id": 1, "last_offset": 20}],
        "update_requests": _update_requests(rng, source_rows),
        "slot_samples": _slot_samples(rng),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write one Parquet file per table to ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
