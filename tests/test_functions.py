import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from lakewake.functions import avro, frames, times, wal
from lakewake.functions.money import sum_money
from lakewake.schemas import CSV_LINE
from lakewake.small_tables import create_local_df
from tests.support import expected, wire
from tests.support.rows import collect_dicts

ALL_TYPES_AVRO_SCHEMA = wire.record_schema(
    number="long",
    small=["null", "int"],
    text=["string", "null"],
    raw=["null", "bytes"],
    flag=["null", "boolean"],
    single="float",
    double=["null", "double"],
)
ALL_TYPES_DDL = "number bigint, small int, text string, raw binary, flag boolean, single float, double double"


def evaluate_expression(spark, data_type, inputs, expression):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def decoded(spark, payloads, schema=ALL_TYPES_AVRO_SCHEMA, columns=ALL_TYPES_DDL):
    record = avro.decode_record(
        lit(1), col("value"), {1: schema}, StructType.fromDDL(columns)
    )
    return evaluate_expression(spark, "binary", payloads, record)


def generate_random_records(count):
    rng = random.Random(1)
    return [
        {
            "number": rng.choice([0, -1, 2**63 - 1, -(2**63), 2 ** rng.randrange(63)]),
            "small": rng.choice([None, 63, 64, -64, -65, 2**31 - 1, -(2**31)]),
            "text": rng.choice([None, "", "é🛒", "long " * 40]),
            "raw": rng.choice([None, b"", rng.randbytes(3)]),
            "flag": rng.choice([None, True, False]),
            "single": rng.choice([0.5, -2.0]),
            "double": rng.choice([None, 0.0, float("inf"), rng.random()]),
        }
        for _ in range(count)
    ]


def test_header_requires_five_bytes_and_schema_id_is_unsigned(spark):
    values = [None, b"", b"\0\0\0\0", wire.header(7), b"\x01\x80\0\0\x07body"]
    schema_ids = evaluate_expression(
        spark, "binary", values, frames.extract_schema_id("value")
    )
    payloads = evaluate_expression(
        spark, "binary", values, frames.extract_payload("value")
    )
    assert schema_ids == [None, None, None, 7, 2**31 + 7]
    assert payloads == [None, None, None, b"", b"body"]


def test_avro_encoding_matches_reference_and_round_trips(spark):
    records = generate_random_records(500)
    fields = {name: col("value")[name] for name in records[0]}
    encode_expr = avro.encode_record(fields, ALL_TYPES_AVRO_SCHEMA)
    payloads = evaluate_expression(
        spark, f"struct<{ALL_TYPES_DDL}>", records, encode_expr
    )
    assert payloads == [
        wire.encode(ALL_TYPES_AVRO_SCHEMA, record) for record in records
    ]
    assert decoded(spark, payloads) == records


def test_jvm_decoder_distinguishes_corrupt_payload_from_all_null_record(
    spark, monkeypatch
):
    schema = wire.record_schema(small=["null", "int"], extra=["null", "string"])

    def fake_from_avro(payload, writer_schema, options):
        *fields, marker = json.loads(options["avroSchema"])["fields"]
        assert (
            options["mode"] == "PERMISSIVE"
            and fields == json.loads(writer_schema)["fields"]
        )
        columns = StructType.fromDDL("small int, extra string")
        record = avro.decode_record(lit(1), payload, {1: writer_schema}, columns)
        default = when(record.isNotNull(), marker["default"]).alias(marker["name"])
        return struct(*(record[name].alias(name) for name in columns.names), default)

    monkeypatch.setattr(avro, "from_avro", fake_from_avro)
    target_schema = StructType.fromDDL("absent string, small bigint")
    record = avro._decode_in_jvm(
        lit(1), col("value"), {1: avro.record_fields(schema)}, target_schema
    )
    payloads = [
        wire.encode(schema, {"small": 3, "extra": "x"}),
        wire.encode(schema, {}),
        b"\x02",
    ]
    assert evaluate_expression(spark, "binary", payloads, record) == [
        {"absent": None, "small": 3},
        {"absent": None, "small": None},
        None,
    ]


def test_decodes_avro_specification_example(spark):
    schema = wire.record_schema(
        a={"type": "long", "logicalType": "timestamp-micros"}, b="string"
    )
    payload = bytes.fromhex("3606666f6f")
    assert decoded(spark, [payload], schema, "b string, c int, a bigint") == [
        {"b": "foo", "c": None, "a": 27}
    ]


def test_batch_decoding_of_corrupt_payloads_matches_row_by_row_reference(spark):
    # The payloads are deliberately truncated, overwritten and padded.
    rng = random.Random(2)
    payloads = [b"", b"\xff" * 30, b"\x00\x00\x00" + wire.encode_varint(2**63 - 1)]
    for record in generate_random_records(1500):
        encoded = wire.encode(ALL_TYPES_AVRO_SCHEMA, record)
        i = rng.randrange(len(encoded))
        payloads += [
            encoded[:i],
            encoded[:i] + rng.randbytes(1) + encoded[i + 1 :],
            encoded + b"\x80",
        ]

    field_names = ("number", "text", "raw", "flag")
    reference = (wire.decode(ALL_TYPES_AVRO_SCHEMA, payload) for payload in payloads)
    expected_rows = [
        record and {name: record[name] for name in field_names} for record in reference
    ]
    columns = "number bigint, text string, raw binary, flag boolean"
    assert decoded(spark, [None, *payloads], columns=columns) == [None, *expected_rows]


def test_encoding_rejects_null_in_required_field(spark):
    encode_expr = avro.encode_record({"id": col("value")}, wire.SCHEMAS[6])
    with pytest.raises(PythonException, match="does not allow null"):
        create_local_df(spark, [(None,)], "value bigint").select(encode_expr).collect()


@pytest.mark.parametrize(
    "kind", [["long", "string"], {"type": "array", "items": "long"}, "Other"]
)
def test_schema_parsing_rejects_nested_and_mixed_union_types(kind):
    with pytest.raises(ValueError, match="unsupported type"):
        avro.record_fields(wire.record_schema(field=kind))


def test_epoch_conversions_are_exact_for_edge_case_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2001, 9, 9, 1, 46, 40, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    micros = [expected.to_epoch_micros(timestamp) for timestamp in timestamps]
    millis = [value // 1000 for value in micros]
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", timestamps, times.epoch_micros("value")
        )
        == micros
    )
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", timestamps, times.epoch_millis("value")
        )
        == millis
    )
    assert (
        evaluate_expression(spark, "bigint", micros, times.from_epoch_micros("value"))
        == timestamps
    )
    dates = evaluate_expression(
        spark, "bigint", [-1, 0, 86_399_999], times.epoch_millis_to_date("value")
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_sum_money_rounds_each_price_and_skips_null_and_non_finite_values(spark):
    prices = [1.005, 1.005, -0.125, None, float("nan"), float("inf")]
    assert evaluate_expression(spark, "double", prices, sum_money("value")) == [
        Decimal("1.89")
    ]
    assert evaluate_expression(spark, "double", [], sum_money("value")) == [0]


def test_parse_lsn_supports_64_bits_and_returns_null_for_malformed_input(spark):
    valid = ["0/0", "1/a", "FFFFFFFF/ffffffff", "0" * 20 + "1/0"]
    invalid = [None, "", "1", "1/", "1/2/3", " 1/2", "1/2\n", "-1/2", "F" * 17 + "/0"]
    lsns = evaluate_expression(spark, "string", valid + invalid, wal.parse_lsn("value"))
    assert lsns == [0, 2**32 + 10, 2**64 - 1, 2**32] + [None] * len(invalid)


def test_format_bytes_switches_to_next_unit_at_10240(spark):
    expected_by_size = {
        10239: "10239 bytes",
        10240: "10 kB",
        104857601: "100 MB",
        100 * 2**20 + 2**19: "101 MB",
        10 * 2**30 - 2**19 - 1: "10239 MB",
        10 * 2**30 - 2**19: "10 GB",
        2**63 - 1: "8192 PB",
    }
    formatted = evaluate_expression(
        spark, "bigint", expected_by_size, wal.format_bytes(col("value"))
    )
    assert formatted == list(expected_by_size.values())
