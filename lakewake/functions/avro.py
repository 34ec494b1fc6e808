"""Encode and decode flat Avro records, with or without the optional spark-avro package.

Records are decoded in the JVM when the package is available. Encoding and fallback decoding are
vectorized over Arrow batches, one field at a time, to avoid a Python loop over rows. Fields must
be primitives or unions of one primitive with null, which is sufficient for captured table rows.
"""

import json
import logging
import sys
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct, transform, when
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructType

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_VARINT_BYTES = {"int": 5, "long": 10}
_FIXED_WIDTH = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_PRIMITIVES = (*_MAX_VARINT_BYTES, *_FIXED_WIDTH, "string", "bytes")


class Field(NamedTuple):
    name: str
    kind: str
    branches: tuple[str, ...]


def record_fields(schema_json: str) -> list[Field]:
    """Parse the fields of a record schema. ``branches`` is empty unless the field is a union."""
    fields = []
    for field in json.loads(schema_json)["fields"]:
        is_union = isinstance(field["type"], list)
        branches = field["type"] if is_union else [field["type"]]
        names = tuple(
            branch["type"] if isinstance(branch, dict) else branch
            for branch in branches
        )
        non_null_types = [name for name in names if name != "null"]
        if len(non_null_types) != 1 or non_null_types[0] not in _PRIMITIVES:
            raise ValueError(
                f"field {field['name']} has unsupported type {field['type']}"
            )
        fields.append(
            Field(field["name"], non_null_types[0], names if is_union else ())
        )
    return fields


def supported_schemas(writer_schemas: Mapping[int, str]) -> dict[int, str]:
    """Return only the flat record schemas, so that an unsupported version does not fail the job."""
    supported = {}
    for writer_id, schema_json in writer_schemas.items():
        try:
            record_fields(schema_json)
        except (KeyError, TypeError, ValueError) as error:
            log.warning("messages of schema %d cannot be decoded: %s", writer_id, error)
        else:
            supported[writer_id] = schema_json
    return supported


def decode_record(
    schema_id: Column,
    payload: Column,
    writer_schemas: Mapping[int, str],
    output_schema: StructType,
) -> Column:
    """Decode each payload into an ``output_schema`` struct, using the writer schema for its id.

    Fields are matched by name: missing fields are null and extra fields are dropped. The struct is
    null if the id is not in ``writer_schemas``, or if the payload is truncated or has an invalid
    union branch or length. Trailing bytes are ignored.
    """
    fields_by_id = {
        writer_id: record_fields(schema) for writer_id, schema in writer_schemas.items()
    }
    if _is_spark_avro_available():
        return _decode_in_jvm(schema_id, payload, fields_by_id, output_schema)
    arrow_type = to_arrow_type(output_schema)

    def decode_avro(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        decoded = [pa.nulls(1, arrow_type)]
        take_indices = np.zeros(len(ids), np.int64)
        for writer_id in fields_by_id.keys() & set(pc.unique(ids).to_pylist()):
            rows = pc.indices_nonzero(pc.equal(ids, writer_id)).to_numpy()
            take_indices[rows] = sum(map(len, decoded)) + np.arange(len(rows))
            decoded.append(
                _decode_batch(payloads.take(rows), fields_by_id[writer_id], arrow_type)
            )
        return pa.concat_arrays(decoded).take(take_indices)

    # Marked nondeterministic only to stop the optimizer from copying the UDF into downstream filters.
    return arrow_udf(decode_avro, output_schema).asNondeterministic()(
        schema_id, payload
    )


@cache
def _is_spark_avro_available() -> bool:
    # Check the classpath, since probing with from_avro would log the failed query as an error.
    loader = SparkSession.active()._jvm.Thread.currentThread().getContextClassLoader()
    return (
        loader.getResource("org/apache/spark/sql/avro/AvroDataToCatalyst.class")
        is not None
    )


def _schema_without_logical_types(fields: list[Field], *extra_fields: dict) -> str:
    """Build a record schema without logical types, so that timestamps decode as raw numbers."""
    field_defs = [
        {"name": field.name, "type": field.branches or field.kind} for field in fields
    ]
    return json.dumps(
        {"type": "record", "name": "Row", "fields": [*field_defs, *extra_fields]}
    )


def _decode_in_jvm(
    schema_id: Column,
    payload: Column,
    fields_by_id: Mapping[int, list[Field]],
    output_schema: StructType,
) -> Column:
    # A corrupt payload decodes to all-null fields, but so can a valid one. To distinguish them,
    # add a field that exists only in the reader schema and is set whenever decoding succeeds.
    marker = {"name": "_decoded", "type": "boolean", "default": True}

    def decode(fields: list[Field]) -> Column:
        names = {field.name for field in fields}

        def align_schema(record: Column) -> Column:
            values = (
                record[name] if name in names else lit(None)
                for name in output_schema.names
            )
            return when(record[marker["name"]], struct(*values).try_cast(output_schema))

        options = {
            "mode": "PERMISSIVE",
            "avroSchema": _schema_without_logical_types(fields, marker),
        }
        # Wrap the record in a single-element array to avoid decoding the payload once per field.
        return transform(
            F.array(from_avro(payload, _schema_without_logical_types(fields), options)),
            align_schema,
        )[0]

    records = (
        when(schema_id == writer_id, decode(fields))
        for writer_id, fields in fields_by_id.items()
    )
    return coalesce(*records, lit(None).cast(output_schema))


def encode_record(columns: Mapping[str, Column], schema_json: str) -> Column:
    """Encode ``columns``, keyed by field name, as an Avro record. Missing fields are null."""
    fields = record_fields(schema_json)
    input_names = [field.name for field in fields if field.name in columns]

    def encode_avro(*arrays: pa.Array) -> pa.Array:
        by_name = dict(zip(input_names, arrays, strict=True))
        nulls = pa.nulls(len(arrays[0]))
        return _concat_binary(
            *(_encode_field(field, by_name.get(field.name, nulls)) for field in fields)
        )

    return arrow_udf(encode_avro, BinaryType())(
        *(columns[name] for name in input_names)
    )


def _slice_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _BatchReader:
    """Vectorized reader with one cursor per payload. Corrupt data clears its ``intact`` flag."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data = payloads.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad the buffer, since a read can overrun the last payload before the bounds check.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(16, np.uint8)]
        )
        self.at = offsets[:-1]
        self.end = offsets[1:]
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)

    def varints(self, present: np.ndarray, kind: str) -> np.ndarray:
        zigzag = np.zeros(len(self.at), np.uint64)
        has_more = present & self.intact
        for index in range(_MAX_VARINT_BYTES[kind]):
            if not has_more.any():
                break
            byte = self.data.take(self.at) * has_more
            self.at = self.at + has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            has_more = byte >= 0x80
        self.intact &= ~has_more & (self.at <= self.end)
        self.at = np.minimum(self.at, self.end)
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def advance(self, present: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance the cursors by ``sizes`` bytes and return their previous offsets."""
        start = self.at
        self.intact &= ~present | ((sizes >= 0) & (sizes <= self.end - start))
        self.at = start + np.where(present & self.intact, sizes, 0)
        return start


def _decode_batch(
    payloads: pa.Array, fields: list[Field], arrow_type: pa.StructType
) -> pa.Array:
    reader = _BatchReader(payloads)
    values = {field.name: _decode_field(field, reader) for field in fields}
    nulls = pa.nulls(len(payloads))
    columns = [
        values.get(field.name, nulls).cast(field.type, safe=False)
        for field in arrow_type
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(arrow_type), mask=pa.array(~reader.intact)
    )


def _decode_field(field: Field, reader: _BatchReader) -> pa.Array:
    present = reader.intact.copy()
    if field.branches:
        branch = reader.varints(present, "long")
        reader.intact &= (branch >= 0) & (branch < len(field.branches))
        present &= branch == field.branches.index(field.kind)

    if field.kind in _MAX_VARINT_BYTES:
        return pa.array(reader.varints(present, field.kind), mask=~present)

    if field.kind in _FIXED_WIDTH:
        dtype = _FIXED_WIDTH[field.kind]
        start = reader.advance(present, dtype.itemsize)
        numbers = (
            reader.data[start[:, None] + np.arange(dtype.itemsize)].view(dtype).ravel()
        )
        return pa.array(
            numbers == 1 if field.kind == "boolean" else numbers, mask=~present
        )

    start = reader.advance(present, reader.varints(present, "long"))
    values_and_gaps = _slice_buffer(
        reader.data, np.column_stack([start, reader.at]).ravel()
    )
    raw = values_and_gaps.take(pa.array(np.arange(0, 2 * len(start), 2), mask=~present))
    return _decode_utf8(raw) if field.kind == "string" else raw


def _decode_utf8(raw: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, bisecting the batch to isolate and replace invalid sequences."""
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        if len(raw) == 1:
            return pa.array(
                [raw[0].as_py().decode(errors="replace")], pa.large_string()
            )
        middle = len(raw) // 2
        return pa.concat_arrays(
            [_decode_utf8(raw[:middle]), _decode_utf8(raw[middle:])]
        )


def _concat_binary(*arrays: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        *(array.cast(pa.binary()) for array in arrays), b""
    )


def _to_numpy(values: pa.Array, layout: np.dtype) -> np.ndarray:
    return values.cast(pa.from_numpy_dtype(layout)).fill_null(0).to_numpy()


def _encode_varints(values: pa.Array) -> pa.Array:
    numbers = _to_numpy(values, np.dtype(np.int64))
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    remaining = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = remaining > 0
    byte_mask[:, 0] = True
    encoded = (remaining.astype(np.uint8) & 0x7F) | (
        (remaining > 0x7F).view(np.uint8) << 7
    )
    return _slice_buffer(
        encoded[byte_mask], np.concatenate([[0], byte_mask.sum(axis=1).cumsum()])
    )


def _encode_field(field: Field, values: pa.Array) -> pa.Array:
    if values.null_count and "null" not in field.branches:
        raise ValueError(f"field {field.name} does not allow null")

    if field.kind in _MAX_VARINT_BYTES:
        body = _encode_varints(
            values.cast(pa.int32()) if field.kind == "int" else values
        )
    elif field.kind in _FIXED_WIDTH:
        dtype = _FIXED_WIDTH[field.kind]
        offsets = np.arange(len(values) + 1) * dtype.itemsize
        body = _slice_buffer(_to_numpy(values, dtype).view(np.uint8), offsets)
    else:
        raw = values.cast(pa.binary()).fill_null(b"")
        body = _concat_binary(_encode_varints(pc.binary_length(raw)), raw)

    if not field.branches:
        return body
    present = values.is_valid()
    null_branch = field.branches.index("null") if values.null_count else 0
    branch = pc.if_else(present, field.branches.index(field.kind), null_branch)
    return _concat_binary(
        _encode_varints(branch), pc.if_else(present, body.cast(pa.binary()), b"")
    )
