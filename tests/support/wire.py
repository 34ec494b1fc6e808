"""Byte-by-byte codec for the Confluent Avro wire format, independent of the library's batch codec."""

import json
import struct
from io import BytesIO

_EVENT_FIELDS = {
    "event_time": "long",
    "event_type": "string",
    "product_id": "long",
    "category_id": "long",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "long",
    "user_session": "string",
    "__op": "string",
    "__ts_ms": "long",
}


def record_schema(**field_types) -> str:
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "Value", "fields": fields})


def _record_schema_with_id(fields: dict[str, str]) -> str:
    return record_schema(
        id="long", **{name: ["null", avro_type] for name, avro_type in fields.items()}
    )


SCHEMAS = {
    3: _record_schema_with_id({"last_offset": "long"}),
    5: _record_schema_with_id(
        {
            name: avro_type
            for name, avro_type in _EVENT_FIELDS.items()
            if name != "brand"
        }
    ),
    6: _record_schema_with_id({}),
    7: _record_schema_with_id(_EVENT_FIELDS),
    9: _record_schema_with_id(
        {
            "quantity": "int",
            "is_gift": "boolean",
            **dict(reversed(_EVENT_FIELDS.items())),
        }
    ),
}
SUBJECTS_BY_SCHEMA_ID = {
    3: "cdc.public.offset_metadata-value",
    6: "cdc.public.f_events-key",
    **dict.fromkeys((5, 7, 9), "cdc.public.f_events-value"),
}
_STRUCT_FORMATS = {"double": "<d", "float": "<f", "boolean": "B"}


class DecodeError(Exception):
    pass


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes(encoded + bytes([zigzag]))


def _encode_value(avro_type, value) -> bytes:
    if isinstance(avro_type, list):
        union_index = next(
            i for i, name in enumerate(avro_type) if (name == "null") == (value is None)
        )
        return encode_varint(union_index) + _encode_value(avro_type[union_index], value)
    if avro_type == "null":
        return b""
    if avro_type in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[avro_type], value)
    if avro_type in ("int", "long"):
        return encode_varint(value)
    raw = value.encode() if isinstance(value, str) else value
    return encode_varint(len(raw)) + raw


def encode(schema: str, record: dict) -> bytes:
    fields = json.loads(schema)["fields"]
    return b"".join(
        _encode_value(field["type"], record.get(field["name"])) for field in fields
    )


def encode_framed_record(schema_id: int, record: dict) -> bytes:
    return header(schema_id) + encode(SCHEMAS[schema_id], record)


def header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big")


def _read_exact(stream: BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise DecodeError
    return stream.read(size)


def _decode_value(avro_type, stream: BytesIO):
    if isinstance(avro_type, list):
        union_index = _decode_value("long", stream)
        if not 0 <= union_index < len(avro_type):
            raise DecodeError
        return _decode_value(avro_type[union_index], stream)
    if avro_type == "null":
        return None
    if avro_type in _STRUCT_FORMATS:
        (value,) = struct.unpack(
            _STRUCT_FORMATS[avro_type],
            _read_exact(stream, struct.calcsize(_STRUCT_FORMATS[avro_type])),
        )
        return value == 1 if avro_type == "boolean" else value
    if avro_type in ("int", "long"):
        zigzag = 0
        for byte_index in range(5 if avro_type == "int" else 10):
            (byte,) = _read_exact(stream, 1)
            zigzag = (zigzag + byte % 128 * 128**byte_index) % 2**64
            if byte < 128:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise DecodeError
    raw = _read_exact(stream, _decode_value("long", stream))
    return raw.decode(errors="replace") if avro_type == "string" else raw


def decode(schema: str, payload: bytes) -> dict | None:
    stream = BytesIO(payload)
    try:
        return {
            field["name"]: _decode_value(field["type"], stream)
            for field in json.loads(schema)["fields"]
        }
    except DecodeError:
        return None


def schema_id(value: bytes | None) -> int | None:
    return (
        None if value is None or len(value) < 5 else int.from_bytes(value[1:5], "big")
    )
