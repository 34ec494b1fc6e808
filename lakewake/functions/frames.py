"""The message wire format: a magic byte, a big-endian schema id, then the Avro payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, length, lit, substring, when

MAGIC_BYTE = b"\x00"
SCHEMA_ID_BYTES = 4
HEADER_BYTES = len(MAGIC_BYTE) + SCHEMA_ID_BYTES


def has_header(value: Column | str) -> Column:
    return length(value) >= HEADER_BYTES


def has_magic_byte(value: Column | str) -> Column:
    return substring(value, 1, 1) == lit(MAGIC_BYTE)


def extract_schema_id(value: Column | str) -> Column:
    """Return the unsigned schema id, or null if the value is shorter than the header."""
    id_bytes = substring(value, len(MAGIC_BYTE) + 1, SCHEMA_ID_BYTES)
    return when(has_header(value), conv(F.hex(id_bytes), 16, 10).cast("bigint"))


def extract_payload(value: Column | str) -> Column:
    """Return the bytes after the header, or null if the value is shorter than the header."""
    return when(has_header(value), substring(value, HEADER_BYTES + 1, length(value)))


def frame_payload(schema_id: int, payload: Column) -> Column:
    return concat(lit(MAGIC_BYTE + schema_id.to_bytes(SCHEMA_ID_BYTES, "big")), payload)
