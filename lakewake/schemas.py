"""Schemas for e-commerce events at each pipeline stage, from CSV input to the lake table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Concatenate the ``bases`` schemas and append ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def _event_schema(event_time_type: DataType, price_type: DataType) -> StructType:
    return build_schema(
        id=LongType(),
        event_time=event_time_type,
        event_type=StringType(),
        product_id=LongType(),
        category_id=LongType(),
        category_code=StringType(),
        brand=StringType(),
        price=price_type,
        user_id=LongType(),
        user_session=StringType(),
    )


CSV_LINE = build_schema(line_no=LongType(), line_text=StringType())
REJECTED_LINE = build_schema(
    line_no=LongType(), reason=StringType(), line_text=StringType()
)
LOAD_PROGRESS = build_schema(id=LongType(), last_offset=LongType())

SOURCE_ROW = _event_schema(TimestampNTZType(), DecimalType(10, 2))
UPDATE_REQUEST = build_schema(
    request_id=LongType(),
    id=LongType(),
    price_factor=DecimalType(5, 4),
    event_type=StringType(),
)
SLOT_SAMPLE = build_schema(
    slot_name=StringType(),
    sampled_at=TimestampNTZType(),
    current_wal_lsn=StringType(),
    confirmed_flush_lsn=StringType(),
)

CHANGE_ENVELOPE = build_schema(
    record_no=LongType(),
    source_schema=StringType(),
    source_table=StringType(),
    row_key=LongType(),
    envelope=build_schema(
        before=SOURCE_ROW,
        after=SOURCE_ROW,
        op=StringType(),
        ts_ms=LongType(),
        lsn=LongType(),
        tx_id=LongType(),
    ),
)

# In the wire format, event_time is in epoch microseconds and CDC metadata has a "__" prefix.
WIRE_RECORD = build_schema(
    _event_schema(LongType(), DoubleType()), __op=StringType(), __ts_ms=LongType()
)
WIRE_KEY = build_schema(id=LongType())
REGISTRY_ENTRY = build_schema(
    schema_id=LongType(),
    subject=StringType(),
    schema_version=IntegerType(),
    response=StringType(),
)
MESSAGE = build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    msg_time=TimestampNTZType(),
    msg_time_type=IntegerType(),
)

LAKE_ROW = build_schema(
    _event_schema(TimestampNTZType(), DoubleType()),
    op=StringType(),
    ts_ms=LongType(),
    kafka_offset=LongType(),
    kafka_partition=IntegerType(),
)
DATED_LAKE_ROW = build_schema(LAKE_ROW, date=DateType())

EVENT_COLUMNS = tuple(name for name in SOURCE_ROW.names if name != "id")
EVENT_TYPES = ("view", "cart", "purchase", "remove_from_cart")

# Partition and offset uniquely identify a message. Changes to a row are applied in CHANGE_ORDER.
POSITION = ("kafka_partition", "kafka_offset")
CHANGE_ORDER = ("ts_ms", *POSITION)
