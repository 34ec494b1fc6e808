"""Validate, decode and encode the framed messages of a change feed."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, struct, when
from pyspark.sql.types import StructType

from lakewake.feed import Feed
from lakewake.functions.avro import decode_record, encode_record
from lakewake.functions.frames import (
    frame_payload,
    has_magic_byte,
    extract_payload,
    extract_schema_id,
)
from lakewake.functions.times import timestamp_to_date, epoch_micros, from_epoch_micros
from lakewake.operators.ordered import OrderedGroups, number_rows, running_count
from lakewake.schemas import (
    LAKE_ROW,
    MESSAGE,
    POSITION,
    WIRE_KEY,
    WIRE_RECORD,
    build_schema,
)
from lakewake.small_tables import create_local_df

# Message routes. The header determines which of the first three applies. A valid message is then
# routed to the lake if it decodes, and marked undecodable otherwise.
UNREADABLE = "unreadable"
DEAD_LETTER = "dlq"
VALID = "valid"
UNDECODABLE = "undecodable"
LAKE = "lake"

ROUTE_COUNTS = {
    f"{route}_count": f"count_if(route = '{route}')"
    for route in (VALID, DEAD_LETTER, UNREADABLE)
}


def parse_frames(messages: DataFrame) -> DataFrame:
    """Extract ``schema_id`` and ``payload`` from each value; both are null without a header."""
    return messages.withColumns(
        {
            "schema_id": extract_schema_id("msg_value"),
            "payload": extract_payload("msg_value"),
        }
    )


def route_by_header(messages: DataFrame, *accepted_ids: int) -> DataFrame:
    """Parse each frame and assign its ``route``. The magic byte and payload are not validated."""
    route = (
        when(isnull("schema_id"), UNREADABLE)
        .when(col("schema_id").isin(list(accepted_ids)), VALID)
        .otherwise(DEAD_LETTER)
    )
    return parse_frames(messages).withColumn("route", route)


def _decode_payloads(
    frames: DataFrame, writers: Mapping[int, str], record_schema: StructType
) -> DataFrame:
    """Decode each payload into ``record``. Bad payloads yield null instead of failing the job."""
    record = decode_record(col("schema_id"), col("payload"), writers, record_schema)
    return frames.withColumn("record", record)


def decode_frames(
    frames: DataFrame, writers: Mapping[int, str], added: StructType | None = None
) -> DataFrame:
    """Decode each parsed frame once into ``record``, keeping failed messages in ``undecodable``.

    The record contains the standard fields plus those in ``added``. Materialize the result before
    passing it to both ``lake_rows`` and ``undecodable_messages``.
    """
    record_schema = build_schema(WIRE_RECORD, added or StructType())
    message = struct(*(name for name in MESSAGE.names if name not in POSITION))
    return _decode_payloads(frames, writers, record_schema).select(
        *POSITION,
        "schema_id",
        "record",
        when(isnull("record"), message).alias("undecodable"),
    )


def lake_rows(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each successfully decoded record into a lake row."""
    field_names = decoded.schema["record"].dataType.names
    added_fields = [name for name in field_names if name not in WIRE_RECORD.names]
    return (
        decoded.filter("record IS NOT NULL")
        .select("record.*", *POSITION, *extra_columns)
        .withColumnsRenamed({name: name.lstrip("_") for name in WIRE_RECORD.names})
        .withColumn("event_time", from_epoch_micros("event_time"))
        .select(
            *LAKE_ROW.names,
            *added_fields,
            timestamp_to_date("event_time").alias("date"),
            *extra_columns,
        )
    )


def undecodable_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, which ``lake_rows`` omits."""
    failed = decoded.filter("undecodable IS NOT NULL").select("*", "undecodable.*")
    return failed.select(*MESSAGE.names, "schema_id")


def decode_valid_changes(messages: DataFrame, writers: Mapping[int, str]) -> DataFrame:
    """Decode messages into lake rows, dropping any that fail to decode."""
    return lake_rows(decode_frames(parse_frames(messages), writers))


def find_frame_errors(
    messages: DataFrame,
    pinned_id: int,
    pinned_schema: str,
    registered_ids: Collection[int],
) -> DataFrame:
    """Return messages that violate the wire format, with the first failed check as ``reason``."""
    schema_id = col("schema_id")
    reason = (
        when(isnull("msg_value"), "null_value")
        .when(schema_id.isNull(), "too_short")
        .when(~has_magic_byte("msg_value"), "bad_magic")
        .when(~schema_id.isin(list(registered_ids)), "unknown_schema")
        .when(schema_id != pinned_id, "other_schema")
        .when(isnull("record"), UNDECODABLE)
    )
    return (
        _decode_payloads(parse_frames(messages), {pinned_id: pinned_schema}, WIRE_KEY)
        .select(*MESSAGE.names, "schema_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_key_errors(
    messages: DataFrame, feed: Feed, writers: Mapping[int, str]
) -> DataFrame:
    """Report a ``fault`` for each decodable value with a missing, unreadable or mismatched key."""

    def decode_column(column: str, schema_id: int) -> Column:
        writer_schemas = {schema_id: writers[schema_id]}
        return decode_record(
            extract_schema_id(column), extract_payload(column), writer_schemas, WIRE_KEY
        )

    fault_sql = """
        CASE WHEN msg_key IS NULL THEN 'no_key'
             WHEN key IS NULL THEN 'unreadable_key'
             WHEN NOT key.id <=> value.id THEN 'other_row' END AS fault
    """
    decoded_columns = {
        "key": decode_column("msg_key", feed.key_schema_id),
        "value": decode_column("msg_value", feed.value_schema_id),
    }
    return (
        messages.withColumns(decoded_columns)
        .filter("value IS NOT NULL")
        .selectExpr(*POSITION, "value.id", "key.id AS key_id", fault_sql)
        .filter("fault IS NOT NULL")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by key and value, keeping the lowest (partition, offset)."""
    metadata = struct(*POSITION, "topic", "msg_time", "msg_time_type")
    return (
        messages.groupBy("msg_key", "msg_value")
        .agg(F.min(metadata).alias("first"))
        .select("msg_key", "msg_value", "first.*")
    )


def encode_changes(
    changes: DataFrame, feed: Feed, writers: Mapping[int, str]
) -> DataFrame:
    """Encode each flat change record, adding framed ``msg_key`` and ``msg_value`` columns."""
    values = {name: col(name.lstrip("_")) for name in WIRE_RECORD.names}
    values["event_time"] = epoch_micros("event_time")

    def encode_frame(schema_id: int) -> Column:
        return frame_payload(schema_id, encode_record(values, writers[schema_id]))

    return changes.withColumns(
        {
            "msg_key": encode_frame(feed.key_schema_id),
            "msg_value": encode_frame(feed.value_schema_id),
        }
    )


def assign_partitions_and_offsets(
    records: DataFrame,
    key: str,
    order: Sequence[str],
    num_partitions: int,
    first_offsets: Mapping[int, int],
) -> DataFrame:
    """Assign Kafka partitions by hashing ``key``, and consecutive offsets sorted by ``order``.

    ``order`` must name integer columns whose combined values are unique.
    """
    partitioned = records.withColumn(
        "kafka_partition", expr(f"pmod(hash({key}), {num_partitions})")
    )
    first_offsets_df = create_local_df(
        records.sparkSession,
        [
            (partition, first_offsets.get(partition, 0))
            for partition in range(num_partitions)
        ],
        "kafka_partition int, _first bigint",
    )
    if len(order) == 1:
        numbered = number_rows(
            partitioned, order[0], "_count", within=("kafka_partition", num_partitions)
        )
    else:
        by_partition = OrderedGroups.of(partitioned, ["kafka_partition"], order)
        numbered = by_partition.scan(_count=running_count(lit(True))).rows
    return (
        numbered.join(broadcast(first_offsets_df), "kafka_partition")
        .withColumn("kafka_offset", expr("_first + _count - 1"))
        .drop("_first", "_count")
    )
