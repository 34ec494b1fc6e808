"""DuckDB SQL for the ingest plans that need no Avro decoding."""

from lakewake.plans.shared_sql import (
    MESSAGES_WITH_PENDING_FLAG,
    ROUTE_COUNTS,
    MESSAGES_WITH_SCHEMA_ID,
)

RETRIEVE_TO_STAGING = f"""
SELECT kafka_partition, kafka_offset, topic, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex,
    msg_time, msg_time_type
FROM {MESSAGES_WITH_PENDING_FLAG} WHERE pending
"""

VALIDATE_STAGED_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, schema_id,
    CASE WHEN schema_id IS NULL THEN 'unreadable' WHEN schema_id = 7 THEN 'valid' ELSE 'dlq' END
        AS route,
    CASE WHEN schema_id IS NOT NULL THEN substr(hex(msg_value), 11) END AS payload_hex
FROM {MESSAGES_WITH_SCHEMA_ID}
"""

ROUTE_COUNTS_SINGLE_PASS = (
    f"SELECT count(*) AS read_count, {ROUTE_COUNTS} FROM {MESSAGES_WITH_SCHEMA_ID}"
)
