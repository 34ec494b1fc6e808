"""DuckDB SQL for the feed health plans."""

from lakewake.plans.shared_sql import (
    EVENT_COLUMNS_SQL,
    DEDUPLICATED_LAKE_EVENTS,
    MESSAGES_WITH_PENDING_FLAG,
    SCHEMA_ID,
    SLOT_LAG,
    MESSAGES_WITH_SCHEMA_ID,
    parse_lsn_sql,
)

RESUME_OFFSETS = """
SELECT kafka_partition, max(kafka_offset) AS max_offset,
    coalesce(max_offset + 1, -2) AS start_offset
FROM (SELECT range::INT AS kafka_partition FROM range(6)
      UNION SELECT kafka_partition FROM topic_messages
      UNION SELECT kafka_partition FROM lake_events)
LEFT JOIN lake_events USING (kafka_partition)
GROUP BY kafka_partition
"""

CONSUMER_LAG_BY_PARTITION = f"""
SELECT kafka_partition, max(kafka_offset) AS head_offset, landed_offset,
    count(*) FILTER (pending) AS pending_messages,
    sum(if(pending, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0), 0)
        )::BIGINT AS pending_bytes,
    min(msg_time) FILTER (pending) AS oldest_pending
FROM {MESSAGES_WITH_PENDING_FLAG} GROUP BY ALL
"""

REPLICATION_LAG_ALERTS = f"""
SELECT slot_name, sampled_at, lag_bytes, CASE
    WHEN round(lag_bytes / 2 ** 20) < 10240 THEN round(lag_bytes / 2 ** 20)::BIGINT || ' MB'
    WHEN round(lag_bytes / 2 ** 30) < 10240 THEN round(lag_bytes / 2 ** 30)::BIGINT || ' GB'
    WHEN round(lag_bytes / 2 ** 40) < 10240 THEN round(lag_bytes / 2 ** 40)::BIGINT || ' TB'
    ELSE round(lag_bytes / 2 ** 50)::BIGINT || ' PB' END AS lag_text
FROM {SLOT_LAG} WHERE lag_bytes > 104857600
"""

REPLICATION_DAILY_THROUGHPUT = f"""
WITH readings AS (
    SELECT slot_name, sampled_at::DATE AS date, {parse_lsn_sql("current_wal_lsn")} AS head,
        {parse_lsn_sql("confirmed_flush_lsn")} AS confirmed
    FROM slot_samples
), steps AS (
    SELECT *,
        head - least(head, max(head) OVER (PARTITION BY slot_name ORDER BY date, head
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS written,
        confirmed - least(confirmed, max(confirmed) OVER (
            PARTITION BY slot_name ORDER BY date, confirmed
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS caught_up
    FROM readings
)
SELECT slot_name, date, try_cast(sum(written) AS BIGINT) AS written_bytes,
    try_cast(sum(caught_up) AS BIGINT) AS confirmed_bytes,
    try_cast(max(head - confirmed) AS BIGINT) AS peak_lag_bytes
FROM steps GROUP BY ALL
"""

SCHEMA_USAGE_REPORT = f"""
WITH registered AS (
    SELECT *, json_extract_string(json_extract_string(response, '$.schema'), '$.fields[*].name')
        AS names
    FROM schema_registry
), compared AS (
    SELECT *, (SELECT names FROM registered WHERE schema_id = 7) AS pinned FROM registered
), usage AS (
    SELECT schema_id, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM {MESSAGES_WITH_SCHEMA_ID} WHERE schema_id IS NOT NULL GROUP BY ALL
)
SELECT usage.*, subject, schema_version,
    array_to_string(list_sort([n FOR n IN names IF n NOT IN pinned]), ',') AS added_fields,
    array_to_string(list_sort([n FOR n IN pinned IF n NOT IN names]), ',') AS missing_fields
FROM usage LEFT JOIN compared USING (schema_id)
"""

DEAD_LETTER_REPEAT_AUDIT = f"""
SELECT first_date, {SCHEMA_ID} AS schema_id, count(*) AS messages, sum(sent)::BIGINT AS sends,
    max(sent) AS max_sends
FROM (SELECT msg_key, msg_value, min(msg_time)::DATE AS first_date, count(*) AS sent
      FROM dead_letters GROUP BY ALL)
GROUP BY ALL
"""

DUPLICATE_OFFSET_AUDIT = """
SELECT kafka_partition, kafka_offset, id, event_time::DATE AS date, count(*) AS copies
FROM lake_events GROUP BY ALL HAVING copies > 1
"""

RESENT_CHANGE_AUDIT = f"""
SELECT kafka_partition, kafka_offset, id, op, ts_ms, count(*) OVER same_change AS positions
FROM {DEDUPLICATED_LAKE_EVENTS}
WINDOW same_change AS (PARTITION BY id, {EVENT_COLUMNS_SQL}, op, ts_ms)
QUALIFY positions > 1
    AND row_number() OVER (same_change ORDER BY kafka_partition, kafka_offset) = 1
"""

SPLIT_ROW_AUDIT = """
SELECT id, count(DISTINCT kafka_partition) AS partitions,
    min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM lake_events GROUP BY id HAVING partitions > 1
"""

OFFSET_GAP_AUDIT = """
WITH gaps AS (
    SELECT kafka_partition, kafka_offset + 1 AS gap_start,
        lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1 AS gap_end
    FROM lake_events QUALIFY gap_end >= gap_start
)
SELECT g.*, gap_end - gap_start + 1 AS missing, count(m.kafka_offset) AS still_in_topic
FROM gaps g LEFT JOIN topic_messages m
    ON m.kafka_partition = g.kafka_partition AND m.kafka_offset BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

LAKE_COLUMN_PROFILE = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (price + 0.0 AS price) FROM lake_events))
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
)
SELECT column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM (DESCRIBE lake_events) LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT event_time::DATE AS date, (epoch_ms(ts_ms)::DATE - event_time::DATE)::INT AS days_late,
    count(*) AS changes, count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes
FROM {DEDUPLICATED_LAKE_EVENTS} WHERE event_time IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""

REPEATED_SOURCE_EVENTS = f"""
SELECT id, min(id) OVER same_event AS original_id, count(*) OVER same_event AS copies
FROM source_events WINDOW same_event AS (PARTITION BY {EVENT_COLUMNS_SQL}) QUALIFY id > original_id
"""
