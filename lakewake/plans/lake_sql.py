"""DuckDB SQL for the plans that create, query and maintain the lake table."""

from lakewake.plans.shared_sql import IS_LAST_CHANGE, LIVE_ROWS

CREATE_LAKE_TABLE = """
SELECT 'date=' || coalesce(event_time::DATE::VARCHAR, '__HIVE_DEFAULT_PARTITION__')
    AS partition_name, count(*) AS row_count
FROM lake_events GROUP BY ALL
"""

LAKE_ADHOC_SQL = """
SELECT event_time::DATE AS date, op, count(*) AS changes FROM lake_events GROUP BY ALL
"""

LAKE_SQL_TOTALS = """
SELECT count(*) AS total_rows, count(DISTINCT (kafka_partition, kafka_offset)) AS distinct_messages,
    total_rows - distinct_messages AS duplicate_rows, count(DISTINCT id) AS distinct_ids
FROM lake_events
"""

LAKE_DATE_RANGE_SCAN = """
SELECT *, event_time::DATE AS date FROM lake_events WHERE date BETWEEN '2024-02-28' AND '2024-03-01'
"""

PARTITION_RETENTION = """
SELECT event_time::DATE AS date, if(date < '2024-02-15', 'dropped', 'kept') AS action,
    count(*) AS rows_before, if(date < '2024-02-15', 0, count(*)) AS rows_after
FROM lake_events GROUP BY date
"""

BUILD_STAR_SCHEMA = f"""
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY event_time NULLS FIRST, id) AS recency
    FROM {LIVE_ROWS} WHERE product_id IS NOT NULL)
SELECT product_id, arg_max(category_id, recency) FILTER (category_id IS NOT NULL) AS category_id,
    arg_max(category_code, recency) FILTER (category_code <> '') AS category_code,
    arg_max(brand, recency) FILTER (brand <> '') AS brand,
    count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ranked GROUP BY product_id
"""

PURGE_DELETED_HISTORY = f"""
WITH deletes AS (FROM (FROM lake_events QUALIFY {IS_LAST_CHANGE}) WHERE op = 'd')
SELECT e.event_time::DATE AS date, count(*) AS rows_before, count(d.id) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM lake_events e LEFT JOIN deletes d
    ON d.id = e.id AND (d.kafka_partition, d.kafka_offset) <> (e.kafka_partition, e.kafka_offset)
GROUP BY 1
"""
