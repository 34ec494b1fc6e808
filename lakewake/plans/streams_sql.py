"""DuckDB SQL for the final results of the streaming plans, computed as a single batch."""

from lakewake.plans.shared_sql import (
    EVENT_COLUMNS_SQL,
    DEDUPLICATED_LAKE_EVENTS,
    PARSED_LINES,
    ROUTE_COUNTS,
    SLOT_LAG,
    MESSAGES_WITH_SCHEMA_ID,
    sum_price_sql,
)

STREAM_DEDUP_REPLAYED_ROWS = f"SELECT * FROM {DEDUPLICATED_LAKE_EVENTS}"

STREAM_CSV_REPLAY = f"SELECT line_no AS id, {EVENT_COLUMNS_SQL} FROM {PARSED_LINES} WHERE reason IS NULL"

STREAM_ROUTE_RATES = f"""
SELECT date_trunc('minute', msg_time) AS window_start, {ROUTE_COUNTS},
    dlq_count / count(*) AS dlq_share
FROM {MESSAGES_WITH_SCHEMA_ID} GROUP BY window_start
"""

STREAM_LAG_EPISODES = f"""
WITH readings AS (
    SELECT *, lead(sampled_at) OVER by_time AS next_at,
        count(*) FILTER (lag_bytes <= 104857600) OVER by_time AS healthy_so_far
    FROM {SLOT_LAG} WINDOW by_time AS (PARTITION BY slot_name ORDER BY sampled_at)
)
SELECT slot_name, min(sampled_at) AS started_at, last(next_at ORDER BY sampled_at) AS recovered_at,
    count(*) AS samples, max(lag_bytes) AS peak_lag_bytes
FROM readings WHERE lag_bytes > 104857600 GROUP BY slot_name, healthy_so_far
"""

STREAM_SLIDING_REVENUE = f"""
WITH purchases AS (
    SELECT DISTINCT id, event_time, category_id, price FROM lake_events
    WHERE op = 'c' AND event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(earlier) AS window_start,
    category_id, count(*) AS purchases, {sum_price_sql()} AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM purchases) GROUP BY ALL
"""

STREAM_USER_SESSIONS = """
WITH events AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTES AS after_silence
    FROM (SELECT DISTINCT id, user_id, event_time FROM lake_events
          WHERE op = 'c' AND user_id IS NOT NULL AND event_time IS NOT NULL)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM events
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events
FROM numbered GROUP BY user_id, visit
"""

STREAM_CART_PURCHASE_JOIN = """
SELECT DISTINCT c.id AS cart_id, p.id AS purchase_id, user_id, product_id,
    c.event_time AS carted_at, p.event_time AS purchased_at
FROM lake_events c JOIN lake_events p USING (user_id, product_id)
WHERE c.op = 'c' AND c.event_type = 'cart' AND p.op = 'c' AND p.event_type = 'purchase'
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 60 MINUTES
"""
