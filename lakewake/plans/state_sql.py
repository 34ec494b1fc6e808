"""DuckDB SQL for the plans that derive state and history from the change log."""

from lakewake.plans.shared_sql import (
    CHANGE_ORDER,
    EVENT_COLUMNS_SQL,
    DEDUPLICATED_LAKE_EVENTS,
    LIVE_ROWS,
    differing,
    live,
    sum_price_sql,
)

_NUMBERED_CHANGES = f"""(
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {CHANGE_ORDER}) AS step
    FROM {DEDUPLICATED_LAKE_EVENTS})"""

CURRENT_STATE = f"SELECT * FROM {LIVE_ROWS}"

RESTORE_TO_POINT_IN_TIME = f"""
WITH later AS (
    FROM lake_events
    WHERE ts_ms >= epoch_ms(TIMESTAMP '2024-02-26') AND ts_ms < epoch_ms(TIMESTAMP '2024-03-02')
)
SELECT id, {EVENT_COLUMNS_SQL} FROM {live("later")}
UNION ALL
SELECT * REPLACE (price::DOUBLE AS price) FROM source_backup ANTI JOIN later USING (id)
"""

ROW_VERSION_HISTORY = f"""
WITH changes AS {_NUMBERED_CHANGES}
SELECT c.* EXCLUDE (op, ts_ms, kafka_offset, kafka_partition, step),
    row_number() OVER (PARTITION BY c.id ORDER BY c.step) AS version_no,
    c.ts_ms AS valid_from_ms, n.ts_ms AS valid_to_ms, n.id IS NULL AS is_current
FROM changes c LEFT JOIN changes n ON n.id = c.id AND n.step = c.step + 1
WHERE c.op IS DISTINCT FROM 'd'
"""

COLUMN_CHANGE_LOG = f"""
WITH changes AS {_NUMBERED_CHANGES}
SELECT c.kafka_partition, c.kafka_offset, c.id, c.ts_ms, {differing("p", "c")} AS changed_columns,
    p.price AS old_price, c.price AS new_price
FROM changes c JOIN changes p ON p.id = c.id AND p.step = c.step - 1
WHERE c.op = 'u' AND p.op IS DISTINCT FROM 'd'
"""

CHANGE_SEQUENCE_ANOMALIES = f"""
WITH changes AS {_NUMBERED_CHANGES}
SELECT c.kafka_partition, c.kafka_offset, c.id, CASE
    WHEN c.op IS NULL OR c.op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
    WHEN c.ts_ms IS NULL THEN 'no_timestamp'
    WHEN c.step = 1 AND c.op IN ('u', 'd') THEN 'no_insert'
    WHEN p.op = 'd' THEN 'after_delete'
    WHEN c.step > 1 AND c.op = 'c' THEN 'repeated_insert'
    WHEN p.kafka_partition = c.kafka_partition AND p.kafka_offset > c.kafka_offset
        THEN 'offset_reversed' END AS anomaly
FROM changes c LEFT JOIN changes p ON p.id = c.id AND p.step = c.step - 1
WHERE anomaly IS NOT NULL
"""

SOURCE_LAKE_RECONCILIATION = f"""
SELECT id, CASE
    WHEN s.id IS NULL THEN 'not_in_source'
    WHEN l.id IS NOT NULL THEN 'different'
    WHEN s.id IN (SELECT id FROM lake_events) THEN 'deleted_in_lake'
    ELSE 'never_landed' END AS status,
    CASE WHEN s.id = l.id THEN {differing("s", "l")} END AS differing_columns
FROM (SELECT * REPLACE (price::DOUBLE AS price) FROM source_events) s
FULL JOIN {LIVE_ROWS} l USING (id)
WHERE differing_columns IS DISTINCT FROM ''
"""

INCREMENTAL_DAILY_TOTALS = f"""
WITH earlier AS (FROM lake_events WHERE ts_ms IS NULL OR ts_ms < epoch_ms(TIMESTAMP '2024-02-26'))
SELECT event_time::DATE AS date, event_type,
    count(*) FILTER (side = 'before') AS events_before,
    {sum_price_sql("side = 'before'")} AS amount_before,
    count(*) FILTER (side = 'after') AS events_after,
    {sum_price_sql("side = 'after'")} AS amount_after
FROM (SELECT *, 'before' AS side FROM {live("earlier")}
      UNION ALL SELECT *, 'after' FROM {LIVE_ROWS})
GROUP BY ALL
"""
