"""DuckDB SQL for the source-side plans."""

from lakewake.plans.shared_sql import EVENT_COLUMNS_SQL, PARSED_LINES, sum_price_sql

_SAVED_OFFSET = "(SELECT coalesce(max(last_offset), 0) FROM load_progress)"
_PENDING_BATCHES = f"""(
    SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 50 + 1 AS batch_no
    FROM {PARSED_LINES} WHERE line_no > {_SAVED_OFFSET})"""
_ROW_IMAGES = """(
    SELECT record_no, image.*, envelope.op, envelope.ts_ms, envelope.lsn
    FROM (SELECT *, if(envelope.op = 'd', envelope.before, envelope.after) AS image
          FROM change_envelopes)
    WHERE source_schema = 'public' AND source_table = 'f_events'
        AND envelope.op IN ('c', 'r', 'u', 'd') AND image.id IS NOT NULL)"""

LOAD_CSV_RESUMABLE = f"""
SELECT (SELECT coalesce(max(id), 0) FROM source_events)
    + row_number() OVER (ORDER BY line_no) AS id, {EVENT_COLUMNS_SQL}
FROM {PARSED_LINES} WHERE line_no > {_SAVED_OFFSET} AND reason IS NULL
"""

LOAD_CSV_STOP_AND_RESTART = f"""
SELECT batch_no, if(batch_no <= 2, 1, 2) AS run_no,
    min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) - count(reason) AS loaded, count(reason) AS rejected
FROM {_PENDING_BATCHES} GROUP BY batch_no
"""

LOAD_CSV_STRICT = f"""
WITH pending AS {_PENDING_BATCHES}, bad AS (FROM pending WHERE reason IS NOT NULL)
SELECT (SELECT min(line_no) FROM bad) AS failed_line, count(*) AS loaded_rows,
    coalesce(max(line_no), {_SAVED_OFFSET}) AS saved_offset, {sum_price_sql()} AS price_total
FROM pending WHERE coalesce(batch_no < (SELECT min(batch_no) FROM bad), true)
"""

RESET_AND_RELOAD_SOURCE = f"""
SELECT row_number() OVER (ORDER BY line_no) AS id, {EVENT_COLUMNS_SQL} FROM {PARSED_LINES} WHERE reason IS NULL
"""

CSV_REJECT_REPORT = f"""
SELECT line_no, reason, line_text FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

BULK_UPDATE_SOURCE = """
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id) AS step FROM update_requests
), states AS (
    SELECT id, 0::BIGINT AS step, price, event_type, 0::BIGINT AS applied FROM source_events
    UNION ALL
    SELECT id, step, if(skipped, old_price, new_price), if(skipped, old_type, new_type),
        applied + if(skipped, 0, 1)
    FROM (
        SELECT s.id, r.step, s.applied, s.price AS old_price, s.event_type AS old_type,
            r.event_type AS new_type, round(s.price * r.price_factor, 2) AS new_price,
            coalesce(abs(new_price) >= 100000000, false) AS skipped
        FROM states s JOIN requests r ON r.id = s.id AND r.step = s.step + 1)
)
SELECT e.* REPLACE (s.event_type AS event_type, s.price AS price), s.applied AS updates_applied
FROM source_events e JOIN states s USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
"""

SNAPSHOT_DIFF_CHANGES = """
SELECT *, if(id IN (SELECT id FROM source_backup), 'u', 'c') AS op
FROM (FROM source_events EXCEPT FROM source_backup)
UNION ALL
SELECT *, 'd' FROM source_backup ANTI JOIN source_events USING (id)
"""

UNWRAP_CHANGE_ENVELOPES = f"""
SELECT * EXCLUDE (lsn) REPLACE (price::DOUBLE AS price) FROM {_ROW_IMAGES}
"""

NET_PENDING_CHANGES = f"""
WITH last_records AS (
    SELECT *, first_value(op) OVER log_order AS first_op
    FROM {_ROW_IMAGES}
    WINDOW log_order AS (PARTITION BY id ORDER BY lsn NULLS FIRST, record_no)
    QUALIFY lead(record_no) OVER log_order IS NULL
)
SELECT id, {EVENT_COLUMNS_SQL},
    CASE WHEN op = 'd' THEN 'd' WHEN first_op = 'c' THEN 'c' ELSE 'u' END AS net_op, lsn
FROM last_records WHERE NOT (first_op = 'c' AND op = 'd')
"""

SOURCE_TRANSACTION_SUMMARY = """
SELECT tx_id, count(*) AS changes, count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT (source_schema, source_table)) AS tables_touched,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM (SELECT DISTINCT envelope.tx_id, envelope.lsn, envelope.op, source_schema, source_table
      FROM change_envelopes)
WHERE tx_id IS NOT NULL AND lsn IS NOT NULL GROUP BY tx_id
"""
