"""DuckDB SQL fragments shared by multiple plans."""

from lakewake.schemas import EVENT_COLUMNS

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
CHANGE_ORDER = "ts_ms NULLS FIRST, kafka_partition, kafka_offset"
IS_LAST_CHANGE = """row_number() OVER (
    PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1"""


def live(changes: str) -> str:
    return f"(FROM (FROM {changes} QUALIFY {IS_LAST_CHANGE}) WHERE op IS DISTINCT FROM 'd')"


def sum_price_sql(condition: str = "true") -> str:
    """Build SQL that sums prices, casting to DECIMAL via VARCHAR to match Spark's rounding."""
    decimal_price = "try_cast(price::VARCHAR AS DECIMAL(20,2))"
    return f"coalesce(sum({decimal_price}) FILTER ({condition}), 0)::DECIMAL(20,2)"


def differing(left: str, right: str) -> str:
    diff_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in EVENT_COLUMNS
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


LIVE_ROWS = live("lake_events")
DEDUPLICATED_LAKE_EVENTS = "(SELECT DISTINCT * FROM lake_events)"

SCHEMA_ID = """CASE WHEN octet_length(msg_value) >= 5
    THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END"""
MESSAGES_WITH_SCHEMA_ID = f"(SELECT *, {SCHEMA_ID} AS schema_id FROM topic_messages)"
ROUTE_COUNTS = """
    count(*) FILTER (schema_id = 7) AS valid_count,
    count(*) FILTER (schema_id <> 7) AS dlq_count,
    count(*) FILTER (schema_id IS NULL) AS unreadable_count"""

MESSAGES_WITH_PENDING_FLAG = """(
    SELECT *, coalesce(kafka_offset > landed_offset, true) AS pending
    FROM topic_messages LEFT JOIN (
        SELECT kafka_partition, max(kafka_offset) AS landed_offset FROM lake_events GROUP BY ALL
    ) USING (kafka_partition))"""


def parse_lsn_sql(column: str) -> str:
    high, low = (
        f"try_cast('0x' || split_part({column}, '/', {n}) AS UBIGINT)" for n in (1, 2)
    )
    well_formed = f"regexp_full_match({column}, '[0-9A-Fa-f]+/[0-9A-Fa-f]+')"
    return f"CASE WHEN {well_formed} THEN {high}::HUGEINT * 4294967296 + {low} END"


SLOT_LAG = f"""(
    SELECT DISTINCT slot_name, sampled_at, try_cast(
        {parse_lsn_sql("current_wal_lsn")} - {parse_lsn_sql("confirmed_flush_lsn")} AS BIGINT
    ) AS lag_bytes
    FROM slot_samples WHERE lag_bytes IS NOT NULL)"""


def _parse_integer_cell_sql(index: int) -> str:
    return f"""CASE WHEN regexp_full_match(cell[{index}], ' *[+-]?[0-9]+ *')
        THEN try_cast(trim(cell[{index}]) AS BIGINT) END"""


PARSED_LINES = rf"""(
    WITH cells AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda raw: if(
                starts_with(raw, '"'),
                replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                raw)) AS cell
        FROM csv_lines WHERE line_no > 0
    ), typed AS (
        SELECT line_no, line_text, cell,
            CASE WHEN regexp_full_match(cell[1], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d UTC')
                AND cell[1] >= '0001' THEN try_cast(cell[1][:19] AS TIMESTAMP) END AS event_time,
            cell[2] AS event_type,
            {_parse_integer_cell_sql(3)} AS product_id,
            {_parse_integer_cell_sql(4)} AS category_id,
            cell[5] AS category_code,
            cell[6] AS brand,
            CASE WHEN regexp_full_match(cell[7], ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(try_cast(trim(cell[7]) AS DECIMAL(18,2)) AS DECIMAL(10,2))
            END AS price,
            {_parse_integer_cell_sql(8)} AS user_id,
            cell[9] AS user_session
        FROM cells
    )
    SELECT * EXCLUDE (cell), CASE
        WHEN len(cell) < 9 THEN 'too_few_cells'
        WHEN event_time IS NULL THEN 'event_time'
        WHEN product_id IS NULL AND cell[3] <> '' THEN 'product_id'
        WHEN category_id IS NULL AND cell[4] <> '' THEN 'category_id'
        WHEN price IS NULL AND cell[7] <> '' THEN 'price'
        WHEN user_id IS NULL AND cell[8] <> '' THEN 'user_id' END AS reason
    FROM typed)"""
