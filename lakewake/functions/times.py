"""Exact conversions between epoch values and UTC timestamps.

All arithmetic is time-zone-naive, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, timestamp_add


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _seconds_since_epoch(timestamp_col: str) -> Column:
    return (col(timestamp_col) - _epoch()).cast("decimal(19,6)")


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", micros, _epoch())


def epoch_micros(timestamp_col: str) -> Column:
    return (_seconds_since_epoch(timestamp_col) * 1_000_000).cast("bigint")


def epoch_millis(timestamp_col: str) -> Column:
    """Convert to epoch milliseconds, rounding down even for timestamps before 1970."""
    return floor(_seconds_since_epoch(timestamp_col) * 1_000).cast("bigint")


def timestamp_to_date(timestamp_col: str) -> Column:
    return expr(f"CAST({timestamp_col} AS DATE)")


def epoch_millis_to_date(millis: str) -> Column:
    days = f"({millis} - pmod({millis}, 86400000)) DIV 86400000"
    return expr(f"date_from_unix_date(try_cast({days} AS INT))")
