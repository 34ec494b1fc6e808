"""Parse log sequence numbers (LSNs) from the source's write-ahead log and format byte sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    rlike,
    shiftright,
    substring_index,
    when,
)

_LSN_PATTERN = r"\A0*[0-9A-Fa-f]{1,16}/0*[0-9A-Fa-f]{1,16}\z"

# Sizes use the smallest unit that keeps the value below the threshold.
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
_SIZE_UNIT_THRESHOLD = 10240


def parse_lsn(lsn: Column | str) -> Column:
    """Parse a hexadecimal ``H/L`` LSN into the byte offset H * 2^32 + L, or null if malformed.

    The result is a decimal because LSNs are unsigned 64-bit integers.
    """
    high, low = (
        conv(substring_index(lsn, "/", side), 16, 10).cast("decimal(20,0)")
        for side in (1, -1)
    )
    return when(rlike(lsn, lit(_LSN_PATTERN)), high * 2**32 + low)


def format_bytes(size: Column) -> Column:
    """Format a non-negative byte count as a string such as ``100 MB``, rounding half up."""
    candidates = []
    for power, unit in enumerate(_SIZE_UNITS):
        half_units = shiftright(size, 10 * power - 1)
        amount = shiftright(half_units + 1, 1) if power else size
        text = concat(amount.cast("string"), lit(f" {unit}"))
        candidates.append(
            text
            if unit == _SIZE_UNITS[-1]
            else when(amount < _SIZE_UNIT_THRESHOLD, text)
        )
    return coalesce(*candidates)
