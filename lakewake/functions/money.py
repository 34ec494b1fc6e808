"""Exact decimal sums of prices that the lake stores as doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(20,2)"


def sum_money(price_expr: str, where: str = "true") -> Column:
    """Round ``price_expr`` to cents and sum it over the rows matching the SQL predicate ``where``.

    Null, NaN and infinite prices are skipped. Returns 0 if there are no values to sum.
    """
    sum_expr = f"sum(try_cast(CASE WHEN {where} THEN {price_expr} END AS {MONEY_TYPE}))"
    return expr(f"CAST(coalesce({sum_expr}, 0) AS {MONEY_TYPE})")
