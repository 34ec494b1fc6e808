"""An optimizer barrier that stops predicate pushdown from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Return ``value`` unchanged but block predicate pushdown. Use as a top-level select column.

    Spark pushes a filter below projections by inlining their expressions into it, and chained
    projections multiply the copies. It does not push a filter through explode.
    """
    return explode(array(value))
