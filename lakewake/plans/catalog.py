"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakewake.plans import health, ingest, lake, live, shop, source, state, streams

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (source, ingest, lake, health, state, shop, streams, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
