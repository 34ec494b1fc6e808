"""Update the price and event type of source rows in a single commit."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakewake.operators.updates import apply_requests, generate_update_requests
from lakewake.sources.source_store import Source, UpdateCounts

log = logging.getLogger(__name__)

DEFAULT_SAMPLE_SIZE = 500


def update_rows(source: Source, requests_df: DataFrame) -> UpdateCounts:
    """Apply the update requests in order of request id."""
    return _apply_updates(source, lambda df: requests_df)


def update_random_rows(
    source: Source, seed: int, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> UpdateCounts:
    """Apply a random price change and event type to ``sample_size`` rows (all rows if fewer)."""
    return _apply_updates(
        source, lambda df: generate_update_requests(df, sample_size, seed)
    )


def _apply_updates(
    source: Source, build_requests: Callable[[DataFrame], DataFrame]
) -> UpdateCounts:
    counts = source.update(lambda df: apply_requests(df, build_requests(df)))
    log.info("%s", counts)
    return counts
