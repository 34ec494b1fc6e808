"""Results must be consistent whether tasks read the original or the recomputed shuffle output."""

import pytest

import corpus_pipeline
from lakewake.llm.queries import embedding_near_duplicates, url_verdicts
from tests.support.outages import losing_shuffles
from tests.support.rows import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def in_waves(spark):
    """Return a session with more shuffle partitions than task slots, regardless of data size."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    return session


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, embedding_near_duplicates, url_verdicts]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, in_waves, corpus, query
):
    expected = collect_dicts(query(spark, corpus.folder))
    with losing_shuffles(in_waves) as injected_failures:
        actual = collect_dicts(query(in_waves, corpus.folder))
    assert injected_failures
    assert_same_rows(actual, expected)
