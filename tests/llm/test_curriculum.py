from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lakewake.llm.curriculum import schedule_documents, allocate_budget, training_order
from lakewake.llm.queries import curriculum_mix
from lakewake.llm.text import word_count
from tests.llm.support import edge_case_documents, split_words
from tests.support.expected import group_rows
from tests.support.rows import assert_same_rows, collect_dicts, values, drop_columns


def expected_mix_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_expected_mix(docs, result):
    docs = [{**doc, "size": len(split_words(doc["text"]))} for doc in docs]
    sizes = {
        source: sum(d["size"] for d in group)
        for source, group in group_rows(docs, "source").items()
    }
    expected = [
        {
            "doc_id": doc["doc_id"],
            "size": doc["size"],
            "source_size": sizes[doc["source"]],
        }
        for doc in docs
    ]
    assert_same_rows(drop_columns(result, "target", "taken", "positions"), expected)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in result)
    rows_by_source_size = group_rows(result, "source_size")
    for source, target in expected_mix_targets(sizes).items():
        rows = rows_by_source_size[sizes[source]]
        assert rows[0]["target"] == pytest.approx(float(target), rel=1e-12)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_query_meets_targets_within_half_a_document(spark, corpus):
    assert_expected_mix(
        corpus.table("documents"), collect_dicts(curriculum_mix(spark, corpus.folder))
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_handles_edge_cases_and_empty_input(spark, folder, odd_docs, rows):
    odd_docs.limit(rows).write.parquet(f"{folder}/documents.parquet")
    assert_expected_mix(
        edge_case_documents()[:rows], collect_dicts(curriculum_mix(spark, folder))
    )


def test_preserves_colliding_columns_and_drops_unscheduled_sources(odd_docs):
    scheduled = schedule_documents(
        odd_docs, word_count("text"), {"b": [(0, 1), (1, 1)]}, 1, 2
    )
    samples = collect_dicts(training_order(scheduled).select("document.*"))
    assert_same_rows(samples, 2 * collect_dicts(odd_docs.filter("source = 'b'")))


def test_redistributes_budget_from_exhausted_sources():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    assert allocate_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        "d": 0,
    }


def test_cumulative_words_per_source_match_schedule_integral(spark):
    schedules = {"0": [(0, 2), (1, 0)], "1": [(0, 0), (0.5, 0), (0.5, 2), (1, 2)]}
    cdfs = {"0": lambda t: 2 * t - t * t, "1": lambda t: max(2 * t - 1, 0)}
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "string(id % 2) source", "id % 7 words"
    )
    ordered = training_order(schedule_documents(docs, col("words"), schedules, 1.5, 2))
    samples = collect_dicts(ordered.select("document.*", "epoch", "position"))
    assert np.all(np.diff([sample["position"] for sample in samples]) >= 0)

    target = 0.75 * sum(doc_id % 7 for doc_id in range(4000))
    for source, group in group_rows(samples, "source").items():
        assert np.all(np.diff([sample["epoch"] for sample in group]) >= 0)
        for progress in (0.1, 0.45, 0.7, 1):
            cumulative_words = sum(
                sample["words"] for sample in group if sample["position"] <= progress
            )
            assert cumulative_words == pytest.approx(
                target * cdfs[source](progress), abs=3
            )


def test_schedule_is_deterministic_regardless_of_partitioning(spark):
    def compute_positions(n_partitions, seed=0):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        docs = (
            session.range(500)
            .selectExpr("id AS doc_id", "'a' source")
            .repartition(n_partitions)
        )
        scheduled = schedule_documents(
            docs, lit(3), {"a": [(0, 1), (1, 3)]}, 0.5, seed=seed
        )
        return values(scheduled, "document.doc_id", "positions")

    assert compute_positions(2) == compute_positions(7) != compute_positions(2, seed=1)


@pytest.mark.parametrize("schedule", [[], [(0, 1), (0.5, 1)], [(0, -1), (1, 2)]])
def test_rejects_malformed_schedule(odd_docs, schedule):
    with pytest.raises(ValueError):
        schedule_documents(odd_docs, lit(1), {"a": schedule})
