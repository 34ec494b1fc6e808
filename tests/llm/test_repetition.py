import random

import pytest

from lakewake.llm.queries import repetition_quality
from lakewake.llm.repetition import RepetitionThresholds, measure_repetition
from tests.llm.expected import by_counting
from tests.llm.support import edge_case_documents, random_text, texts_table
from tests.support.rows import assert_same_rows, collect_dicts, plan_text


def compute_repetition_metrics(docs, limits=None):
    return collect_dicts(
        docs.select(measure_repetition("text", limits).alias("found")).select("found.*")
    )


def test_query_matches_reference_without_shuffle(spark, corpus):
    result = repetition_quality(spark, corpus.folder)
    docs = corpus.table("documents")
    expected = [{"doc_id": doc["doc_id"], **by_counting(doc["text"])} for doc in docs]
    assert plan_text(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_text(result)
    assert_same_rows(collect_dicts(result), expected)


def test_metrics_match_reference_for_overlapping_repeats(spark):
    rng = random.Random(0)
    fragments = ["a", "a", "b", "abcdefgh", "é", "#", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    assert_same_rows(
        compute_repetition_metrics(texts_table(spark, texts)), map(by_counting, texts)
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    assert_same_rows(
        compute_repetition_metrics(odd_docs),
        (by_counting(doc["text"]) for doc in edge_case_documents()),
    )
    assert compute_repetition_metrics(odd_docs.limit(0)) == []


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The text is deliberately invalid UTF-8.
    (metrics,) = compute_repetition_metrics(
        spark.sql("SELECT string(X'61FF20FE') AS text")
    )
    assert (metrics["n_words"], metrics["word_chars"]) == (2, 3)


@pytest.mark.parametrize(("repeated_words", "kept"), [(10, True), (90, False)])
def test_rejects_long_repeated_passage_even_when_base_rules_pass(
    spark, repeated_words, kept
):
    passage = random_text(1, repeated_words)
    (metrics,) = compute_repetition_metrics(
        texts_table(spark, [f"{passage}\n{random_text(2, 300)}\n{passage}"])
    )
    assert (metrics["base_failed"], metrics["kept"]) == (False, kept)


def test_keeps_document_exactly_at_threshold(spark):
    docs = texts_table(
        spark,
        ["\n".join([*(random_text(seed, 50) for seed in range(8)), *["head"] * 4])],
    )
    kept_flags = [
        compute_repetition_metrics(docs, RepetitionThresholds(dup_line_share=limit))[0][
            "kept"
        ]
        for limit in (0.25, 0.24)
    ]
    assert kept_flags == [True, False]
