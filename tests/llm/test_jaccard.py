import random

import duckdb
import numpy as np
import pytest

from lakewake.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_texts,
    text_digest,
)
from lakewake.llm.queries import shingle_classes
from lakewake.llm.queries_sql import SHINGLE_CLASSES
from lakewake.llm.shingles import SimilarityConfig, choose_prefix_match_counts
from tests.llm.expected import find_similar_pairs, brute_force_clusters, word_shingles
from tests.llm.support import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    texts_table,
)
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    fail_first_task_attempt,
    values,
)


def overlapping_texts():
    """Return borderline near-duplicates, an edit chain, texts sharing a passage, and short texts."""
    rng = random.Random(0)
    edit_chain = [random_text(2, 150)]
    for step in range(30):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], step, rng.choice([1, 2, 2, 4]))
        )
    return [
        *(
            apply_random_edits(random_text(1, 120), seed, rng.randrange(1, 5))
            for seed in range(120)
        ),
        *edit_chain,
        *(
            f"{random_text(3, 100)} {random_text(seed, rng.randrange(25))}"
            for seed in range(10, 50)
        ),
        *(" ".join(rng.choices("aAbÉé", k=rng.randrange(9))) for _ in range(120)),
    ]


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force_clusters(corpus.table("documents"), SimilarityConfig(4, 85))
    assert_same_rows(collect_dicts(shingle_classes(spark, corpus.folder)), expected)


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus.folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SHINGLE_CLASSES).to_arrow_table()
    actual = shingle_classes(spark, corpus.folder).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(4, 85), 2**18),
        (SimilarityConfig(5, 80), 2_000),
        (SimilarityConfig(1, 50, 3), 5_000),
    ],
)
def test_clusters_match_brute_force(spark, similarity, block_shingles):
    docs = texts_table(spark, overlapping_texts())
    clusters = cluster_near_duplicates(docs, similarity, block_shingles=block_shingles)
    assert_same_rows(
        collect_dicts(clusters), brute_force_clusters(collect_dicts(docs), similarity)
    )


def test_similarity_join_returns_each_pair_of_distinct_texts_once(spark):
    texts = list(dict.fromkeys(overlapping_texts()))
    docs = texts_table(spark, texts)
    id_by_digest = dict(
        values(docs.withColumn("digest", text_digest("text")), "digest", "doc_id")
    )
    pairs = similar_texts(docs, SimilarityConfig(3, 80), block_shingles=8_000)
    actual = [
        (*sorted([id_by_digest[left], id_by_digest[right]]), *sizes)
        for left, right, *sizes in values(
            pairs, "digest", "other_digest", "common", "total"
        )
    ]
    assert sorted(actual) == list(
        find_similar_pairs([word_shingles(text, 3) for text in texts], 80)
    )


def test_clusters_pair_at_exact_threshold_despite_task_retries(spark):
    texts = [
        random_text(1, 23),
        random_text(1, 20),
        random_text(2, 23),
        random_text(2, 19),
    ]
    clusters = cluster_near_duplicates(
        fail_first_task_attempt(texts_table(spark, texts)), SimilarityConfig(4, 85)
    )
    assert values(clusters, *clusters.columns) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_clusters_large_near_duplicate_group_without_all_pairs_comparison(spark):
    text_expr = f"concat('{random_text(1, 60)} ', if(id % 3 = 0, 0, id)) AS text"
    clusters = cluster_near_duplicates(
        spark.range(90_000).selectExpr("id AS doc_id", text_expr)
    )
    assert values(
        clusters.groupBy("component_id").count(), "component_id", "count"
    ) == [(0, 90_000)]


def test_prefix_extends_over_rare_shingles_only():
    doc_freqs = np.array(
        [1, 1, 1, 1, 1, 1] + [0.2, 0.2, 0.2, 9, 9, 9] + [2, 2, 900, 900, 900, 900]
    )
    offsets = np.array([0, 6, 12, 18])
    prefix_lengths = np.array([2, 2, 2])
    assert choose_prefix_match_counts(
        doc_freqs, offsets, prefix_lengths, SimilarityConfig()
    ).tolist() == [2, 1, 1]


def test_handles_edge_cases_and_empty_input(odd_docs):
    expected = brute_force_clusters(edge_case_documents(), SimilarityConfig())
    assert_same_rows(collect_dicts(cluster_near_duplicates(odd_docs)), expected)
    assert cluster_near_duplicates(odd_docs.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert values(deduped, "doc_id") == [None, 0, 1, 2, 3, 4, 5, 7, 8, 8, 9]
