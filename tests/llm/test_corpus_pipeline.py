from collections import Counter

import pytest

import corpus_pipeline
from lakewake import storage
from lakewake.llm.shingles import SimilarityConfig
from tests.llm.expected import by_counting, brute_force_clusters, unpack_sequences
from tests.support.rows import collect_dicts, values


def stage_results(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := storage.save_table(stage(spark, docs, "unused"), name))
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = spark.read.parquet(f"{corpus.folder}/documents.parquet")
    lang_filtered, quality_filtered, deduped, mixed, packed = stage_results(spark, docs)
    assert all(
        result.schema == docs.schema
        for result in (lang_filtered, quality_filtered, deduped, mixed)
    )

    assert values(docs.subtract(lang_filtered).filter("n_chars > 200"), "doc_id") == []
    assert lang_filtered.count() < docs.count()
    passing_ids = [
        doc["doc_id"]
        for doc in collect_dicts(lang_filtered)
        if by_counting(doc["text"])["kept"]
    ]
    assert values(quality_filtered, "doc_id") == sorted(passing_ids)
    component_ids = {
        row["component_id"]
        for row in brute_force_clusters(
            collect_dicts(quality_filtered), SimilarityConfig(5, 80)
        )
    }
    assert values(deduped, "doc_id") == sorted(component_ids)

    ordered = mixed.orderBy("_metadata.file_name", "_metadata.row_index")
    sampled_ids = [row.doc_id for row in ordered.collect()]
    assert set(sampled_ids) <= component_ids and set(Counter(sampled_ids).values()) == {
        1,
        2,
    }
    assert [doc["doc_id"] for doc in unpack_sequences(packed, 4096)] == sampled_ids
    assert unpack_sequences(
        corpus_pipeline.run(spark, corpus.folder), 4096
    ) == unpack_sequences(packed, 4096)


@pytest.mark.parametrize(("rows", "unique_ids"), [(0, []), (100, [None, 5, 8, 8])])
def test_handles_edge_cases_and_empty_input(spark, odd_docs, rows, unique_ids):
    *filtered, mixed, packed = stage_results(spark, odd_docs.limit(rows))
    assert all(result.columns == odd_docs.columns for result in (*filtered, mixed))
    assert values(filtered[-1], "doc_id") == unique_ids
    assert values(packed.filter("start = 0"), "doc_id") == values(mixed, "doc_id")
