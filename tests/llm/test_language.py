import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lakewake.llm import language
from lakewake.llm.language import VectorSpace, identify_language, train_prototypes
from lakewake.llm.queries import document_languages
from lakewake.llm.text import iter_chunk_slices
from lakewake.small_tables import create_local_df
from tests.llm.support import random_text, texts_table
from tests.support.rows import collect_dicts, values


def learn(spark, examples, space=None):
    return train_prototypes(
        create_local_df(spark, examples, "lang string, text string"), space=space
    )


def predict_languages(docs, prototypes):
    prediction = identify_language("text", prototypes).alias("found")
    return values(
        docs.select("doc_id", prediction), "doc_id", "found.lang_pred", "found.score"
    )


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus.table("documents")}
    result = collect_dicts(document_languages(spark, corpus.folder))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert len(result) == len(labels) and all(0 <= row["score"] <= 1 for row in result)
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98


def test_memory_is_bounded_for_long_large_alphabet_text_after_short_texts():
    ideographs = "".join(map(chr, range(0x4E00, 0x5A00)))
    texts = pa.array(
        [*["a few words"] * 450, random_text(1, 30_000, ideographs), "more"]
    )
    tracemalloc.start()
    try:
        matrices = [
            language._build_ngram_matrix(texts[chunk], 3)[0]
            for chunk in iter_chunk_slices(texts, 2**18)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(map(len, matrices)) == len(texts) and peak_bytes < 50 * 2**20


def test_excludes_held_out_documents_from_training(spark, folder):
    held_out = "crc32(string(doc_id)) % 5 = 0"
    docs = texts_table(spark, (random_text(seed, 20) for seed in range(40))).selectExpr(
        "doc_id",
        f"if({held_out}, 'zzz', text) AS text",
        f"if({held_out}, 'hidden', 'en') AS lang",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    predictions = set(
        values(document_languages(spark, folder), "held_out", "lang_pred")
    )
    assert predictions == {(False, "en"), (True, "en")}


@pytest.mark.parametrize("ngram", [2, 3, 5])
def test_distinguishes_languages_by_character_order(spark, ngram):
    prototypes = learn(
        spark, [("up", "abc abcd a"), ("down", "cba dcba")], VectorSpace(ngram=ngram)
    )
    predictions = predict_languages(
        texts_table(spark, ["ABC, abcd!  a", "dcba", "a"]), prototypes
    )
    assert (
        predictions[0] == (0, "up", 1.0)
        and predictions[1][1] == "down"
        and predictions[2][1] != "und"
    )


def test_scores_unknown_script_near_zero_and_breaks_ties_alphabetically(spark):
    prototypes = learn(spark, [("b", random_text(1, 500)), ("a", random_text(1, 500))])
    texts = [random_text(2, 200), random_text(3, 200, "αβγδεζηθ")]
    (_, lang, known_score), (_, _, unknown_score) = predict_languages(
        texts_table(spark, texts), prototypes
    )
    assert lang == "a" and known_score > 0.7 and unknown_score < 0.1


def test_handles_edge_cases(odd_docs):
    prototypes = train_prototypes(odd_docs)
    assert prototypes.languages == ("en", "xx")
    assert np.array_equal(
        prototypes.vectors, train_prototypes(odd_docs.coalesce(1)).vectors
    )

    predictions = predict_languages(odd_docs, prototypes)
    assert (
        predictions == predict_languages(odd_docs.coalesce(1), prototypes)
        and len(predictions) == odd_docs.count()
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in range(4)
    ]
    assert {(4, "xx"), (5, "en")} <= {row[:2] for row in predictions}


def test_predicts_undetermined_without_training_data(odd_docs):
    empty_prototypes = train_prototypes(odd_docs.limit(0))
    assert {row[1:] for row in predict_languages(odd_docs, empty_prototypes)} == {
        ("und", 0)
    }
    assert predict_languages(odd_docs.limit(0), empty_prototypes) == []
