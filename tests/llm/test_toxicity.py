"""Toxicity and deobfuscation tests. The insults and their obfuscated forms are synthetic."""

import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lakewake.llm import deobfuscation
from lakewake.llm.character_model import (
    BOUNDARY_SYMBOL,
    ALPHABET_SIZE,
    train_character_model,
    encode_symbols,
)
from lakewake.llm.deobfuscation import restore, deobfuscate_text
from lakewake.llm.queries import toxicity_scores
from lakewake.llm.text import code_points, lower_letters
from lakewake.llm.toxicity import train_toxicity_model, toxicity_score
from lakewake.small_tables import create_local_df
from tests.llm.support import random_text, texts_table
from tests.support.rows import collect_dicts, values

OBFUSCATED_TEXTS = {
    "you 1d10t!": "you idiot!",
    "a l o s e r, the": "a loser, the",
    "Stuuuupid\n\tand worthle$$": "Stupid\n\tand worthless",
    "m.o.r.o.n.": "moron.",
    "$ c u m": "scum",
    "worthlessss": "worthless",
    "p@theeet1c  cl0000wn": "pathetic  clown",
}


@pytest.fixture(scope="module")
def model(spark, dataset_named):
    folder = dataset_named("sf0.1").folder
    tables = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return train_toxicity_model(*tables)


def score_documents(docs, model):
    return values(
        docs.withColumn("score", toxicity_score("text", model)), "doc_id", "score"
    )


def test_classifies_held_out_documents(spark, dataset_named):
    dataset = dataset_named("sf0.1")
    labels = {label["doc_id"]: label["toxic"] for label in dataset.table("labels")}
    result = collect_dicts(toxicity_scores(spark, dataset.folder))
    assert len(result) == len(dataset.table("documents"))
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in result
    )

    held_out = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    clean_preds, toxic_preds = (
        [r["predicted"] for r in held_out if labels[r["doc_id"]] == k] for k in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.85 and np.mean(clean_preds) < 0.01


def test_excludes_held_out_labels_from_training(spark, folder):
    held_out = "crc32(string(doc_id)) % 5 = 0"
    docs = texts_table(spark, (random_text(seed, 20) for seed in range(100)))
    marked_docs = docs.selectExpr(
        "doc_id", f"text || if({held_out}, ' grump', '') AS text"
    )
    marked_docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", f"int({held_out}) toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    assert set(values(toxicity_scores(spark, folder), "predicted")) == {0}


@pytest.mark.parametrize("stem", ["grub", "grumbl"])
def test_detects_unseen_inflections_by_stem(spark, stem):
    suffixes = ["".join(letters) for letters in product("aeiou", "dknrstvz")]
    insults = [
        f"{random_text(seed, 20)} {stem}{suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    docs = texts_table(
        spark, [*insults, *(f"{random_text(seed, 20)} grumbo" for seed in range(200))]
    )
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(insults)}) AS toxic")
    trained_model = train_toxicity_model(docs, labels.filter("doc_id >= 8"))
    assert [
        doc_id for doc_id, score in score_documents(docs, trained_model) if score >= 0.5
    ] == [*range(len(insults))]


def test_deobfuscates_text(spark, model):
    docs = texts_table(spark, OBFUSCATED_TEXTS)
    assert (
        dict(docs.select("text", deobfuscate_text("text", model.characters)).collect())
        == OBFUSCATED_TEXTS
    )


@pytest.mark.parametrize(
    "disguise",
    [" ".join, ".".join, lambda word: word.translate(str.maketrans("oiet", "0137"))],
    ids=["blanks", "dots", "digits"],
)
def test_restores_most_obfuscated_words(corpus, model, disguise):
    text = " ".join(doc["text"] for doc in corpus.table("documents"))
    words = random.Random(1).sample(re.findall(r"\b[a-z]{4,}\b", text), 2_000)
    restored = restore(pa.array(map(disguise, words)), model.characters).to_pylist()
    assert np.mean(np.array(restored) == np.array(words)) > 0.93


def test_obfuscated_and_plain_insults_have_same_score(spark, model):
    texts = [
        " the ".join(OBFUSCATED_TEXTS),
        " the ".join(OBFUSCATED_TEXTS.values()),
        "the of and",
    ]
    (_, obfuscated_score), (_, plain_score), (_, clean_score) = score_documents(
        texts_table(spark, texts), model
    )
    assert obfuscated_score == plain_score > 0.99 and clean_score < 0.1


def test_deobfuscation_rarely_changes_clean_text(corpus, model):
    texts = [doc["text"] for doc in corpus.table("documents")[:300]]
    pairs = zip(
        texts, restore(pa.array(texts), model.characters).to_pylist(), strict=True
    )
    n_changed = sum(
        len(set(after.split()) - set(before.split())) for before, after in pairs
    )
    assert n_changed < 0.01 * len(" ".join(texts).split())


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(symbols, costs, path):
        history = np.zeros(1, np.int64)
        total = sum(map(float, costs[range(len(path)), path]))
        emitted = [
            symbols[i, choice]
            for i, choice in enumerate(path)
            if choice != deobfuscation._DROP
        ]
        for symbol in [*emitted, BOUNDARY_SYMBOL]:
            history, step_cost = model.characters.advance(history, np.int64(symbol))
            total += step_cost[0]
        return total

    rng = random.Random(0)
    words = ["".join(rng.choices("tthe10$.", k=rng.randint(1, 7))) for _ in range(60)]
    char_codes, offsets = code_points(pa.array(words))
    candidates, costs = deobfuscation._build_lattice(
        char_codes, lower_letters(char_codes), np.diff(offsets)
    )
    symbols = encode_symbols(candidates)
    best_path = np.zeros(len(char_codes), np.int64)
    deobfuscation._viterbi(
        symbols, costs, offsets[:-1], np.diff(offsets), model.characters, best_path
    )
    for span in map(slice, offsets, offsets[1:]):
        paths = product(*(np.flatnonzero(np.isfinite(row)) for row in costs[span]))
        min_cost = min(
            compute_path_cost(symbols[span], costs[span], list(path)) for path in paths
        )
        assert compute_path_cost(
            symbols[span], costs[span], best_path[span]
        ) == pytest.approx(min_cost)


def test_next_symbol_probabilities_sum_to_one(spark):
    char_model = train_character_model(texts_table(spark, ["Abba, abab", "b-a"]))
    history, _ = char_model.advance(
        np.zeros(1, np.int64), encode_symbols(np.array([ord("a")]))
    )
    _, costs = char_model.advance(history, np.arange(ALPHABET_SIZE))
    assert np.exp(-costs).sum() == pytest.approx(1)
    assert costs.argmin() == encode_symbols(np.array(ord("b")))


def test_character_model_retains_singleton_ngrams_in_large_corpus(spark):
    def compute_fifth_letter_costs(char_model, words):
        history = np.zeros(len(words), np.int64)
        for letters in np.array([list(word[:5].encode()) for word in words]).T:
            history, costs = char_model.advance(history, encode_symbols(letters))
        return costs

    texts = [random_text(seed, 20_000, string.ascii_lowercase) for seed in range(12)]
    words = [word for text in texts for word in text.split() if len(word) >= 5]
    # Letters are uniformly distributed, so only the 5-gram's own count can lower its cost.
    assert compute_fifth_letter_costs(
        train_character_model(texts_table(spark, texts)), words
    ).max() < np.log(26)


def test_handles_edge_cases(spark, odd_docs):
    labels = [(0, 1), (1, 0), (4, None), (None, 1), (5, 0), (8, 0), (8, 1), (77, 1)]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS text"
    )
    trained_model = train_toxicity_model(odd_docs, labels)
    scores = score_documents(odd_docs, trained_model)
    assert [doc_id for doc_id, _ in scores] == values(odd_docs, "doc_id")
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[0] == dict(scores)[1]
    )
    restored = odd_docs.filter("doc_id < 4").select(
        deobfuscate_text("text", trained_model.characters)
    )
    assert {text for (text,) in restored.collect()} == {
        "",
        " \t\r\n\x0b\x0c",
        "12 + 34 = 46",
    }


def test_predicts_non_toxic_without_training_data(spark, odd_docs):
    empty_model = train_toxicity_model(
        odd_docs.limit(0), create_local_df(spark, [], "doc_id bigint, toxic int")
    )
    assert all(score < 0.5 for _, score in score_documents(odd_docs, empty_model))
    assert score_documents(odd_docs.limit(0), empty_model) == []
