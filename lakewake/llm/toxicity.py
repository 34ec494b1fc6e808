"""Toxicity scoring for deobfuscated text.

``deobfuscation`` restores each text using a character model trained on the whole corpus. A sparse
logistic regression then scores it on the presence of *terms*: lowercase words, plus their four- and
six-letter prefixes as stems, which also match inflections unseen in training. Term weights are
non-negative, so padding an insult with benign words does not hide it. Long texts match more terms
by chance, so log length is an additional feature.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from lakewake import storage
from lakewake.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    from_binary,
    parent_row_indices,
    to_binary,
)
from lakewake.llm.character_model import CharacterModel, train_character_model
from lakewake.llm.deobfuscation import CHUNK_BYTES, restore
from lakewake.llm.text import byte_class, iter_chunk_slices, apply_text_udf, split

MAX_EXAMPLES = 50_000
MAX_TERMS = 4_096

_IS_WORD_BYTE = byte_class(string.ascii_letters) | (np.arange(256) >= 0x80)
_STEM_LENGTHS = (4, 6)
_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_NUM_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    # Stems are marked with a trailing hyphen.
    term_weights: dict[str, float]
    length_weight: float
    intercept: float


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on the labelled ones.

    The regression is fitted on at most ``max_examples`` labelled documents, sampled by id hash,
    and the ``max_terms`` terms most associated with the toxic class. These limits bound the data
    collected to the driver, which is one bit per (example, term) pair.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Examples
    are deduplicated. With no examples, the model has no term weights and no score reaches 0.5.
    Other columns in both inputs are ignored.
    """
    characters = train_character_model(docs_df, text_col)
    sampled_labels_df = (
        labels_df.select(
            col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    featurize = partial(_extract_text_features, characters=characters)
    features = apply_text_udf(
        featurize, "text", "struct<vocabulary string, words bigint>", CHUNK_BYTES
    )
    examples_df = (
        docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(broadcast(sampled_labels_df), "id")
        .select(
            xxhash64("text", "toxic").alias("copy_of"),
            "toxic",
            features.alias("example"),
        )
        .select("copy_of", "toxic", "example.*")
    )
    with storage.scratch_folder(docs_df.sparkSession, "toxicity") as scratch_dir:
        examples_df, metrics = storage.save_table_with_metrics(
            examples_df.dropDuplicates(["copy_of"]),
            "examples",
            scratch_dir,
            share="avg(int(toxic))",
        )
        terms = _select_toxic_terms(examples_df, metrics["share"] or 0.0, max_terms)
        sample = (
            _encode_term_bitmaps(examples_df, terms)
            .orderBy("copy_of")
            .limit(max_examples)
            .toArrow()
        )
    weights, length_weight, intercept = _fit_logistic_regression(sample, len(terms))
    term_weights = {
        terms[index]: float(weights[index]) for index in np.flatnonzero(weights)
    }
    return ToxicityModel(characters, term_weights, length_weight, intercept)


def toxicity_score(text_col: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the text as a whole is toxic.

    Null or empty text is scored as having no terms. Identical texts get identical scores, and no
    other column is read.
    """
    return apply_text_udf(
        partial(_score_batch, model=model), text_col, "double", CHUNK_BYTES
    )


class _TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, each encoded as an ``index`` into ``spellings``."""

    spellings: pa.Array
    index: np.ndarray
    lengths: np.ndarray


def _words(texts: pa.Array) -> _TokenizedTexts:
    words = split(texts, lambda data: _IS_WORD_BYTE[data])
    encoded = words.strings().dictionary_encode()
    return _TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.diff(words.bounds)
    )


def _deobfuscate_words(texts: pa.Array, characters: CharacterModel) -> _TokenizedTexts:
    words = _words(restore(texts, characters))
    normalized = pc.replace_substring_regex(pc.utf8_lower(words.spellings), r"\PL", "")
    return words._replace(spellings=normalized)


def _extract_terms(
    words: _TokenizedTexts, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms and the distinct (text index, term index) pairs as two parallel arrays."""
    prefixes = [
        pc.utf8_slice_codeunits(words.spellings, 0, length) for length in _STEM_LENGTHS
    ]
    stems = (pc.binary_join_element_wise(prefix, "", "-") for prefix in prefixes)
    forms = pa.concat_arrays([words.spellings, *stems])
    terms = pc.unique(forms) if vocabulary is None else vocabulary
    term_idx = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(prefixes), -1)
    )
    has_term = (term_idx >= 0).any(axis=0)[words.index]
    term_idx = term_idx[:, words.index[has_term]]
    text_idx = parent_row_indices(words.lengths)[has_term]
    form_idx, word_idx = np.nonzero(term_idx >= 0)
    return terms, *distinct_pairs(text_idx[word_idx], term_idx[form_idx, word_idx])


def _extract_text_features(
    texts: pa.Array, characters: CharacterModel
) -> pa.StructArray:
    """Return each text's space-joined distinct words (``vocabulary``) and word count (``words``)."""
    words = _deobfuscate_words(texts, characters)
    encoded = words.spellings.dictionary_encode()
    text_idx, word_idx = distinct_pairs(
        parent_row_indices(words.lengths), encoded.indices.to_numpy()[words.index]
    )
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    word_lists = pa.ListArray.from_arrays(offsets, encoded.dictionary.take(word_idx))
    fields = {"vocabulary": pc.binary_join(word_lists, " "), "words": words.lengths}
    return pa.record_batch(fields).to_struct_array()


def _score_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = _deobfuscate_words(texts, model.characters)
    _, text_idx, term_idx = _extract_terms(
        words, pa.array(list(model.term_weights), pa.string())
    )
    term_log_odds = np.bincount(
        text_idx, np.array(list(model.term_weights.values()))[term_idx], len(texts)
    )
    base_log_odds = model.length_weight * _length(words.lengths) + model.intercept
    return pa.array(_sigmoid(term_log_odds + base_log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _length(word_counts: np.ndarray) -> np.ndarray:
    """Return the log-length feature, which flattens below 100 words as chance matches are rare."""
    return np.log1p(word_counts / 100)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the toxic and total examples that contain each term."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["vocabulary"], CHUNK_BYTES):
            terms, example_idx, term_idx = _extract_terms(
                _words(batch["vocabulary"][row_slice])
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                example_idx
            ]
            count = partial(np.bincount, minlength=len(terms))
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": count(term_idx[is_toxic]),
                    "examples": count(term_idx),
                }
            )


def _select_toxic_terms(
    examples_df: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the terms most overrepresented in toxic examples, strongest association first."""
    top_terms_df = (
        examples_df.select("vocabulary", "toxic")
        .mapInArrow(_count_terms, "term string, toxic bigint, examples bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples"))
        .withColumn(
            "excess", expr(f"(toxic - examples * {toxic_rate}D) / sqrt(examples)")
        )
        .filter("toxic > 1 AND excess > 0")
        .orderBy(desc("excess"), desc("term"))
        .limit(max_terms)
    )
    return [row.term for row in top_terms_df.collect()]


def _encode_term_bitmaps(examples_df: DataFrame, terms: list[str]) -> DataFrame:
    """Replace each example's vocabulary with a bitmap of the ``terms`` it contains."""

    def to_bitmaps(vocabularies: pa.Array) -> pa.Array:
        _, example_idx, term_idx = _extract_terms(
            _words(vocabularies), pa.array(terms, pa.string())
        )
        bits = np.zeros((len(vocabularies), len(terms)), bool)
        bits[example_idx, term_idx] = True
        packed = np.packbits(bits, axis=1)
        return to_binary(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])

    bitmap_col = apply_text_udf(to_bitmaps, "vocabulary", "binary", CHUNK_BYTES)
    return examples_df.withColumn("terms", bitmap_col).drop("vocabulary")


def _fit_logistic_regression(
    sample: pa.Table, num_terms: int
) -> tuple[np.ndarray, float, float]:
    """Fit the term weights, length weight and intercept by coordinate descent with Newton steps."""
    is_toxic = sample["toxic"].to_numpy()
    log_length = _length(sample["words"].to_numpy())
    packed = from_binary(sample["terms"], np.uint8)[0].reshape(
        len(is_toxic), (num_terms + 7) // 8
    )
    packed_by_term = np.ascontiguousarray(packed.T)
    weights, length_weight = np.zeros(num_terms), 0.0
    intercept = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
    log_odds = np.full(len(is_toxic), intercept)

    def newton_step(
        rows: np.ndarray | slice, feature: np.ndarray | float, penalty_grad: float
    ) -> float:
        prob = _sigmoid(log_odds[rows])
        gradient = np.sum((is_toxic[rows] - prob) * feature) - penalty_grad
        return np.clip(
            gradient / (np.sum(prob * (1 - prob) * feature**2) + _L2_PENALTY), -1, 1
        )

    for iteration in range(_NUM_ITERATIONS):
        # Activate the strongest terms first, so terms that merely co-occur keep a zero weight.
        is_candidate = (
            np.arange(num_terms) < 2 ** (iteration // 2)
            if iteration % 4 == 0
            else False
        )
        for term_idx in np.flatnonzero((weights > 0) | is_candidate):
            rows = np.flatnonzero(
                packed_by_term[term_idx // 8] & np.uint8(0x80 >> term_idx % 8)
            )
            penalty_grad = _L1_PENALTY + _L2_PENALTY * weights[term_idx]
            step = max(newton_step(rows, 1.0, penalty_grad), -weights[term_idx])
            weights[term_idx] += step
            log_odds[rows] += step
        intercept += (step := newton_step(slice(None), 1.0, 0.0))
        log_odds += step
        length_weight += (step := newton_step(slice(None), log_length, length_weight))
        log_odds += step * log_length
    return weights, float(length_weight), float(intercept)
