"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram's vector is the product of its letters'
vectors, each rotated by its position. A text's profile is the sum of its n-gram vectors, and a
language's prototype is the sum of its texts' profiles. Text is never shuffled: each task computes
partial sums for its partition, and the prototypes form a small matrix with an enforced size limit.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lakewake.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    parent_row_indices,
    concat_ranges,
    row_sums,
    mix64,
)
from lakewake.llm.text import (
    iter_chunk_slices,
    code_points,
    lower_letters,
    apply_text_udf,
    sanitize_text,
)
from lakewake.small_tables import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_CHUNK_BYTES = 2**18
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class VectorSpace:
    """Parameters for encoding texts as vectors. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.ngram <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and 64 or more per letter"
            )


@dataclass(frozen=True)
class Prototypes:
    """Trained prototypes: ``vectors`` has one unit-length row per entry in ``languages``."""

    space: VectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def train_prototypes(
    examples: DataFrame,
    text: str = "text",
    language: str = "lang",
    space: VectorSpace | None = None,
) -> Prototypes:
    """Aggregate ``examples`` into one prototype vector per language.

    Rows with no language or no letters are ignored, and duplicate rows count each time. The sums
    are integers, so the result does not depend on the partitioning. Raises an error if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    space = space or VectorSpace()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                labels = batch["language"][chunk_slice].dictionary_encode()
                weights, ngrams = _build_ngram_matrix(
                    batch["text"][chunk_slice], space.ngram
                )
                one_hot = (
                    np.arange(len(labels.dictionary))[:, None]
                    == labels.indices.to_numpy()
                )
                profiles = _bundle_ngrams(
                    one_hot.astype(np.float32) @ weights, ngrams, space
                )
                for label, vector in zip(
                    labels.dictionary.to_pylist(), profiles, strict=True
                ):
                    partial_sums[label] += vector.astype(np.int64)
        for label, vector in partial_sums.items():
            yield pa.record_batch({"language": [label], "vector": [vector]})

    labelled = examples.select(
        col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    ).dropna()
    totals = (
        labelled.mapInArrow(
            aggregate_partition, "language string, vector array<bigint>"
        )
        .selectExpr("language", "posexplode(vector) AS (dimension, value)")
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(expr("sort_array(collect_list(struct(dimension, value))).value AS vector"))
        .filter("exists(vector, value -> value <> 0)")
    )
    sums_by_language = dict(sorted(collect_bounded(totals, "languages", MAX_LANGUAGES)))
    vectors = np.array(list(sums_by_language.values()), np.float64).reshape(
        -1, space.dimensions
    )
    return Prototypes(
        space,
        tuple(sums_by_language),
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
    )


def identify_language(text: Column | str, prototypes: Prototypes) -> Column:
    """Predict the language of the whole text, as a struct of ``lang_pred`` and ``score``.

    The score is the cosine similarity to the nearest prototype, clipped to [0, 1]. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if ``prototypes`` has no
    languages. Ties go to the language that sorts first. Identical texts get identical results, and
    no other column is read.
    """
    return_type = "struct<lang_pred string, score double>"
    return apply_text_udf(
        partial(_identify_batch, prototypes=prototypes), text, return_type, _CHUNK_BYTES
    )


def _identify_batch(texts: pa.Array, prototypes: Prototypes) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if prototypes.languages:
        weights, ngrams = _build_ngram_matrix(texts, prototypes.space.ngram)
        has_letters = weights.any(axis=1)
        profiles = _bundle_ngrams(weights[has_letters], ngrams, prototypes.space)
        cosines = (
            profiles @ prototypes.vectors.T / np.linalg.norm(profiles, axis=1)[:, None]
        )
        # Round off floating-point noise, since the summation order depends on the chunk shape.
        cosines = cosines.round(9)
        predictions[has_letters] = np.array(prototypes.languages, object)[
            cosines.argmax(axis=1)
        ]
        scores[has_letters] = cosines.max(axis=1).clip(0, 1)
    fields = {"lang_pred": pa.array(predictions, pa.string()), "score": scores}
    return pa.record_batch(fields).to_struct_array()


def _build_ngram_matrix(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a weight matrix of texts by distinct n-grams, and the letters of those n-grams.

    Each run of non-letters collapses to a single space. An n-gram's weight is the rounded square
    root of its count, so that a few frequent words do not dominate.
    """
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()), " " * max(n - 3, 0), " "
    )
    char_codes, offsets = code_points(padded)
    letters = lower_letters(char_codes)
    is_letter = letters != 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    has_letters = row_sums(is_letter, offsets) > 0
    # Keep the padding at both ends so that even a single letter yields one n-gram.
    keep_mask[offsets[:-1]] = has_letters
    for pad_offset in range(1, n - 2):
        keep_mask[offsets[1:] - pad_offset] = has_letters
    letters = letters[keep_mask]
    lengths = row_sums(keep_mask, offsets)

    ngrams_per_text = np.maximum(lengths - n + 1, 0)
    ngram_starts = concat_ranges(np.cumsum(lengths) - lengths, ngrams_per_text)
    hashes = np.zeros(len(letters), np.uint64)
    for position in range(n):
        hashes = hashes * GOLDEN_GAMMA + np.roll(letters, -position)
    ngram_ids, num_distinct = factorize(hashes[ngram_starts])
    start_by_id = np.zeros(num_distinct, np.int64)
    start_by_id[ngram_ids] = ngram_starts
    counts = np.bincount(
        parent_row_indices(ngrams_per_text) * num_distinct + ngram_ids,
        minlength=len(texts) * num_distinct,
    )
    weights = np.rint(np.sqrt(counts.astype(np.float32))).reshape(
        len(texts), num_distinct
    )
    return weights, letters[start_by_id[:, None] + np.arange(n)]


def _bind_ngrams(ngrams: np.ndarray, space: VectorSpace) -> np.ndarray:
    """Return bit-packed n-gram vectors, where a set bit encodes -1 and multiplication is XOR."""
    alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
    seeds = mix64(alphabet.astype(np.int64) + (space.seed << 32))
    letter_vectors = mix64(
        seeds[:, None] + np.arange(space.dimensions // 64, dtype=np.uint64)
    )
    ngram_vectors = np.zeros((len(ngrams), space.dimensions // 64), "<u8")
    for position, letters in enumerate(letter_ids.reshape(ngrams.shape).T):
        ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[letters]
    return ngram_vectors.view(np.uint8)


def _bundle_ngrams(
    weights: np.ndarray, ngrams: np.ndarray, space: VectorSpace
) -> np.ndarray:
    """Return the weighted sum of the n-gram vectors for each row of ``weights``."""
    negative_sums = np.zeros((len(weights), space.dimensions))
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
        bits = np.unpackbits(_bind_ngrams(ngrams[batch_slice], space), axis=1)
        # Skip all-zero rows: with a large alphabet, most n-grams occur in only a few texts.
        nonzero_rows = np.flatnonzero(weights[:, batch_slice].any(axis=1))
        negative_sums[nonzero_rows] += weights[nonzero_rows, batch_slice] @ bits.astype(
            np.float32
        )
    return weights.sum(axis=1, dtype=np.float64)[:, None] - 2 * negative_sums
