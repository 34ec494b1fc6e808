"""A character-level 5-gram language model of words, with Witten-Bell smoothing.

A context is the preceding letters of the word, packed into one integer with the most recent in the
lowest bits. Symbol 0 is the word boundary, so each word starts from context 0.

The model grows with the corpus and prunes no n-grams. Its size is still bounded because letters are
mapped to 31 symbols: even if every possible context occurs, it takes under 150 MB.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakewake.llm.arrays import factorize
from lakewake.llm.text import (
    iter_chunk_slices,
    code_points,
    lower_letters,
    sanitize_text,
    split,
    append_newline,
)

BOUNDARY_SYMBOL = 0
ALPHABET_SIZE = 32

_NGRAM_ORDER = 5
_BITS_PER_SYMBOL = (ALPHABET_SIZE - 1).bit_length()
_CHUNK_BYTES = 2**22
_NGRAMS_PER_TASK = 2**20


def encode_symbols(letters: np.ndarray) -> np.ndarray:
    """Map lowercase code points to symbols. Alphabets share symbols, but a-z are all distinct."""
    return np.where(
        letters > 0, letters % (ALPHABET_SIZE - 1) + 1, BOUNDARY_SYMBOL
    ).astype(np.int64)


class CharacterModel(NamedTuple):
    """Rows of per-symbol ``costs``, and the row index of each context's longest known suffix."""

    costs: np.ndarray
    row_of: np.ndarray

    def advance(
        self, context: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context after each ``symbol`` and the symbol's cost in nats."""
        ngram = context << _BITS_PER_SYMBOL | symbol
        # Consecutive word boundaries after the first have zero cost.
        cost = np.where(
            ngram == 0, 0.0, self.costs[self.row_of[context], symbol].astype(float)
        )
        return np.where(symbol == BOUNDARY_SYMBOL, 0, ngram % len(self.row_of)), cost


def train_character_model(docs_df: DataFrame, text_col: str = "text") -> CharacterModel:
    """Train on all n-grams of every text, collecting only their total counts at 8 bytes each.

    Null and empty texts are ignored, and duplicate texts are counted each time. If the corpus has
    no letters, the model is uniform over all symbols.
    """
    totals = (
        docs_df.select(sanitize_text(text_col).alias("text"))
        .mapInArrow(_count_ngrams, "ngram bigint, count bigint")
        .groupBy(col("ngram").cast("int").alias("ngram"))
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    return _smooth_witten_bell(totals["ngram"].to_numpy(), totals["count"].to_numpy())


def _smooth_witten_bell(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Build the model, giving more backoff weight to contexts with more distinct next symbols."""
    probs = np.full((1, ALPHABET_SIZE), 1 / ALPHABET_SIZE, np.float32)
    row_of = np.zeros(1, np.int32)
    for length in range(_NGRAM_ORDER):
        freqs = np.bincount(
            ngrams % ALPHABET_SIZE ** (length + 1),
            counts,
            ALPHABET_SIZE ** (length + 1),
        )
        contexts = np.unique(ngrams // ALPHABET_SIZE % ALPHABET_SIZE**length)
        freqs = freqs.reshape(-1, ALPHABET_SIZE)[contexts]
        row_of = np.resize(row_of, ALPHABET_SIZE**length)
        num_distinct = np.count_nonzero(freqs, axis=1, keepdims=True)
        smoothed = (freqs + num_distinct * probs[row_of[contexts]]) / (
            freqs.sum(1, keepdims=True) + num_distinct
        )
        row_of[contexts] = len(probs) + np.arange(len(contexts))
        probs = np.concatenate([probs, smoothed], dtype=np.float32)
    return CharacterModel(-np.log(probs.clip(np.finfo(np.float32).tiny)), row_of)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, processing each distinct word once per chunk."""
    ngrams = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            words, freqs = (
                split(batch["text"][chunk]).strings().value_counts().flatten()
            )
            chars, offsets = code_points(append_newline(words))
            keys = symbols = encode_symbols(lower_letters(chars))
            in_word = np.roll(symbols, 1) != BOUNDARY_SYMBOL
            for _ in range(_NGRAM_ORDER - 1):
                keys = np.roll(keys, 1) * in_word << _BITS_PER_SYMBOL | symbols
            freqs = np.repeat(freqs.to_numpy(), np.diff(offsets))[keys > 0]

            keys = np.concatenate([ngrams, keys[keys > 0]])
            codes, num_distinct = factorize(keys)
            counts = np.bincount(codes, np.concatenate([counts, freqs])).astype(
                np.int64
            )
            ngrams = np.zeros(num_distinct, np.int64)
            ngrams[codes] = keys
            if num_distinct > _NGRAMS_PER_TASK:
                yield pa.record_batch({"ngram": ngrams, "count": counts})
                ngrams, counts = ngrams[:0], counts[:0]
    yield pa.record_batch({"ngram": ngrams, "count": counts})
