"""Quality filters based on repetition within a document.

Each document is evaluated independently, so there is no shuffle. Words and lines are compared by
64-bit hash, without normalizing case or punctuation.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lakewake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize,
    parent_row_indices,
    mix64,
)
from lakewake.llm.text import Spans, byte_class, apply_text_udf, split

_IS_SYMBOL = byte_class("#*$%&|<>")
_REPEAT_WINDOW = 3
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet. The share limits are from Rae et al. (2021), table A1."""

    min_words: int = 50
    repeat_word_percent: int = 50
    # One repeated heading is a large share of a short text, so limits are relaxed proportionally:
    # the character share limits below this word count, the line share limit below this line count.
    short_text_words: int = 250
    short_text_lines: int = 10
    dup_line_share: float = 0.30
    dup_line_char_share: float = 0.20
    # Maximum share of word characters covered by any single repeated n-gram, keyed by n.
    top_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    # Maximum share of word characters in n-grams that duplicate an earlier one, keyed by n.
    dup_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def shares(self) -> dict[str, float]:
        """Return the maximum allowed value of each share, keyed by output field name."""
        return {
            "dup_line_share": self.dup_line_share,
            "dup_line_char_share": self.dup_line_char_share,
            **{
                f"top_{n}gram_share": limit for n, limit in self.top_ngram_share.items()
            },
            **{
                f"dup_{n}gram_share": limit for n, limit in self.dup_ngram_share.items()
            },
        }


def measure_repetition(
    text: Column | str, limits: RepetitionThresholds | None = None
) -> Column:
    """Return a struct column of repetition metrics and filter results for the whole ``text``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated trigrams, including their first occurrence;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: ``base_failed`` is false and no share exceeds its limit;
    - the shares named in ``limits``, each from 0 to 1.

    A null, empty or blank text scores 0 on every metric and is not kept. A share equal to its
    limit passes. Identical texts get identical results, and no other column is read.
    """
    limits = limits or RepetitionThresholds()
    count_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fields = [
        *(f"{name} bigint" for name in count_names),
        "base_failed boolean, kept boolean",
        *(f"{name} double" for name in limits.shares()),
    ]
    return_type = f"struct<{', '.join(fields)}>"
    return apply_text_udf(
        partial(_measure_batch, limits=limits), text, return_type, _CHUNK_BYTES
    )


class _RepeatedNgrams(NamedTuple):
    """N-grams that occur more than once in a text, identified by the index of their first word."""

    at: np.ndarray
    occurrences: np.ndarray
    seen_before: np.ndarray


def _duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each code. Codes must be numbered by first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _find_repeated_ngrams(
    words: Spans, text_idx: np.ndarray, max_n: int
) -> Iterator[tuple[int, _RepeatedNgrams]]:
    """Yield the repeated n-grams for each n, extending only the rolling hashes that still repeat."""
    word_hashes = words.hashes()
    starts = np.arange(len(text_idx))
    ngram_hashes = mix64(text_idx)
    text_ends = words.bounds[1:][text_idx]
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        )
        codes, _ = factorize(ngram_hashes)
        occurrences = np.bincount(codes)[codes]
        is_repeated = occurrences > 1
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, _RepeatedNgrams(
            starts, occurrences[is_repeated], _duplicate_mask(codes)[is_repeated]
        )


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each ``n``-word window, clipped to the start of the next window."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _measure_batch(texts: pa.Array, limits: RepetitionThresholds) -> pa.StructArray:
    words = split(texts)
    n_words = np.diff(words.bounds)
    text_idx = parent_row_indices(n_words)
    byte_to_char = lengths_to_offsets(words.data & 0xC0 != 0x80)
    char_offsets = lengths_to_offsets(
        byte_to_char[words.ends] - byte_to_char[words.starts]
    )
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_per_text(
        word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx[word_idx], weights, len(texts)).astype(np.int64)

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    lines = split(texts, lambda data: data != 0x0A)
    line_starts, line_ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_words = line_ends > line_starts
    line_starts = line_starts[has_words]
    line_ends = line_ends[has_words]
    is_dup_line = _duplicate_mask(
        factorize(lines.hashes()[has_words] + mix64(text_idx[line_starts]))[0]
    )
    n_dup_lines = sum_per_text(line_starts[is_dup_line])
    n_lines = np.maximum(sum_per_text(line_starts), 1)
    shares = {
        "dup_line_share": n_dup_lines / n_lines,
        "dup_line_char_share": compute_char_share(
            line_starts[is_dup_line], line_ends[is_dup_line]
        ),
    }

    max_n = max([_REPEAT_WINDOW, *limits.top_ngram_share, *limits.dup_ngram_share])
    repeats = dict(_find_repeated_ngrams(words, text_idx, max_n))
    for n in limits.top_ngram_share:
        starts, max_chars = repeats[n].at, np.zeros(len(texts), np.int64)
        covered_chars = repeats[n].occurrences * (
            char_offsets[starts + n] - char_offsets[starts]
        )
        np.maximum.at(max_chars, text_idx[starts], covered_chars)
        shares[f"top_{n}gram_share"] = np.minimum(
            max_chars / np.maximum(word_chars, 1), 1
        )
    for n in limits.dup_ngram_share:
        starts = repeats[n].at[repeats[n].seen_before]
        shares[f"dup_{n}gram_share"] = compute_char_share(
            starts, _non_overlapping_ends(starts, n)
        )

    starts = repeats[_REPEAT_WINDOW].at
    n_repeat_words = sum_per_text(
        starts, _non_overlapping_ends(starts, _REPEAT_WINDOW) - starts
    )
    symbol_offsets = np.flatnonzero(_IS_SYMBOL[words.data])
    base_failed = n_words < limits.min_words
    base_failed |= 100 * n_repeat_words > limits.repeat_word_percent * n_words
    limit_scale = dict.fromkeys(
        shares, np.maximum(limits.short_text_words / np.maximum(n_words, 1), 1)
    )
    limit_scale["dup_line_share"] = np.maximum(limits.short_text_lines / n_lines, 1)
    within_limits = [
        shares[name] <= limit * limit_scale[name]
        for name, limit in limits.shares().items()
    ]
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_text(np.searchsorted(words.ends, symbol_offsets, "right")),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & np.all(within_limits, axis=0),
    }
    return pa.record_batch(metrics | shares).to_struct_array()
