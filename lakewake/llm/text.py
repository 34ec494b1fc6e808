"""The words of a text, as a column expression and as arrays over an Arrow batch.

A word is a run of characters other than ASCII white space. Batches are worked on in chunks, so a
task needs memory in proportion to the chunk size or to its longest text, whichever is greater.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from lakewake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
    find_runs,
    mix64,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What a row counts for beside its bytes, so that a chunk of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 512


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def sanitize_text(text: Column | str) -> Column:
    """``text`` as tasks expect it: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut ``texts`` between rows into stretches of about ``size`` bytes.

    A text that would make its stretch much longer gets one of its own, so that work which grows
    with rows times bytes stays bounded.
    """
    bounds = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    stretch = bounds[:-1] // size
    overlong = bounds[1:] > (stretch + 1) * size + size // 8
    cuts = [
        0,
        *(np.flatnonzero((np.diff(stretch) > 0) | overlong[1:]) + 1).tolist(),
        len(texts),
    ]
    return map(slice, cuts, cuts[1:])


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result: str,
    chunk_bytes: int,
) -> Column:
    """A column of SQL type ``result``, which ``compute`` gives for each chunk of texts."""

    def over_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in iter_chunk_slices(texts, chunk_bytes)]
        )

    # The mark only keeps the optimizer from repeating the call in every filter on its result.
    return arrow_udf(over_texts, result).asNondeterministic()(sanitize_text(text))


def append_newline(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and the bounds of each text among them."""
    data, _ = from_binary(texts, np.uint8)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lower_letters(points: np.ndarray) -> np.ndarray:
    """Each letter's lower-case code point, and 0 for any other character."""
    table = np.bincount(points).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [
        ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, present)
    ]
    return table[points]


class Spans(NamedTuple):
    """Stretches of the UTF-8 ``data`` of some texts; ``bounds`` says which belong to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span, summed over its pieces of eight bytes."""
        lengths = self.ends - self.starts
        pieces = (lengths + 7) // 8
        remaining = np.repeat(lengths, pieces) - 8 * concat_ranges(0, pieces)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        at_every_byte = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = at_every_byte[np.repeat(self.ends, pieces) - remaining]
        values <<= (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return row_sums(mix64(values ^ mix64(remaining)), lengths_to_offsets(pieces))

    def strings(self) -> pa.Array:
        edges = np.concatenate([[0], np.column_stack([self.starts, self.ends]).ravel()])
        gaps_and_spans = to_binary(self.data, edges)
        return gaps_and_spans.take(np.arange(1, len(edges) - 1, 2)).view(pa.string())


def byte_class(characters: str) -> np.ndarray:
    """A table that says of each byte whether it is one of these ASCII ``characters``."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split(
    texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray] = not_white_space
) -> Spans:
    """The runs of bytes that ``inside`` accepts, by default the words.

    A line feed is put after each text, and ``inside`` must refuse it.
    """
    data, text_bounds = from_binary(append_newline(texts), np.uint8)
    starts, ends = find_runs(inside(data))
    return Spans(data, starts, ends, np.searchsorted(starts, text_bounds))
