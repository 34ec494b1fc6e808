"""Tokenize text on executors using the Hugging Face ``tokenizers`` library."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from lakewake.llm.arrays import lengths_to_offsets, from_binary, to_binary
from lakewake.llm.text import Spans, byte_class, iter_chunk_slices, split

WORD_BPE_FILE = "word_bpe_49k.json"

_CHUNK_BYTES = 2**21
_WORD_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 128
_IS_LETTER = byte_class(string.ascii_letters)
_IS_PUNCTUATION = byte_class(".,;:!?")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, serialized with tasks so executors need no local file.

    Set ``by_word`` only if the tokenizer discards whitespace and always splits both on whitespace
    and between a letter and a following ``.,;:!?``. Words and punctuation can then be encoded
    independently and cached, which is many times faster. With ``specials_as_text``, special token
    strings in the input are encoded as ordinary text.
    """

    definition: str
    by_word: bool = False
    specials_as_text: bool = False


def load_word_vocabulary(
    directory: str | None = None, specials_as_text: bool = False
) -> Vocabulary:
    """Load the uncased word BPE vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    return Vocabulary(
        path.read_text("utf-8"), by_word=True, specials_as_text=specials_as_text
    )


class Encoder:
    """A per-task tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        if self._by_word:
            # Words never contain a newline, so its token can delimit words encoded in one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._closes_word = _word_end_ids(self._tokenizer)
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._forget_words()

    def documents(
        self, texts: pa.Array, eos_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, offsets) per chunk, appending ``eos_id`` to each text."""
        for row_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
            if self._by_word:
                words = _split_before_punctuation(split(texts[row_slice]))
                dict_array = words.strings().dictionary_encode()
                encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
                ids, offsets = from_binary(encoded, np.uint32)
                offsets = offsets[words.bounds]
            else:
                ids, offsets = self._encode(texts[row_slice].to_pylist())
            # Arrow's pool retains freed memory; release it so NumPy and the tokenizer can use it.
            pa.default_memory_pool().release_unused()
            yield row_slice, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            lengths
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget_words()
        cache_indices = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(unique_words.take(misses)).to_numpy(
            zero_copy_only=False
        )
        for idx, encode in (
            (misses[is_alpha], self._by_ends),
            (misses[~is_alpha], self._by_lines),
        ):
            cache_indices[idx] = len(self._words) + np.arange(len(idx))
            self._words = pa.concat_arrays([self._words, unique_words.take(idx)])
            self._ids = pa.concat_arrays([self._ids, encode(unique_words.take(idx))])
        return self._ids.take(cache_indices)

    def _by_ends(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words, splitting the output at end-of-word tokens (the fast path)."""
        if self._closes_word.any():
            ids = self._encode_joined(words, " ")
            ends = np.flatnonzero(self._closes_word[ids]) + 1
            if len(ends) == len(words):
                return to_binary(ids, np.append(0, ends))
        return self._by_lines(words)

    def _by_lines(self, words: pa.Array) -> pa.Array:
        ids = self._encode_joined(words, "\n")
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_joined(self, words: pa.Array, delimiter: str) -> np.ndarray:
        data, offsets = from_binary(
            pc.binary_join_element_wise(words, "", delimiter), np.uint8
        )
        batches = to_binary(data, np.append(offsets[::_WORDS_PER_CALL], len(data)))
        return self._encode(batches.view(pa.string()).to_pylist())[0]

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _word_end_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask of end-of-word tokens, indexed by token id."""
    is_word_end = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        tokens = tokenizer.get_vocab().items()
        is_word_end[
            [token_id for token, token_id in tokens if token.endswith(suffix)]
        ] = True
    return is_word_end


def _split_before_punctuation(words: Spans) -> Spans:
    data, starts, ends, offsets = words
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    splits = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    word_idx = np.searchsorted(ends, splits)
    offsets = offsets + np.searchsorted(word_idx, offsets)
    return Spans(
        data,
        np.insert(starts, word_idx + 1, splits),
        np.insert(ends, word_idx, splits),
        offsets,
    )
