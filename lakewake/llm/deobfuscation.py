"""Restore obfuscated words, such as ``l0$er``, ``l o s e r`` and ``looooser``.

The text is modeled as the output of a noisy channel. Each character has a few candidates, each with
a cost: keep it, substitute a letter, or drop it. The Viterbi algorithm finds the path through this
lattice that minimizes the sum of channel costs and character language model costs.

Each distinct word in a chunk is decoded once, and decoding is vectorized across words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakewake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    from_binary,
    parent_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    to_binary,
)
from lakewake.llm.character_model import BOUNDARY_SYMBOL, CharacterModel, encode_symbols
from lakewake.llm.text import Spans, code_points, lower_letters, apply_text_udf, split

CHUNK_BYTES = 2**21

# The letters that each character commonly stands for in leetspeak.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between letters to space out a word.
_SEPARATORS = " .-_*"

# Noisy channel costs, in nats.
_SUBSTITUTION_COST = 3.0
_KEEP_INSIDE_WORD_COST = 5.0
_DROP_SEPARATOR_COST = 2.0
_KEEP_IN_SPACED_WORD_COST = 1.0
_DROP_FROM_PAIR_COST = 9.0
_DROP_FROM_RUN_COST = 0.5

# Lattice columns: keep the character, drop it, or substitute one of two letters.
_KEEP, _DROP, _READINGS = 0, 1, 4
_MIN_SPACED_LETTERS = 3
_MAX_SEGMENT_CHARS = 64
_SEGMENT_BATCH_SIZE = 4096


def deobfuscate_text(text_col: Column | str, model: CharacterModel) -> Column:
    """Restore the obfuscated words in ``text_col``, leaving the rest of the text unchanged.

    Null becomes an empty string. Words over 64 characters are decoded in segments of that length.
    When two candidates tie, the original characters are kept.
    """
    return apply_text_udf(
        partial(restore, model=model), text_col, "string", CHUNK_BYTES
    )


def restore(texts: pa.Array, model: CharacterModel) -> pa.Array:
    data, starts, ends, offsets = spans = _merge_spaced_letters(split(texts))
    encoded = spans.strings().dictionary_encode()
    words = _decode_words(encoded.dictionary, model).take(encoded.indices)

    # Rejoin each word with its original leading whitespace.
    gaps = Spans(
        data, np.append(0, ends), np.append(starts, len(data)), offsets
    ).strings()
    joined = pc.binary_join_element_wise(
        gaps, pa.concat_arrays([words, pa.array([""])]), ""
    )
    shifts = lengths_to_offsets(pc.binary_length(words).to_numpy() - (ends - starts))[
        offsets
    ]
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + shifts
    return Spans(
        from_binary(joined, np.uint8)[0],
        byte_offsets[:-1],
        byte_offsets[1:] - 1,
        offsets,
    ).strings()


def _merge_spaced_letters(words: Spans) -> Spans:
    """Merge each run of space-separated single characters into one span."""
    data, starts, ends, offsets = words
    short_idx = np.flatnonzero(ends - starts <= 4)
    encoded = (
        Spans(data, starts[short_idx], ends[short_idx], offsets)
        .strings()
        .dictionary_encode()
    )
    matches = pc.match_substring_regex(encoded.dictionary, r"^\pP?.\pP?$").take(
        encoded.indices
    )
    is_single_char = np.zeros(len(starts), bool)
    is_single_char[short_idx] = matches.to_numpy(zero_copy_only=False)

    is_adjacent = (starts[1:] == ends[:-1] + 1) & (data[ends[:-1]] == ord(" "))
    run_starts, run_ends = find_runs(
        is_single_char[:-1] & is_single_char[1:] & is_adjacent
    )
    is_long_run = run_ends - run_starts + 1 >= _MIN_SPACED_LETTERS
    merged_gaps = concat_ranges(
        run_starts[is_long_run], (run_ends - run_starts)[is_long_run]
    )
    offsets = offsets - np.searchsorted(merged_gaps, offsets)
    return Spans(
        data, np.delete(starts, merged_gaps + 1), np.delete(ends, merged_gaps), offsets
    )


def _decode_words(words: pa.Array, model: CharacterModel) -> pa.Array:
    chars, offsets = code_points(words)
    letters = lower_letters(chars)
    # A word is ambiguous only if it has a letter and a repeated or non-letter character.
    is_suspect = (letters == 0) | ~run_start_mask(letters)
    is_ambiguous = (row_sums(letters > 0, offsets) > 0) & (
        row_sums(is_suspect, offsets) > 0
    )
    lengths = np.diff(offsets)[is_ambiguous]
    char_idx = concat_ranges(offsets[:-1][is_ambiguous], lengths)
    candidates, costs = _build_lattice(chars[char_idx], letters[char_idx], lengths)

    starts = np.flatnonzero(concat_ranges(0, lengths) % _MAX_SEGMENT_CHARS == 0)
    sizes = np.diff(starts, append=len(char_idx))
    num_ambiguous = row_sums(
        np.isfinite(costs[:, _DROP:]).any(axis=1), np.append(starts, len(char_idx))
    )
    segments = np.flatnonzero(num_ambiguous)
    segments = segments[np.argsort(sizes[segments])]
    symbols = encode_symbols(candidates)
    best_path = np.full(len(char_idx), _KEEP)
    for batch_start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        batch = segments[batch_start : batch_start + _SEGMENT_BATCH_SIZE]
        _viterbi(symbols, costs, starts[batch], sizes[batch], model, best_path)

    chars, keep_mask = chars.copy(), np.ones(len(chars), bool)
    replaced_idx = np.flatnonzero(best_path > _DROP)
    chars[char_idx[replaced_idx]] = candidates[replaced_idx, best_path[replaced_idx]]
    keep_mask[char_idx[best_path == _DROP]] = False
    data = np.frombuffer(
        chars[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return to_binary(data, byte_offsets[lengths_to_offsets(keep_mask)[offsets]]).view(
        pa.string()
    )


def _build_lattice(
    chars: np.ndarray, letters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidate letters and costs. Invalid candidates cost infinity."""
    candidates = np.zeros((len(chars), _READINGS), np.uint32)
    costs = np.full(candidates.shape, np.inf, np.float32)
    candidates[:, _KEEP], costs[:, _KEEP] = letters, 0

    pos_in_word = concat_ranges(0, lengths)
    word_idx = parent_row_indices(lengths)
    letters_before = lengths_to_offsets(letters > 0)
    letter_follows = (
        letters_before[lengths_to_offsets(lengths)[1:]][word_idx] > letters_before[1:]
    )
    non_letter_idx = np.flatnonzero(letters == 0)
    for char, substitutes in _LOOKALIKES.items():
        match_idx = non_letter_idx[chars[non_letter_idx] == ord(char)]
        costs[match_idx, _KEEP] = _KEEP_INSIDE_WORD_COST * (
            letter_follows[match_idx] | char.isdigit()
        )
        for column, letter in enumerate(substitutes, _DROP + 1):
            candidates[match_idx, column], costs[match_idx, column] = (
                ord(letter),
                _SUBSTITUTION_COST,
            )

    is_repeat = (
        ~run_start_mask(np.where(letters > 0, letters, chars))
        & (pos_in_word > 0)
        & candidates.any(axis=1)
    )
    run_starts, run_ends = find_runs(is_repeat)
    in_long_run = np.repeat(run_ends - run_starts > 1, run_ends - run_starts)
    costs[is_repeat, _DROP] = np.where(
        in_long_run, _DROP_FROM_RUN_COST, _DROP_FROM_PAIR_COST
    )
    sep_idx = non_letter_idx[np.isin(chars[non_letter_idx], list(_SEPARATORS.encode()))]
    is_interior = (pos_in_word[sep_idx] > 0) & (
        pos_in_word[sep_idx] < lengths[word_idx[sep_idx]] - 1
    )
    sep_idx = sep_idx[is_interior]
    # Separators with a single character between them are rarely real word boundaries.
    in_spaced_word = np.isin(sep_idx - 2, sep_idx) | np.isin(sep_idx + 2, sep_idx)
    costs[sep_idx, _KEEP] = np.where(in_spaced_word, _KEEP_IN_SPACED_WORD_COST, 0)
    costs[sep_idx, _DROP] = np.where(in_spaced_word, 0, _DROP_SEPARATOR_COST)
    return candidates, costs


def _viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    model: CharacterModel,
    best_path: np.ndarray,
) -> None:
    """Find the lowest-cost path through each segment's lattice and write it to ``best_path``."""
    segment = np.arange(len(starts))
    context = np.zeros(len(segment), np.int64)
    path_cost = np.zeros(len(segment))
    backpointers = []
    for step in range(sizes.max()):
        active_idx = np.flatnonzero(sizes[segment] > step)
        row, candidate = np.nonzero(
            np.isfinite(costs[starts[segment[active_idx]] + step])
        )
        parent = active_idx[row]
        segment = segment[parent]
        context = context[parent]
        char_idx = starts[segment] + step
        path_cost = path_cost[parent] + costs[char_idx, candidate]

        is_emitted = candidate != _DROP
        context[is_emitted], cost = model.advance(
            context[is_emitted], symbols[char_idx, candidate][is_emitted]
        )
        path_cost[is_emitted] += cost
        is_final = sizes[segment] == step + 1
        context[is_final], cost = model.advance(
            context[is_final], np.int64(BOUNDARY_SYMBOL)
        )
        path_cost[is_final] += cost

        # Keep only the lowest-cost path per segment and context; no other can be optimal.
        order = np.lexsort((path_cost, context, segment))
        best = order[run_start_mask(segment[order]) | run_start_mask(context[order])]
        segment = segment[best]
        context = context[best]
        path_cost = path_cost[best]
        backpointers.append(
            (parent[best], char_idx[best], candidate[best], is_final[best])
        )

    paths = np.zeros(0, np.int64)
    for parent, char_idx, candidate, is_final in reversed(backpointers):
        paths = np.concatenate([paths, np.flatnonzero(is_final)])
        best_path[char_idx[paths]] = candidate[paths]
        paths = parent[paths]
