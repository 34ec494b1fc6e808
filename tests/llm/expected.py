"""Brute-force reference implementations of the pipeline operators in plain Python."""

import re
from collections import Counter
from itertools import combinations

import numpy as np

from lakewake.llm.repetition import RepetitionThresholds
from tests.llm.support import min_component_ids, split_words
from tests.support.rows import collect_dicts


def by_counting(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = list((Counter(lines) - Counter(set(lines))).elements())
    shares = {
        "dup_line_share": len(dup_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(split_words(" ".join(dup_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_seen = Counter(ngrams), {}
        if n == 3:
            repeat_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(n)
            }
        if n < 5:
            top_chars = max(
                (len("".join(ngram)) * k for ngram, k in counts.items() if k > 1),
                default=0,
            )
            shares[f"top_{n}gram_share"] = min(top_chars / max(word_chars, 1), 1)
        else:
            dup_starts = (
                i
                for i, ngram in enumerate(ngrams)
                if first_seen.setdefault(ngram, i) < i
            )
            dup_positions = {i + k for i in dup_starts for k in range(n)}
            shares[f"dup_{n}gram_share"] = sum(
                len(words[i]) for i in dup_positions
            ) / max(word_chars, 1)

    base_failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    limit_scale = dict.fromkeys(shares, max(250 / max(len(words), 1), 1))
    limit_scale["dup_line_share"] = max(10 / max(len(lines), 1), 1)
    within_limits = all(
        shares[name] <= limit * limit_scale[name]
        for name, limit in RepetitionThresholds().shares().items()
    )
    return shares | {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(repeat_positions),
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def word_shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {" ".join(words[i : i + shingle_size]) for i in starts}


def find_similar_pairs(shingle_sets, min_percent):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= min_percent * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if 100 * overlap >= min_percent * (
                union_size := len(left) + len(right) - overlap
            ):
                yield i, j, overlap, union_size


def brute_force_clusters(docs, similarity):
    shingle_sets = [
        word_shingles(doc["text"], similarity.shingle_words) for doc in docs
    ]
    ids = [doc["doc_id"] for doc in docs]
    component_ids = min_component_ids(
        ids, (pair[:2] for pair in find_similar_pairs(shingle_sets, similarity.percent))
    )
    rows = zip(ids, map(len, shingle_sets), component_ids, strict=True)
    return [
        dict(zip(("doc_id", "n_shingles", "component_id"), row, strict=True))
        for row in rows
    ]


def unpack_sequences(pieces, sequence_length):
    """Reconstruct documents in packing order, asserting that the sequences have no gaps."""
    docs, global_offset = [], 0
    for piece in collect_dicts(pieces.orderBy("sequence_id", "offset")):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            global_offset, sequence_length
        )
        assert (
            0
            < piece["length"]
            == len(piece["ids"]) / 4
            <= sequence_length - piece["offset"]
        )
        global_offset += piece["length"]
        if piece["start"] == 0:
            docs.append({"doc_id": piece["doc_id"], "ids": ()})
        assert piece["start"] == len(docs[-1]["ids"])
        docs[-1]["ids"] += tuple(np.frombuffer(piece["ids"], "<u4").tolist())
    return docs
