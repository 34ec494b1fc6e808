"""Shingle sets for adaptive prefix filtering, sorted by ascending global document frequency.

Two sets with the required overlap share at least L shingles among the first ``n - overlap + L`` of
each (Wang, Li and Feng, 2012). A larger L means scanning more postings but yields fewer candidates,
so each set uses the L with the lowest estimated cost.

Frequencies are counted over all distinct texts. The texts are hash-partitioned into small shards,
each shard requests the frequency of each of its shingles once, and the responses are shuffled back
to it. A shingle that occurs in every document therefore costs only one entry per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakewake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct_pairs,
    from_binary,
    factorize,
    parent_row_indices,
    concat_ranges,
    mix64,
    to_binary,
)
from lakewake.llm.text import split

_SHARD_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 64
_DIGEST_CACHE_SIZE = 2**18
# Frequencies are encoded as one byte on a log scale; level 0 means a shingle is in only one text.
_LEVELS_PER_DOUBLING = 4

_FREQUENCY_REQUEST_SCHEMA = "bucket int, shard int, fingerprints binary, counts binary"
_FREQUENCY_RESPONSE_SCHEMA = "shard int, bucket int, levels binary"
_SHINGLE_SET_SCHEMA = (
    "digest binary, node bigint, size bigint, shared binary, matches int, prefix bigint, "
    "keys array<bigint>, lead_keys bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching ``shingle_words``-word shingle sets at Jaccard threshold ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive"
            )

    def reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and summed set sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def overlap_with_any(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        return -(-2 * self.percent * size // (100 + self.percent))


def build_ordered_shingle_sets(
    texts_df: DataFrame, config: SimilarityConfig, n_rows: int, n_bytes: int
) -> DataFrame:
    """Build one frequency-ordered shingle set per distinct ``digest`` in ``texts_df``.

    ``n_rows`` and ``n_bytes`` give the size of the input. Each output row has:

    - ``node``: a unique id, lower for texts whose rarest shingles are more frequent;
    - ``size``: the number of distinct shingles;
    - ``shared``: the ordered 64-bit hashes of the shingles that may also occur in other texts;
    - ``matches`` and ``prefix``: L, and the length of the corresponding prefix of ``shared``;
    - ``keys``: the prefix for L = 1, which contains the first common shingle of any matching pair.
      In the smaller set of the pair, that shingle is among the first ``lead_keys``.

    ``shared`` is empty if a text has too many shingles unique to it to match any other text.
    """
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        n_partitions, math.ceil((n_bytes + n_rows * _ROW_OVERHEAD_BYTES) / _SHARD_BYTES)
    )
    # Both consumers below reuse this shuffle. Shards and buckets are evenly sized, so assigning
    # them to partitions round-robin balances the tasks, whereas hashing their ids would cause skew.
    texts_by_shard = (
        texts_df.select("digest", "text")
        .mapInArrow(_deduplicate_within_partition, "digest binary, text string")
        .selectExpr(
            f"int(pmod(xxhash64(digest), {n_shards})) AS shard", "digest", "text"
        )
        .repartitionById(n_partitions, "shard")
        .dropDuplicates(["shard", "digest"])
        .groupBy("shard")
    )

    def build_requests(shard: pa.Table) -> pa.Table:
        return _build_frequency_requests(shard, config.shingle_words, buckets=n_shards)

    def order_shingles(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _order_shingles_by_frequency(shard, responses, config)

    requests = texts_by_shard.applyInArrow(
        build_requests, _FREQUENCY_REQUEST_SCHEMA
    ).repartitionById(n_partitions, "bucket")
    responses = requests.groupBy("bucket").applyInArrow(
        _build_frequency_responses, _FREQUENCY_RESPONSE_SCHEMA
    )
    responses = responses.repartitionById(n_partitions, "shard").groupBy("shard")
    return texts_by_shard.cogroup(responses).applyInArrow(
        order_shingles, _SHINGLE_SET_SCHEMA
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by digest on the map side, best effort, to avoid shuffling every copy of a text."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        yield batch.take(
            np.array(
                [row for digest, row in row_by_digest.items() if digest not in seen],
                np.int64,
            )
        )
        seen.update(row_by_digest)


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes and the distinct (text, shingle) index pairs."""
    words = split(pc.ascii_lower(texts.combine_chunks()))
    word_hashes = words.hashes()
    n_words = np.diff(words.bounds)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_idx = parent_row_indices(n_shingles)
    words_left = words.bounds[1:][text_idx] - starts
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(starts + i, mode="clip") * (
            i < words_left
        )
    shingles, shingle_idx = np.unique(mix64(hashes), return_inverse=True)
    return shingles, *distinct_pairs(text_idx, shingle_idx)


def _build_frequency_requests(
    shard: pa.Table, shingle_words: int, buckets: int
) -> pa.Table:
    """Count the shard's texts per shingle, bucketed by the upper 32 bits of the shingle hash.

    The lower 32 bits identify a shingle within its bucket. A hash collision can only overestimate
    a shingle's frequency, so no matching pair is missed.
    """
    shingles, _, shingle_idx = _hash_shingles(shard["text"], shingle_words)
    counts = np.minimum(np.bincount(shingle_idx), np.iinfo(np.uint16).max)
    bucket_ids, starts = np.unique((shingles >> 32) * buckets >> 32, return_index=True)
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
            "fingerprints": to_binary(shingles.astype(np.uint32), offsets),
            "counts": to_binary(counts.astype(np.uint16), offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    fingerprints, offsets = from_binary(questions["fingerprints"], np.uint32)
    codes, _ = factorize(fingerprints)
    frequencies = np.bincount(codes, from_binary(questions["counts"], np.uint16)[0])
    levels = np.rint(_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)[
        codes
    ]
    return questions.select(["shard", "bucket"]).append_column(
        "levels", to_binary(levels, offsets)
    )


def _order_shingles_by_frequency(
    shard: pa.Table, responses: pa.Table, config: SimilarityConfig
) -> pa.Table:
    shard = shard.sort_by("digest")
    shingles, text_idx, shingle_idx = _hash_shingles(
        shard["text"], config.shingle_words
    )
    levels = from_binary(responses.sort_by("bucket")["levels"], np.uint8)[0][
        shingle_idx
    ]
    set_sizes = np.bincount(text_idx, minlength=len(shard))
    n_shared = np.bincount(text_idx[levels > 0], minlength=len(shard))
    min_overlap = config.overlap_with_any(set_sizes)
    n_shared[n_shared < min_overlap] = 0

    shared_idx = np.flatnonzero((levels > 0) & (n_shared[text_idx] > 0))
    shared_idx = shared_idx[np.lexsort((levels[shared_idx], text_idx[shared_idx]))]
    levels = levels[shared_idx]
    hashes = shingles[shingle_idx[shared_idx]].view(np.int64)
    offsets = lengths_to_offsets(n_shared)
    n_keys = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    match_counts = choose_prefix_match_counts(
        2 ** (levels / _LEVELS_PER_DOUBLING) - 1, offsets, n_keys, config
    )

    key_idx = concat_ranges(offsets[:-1], n_keys)
    mean_level = np.bincount(
        parent_row_indices(n_keys), levels[key_idx], len(shard)
    ) / np.maximum(n_keys, 1)
    rarity = 255 - mean_level.astype(np.int64)
    return pa.table(
        {
            "digest": shard["digest"],
            "node": rarity << 55
            | shard["shard"][0].as_py() << 23
            | np.arange(len(shard)),
            "size": set_sizes,
            "shared": to_binary(hashes, offsets),
            "matches": match_counts.astype(np.int32),
            "prefix": n_keys + match_counts - 1,
            "keys": pa.ListArray.from_arrays(
                lengths_to_offsets(n_keys), hashes[key_idx]
            ),
            "lead_keys": n_shared - config.overlap_with_larger(set_sizes) + 1,
        }
    )


def choose_prefix_match_counts(
    posting_counts: np.ndarray,
    offsets: np.ndarray,
    n_keys: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Choose the number of prefix matches L that minimizes each set's estimated cost.

    ``posting_counts`` is the number of other sets that contain each shingle, and the cost of
    searching a prefix is the sum of its counts. At most that sum divided by L candidates can match
    L times, and the cost of verifying each is roughly the length of the set.
    """
    match_counts = np.arange(1, config.max_matches + 1)
    starts = offsets[:-1, None]
    lengths = np.diff(offsets)[:, None]
    prefix_lengths = n_keys[:, None] + match_counts - 1
    cum_postings = lengths_to_offsets(posting_counts)
    search_cost = (
        cum_postings[starts + np.minimum(prefix_lengths, lengths)]
        - cum_postings[starts]
    )
    total_cost = search_cost + np.floor(search_cost / match_counts) * lengths
    return match_counts[
        np.where(prefix_lengths <= lengths, total_cost, np.inf).argmin(axis=1)
    ]
