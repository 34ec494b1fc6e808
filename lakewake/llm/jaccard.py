"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

Each text is represented by its set of distinct shingles, with A-Z lowercased; a text shorter than
the shingle size is a single shingle. Shingles are compared by 64-bit hash. Identical texts are
deduplicated before the join.

1. ``shingles`` orders each set and determines its prefix.
2. For each prefix shingle, the most representative set containing it becomes the *hub*, and each
   set gets one posting per hub. Every matching pair then shares a hub, while near-duplicates, whose
   prefixes are almost identical, need only one or two postings each.
3. Each hub's postings are split into blocks of bounded size. Within a block, pairs whose prefixes
   share the required number of shingles are verified.
4. Sets already connected to the hub need not be compared with each other, so a large cluster of
   near-duplicates takes linear work. Only the unconnected sets are also compared with the hub's
   other blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from lakewake import storage
from lakewake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    factorize,
    parent_row_indices,
    concat_ranges,
    row_sums,
)
from lakewake.llm.classes import assign_component_ids
from lakewake.llm.shingles import SimilarityConfig, build_ordered_shingle_sets
from lakewake.llm.text import WORD_PATTERN, sanitize_text
from lakewake.operators.skew import salted_join

BLOCK_SHINGLES = 2**18

# Fixed weight added to each set's shingle count, so that blocks of tiny sets are bounded too.
_POSTING_OVERHEAD = 256
_EDGE_SCHEMA = "hub bigint, node bigint, other bigint, common bigint, total bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    A text that is null or has no words has 0 shingles and matches nothing. Texts are never
    truncated, and the threshold is inclusive. Every row is returned, even with a duplicate or null
    id; ``component_id`` is null only if every id in the component is null. Empty input gives empty
    output. Other columns are ignored. ``block_shingles`` only affects how the work is partitioned.
    """
    components = _cluster_documents(
        docs, similarity or SimilarityConfig(), doc_id, text, block_shingles
    )
    return components.selectExpr(
        "id AS doc_id", "coalesce(size, 0) AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows without words belong to no cluster and are
    all kept.
    """
    components = _cluster_documents(
        docs, similarity or SimilarityConfig(), doc_id, text, BLOCK_SHINGLES
    )
    representatives = components.filter("digest = first_digest AND id <=> component_id")
    has_words = sanitize_text(text).rlike(WORD_PATTERN)
    join_key = struct(col(doc_id).alias("id"), text_digest(text).alias("digest"))
    return (
        docs.filter(has_words)
        .select(join_key.alias("key"), struct("*").alias("document"))
        .dropDuplicates(["key"])
        .join(
            representatives.selectExpr("struct(id, digest) AS key"), "key", "left_semi"
        )
        .select("document.*")
        .union(docs.filter(~has_words))
    )


def similar_texts(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each matching pair of distinct texts once.

    ``common`` and ``total`` are the sizes of the shingle intersection and union. The texts are
    identified by ``digest`` and ``other_digest``; use ``text_digest`` to join back to the input.
    Unlike the clustering output, this result grows quadratically with cluster size.
    """
    similarity = similarity or SimilarityConfig()
    with storage.scratch_folder(docs.sparkSession, "jaccard") as scratch:
        corpus = _shingle_corpus(docs, lit(0), text, similarity, scratch)
        edges = _find_similar_pairs(
            corpus, similarity, block_shingles, scratch, every_link=True
        )
        pairs = edges.selectExpr(
            "least(node, other) AS node",
            "greatest(node, other) AS other",
            "common",
            "total",
        ).distinct()
        digests = corpus.sets.select("node", "digest")
        digest_pairs = pairs.join(digests, "node").join(
            digests.toDF("other", "other_digest"), "other"
        )
        return storage.save_table(digest_pairs.drop("node", "other"), "similar_texts")


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text, or null if it has no words."""
    text = sanitize_text(text)
    return when(text.rlike(WORD_PATTERN), unhex(substring(sha2(text, 256), 1, 32)))


class _Corpus(NamedTuple):
    """The id and digest of each row, the row count, the ordered sets and their total key count."""

    members: DataFrame
    rows: int
    sets: DataFrame
    keys: int


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    doc_id: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    with storage.scratch_folder(docs.sparkSession, "jaccard") as scratch:
        corpus = _shingle_corpus(docs, col(doc_id), text, similarity, scratch)
        edges = _find_similar_pairs(
            corpus, similarity, block_shingles, scratch, every_link=False
        )
        nodes = corpus.sets.select("digest", "node", "size")
        return assign_component_ids(corpus.members, corpus.rows, nodes, edges, scratch)


def _shingle_corpus(
    docs: DataFrame,
    doc_id: Column,
    text: str,
    similarity: SimilarityConfig,
    scratch: str,
) -> _Corpus:
    texts = docs.select(doc_id.alias("id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", text_digest("text"))
    members = texts.selectExpr("id", "digest", "octet_length(text) AS bytes")
    members, member_metrics = storage.save_table_with_metrics(
        members, "members", scratch, size="sum(bytes)"
    )
    texts_with_words = texts.filter(col("text").rlike(WORD_PATTERN))
    shingle_sets = build_ordered_shingle_sets(
        texts_with_words,
        similarity,
        member_metrics["rows"],
        member_metrics["size"] or 0,
    )
    shingle_sets, set_metrics = storage.save_table_with_metrics(
        shingle_sets, "sets", scratch, keys="sum(size(keys))"
    )
    return _Corpus(
        members.drop("bytes"),
        member_metrics["rows"],
        shingle_sets,
        set_metrics["keys"] or 0,
    )


def _find_similar_pairs(
    corpus: _Corpus,
    similarity: SimilarityConfig,
    block_shingles: int,
    scratch: str,
    every_link: bool,
) -> DataFrame:
    """Return all edges if ``every_link`` is set, otherwise enough to form the same components."""
    postings = _assign_blocks(
        _build_postings(corpus), block_shingles, "block", "blocks", scratch
    )
    shingle_sets = corpus.sets.filter("prefix > 0").select(
        "node", "size", "shared", "matches", "prefix"
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, similarity, every_link)

    block_expr = "explode(if(node = hub, sequence(0, blocks - 1), array(block)))"
    edges, metrics = storage.save_table_with_metrics(
        postings.join(shingle_sets, "node")
        .withColumns({"block": expr(block_expr), "probes": lit(True)})
        .groupBy("hub", "block")
        .applyInArrow(join_tile, _EDGE_SCHEMA),
        "links",
        scratch,
        strays="count_if(other IS NULL)",
    )
    if metrics["strays"]:
        unconnected = postings.join(
            edges.filter("other IS NULL"), ["hub", "node"], "left_semi"
        )
        unconnected = _assign_blocks(
            unconnected, block_shingles, "party", "parties", scratch
        )
        build_side = salted_join(
            postings, unconnected.select("hub", "parties").distinct(), ["hub"]
        )
        build_side = build_side.selectExpr(
            "hub", "node", "sequence(0, parties - 1)", "array(block)", "false"
        )
        tile_assignments = unconnected.selectExpr(
            "hub",
            "node",
            "array(party) parties",
            "sequence(0, blocks - 1) hosts",
            "true probes",
        ).union(build_side)
        cross_block_edges = (
            tile_assignments.join(shingle_sets, "node")
            .withColumn("party", explode("parties"))
            .withColumn("block", explode("hosts"))
            .drop("parties", "hosts")
            .groupBy("hub", "party", "block")
            .applyInArrow(join_tile, _EDGE_SCHEMA)
        )
        edges = edges.union(storage.save_table(cross_block_edges, "links", scratch))
    return edges.filter("other IS NOT NULL")


def _build_postings(corpus: _Corpus) -> DataFrame:
    """Return one row per ``node`` and ``hub`` where it may match, with its set's ``weight``."""
    key_postings = corpus.sets.filter("prefix > 0").selectExpr(
        "node",
        f"size + {_POSTING_OVERHEAD} AS weight",
        "lead_keys",
        "posexplode(keys) AS (rank, key)",
    )
    hubs = (
        key_postings.groupBy("key")
        .agg(
            F.min("node").alias("hub"),
            expr("count(*) > 1 AND any(rank < lead_keys) AS needed"),
        )
        .filter("needed")
        .select("key", "hub")
    )
    hub_postings = salted_join(
        key_postings.select("key", "node", "weight"), hubs, ["key"], count=corpus.keys
    )
    return hub_postings.drop("key").distinct()


def _assign_blocks(
    postings: DataFrame,
    block_shingles: int,
    block_col: str,
    count_col: str,
    scratch: str,
) -> DataFrame:
    """Add each hub's block count as ``count_col`` and each posting's block as ``block_col``."""
    postings, metrics = storage.save_table_with_metrics(postings, "seats", scratch)
    block_counts = postings.groupBy("hub").agg(
        expr(f"least(ceil(sum(weight) / {block_shingles}), count(*)) AS {count_col}")
    )
    with_counts = salted_join(postings, block_counts, ["hub"], count=metrics["rows"])
    return with_counts.withColumn(block_col, pmod(xxhash64("node"), count_col))


def _join_tile(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Return the probe sets' edges, plus a null ``other`` row per set to retry across blocks."""
    tile = tile.sort_by("node")
    node_ids = tile["node"].to_numpy()
    hub = tile["hub"][0]
    # The hub has the lowest node id among its postings, so that id is also its component's label.
    labels = node_ids.copy()

    def can_skip(rows: np.ndarray | slice) -> np.ndarray:
        return (labels[rows] == hub.as_py()) & (not every_link)

    index, pending, edges = _PrefixIndex(tile, similarity), np.ones(len(tile), bool), []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if can_skip(probe):
            continue
        pending[probe] = False
        eligible = (
            node_ids != node_ids[probe] if every_link else labels != labels[probe]
        )
        for other, intersection_size, union_size in index.partners(
            probe, pending & eligible
        ):
            low, high = sorted((labels[probe], labels[other]))
            if every_link or low != high:
                edges.append(
                    (node_ids[probe], node_ids[other], intersection_size, union_size)
                )
                labels[labels == high] = low

    if "blocks" in tile.column_names and tile["blocks"][0].as_py() > 1:
        edges += [
            (node_id, None, None, None) for node_id in node_ids[~can_skip(slice(None))]
        ]
    columns = [
        pa.array([edge[field] for edge in edges], pa.int64()) for field in range(4)
    ]
    names = ["hub", "node", "other", "common", "total"]
    return pa.table([pa.repeat(hub, len(edges)), *columns], names)


class _PrefixIndex:
    """Inverted index from each shingle to the sets in a tile whose prefix contains it."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        self.similarity = similarity
        self.size = tile["size"].to_numpy()
        self.prefix = tile["prefix"].to_numpy()
        self.matches = tile["matches"].to_numpy()
        hashes, offsets = from_binary(tile["shared"], np.int64)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.shingles, num_distinct = factorize(hashes)
        prefix_shingles = self.shingles[concat_ranges(self.starts, self.prefix)]
        self.holders = parent_row_indices(self.prefix)[np.argsort(prefix_shingles)]
        self.list_bounds = lengths_to_offsets(
            np.bincount(prefix_shingles, minlength=num_distinct)
        )
        self.marked = np.zeros(num_distinct, bool)

    def partners(
        self, probe: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the rows that match ``probe``, each with its intersection and union size."""
        probe_shingles = self.shingles[self.starts[probe] :][: self.lengths[probe]]
        probe_prefix = probe_shingles[: self.prefix[probe]]
        starts = self.list_bounds[probe_prefix]
        ends = self.list_bounds[probe_prefix + 1]
        prefix_overlap = np.bincount(
            self.holders[concat_ranges(starts, ends - starts)],
            minlength=len(candidate_mask),
        )
        size_sums = self.size + self.size[probe]
        candidates = np.flatnonzero(
            candidate_mask
            & (prefix_overlap >= np.minimum(self.matches, self.matches[probe]))
            & self.similarity.reached(
                np.minimum(self.lengths, len(probe_shingles)), size_sums
            )
        )

        self.marked[probe_shingles] = True
        in_probe = self.marked[
            self.shingles[
                concat_ranges(self.starts[candidates], self.lengths[candidates])
            ]
        ]
        self.marked[probe_shingles] = False
        overlap = row_sums(in_probe, lengths_to_offsets(self.lengths[candidates]))
        is_match = self.similarity.reached(overlap, size_sums[candidates])
        return zip(
            candidates[is_match],
            overlap[is_match],
            (size_sums[candidates] - overlap)[is_match],
            strict=True,
        )
