"""Near-duplicate embedding detection using LSH collision counting (see ``projections``).

Identical vectors are deduplicated before the search. A cell (hash bucket) that is too large for one
task is split into blocks, and each pair of blocks forms a *tile*. Collisions are counted on
sketches of a few dozen bytes, and a full vector is shuffled only to the tiles where it has a
candidate pair. Tiles return link counts and one edge per vector instead of every pair.

A large cluster of near-duplicates would still span many tiles. The vectors within half the
threshold angle of a centroid form a *core*: by the triangle inequality they all match each other,
so they are counted without pairwise comparison. The centroids and cell size are estimated from a
sample of ``CORE_SAMPLE_SIZE`` vectors. This is only an optimisation, and all other pairs go through
the regular search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from lakewake import storage
from lakewake.llm.arrays import from_binary, mix64, to_binary
from lakewake.llm.classes import assign_component_ids
from lakewake.llm.projections import SearchParams, calibrate, unit_vectors
from lakewake.operators.components import min_component_labels
from lakewake.operators.skew import salted_join

BLOCK_VECTORS = 1024
CORE_SAMPLE_SIZE = 2048

_MIN_CORE_SAMPLES = 8
_NO_CORE = -1
_ROW_BATCH_SIZE = 2048

_CELL_KEY = ["table", "cell", "dimensions"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]
_INDEXED_VECTOR_SCHEMA = "node bigint, copies bigint, dimensions int, core bigint, cells array<bigint>, sketch binary"
_CANDIDATE_SCHEMA = (
    "table int, cell bigint, dimensions int, low bigint, high bigint, block bigint, node bigint, "
    "party bigint"
)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    num_projections: int = 32,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster rows whose cosine similarity, in double precision, is at least ``threshold``.

    Pairs below the threshold never match. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Each output row has ``vec_id``,
    ``n_links`` (the number of other rows it matches directly), ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether its id equals ``component_id``).

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing,
    and vectors of different dimensions never match. Duplicate rows match each other and are all
    returned, and all kept if they have the minimum id. ``component_id`` is null only if every id in
    the component is null. Empty input gives empty output. Other columns are ignored.
    """
    is_finite = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    is_valid = f"{is_finite} AND exists(vector, x -> x <> 0)"
    digest = "struct(xxhash64(1, vector) AS high, xxhash64(2, vector) AS low)"
    hashed = df.select(col(vec_id).alias("id"), col(vector).alias("vector"))
    hashed = hashed.withColumn("digest", expr(f"if({is_valid}, {digest}, NULL)"))

    with storage.scratch_folder(df.sparkSession, "embedding_dedup") as scratch:
        members, member_metrics = storage.save_table_with_metrics(
            hashed.drop("vector"), "members", scratch
        )
        unique_vectors, vector_metrics = storage.save_table_with_metrics(
            hashed.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(first("vector").alias("vector"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id()),
            "vectors",
            scratch,
        )
        sample = (
            unique_vectors.orderBy("digest")
            .limit(CORE_SAMPLE_SIZE)
            .select("vector")
            .toArrow()
        )
        sample = [
            unit_vecs
            for _, unit_vecs in _group_by_dimension(sample["vector"].combine_chunks())
        ]
        cosines = np.concatenate(
            [[], *((unit_vecs @ unit_vecs.T).ravel() for unit_vecs in sample)]
        )
        params = calibrate(
            vector_metrics["rows"], threshold, recall, num_projections, seed, cosines
        )
        nodes = _index_vectors(
            unique_vectors, params, _find_centroids(sample, threshold)
        )
        nodes = storage.save_table(nodes, "nodes", scratch)
        candidates = _find_candidates(
            _build_tiles(nodes, block_vectors, scratch), params
        )
        candidates = storage.save_table(candidates, "candidates", scratch)
        edges = _verify_candidates(
            candidates.join(unique_vectors.drop("digest"), "node"), params
        )
        edges = storage.save_table(
            edges.unionByName(_build_core_edges(nodes)), "links", scratch
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_degrees = unique_vectors.join(link_counts, "node", "left").selectExpr(
            "digest", "node", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        components = assign_component_ids(
            members, member_metrics["rows"], node_degrees, edges, scratch
        )
    return components.selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) n_links",
        "component_id",
        "id <=> component_id kept",
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, unit_vectors(vectors.take(row_indices))


def _find_centroids(
    sample: list[np.ndarray], threshold: float
) -> dict[int, np.ndarray]:
    """Return the unit centroids of the sample's near-duplicate clusters, keyed by dimension."""
    centroids = {}
    for unit_vecs in sample:
        adjacency = unit_vecs @ unit_vecs.T >= threshold
        unassigned = np.ones(len(unit_vecs), bool)
        cluster_sums = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (in_cluster := adjacency[row] & unassigned).sum() >= _MIN_CORE_SAMPLES:
                cluster_sums.append(unit_vecs[in_cluster].sum(axis=0))
                unassigned &= ~in_cluster
        if cluster_sums:
            centroids[unit_vecs.shape[1]] = cluster_sums / np.linalg.norm(
                cluster_sums, axis=1, keepdims=True
            )
    return centroids


def _index_vectors(
    unique_vectors: DataFrame, params: SearchParams, centroids: dict[int, np.ndarray]
) -> DataFrame:
    """Replace each vector with its ``dimensions``, ``core``, ``cells`` and ``sketch``."""
    # The margin keeps rounding errors from matching a pair just below the threshold.
    core_threshold = math.cos(math.acos(params.threshold) / 2) + 1e-9

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROW_BATCH_SIZE):
                for row_indices, unit_vecs in _group_by_dimension(chunk["vector"]):
                    core_ids = np.full(len(row_indices), _NO_CORE)
                    if unit_vecs.shape[1] in centroids:
                        cosines = unit_vecs @ centroids[unit_vecs.shape[1]].T
                        in_core = cosines.max(axis=1) >= core_threshold
                        core_ids[in_core] = cosines[in_core].argmax(axis=1)
                    offsets = np.arange(len(row_indices) + 1) * params.lines
                    yield (
                        chunk.drop_columns("vector")
                        .take(row_indices)
                        .append_column("core", pa.array(core_ids))
                        .append_column("cells", pa.array(list(params.cells(unit_vecs))))
                        .append_column(
                            "sketch",
                            to_binary(params.sketches(unit_vecs).ravel(), offsets),
                        )
                    )

    nodes = unique_vectors.selectExpr(
        "node", "copies", "size(vector) AS dimensions", "vector"
    )
    return nodes.mapInArrow(index_partition, _INDEXED_VECTOR_SCHEMA)


def _build_core_edges(nodes: DataFrame) -> DataFrame:
    """Connect each core member to the core's minimum node and count its matches in the core."""
    core_members = nodes.filter(f"core <> {_NO_CORE}")
    # Safe to broadcast: there are fewer cores than sampled vectors.
    cores = core_members.groupBy("dimensions", "core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    return core_members.join(broadcast(cores), ["dimensions", "core"]).selectExpr(
        "node", "other", "rows - copies AS links"
    )


def _build_tiles(nodes: DataFrame, block_vectors: int, scratch: str) -> DataFrame:
    """Replicate each sketch to every tile (blocks ``low`` and ``high``) containing its ``block``.

    Each core in a cell gets its own blocks, which are not paired with each other. Most cells are a
    single block with no core, so only the remaining cells go into the lookup table.
    """
    cell_members = nodes.selectExpr(
        "node", "sketch", "dimensions", "core", "posexplode(cells) AS (table, cell)"
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    block_ranges = (
        cell_members.groupBy(*_CELL_KEY, "core")
        .agg(expr(f"ceil(count(*) / {block_vectors}) AS own"))
        .withColumn(
            "first", F.sum("own").over(cell_window.orderBy("core")) - col("own")
        )
        .withColumn("blocks", F.sum("own").over(cell_window))
        .filter(f"blocks > 1 OR core <> {_NO_CORE}")
    )
    return (
        salted_join(
            cell_members,
            storage.save_table(block_ranges, "crowded_cells", scratch),
            [*_CELL_KEY, "core"],
            "left",
        )
        .fillna({"own": 1, "first": 0, "blocks": 1})
        .withColumn("block", expr("first + pmod(xxhash64(node), own)"))
        .withColumn("skipped", expr(f"if(core = {_NO_CORE}, 0, own)"))
        .filter("blocks > skipped")
        .withColumn("partner", expr("explode(sequence(0, blocks - skipped - 1))"))
        .withColumn("partner", expr("if(partner < first, partner, partner + skipped)"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE_KEY, "block", "node", "sketch")
    )


def _find_candidates(tiles: DataFrame, params: SearchParams) -> DataFrame:
    """Return the tiles where each ``node`` has a candidate pair, with its ``block`` in each.

    A candidate component (``party``) that recurs in a later hash table adds no new pairs, so only
    its first occurrence is verified.
    """

    def screen_tile(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, params)

    return (
        tiles.groupBy(*_TILE_KEY)
        .applyInArrow(screen_tile, _CANDIDATE_SCHEMA)
        .groupBy("node", "party")
        .agg(F.min(struct(*_TILE_KEY, "block")).alias("earliest"))
        .select("node", "earliest.*")
    )


def _verify_candidates(candidates: DataFrame, params: SearchParams) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, params)

    by_tile = candidates.groupBy(*_TILE_KEY)
    return by_tile.applyInArrow(verify_tile, "node bigint, other bigint, links bigint")


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both blocks (possibly the same) and a mask of pairs to compare."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(block_ids == low)
    right_rows = np.flatnonzero(block_ids == high)
    return left_rows, right_rows, (left_rows[:, None] < right_rows) | (low != high)


def _screen_tile(tile: pa.Table, params: SearchParams) -> pa.Table:
    """Return the rows in candidate pairs, with a hash of their connected component as ``party``."""
    left_rows, right_rows, pair_mask = _split_tile(tile)
    sketches = from_binary(tile["sketch"], np.int8)[0].reshape(len(tile), params.lines)
    row, column = np.nonzero(
        pair_mask & params.passing(sketches[left_rows], sketches[right_rows])
    )
    labels = min_component_labels(
        len(tile), np.stack([left_rows[row], right_rows[column]])
    )
    component_hashes = np.zeros(len(tile), np.int64)
    np.add.at(component_hashes, labels, mix64(tile["node"].to_numpy()).view(np.int64))
    screened = tile.drop_columns("sketch").append_column(
        "party", pa.array(component_hashes[labels])
    )
    return screened.filter(np.bincount(labels)[labels] > 1)


def _verify_tile(tile: pa.Table, params: SearchParams) -> pa.Table:
    """Return each matched vector's link count and its component's minimum node within the tile."""
    left_rows, right_rows, pair_mask = _split_tile(tile)
    unit_vecs = unit_vectors(tile["vector"].combine_chunks())
    row, column = params.links(unit_vecs[left_rows], unit_vecs[right_rows], pair_mask)

    # Count a pair only in the first hash table where both vectors share a cell.
    edges = np.stack([left_rows[row], right_rows[column]])
    for cells in params.cells(unit_vecs).T[: tile["table"][0].as_py()]:
        edges = edges[:, cells[edges[0]] != cells[edges[1]]]

    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1]].ravel(), len(tile)
    ).astype(np.int64)
    root_ids = node_ids[min_component_labels(len(tile), edges)]
    return pa.table({"node": node_ids, "other": root_ids, "links": link_counts}).filter(
        link_counts > 0
    )
