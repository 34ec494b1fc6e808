"""Connected components of a graph represented as an edge list."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakewake import storage
from lakewake.operators.skew import salted_join, target_rows_per_slice

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its component's ``leader`` node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash, and the graph is expected to shrink by a constant factor at
    every level, even if it is one long chain. Contraction stops once the remaining edges fit in
    one slice. Intermediate results for each level are stored under ``scratch_dir``.
    """
    levels: list[DataFrame] = []
    while True:
        level = len(levels)
        non_loop_df = edges_df.select("node", "other").filter("node <> other")
        contracted_df = _contract_local_components(
            non_loop_df, level, _BATCHES_PER_CHUNK
        ).filter("node <> other")
        contracted_df, metrics = storage.save_table_with_metrics(
            contracted_df, "edges", scratch_dir
        )
        if metrics["rows"] <= target_rows_per_slice(edges_df.sparkSession):
            break
        symmetric_df = contracted_df.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        min_neighbour_df = symmetric_df.groupBy("node").agg(
            expr(f"min_by(other, {_rank('other', level)}) best")
        )
        leader_expr = (
            f"if({_rank('best', level)} < {_rank('node', level)}, best, node) AS leader"
        )
        levels.append(
            storage.save_table(
                min_neighbour_df.selectExpr("node", leader_expr), "leaders", scratch_dir
            )
        )

        edges_df = contracted_df
        for _ in range(2):
            joined_df = salted_join(edges_df, levels[-1], ["node"], like=symmetric_df)
            edges_df = joined_df.selectExpr("other AS node", "leader AS other")
        edges_df = edges_df.distinct()

    final_level_df = _contract_local_components(
        contracted_df.coalesce(1), level, None
    ).toDF("node", "leader")
    labels_df = storage.save_table(final_level_df, "labels", scratch_dir)
    for leaders_df in reversed(levels):
        resolved_df = salted_join(
            leaders_df, labels_df.toDF("leader", "top"), ["leader"], "left"
        )
        labels_df = resolved_df.selectExpr("node", "coalesce(top, leader) AS leader")
    return labels_df


def min_component_labels(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component. ``edges`` has shape (2, n)."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _rank(node_col: str, level: int) -> str:
    return f"xxhash64({level}, {node_col})"


def _contract_local_components(
    edges_df: DataFrame, level: int, batches_per_chunk: int | None
) -> DataFrame:
    """Link each node to the lowest-ranked node reachable within its chunk of the partition.

    Like a map-side combiner, this preserves the components and only reduces the number of levels.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            ids, first_idx, edges = np.unique(
                np.concatenate(columns[:2]), return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.concatenate(columns[2:])[first_idx])
            ids = ids[rank_order]
            edges = np.argsort(rank_order)[edges].reshape(2, -1)
            yield pa.record_batch(
                {"node": ids, "other": ids[min_component_labels(len(ids), edges)]}
            )

    ranked_df = edges_df.selectExpr(
        "node", "other", _rank("node", level), _rank("other", level)
    )
    return ranked_df.mapInArrow(contract, "node bigint, other bigint")
