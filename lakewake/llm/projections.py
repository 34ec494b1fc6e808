"""Query-aware LSH by collision counting over sorted 1-D projections (Huang et al., 2015).

For two unit vectors at distance d, the difference between their random Gaussian projections is
distributed as N(0, d^2). A vector *collides* with a query on a projection if it falls in the window
centred on the query, and only pairs with enough collisions are verified. Counting needs only a
vector's *sketch*: its projections, each quantized to one byte. Windows are rounded outwards, so
quantization loses no collisions.

A window holds a fixed fraction of the vectors, regardless of input size. To avoid quadratic cost,
random hyperplanes first partition the vectors into cells of a few hundred in each of several
independent hash tables, and projections are sorted per cell. Embeddings often cluster in a narrow
cone, where each hyperplane separates few pairs. More hyperplanes are used in that case.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Window half-width, as a multiple of the distance between a pair at the threshold. Such a pair
# collides on 89% of projections; at a threshold of 0.95, an orthogonal pair collides on 28%.
_HALF_WINDOW = 1.6
_VECTORS_PER_CELL = 512
# Cost of shuffling a sketch to a cell, relative to the cost of counting collisions for one pair.
_CELL_ASSIGNMENT_COST = 3 * _VECTORS_PER_CELL
# Extra hyperplanes are only an optimization, so none is added if it needs more tables than this.
_MAX_TABLES = 256
# Quantization scale: one byte covers four standard deviations on either side of zero.
_STEPS_PER_UNIT = 32


@dataclass(frozen=True)
class SearchParams:
    """LSH parameters for finding pairs at cosine similarity ``threshold`` with a target recall."""

    threshold: float
    lines: int
    half_window: int
    collisions: int
    cell_bits: int
    tables: int
    seed: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector in each hash table."""
        sign_bits = (
            vectors
            @ self._directions(0, vectors.shape[1], self.tables * self.cell_bits)
            > 0
        )
        sign_bits = sign_bits.reshape(len(vectors), self.tables, self.cell_bits)
        return sign_bits @ (1 << np.arange(self.cell_bits))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the projections of each unit vector, quantized to int8."""
        projections = vectors @ self._directions(1, vectors.shape[1], self.lines)
        return np.floor(projections * _STEPS_PER_UNIT).clip(-128, 127).astype(np.int8)

    def passing(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, candidate) sketch pairs with enough collisions."""
        return self._count_collisions(queries, candidates) >= self.collisions

    def links(
        self, queries: np.ndarray, candidates: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return row and column indices of ``pair_mask`` pairs passing collision and cosine checks."""
        passing = pair_mask & self.passing(
            self.sketches(queries), self.sketches(candidates)
        )
        rows = np.flatnonzero(passing.any(axis=1))
        columns = np.flatnonzero(passing.any(axis=0))
        is_similar = queries[rows] @ candidates[columns].T >= self.threshold
        row_idx, column_idx = np.nonzero(passing[np.ix_(rows, columns)] & is_similar)
        return np.stack([rows[row_idx], columns[column_idx]])

    def _count_collisions(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """For each pair, count the projections where the candidate is in the query's window."""
        rank_dtype = np.min_scalar_type(2 * len(candidates))
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        rank = np.empty(len(candidates), rank_dtype)
        for centres, projections in zip(
            queries.T.astype(np.int16), candidates.T, strict=True
        ):
            order = np.argsort(projections, kind="stable")
            rank[order] = np.arange(len(candidates))
            starts = np.searchsorted(
                projections[order], centres - self.half_window, "left"
            )
            ends = np.searchsorted(
                projections[order], centres + self.half_window, "right"
            )
            # Ranks are unsigned, so those before the window start wrap around past its end.
            relative_rank = rank - starts.astype(rank_dtype)[:, None]
            counts += (
                relative_rank < (ends - starts).astype(rank_dtype)[:, None]
            ).view(np.uint8)
        return counts

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def calibrate(
    n_vectors: int,
    threshold: float,
    recall: float,
    n_projections: int,
    seed: int,
    sample_cosines: Sequence[float] = (),
) -> SearchParams:
    """Choose the collision threshold and hash tables needed to reach the target ``recall``.

    Each of the two filters has a false negative rate of at most half of ``1 - recall``.
    ``sample_cosines``, the cosine similarities of random pairs, are used to tune the number of
    hyperplanes and do not affect recall.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < n_projections < 256):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and lines from 1 to 255"
        )
    miss_rate = (1 - recall) / 2

    p_collision = math.erf(_HALF_WINDOW / math.sqrt(2))
    binomial_pmf = [
        math.comb(n_projections, k)
        * p_collision**k
        * (1 - p_collision) ** (n_projections - k)
        for k in range(n_projections)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right"))

    cell_bits, n_tables = _choose_lsh_params(
        n_vectors, threshold, miss_rate, sample_cosines
    )
    half_window = math.ceil(
        _HALF_WINDOW * math.sqrt(2 - 2 * threshold) * _STEPS_PER_UNIT
    )
    return SearchParams(
        threshold, n_projections, half_window, min_collisions, cell_bits, n_tables, seed
    )


def _choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float, sample_cosines: Sequence[float]
) -> tuple[int, int]:
    """Return the numbers of hash bits and hash tables that minimize the estimated cost."""
    pair_counts, bin_edges = np.histogram(sample_cosines, 1000, (-1, threshold))

    def p_same_cell(cosine: np.ndarray | float, bits: int) -> np.ndarray:
        return (1 - np.arccos(cosine) / np.pi) ** bits

    def count_tables(bits: int) -> int:
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell(threshold, bits)))
            if bits
            else 1
        )

    def estimate_cost(bits: int) -> float:
        n_candidates = (
            n_vectors
            * (pair_counts @ p_same_cell(bin_edges[1:], bits))
            / max(len(sample_cosines), 1)
        )
        return count_tables(bits) * (_CELL_ASSIGNMENT_COST + n_candidates)

    min_bits = (max(n_vectors - 1, 0) // _VECTORS_PER_CELL).bit_length()
    bit_options = (
        bits for bits in range(min_bits + 1, 63) if count_tables(bits) <= _MAX_TABLES
    )
    best_bits = min([min_bits, *bit_options], key=estimate_cost)
    return best_bits, count_tables(best_bits)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
