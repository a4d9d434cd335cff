"""Scan inverted lists using adaptive dimension sampling.

After a random rotation, the first ``d`` of ``D`` coordinates account for about ``d / D`` of any squared distance. The
scan accumulates distances one column block at a time. After each block it tests, for every remaining pair, the
hypothesis that the candidate is nearer than the query's current k-th best, and prunes the pair if that is rejected.
The test is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search" (2023).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartloom.llm.batches import find_run_offsets

# Number of query-candidate pairs whose partial distances are held in memory at once.
_TILE_PAIRS = 1 << 17

# Well above the rounding error of single-precision distances, so that all near ties are resolved in double precision.
_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Row-aligned ``ids``, unrotated vectors (``originals``) and rotated unit vectors split into column ``blocks``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        blocks = [
            as_matrix(table[name])
            for name in table.column_names
            if name.startswith("block_")
        ]
        return cls(
            table["vec_id"].to_numpy(), rescale(as_matrix(table["vector"])), blocks
        )


class Matches(NamedTuple):
    """Parallel arrays of query row indices (``queries``), candidate ``ids`` and exact ``scores``."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> Matches:
        """Return the top ``k`` matches per query by score, breaking ties by the smaller id."""
        order = np.lexsort((self.ids, -self.scores, self.queries))
        offsets = find_run_offsets(self.queries[order])
        top_k_indices = order[
            np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
        return Matches(*(column[top_k_indices] for column in self))


class AdaptiveScan:
    """Track the top ``k`` candidates for each query across successive inverted list scans.

    ``to_beat`` is each query's k-th best cosine similarity from other scans. Candidates clearly below it are pruned.
    """

    def __init__(
        self,
        queries: Vectors,
        k: int,
        significance: float,
        skip_own_id: bool,
        to_beat: np.ndarray | float = -np.inf,
    ) -> None:
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        dims = np.cumsum([block.shape[1] for block in queries.blocks])
        # After d dimensions, prune pairs above this multiple of the squared k-th distance. The last test is exact.
        self.rejection_ratios = np.minimum(
            1, dims / dims[-1] * (1 + significance / np.sqrt(dims)) ** 2
        ).astype("f4")
        self.nearest = np.full(
            (len(queries.ids), k), 2 - 2 * np.reshape(to_beat, (-1, 1)), np.float32
        )
        self.found = [Matches(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))]
        self.blocks_compared = 0

    def scan(
        self, query_idx: np.ndarray, candidates: Vectors, candidate_idx: np.ndarray
    ) -> None:
        """Compare the queries at rows ``query_idx`` with the ``candidates`` at rows ``candidate_idx``."""
        max_width = max(self.k, _TILE_PAIRS // len(query_idx))
        start = 0
        width = (
            max_width if np.isfinite(self.nearest[query_idx, -1]).all() else 8 * self.k
        )
        while start < len(candidate_idx):
            self._scan_tile(query_idx, candidates, candidate_idx[start : start + width])
            # Grow the tiles gradually so that each query has a tight bound before most of the list is scanned.
            start = start + width
            width = min(4 * width, max_width)

    def matches(self) -> Matches:
        """Return the top ``k`` matches per query across all lists scanned so far."""
        return Matches(*map(np.concatenate, zip(*self.found))).best(self.k)

    def _scan_tile(
        self, query_idx: np.ndarray, candidates: Vectors, candidate_idx: np.ndarray
    ) -> None:
        bounds = self.nearest[query_idx, -1] + np.float32(_TOLERANCE)
        blocks = [
            (q[query_idx], c[candidate_idx])
            for q, c in zip(self.queries.blocks, candidates.blocks)
        ]
        q_block, c_block = blocks[0]
        first_block_dist = (
            _squared_norms(q_block)[:, None]
            + _squared_norms(c_block)
            - 2 * q_block @ c_block.T
        )
        within_bound = first_block_dist <= self.rejection_ratios[0] * bounds[
            :, None
        ] + np.float32(_TOLERANCE)
        if self.skip_own_id:
            within_bound &= (
                self.queries.ids[query_idx, None] != candidates.ids[candidate_idx]
            )
        rows, columns = np.nonzero(within_bound)
        partial_dist = first_block_dist[within_bound]
        self.blocks_compared += first_block_dist.size
        for ratio, (q_block, c_block) in zip(self.rejection_ratios[1:], blocks[1:]):
            self.blocks_compared += len(rows)
            partial_dist += _squared_norms(
                q_block.take(rows, axis=0) - c_block.take(columns, axis=0)
            )
            within_bound = partial_dist <= ratio * bounds[rows] + np.float32(_TOLERANCE)
            rows = rows[within_bound]
            columns = columns[within_bound]
            partial_dist = partial_dist[within_bound]
        if not len(rows):
            return

        distances = np.full(first_block_dist.shape, np.inf, np.float32)
        distances[rows, columns] = partial_dist
        updated_rows = np.unique(rows)
        merged = np.hstack(
            [self.nearest[query_idx[updated_rows]], distances[updated_rows]]
        )
        self.nearest[query_idx[updated_rows]] = np.partition(
            merged, self.k - 1, axis=1
        )[:, : self.k]
        in_top_k = partial_dist <= self.nearest[query_idx[rows], -1] + _TOLERANCE
        rows = query_idx[rows[in_top_k]]
        columns = candidate_idx[columns[in_top_k]]
        scores = cosine_similarities(
            self.queries.originals[rows], candidates.originals[columns]
        )
        self.found.append(Matches(rows, candidates.ids[columns], scores).best(self.k))
        if len(self.found) > 64:
            self.found = [self.matches()]


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale them by powers of two so squares cannot overflow. Preserves cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of ``left`` and ``right``."""
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
