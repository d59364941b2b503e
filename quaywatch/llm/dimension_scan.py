"""Maximum inner product search over a vector list, with early pruning to read fewer dimensions.

After a random rotation, the fraction of a pair's squared distance in the first d of D dimensions
follows Beta(d / 2, (D - d) / 2). As in ADSampling (Gao and Long, 2023), a hypothesis test after
each column block checks whether the pair can still reach the query's score threshold, and prunes
it if its partial distance is too large. The remaining pairs are scored exactly.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt
from statistics import NormalDist

import numpy as np

from quaywatch.llm.ragged import local_indices

# Tolerance for float32 rounding error, relative to a pair's squared norms.
_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_STEP = 1 << 18

# Query ids, candidate ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Rotation:
    """A random rotation matrix and the boundaries (`cuts`) between blocks of rotated columns."""

    matrix: np.ndarray
    cuts: list[int]

    @classmethod
    def random(cls, num_dims: int, block_size: int, seed: int) -> "Rotation":
        """Create a seeded random rotation.

        The first block is twice as wide, because a test on fewer columns prunes too few pairs.
        """
        gaussian = np.random.default_rng(seed).normal(size=(num_dims, num_dims))
        cuts = list(range(2 * block_size, num_dims, block_size))
        return cls(np.linalg.qr(gaussian)[0], cuts)

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into contiguous float32 column blocks."""
        rotated = (vectors @ self.matrix).astype(np.float32)
        return [np.ascontiguousarray(block) for block in np.hsplit(rotated, self.cuts)]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def estimate_scale(vectors: np.ndarray) -> float:
    """Return the mean L2 norm, used to bring vectors to a similar scale as the unit queries."""
    max_abs = np.abs(vectors).max()
    return float(max_abs * np.linalg.norm(vectors / max_abs, axis=1).mean())


def _batched_pair_products(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    product_fn: Callable,
) -> np.ndarray:
    """Apply `product_fn` to `left[rows]` and `right[cols]` in batches of bounded size."""
    num_batches = 1 + len(rows) * left.shape[1] // _VALUES_PER_STEP
    batches = zip(np.array_split(rows, num_batches), np.array_split(cols, num_batches))
    return np.concatenate(
        [product_fn(left.take(i, 0), right.take(j, 0)) for i, j in batches]
    )


def _fast_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so that equal vectors tie exactly."""
    return np.cumsum(left * right, axis=1)[:, -1]


@dataclass(frozen=True)
class QueryBlock:
    """A query batch with score thresholds (`floors`) that enough candidates are known to reach."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class Segment:
    """A size-bounded chunk of a vector list, with its rotated `blocks` in units of `scale`."""

    ids: np.ndarray
    vectors: np.ndarray
    scale: float
    blocks: list[np.ndarray]

    def surviving_pairs(
        self,
        query_blocks: list[np.ndarray],
        thresholds: np.ndarray,
        significance: float,
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the query and candidate indices of unpruned pairs, and the pair count per block.

        `query_blocks` holds the column blocks of the unit-length queries, and `thresholds` uses
        the same units as the scores.
        """
        z_critical = NormalDist().inv_cdf(1 - significance)
        num_dims = self.vectors.shape[1]
        sq_norms = np.cumsum(
            [np.square(block).sum(axis=1) for block in self.blocks], axis=0
        )
        query_sq_norms = np.cumsum(
            [np.square(block).sum(axis=1) for block in query_blocks], axis=0
        )
        dim_fractions = np.cumsum([block.shape[1] for block in query_blocks]) / num_dims

        def get_score_bounds(step: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the per-query and per-candidate terms of the minimum passing partial score."""
            std_dev = sqrt(
                2 * dim_fractions[step] * (1 - dim_fractions[step]) / (num_dims + 2)
            )
            max_fraction = min(1.0, float(dim_fractions[step]) + z_critical * std_dev)
            per_query = (query_sq_norms[step] - max_fraction * (1 - 2 * thresholds)) / 2
            per_candidate = (
                sq_norms[step] - max_fraction * sq_norms[-1]
            ) / 2 - _ROUNDING_TOLERANCE * (1 + sq_norms[-1])
            return per_query.astype(np.float32), per_candidate

        scores = query_blocks[0] @ self.blocks[0].T
        rows, cols = np.nonzero(scores >= np.add.outer(*get_score_bounds(0)))
        pairs_per_block = [scores.size]
        scores = scores[rows, cols]
        for step in range(1, len(query_blocks)):
            pairs_per_block.append(len(scores))
            scores += _batched_pair_products(
                query_blocks[step], self.blocks[step], rows, cols, _fast_dot_products
            )
            per_query, per_candidate = get_score_bounds(step)
            keep_mask = scores >= per_query[rows] + per_candidate[cols]
            rows = rows[keep_mask]
            cols = cols[keep_mask]
            scores = scores[keep_mask]
        return rows, cols, pairs_per_block

    def scan(
        self, queries: QueryBlock, count: int, rotation: Rotation, significance: float
    ) -> Matches:
        """Return each query's top `count` candidates among those reaching its score threshold."""
        unit_queries = l2_normalise(queries.vectors)
        thresholds = (
            queries.floors
            / _fast_dot_products(queries.vectors, unit_queries)
            / self.scale
        )
        *pairs, _ = self.surviving_pairs(
            rotation.blocks(unit_queries), thresholds, significance
        )
        return self._best(queries, *pairs, count)

    def scan_fully(self, queries: QueryBlock, count: int) -> Matches:
        """Return each query's top `count` candidates using brute-force search."""
        unit_queries = l2_normalise(queries.vectors)
        scaled = self.vectors / self.scale
        approx_scores = np.where(
            queries.ids[:, None] == self.ids, -np.inf, unit_queries @ scaled.T
        )
        kth = max(0, len(self.ids) - count)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth, None]
        return self._best(
            queries, *np.nonzero(approx_scores >= cutoff - _ROUNDING_TOLERANCE), count
        )

    def _earlier_copies(self) -> np.ndarray:
        """Count the duplicates of each vector that have a smaller id."""
        row_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        group_ids = np.unique(row_bytes, return_inverse=True)[1]
        duplicate_ranks = np.empty(len(group_ids), np.int64)
        duplicate_ranks[np.lexsort((self.ids, group_ids))] = local_indices(
            np.bincount(group_ids)
        )
        return duplicate_ranks

    def _best(
        self, queries: QueryBlock, rows: np.ndarray, cols: np.ndarray, count: int
    ) -> Matches:
        # Skip vectors with more than `count` lower-id duplicates: tie-breaking excludes them.
        is_eligible = (self._earlier_copies() <= count)[cols]
        is_eligible &= queries.ids[rows] != self.ids[cols]
        rows, cols = rows[is_eligible], cols[is_eligible]
        scores = _batched_pair_products(
            queries.vectors, self.vectors, rows, cols, _exact_dot_products
        )
        order = np.lexsort((self.ids[cols], -scores, rows))
        top_idx = order[local_indices(np.bincount(rows)) < count]
        return queries.ids[rows[top_idx]], self.ids[cols[top_idx]], scores[top_idx]
