"""A forest of random-projection spill trees for unit vectors.

Each tree level has a random direction, and each node splits at the median projection of its
vectors. A vector close to a split is routed to both children. See Dasgupta and Sinha, "Randomized
partition trees for exact nearest neighbor search" (2013).
"""

import logging
from dataclasses import dataclass
from typing import Self

import numpy as np

from triplake.llm.arrays import mix64

log = logging.getLogger(__name__)

MAX_TREES = 96

# Nodes below this level, or with fewer sample vectors than this, use an ancestor's median.
_FITTED_LEVELS = 8
_MIN_MEDIAN_SAMPLES = 16
# Half-width of the overlap, as a fraction of the distance between two vectors whose similarity
# equals the threshold.
_SPILL = 0.3
_SPILLS_PER_PATH = 3


@dataclass(frozen=True)
class Tree:
    seed: int
    margin: float
    # Split values indexed by level and node. Deeper nodes use the index of their ancestor on the
    # last fitted level.
    splits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int, depth: int, margin: float) -> Self:
        projections = _project(sample, seed, depth)
        splits = np.zeros((depth, 1 << _FITTED_LEVELS))

        def fit_subtree(
            points: np.ndarray, level: int, node: int, medians: np.ndarray
        ) -> None:
            if len(points) >= _MIN_MEDIAN_SAMPLES:
                medians = np.median(points, axis=0)
            if level == min(depth, _FITTED_LEVELS):
                splits[level:, node] = medians[level:]
                return
            splits[level, node] = medians[level]
            right_mask = points[:, level] >= medians[level]
            fit_subtree(points[~right_mask], level + 1, 2 * node, medians)
            fit_subtree(points[right_mask], level + 1, 2 * node + 1, medians)

        fit_subtree(projections, 0, 0, np.zeros(depth))
        return cls(seed, margin, splits)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids, one entry per leaf a row reaches."""
        projections = _project(vectors, self.seed, len(self.splits))
        rows = np.arange(len(vectors))
        nodes = np.zeros_like(rows)
        spills = np.zeros_like(rows)
        for level, splits in enumerate(self.splits):
            offsets = (
                projections[rows, level]
                - splits[nodes >> max(level - _FITTED_LEVELS, 0)]
            )
            spill_mask = (np.abs(offsets) < self.margin) & (spills < _SPILLS_PER_PATH)
            nodes = 2 * nodes + (offsets >= 0)
            spills = spills + spill_mask
            rows = np.append(rows, rows[spill_mask])
            spills = np.append(spills, spills[spill_mask])
            nodes = np.append(nodes, nodes[spill_mask] ^ 1)
        tree_salt = mix64(np.array([self.seed << 32 | vectors.shape[1]]))
        return rows, mix64(nodes.astype(np.uint64) + tree_salt).view(np.int64)


@dataclass(frozen=True)
class Forest:
    trees: tuple[Tree, ...]
    # Measured fraction of pairs at exactly the similarity threshold that share a leaf.
    recall: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, threshold: float, recall: float
    ) -> Self:
        """Add trees, up to `MAX_TREES`, until the target `recall` is reached.

        Recall is measured by pairing each sample vector with a synthetic query vector whose cosine
        similarity to it equals `threshold`.
        """
        orthogonal = np.random.default_rng(MAX_TREES).standard_normal(sample.shape)
        orthogonal -= sample * (orthogonal * sample).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        queries = threshold * sample + np.sqrt(1 - threshold**2) * orthogonal

        trees, hits = [], np.zeros(len(sample), bool)
        for seed in range(MAX_TREES):
            trees.append(
                Tree.fit(sample, seed, depth, _SPILL * np.sqrt(2 - 2 * threshold))
            )
            (rows, leaves), (query_rows, query_leaves) = map(
                trees[-1].route, (sample, queries)
            )
            hits[rows[np.isin(leaves + rows, query_leaves + query_rows)]] = True
            if hits.mean() >= recall:
                break
        level = logging.INFO if hits.mean() >= recall else logging.WARNING
        log.log(
            level,
            "%d trees find %.4f of the pairs at the threshold",
            len(trees),
            hits.mean(),
        )
        return cls(tuple(trees), float(hits.mean()))

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's leaf ids across all trees. Ids differ between vector dimensions."""
        rows, leaves = map(
            np.concatenate, zip(*(tree.route(vectors) for tree in self.trees))
        )
        return np.split(leaves[np.argsort(rows)], np.cumsum(np.bincount(rows))[:-1])


def _project(vectors: np.ndarray, seed: int, depth: int) -> np.ndarray:
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], depth)
    )
