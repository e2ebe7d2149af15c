"""Exact maximum inner product search (MIPS) within one shard, using branch and bound on a ball tree.

For a query q, ``q . centre + |q| * radius`` is an upper bound on the score of any point in a node (Ram and Gray,
"Maximum Inner-Product Search using Cone Trees", KDD 2012). Queries traverse the tree as a batch, and each query
prunes the nodes whose bound can't beat its current kth best hit.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

LOWEST_SCORE, HIGHEST_ID = -(2**63), 2**63 - 1

_LEAF_ROWS = 128
_ROUNDING_TOLERANCE = 1e-9


class BallTreeNode:
    """A node covering ``points[rows]``, recursively split along the direction of greatest spread down to leaf size."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        offsets = points[rows].astype(float)
        self.centre = offsets.mean(axis=0)
        offsets -= self.centre
        squared_distances = np.einsum("ij,ij->i", offsets, offsets)
        radius = np.sqrt(squared_distances.max())
        self.radius = radius + _ROUNDING_TOLERANCE * (
            radius + np.linalg.norm(self.centre)
        )
        self.rows = rows
        self.least_id = ids[rows].min()
        self.halves = []
        if len(rows) > _LEAF_ROWS:
            farthest = offsets[squared_distances.argmax()]
            axis = farthest - offsets[(offsets @ farthest).argmin()]
            # Split duplicate points by id, so all but their first node lose the tie-break and can be pruned.
            sorted_rows = rows[np.lexsort((ids[rows], offsets @ axis))]
            self.halves = [
                BallTreeNode(points, ids, child_rows)
                for child_rows in np.array_split(sorted_rows, 2)
            ]


class TopKSearch:
    """Find the top ``k`` integer scores per query, breaking ties by smaller id and excluding the query's own id.

    Each query's k slots are initialized to its cutoff, the kth best hit from other shards, so the search only
    considers points that beat the cutoff. ``scored`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
    ):
        self.queries, self.query_ids = queries, query_ids
        self.floats = queries.astype(float)
        self.norms = np.linalg.norm(self.floats, axis=1)
        self.scores, self.ids = (
            np.repeat(cutoffs[:, None], k, axis=1) for cutoffs in (kth_scores, kth_ids)
        )
        self.filled = np.zeros(len(queries), np.int64)
        self.scored = 0

    def run(
        self, points: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search ``points`` and return the query id, point id and score of every hit."""
        root = BallTreeNode(points, ids, np.arange(len(points)))
        all_queries = np.arange(len(self.queries))
        # Scan each query's most promising leaf first to raise its kth score before the batched traversal.
        first_leaf = np.empty(len(all_queries), np.int64)
        for leaf, active in self._most_promising(root, all_queries):
            first_leaf[active] = leaf.rows[0]
            self._scan(points[leaf.rows], ids[leaf.rows], self._hopeful(leaf, active))

        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), root, all_queries)]
        while heap:
            *_, node, active = heapq.heappop(heap)
            active = self._hopeful(node, active)
            if not node.halves:
                self._scan(
                    points[node.rows],
                    ids[node.rows],
                    active[first_leaf[active] != node.rows[0]],
                )
            elif len(active):
                for child in node.halves:
                    heapq.heappush(
                        heap,
                        (
                            -self._bounds(child, active).max(),
                            next(tiebreaker),
                            child,
                            active,
                        ),
                    )

        query, slot = np.nonzero(np.arange(self.ids.shape[1]) < self.filled[:, None])
        return self.query_ids[query], self.ids[query, slot], self.scores[query, slot]

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self.floats[active] @ node.centre + self.norms[active] * node.radius

    def _most_promising(
        self, node: BallTreeNode, active: np.ndarray
    ) -> list[tuple[BallTreeNode, np.ndarray]]:
        if not node.halves:
            return [(node, active)]
        left, right = node.halves
        prefers_left = self._bounds(left, active) >= self._bounds(right, active)
        branches = ((left, active[prefers_left]), (right, active[~prefers_left]))
        return [
            pair
            for child, subset in branches
            if len(subset)
            for pair in self._most_promising(child, subset)
        ]

    def _hopeful(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        """Return the queries whose top k the node could improve. It must score 1 higher if it loses the tie-break."""
        min_scores = self.scores[active, -1].astype(float) + (
            node.least_id >= self.ids[active, -1]
        )
        return active[self._bounds(node, active) >= min_scores]

    def _scan(self, points: np.ndarray, ids: np.ndarray, active: np.ndarray) -> None:
        if not len(active):
            return
        float_points = points.astype(float)
        exact_in_floats = (
            self.norms[active].max() * np.linalg.norm(float_points, axis=1).max()
            < 2**52
        )
        products = (
            self.floats[active] @ float_points.T
            if exact_in_floats
            else self.queries[active] @ points.T
        )
        scores = products.astype(np.int64)
        self.scored += scores.size

        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        row, column = np.nonzero(is_better & (ids != self.query_ids[active, None]))
        self._admit(active[row], scores[row, column], ids[column])

    def _admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.ids.shape[1]
        updated, hit_counts = np.unique(queries, return_counts=True)
        queries = np.concatenate([queries, np.repeat(updated, k)])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        # Bitwise NOT sorts the scores in descending order and, unlike negation, can't overflow.
        order = np.lexsort((ids, ~scores, queries))
        top_k = order[np.searchsorted(queries[order], updated)[:, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self.filled[updated] += hit_counts
