"""Random projection forest for maximum inner product search over one shard of vectors."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

RECALL_PROBES = 64


@dataclass(frozen=True)
class RandomProjectionForest:
    """Balanced trees of equal depth. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``.

    ``planes[tree, node]`` is a unit direction followed by the negated median projection onto it.
    ``orders[tree]`` holds the row indices of ``vectors`` grouped by leaf, with offsets in ``leaf_bounds``.
    A search visits ``budget`` leaves. ``ids`` are sorted in ascending order.
    """

    ids: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    orders: np.ndarray
    leaf_bounds: np.ndarray
    budget: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> RandomProjectionForest:
        """Build a forest. Until it is calibrated, searches visit every leaf and are exact.

        An extra coordinate gives all vectors the same norm, which reduces maximum inner product search
        to nearest neighbour search (Bachrach et al., 2014).
        """
        rng = np.random.default_rng(seed)
        points = vectors / np.abs(vectors).max()
        squared_norms = np.square(points).sum(axis=1)
        points = np.column_stack(
            [points, np.sqrt(squared_norms.max() - squared_norms)]
        ) / np.sqrt(squared_norms.max())
        n_leaves = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        leaf_bounds = np.arange(n_leaves + 1) * len(ids) // n_leaves
        planes = np.zeros((n_trees, n_leaves, vectors.shape[1] + 1))
        orders = np.tile(np.arange(len(ids), dtype=np.int32), (n_trees, 1))
        for tree in range(n_trees):
            for node in range(1, n_leaves):
                leaf_span = n_leaves >> node.bit_length() - 1
                start, middle, end = leaf_bounds[
                    node * leaf_span
                    - n_leaves
                    + np.array([0, leaf_span // 2, leaf_span])
                ]
                rows = orders[tree, start:end]
                direction = _random_direction(points, rows, rng)
                projections = points[rows] @ direction
                sort_order = np.argsort(projections, kind="stable")
                rows[:] = rows[sort_order]
                # A query's extra coordinate is 0, so that slot stores the negated median instead.
                planes[tree, node] = [
                    *direction[:-1],
                    -projections[
                        sort_order[middle - start - 1 : middle - start + 1]
                    ].mean(),
                ]
        return cls(ids, vectors, planes, orders, leaf_bounds, n_trees * n_leaves)

    def calibrated(self, k: int, recall: float) -> RandomProjectionForest:
        """Return a copy with the smallest budget that reaches ``recall`` at ``k`` on a sample of the indexed vectors."""
        required_budgets = [1]
        for row in range(0, len(self.ids), len(self.ids) // RECALL_PROBES + 1):
            exact_ranking = np.argsort(
                -(self.vectors @ self.vectors[row]), kind="stable"
            )
            missing = set(exact_ranking[exact_ranking != row][:k].tolist())
            for n_visited, leaf_rows in enumerate(self._leaves(self.vectors[row]), 1):
                found = missing.intersection(leaf_rows.tolist())
                required_budgets += [n_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return replace(
            self, budget=int(np.quantile(required_budgets, recall, method="higher"))
        )

    def nearest(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the top ``k`` candidates, breaking ties by smallest id."""
        is_candidate = np.zeros(len(self.ids), bool)
        for n_visited, leaf_rows in enumerate(self._leaves(query), 1):
            is_candidate[leaf_rows] = True
            if n_visited >= self.budget and np.count_nonzero(is_candidate) > k:
                break
        rows = np.flatnonzero(
            is_candidate
            if excluded_id is None
            else is_candidate & (self.ids != excluded_id)
        )
        if len(rows) > k:
            products = self.vectors.take(rows, axis=0) @ query
            rows = rows[
                products
                >= np.partition(products, -k)[-k] - 1e-9 * np.abs(products).max()
            ]
        # Sum from left to right so that identical vectors tie exactly regardless of where they are stored.
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> RandomProjectionForest:
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(budget=int(arrays.pop("budget")), **arrays)

    def _leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of every leaf in best-first order.

        One priority queue holds the unvisited branches of all trees. A branch's priority is the sum of
        the squared margins by which the query lies on the wrong side of its ancestors' split planes.
        """
        scaled_query = query / np.abs(query).max()
        compute_margin = np.append(scaled_query / np.linalg.norm(scaled_query), 1).dot
        n_trees, n_leaves, _ = self.planes.shape
        bounds = self.leaf_bounds.tolist()
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            distance, tree, node = heappop(queue)
            while node < n_leaves:
                margin = float(compute_margin(self.planes[tree, node]))
                node = 2 * node + (margin > 0)
                heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield self.orders[
                tree, bounds[node - n_leaves] : bounds[node - n_leaves + 1]
            ]


def _random_direction(
    points: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the unit direction between two sampled points, to follow the data's spread, or a random one if they coincide."""
    first, second = points[rng.choice(rows, 2, replace=False)]
    direction = (
        first - second
        if np.linalg.norm(first - second) > 1e-12
        else rng.normal(size=len(first))
    )
    return direction / np.linalg.norm(direction)
