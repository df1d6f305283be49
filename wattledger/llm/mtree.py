"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search on integer vectors.

Vectors are augmented with an extra component so that they all have the same norm. Queries use 0
for that component, so a larger inner product means a smaller Euclidean distance, which is a metric.
"""

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LEAF_ENTRIES = 256
ROUTING_ENTRIES = 16

NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(slots=True)
class Page:
    """A tree node. Each entry references a vector and its distance to the page's routing vector.

    In an internal page, each entry also has a child whose vectors lie within its covering radius.
    """

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray | float = 0.0
    children: list["Page"] = field(default_factory=list)


class MTree:
    """A bulk-loaded M-tree. Requires at least one vector and unique ids."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
    ):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(np.float64)
        squared_norms = np.einsum("ij,ij->i", points, points)
        self._square = squared_norms.max()
        self._points = np.column_stack([points, np.sqrt(self._square - squared_norms)])
        self.computed_products = 0

        all_entries = np.arange(len(ids))
        self._root = Page(all_entries, self._between(all_entries, [0])[:, 0])
        rng = np.random.default_rng(0)
        stack = [self._root]
        while stack:
            page = stack.pop()
            if len(page.entries) > leaf_entries:
                fanout = min(ROUTING_ENTRIES, len(page.entries) // leaf_entries + 1)
                self._split(page, rng.choice(len(page.entries), fanout, replace=False))
                stack += page.children

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k ids and scores, excluding its own id, padded with `NO_SCORE`.

        All queries share one priority queue. Each query's nearest pages are visited first, then the
        rest by their distance lower bound. An entry is pruned if the parent distances alone put it
        beyond the query's k-th best match, and a child is pruned if its covering radius does.
        """
        top_k = _TopKScores(len(ids), k)
        points = queries.astype(np.float64)
        squared_norm_sums = np.einsum("ij,ij->i", points, points) + self._square
        # Rounding must never prune a tie, and doubles are exact only up to 2 ** 53.
        tolerance = 1e-6 * np.sqrt(squared_norm_sums)
        is_float_exact = squared_norm_sums.max(initial=0) < 2**53

        def to_distances(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[query_idx, None] - 2.0 * scores, 0)
            )

        def compute_scores(query_idx: np.ndarray, entries: np.ndarray) -> np.ndarray:
            self.computed_products += len(query_idx) * len(entries)
            if is_float_exact:
                return (points[query_idx] @ self._points[entries, :-1].T).astype(
                    np.int64
                )
            return queries[query_idx] @ self._vectors[entries].T

        all_query_idx = np.arange(len(ids))
        tiebreaker = count()
        root_dists = to_distances(
            all_query_idx, compute_scores(all_query_idx, np.array([0]))
        )
        queue = [(False, 0.0, next(tiebreaker), self._root, all_query_idx, root_dists)]
        while queue:
            was_deferred, _, _, page, query_idx, parent_dists = heapq.heappop(queue)
            search_radii = (
                to_distances(query_idx, top_k.scores[query_idx, -1:])
                + tolerance[query_idx, None]
            )
            is_candidate = (
                np.abs(parent_dists - page.parent_distances)
                <= search_radii + page.radii
            )
            is_active = is_candidate.any(axis=1)
            candidate_idx = np.flatnonzero(is_candidate.any(axis=0))
            if not candidate_idx.size:
                continue
            query_idx, search_radii, entries = (
                query_idx[is_active],
                search_radii[is_active],
                page.entries[candidate_idx],
            )
            scores = compute_scores(query_idx, entries)
            if not page.children:
                scores[ids[query_idx, None] == self._ids[entries]] = NO_SCORE
                top_k.offer(query_idx, self._ids[entries], scores)
                continue
            entry_dists = to_distances(query_idx, scores)
            lower_bounds = entry_dists - page.radii[candidate_idx]
            nearest = entry_dists.argmin(axis=1)
            for column, entry in enumerate(candidate_idx):
                in_range = lower_bounds[:, column] <= search_radii[:, 0]
                should_defer = was_deferred | (nearest != column)
                for is_deferred, mask in (
                    (False, in_range & ~should_defer),
                    (True, in_range & should_defer),
                ):
                    if mask.any():
                        payload = (
                            page.children[entry],
                            query_idx[mask],
                            entry_dists[mask, column, None],
                        )
                        priority = (
                            is_deferred,
                            lower_bounds[mask, column].min(),
                            next(tiebreaker),
                        )
                        heapq.heappush(queue, (*priority, *payload))
        return top_k.ids, top_k.scores

    def _between(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        products = self._points[left_idx] @ self._points[right_idx].T
        return np.sqrt(np.maximum(2 * (self._square - products), 0))

    def _split(self, page: Page, promoted: np.ndarray) -> None:
        """Partition by nearest promoted entry, or round-robin on heavy skew (e.g. duplicates)."""
        distances = self._between(page.entries, page.entries[promoted])
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.95 * len(assignments):
            assignments = np.arange(len(assignments)) % len(promoted)
        non_empty = np.unique(assignments)
        page.children = [
            Page(page.entries[assignments == i], distances[assignments == i, i])
            for i in non_empty
        ]
        page.radii = np.array([child.parent_distances.max() for child in page.children])
        page.entries = page.entries[promoted[non_empty]]
        page.parent_distances = page.parent_distances[promoted[non_empty]]


class _TopKScores:
    """Running top-k scores for each query, with ties broken by the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, columns = np.nonzero(scores >= self.scores[query_idx, -1:])
        updated_idx = np.unique(query_idx[rows])
        k = self.scores.shape[1]
        group_keys = np.concatenate([np.repeat(updated_idx, k), query_idx[rows]])
        scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, group_keys))
        top_idx = order[
            np.searchsorted(group_keys[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]
