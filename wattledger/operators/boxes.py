"""Task-local nearest-neighbour search with bounding-box pruning."""

from collections.abc import Iterator

import numpy as np

from wattledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_SIZE = 64
_BLOCKS_PER_STEP = 8


class PointBlocks:
    """Spatial index of points with ids and families, in compact blocks with bounding boxes."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, families: np.ndarray):
        id_order = np.argsort(ids)
        self._points = points[id_order]
        self._ids = ids[id_order]
        self._families = families[id_order]
        self._blocks = list(_split_into_blocks(self._points))
        self._low = np.array(
            [self._points[block].min(axis=0) for block in self._blocks]
        )
        self._high = np.array(
            [self._points[block].max(axis=0) for block in self._blocks]
        )
        self._first_family = np.array(
            [self._families[block].min() for block in self._blocks]
        )
        self._last_family = np.array(
            [self._families[block].max() for block in self._blocks]
        )

    def nearest(
        self, queries: np.ndarray, families: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and ids of each query point's `k` nearest neighbours in other families.

        Distances are padded with infinity when there are fewer than `k` neighbours.
        """
        distances = np.empty((len(queries), k))
        ids = np.empty((len(queries), k), dtype=np.int64)
        for block in _split_into_blocks(queries):
            distances[block], ids[block] = self._search(
                queries[block], families[block], k
            )
        return distances, ids

    def _search(
        self, queries: np.ndarray, families: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan blocks nearest first, stopping when none can improve any query's result."""
        box_distances = _box_distances(
            queries.min(axis=0), queries.max(axis=0), self._low, self._high
        )
        same_family_only = (self._first_family >= families.max()) & (
            self._last_family <= families.min()
        )
        block_order = np.argsort(box_distances)
        block_order = block_order[~same_family_only[block_order]]
        best_distances = np.full((len(queries), k), np.inf)
        best_ids = np.zeros((len(queries), k), dtype=np.int64)
        for start in range(0, len(block_order), _BLOCKS_PER_STEP):
            if box_distances[block_order[start]] > best_distances[:, -1].max():
                break
            block_batch = block_order[start : start + _BLOCKS_PER_STEP]
            point_indices = np.sort(
                np.concatenate([self._blocks[block] for block in block_batch])
            )
            distances = _euclidean_norm(queries[:, None] - self._points[point_indices])
            distances[families[:, None] == self._families[point_indices]] = np.inf
            min_distances, min_indices = zip(
                *(_pop_row_minima(distances) for _ in range(k))
            )
            merged_distances = np.column_stack([best_distances, *min_distances])
            merged_ids = np.column_stack(
                [best_ids, *self._ids[point_indices][np.array(min_indices)]]
            )
            top_k = np.lexsort((merged_ids, merged_distances))[:, :k]
            best_distances, best_ids = (
                np.take_along_axis(arr, top_k, 1)
                for arr in (merged_distances, merged_ids)
            )
        return best_distances, best_ids


def find_boxes_within_radius(
    points: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point indices, box indices) for boxes within each point's radius, block by block."""
    for block in _split_into_blocks(points):
        block_points = points[block]
        block_radii = radii[block]
        nearby_boxes = np.flatnonzero(
            _box_distances(
                block_points.min(axis=0), block_points.max(axis=0), low, high
            )
            <= block_radii.max()
        )
        distances = _box_distances(
            block_points[:, None],
            block_points[:, None],
            low[nearby_boxes],
            high[nearby_boxes],
        )
        point_indices, box_indices = np.nonzero(distances <= block_radii[:, None])
        yield block[point_indices], nearby_boxes[box_indices]


def _split_into_blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks of at most `_BLOCK_SIZE` point indices by bisecting along the widest axis."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= _BLOCK_SIZE:
            yield indices
        else:
            split_axis = np.ptp(points[indices], axis=0).argmax()
            stack += np.array_split(indices[np.argsort(points[indices, split_axis])], 2)


def _pop_row_minima(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first minimum and its column index, replacing it with infinity in place."""
    min_indices = np.arange(len(distances)), distances.argmin(axis=1)
    minima, distances[min_indices] = distances[min_indices], np.inf
    return minima, min_indices[1]


def _box_distances(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return _euclidean_norm(np.maximum(0, np.maximum(lows - high, low - highs)))


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1])))
