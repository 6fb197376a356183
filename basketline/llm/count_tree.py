"""An R-tree over count vectors that provides upper bounds on set overlap.

A set's tokens are hashed into buckets, and its vector holds the token count of each bucket. The overlap
of two sets is at most the sum of the element-wise minima of their vectors. Replacing one vector with
the upper corner of a bounding box gives a bound that holds for every set in that box.
"""

from collections.abc import Iterator

import numpy as np

_LEAF_POINTS = 16
_FANOUT = 4


def count_vectors(token_sets: list[np.ndarray]) -> np.ndarray:
    """Build count vectors from sets of hashes. Larger sets get more buckets, as low counts keep the bound tight."""
    num_buckets = min(max(max(map(len, token_sets)) // 4, 16), 1024)
    return np.array(
        [
            np.bincount((tokens % num_buckets).view(np.int64), minlength=num_buckets)
            for tokens in token_sets
        ],
        np.int32,
    )


class CountTree:
    """An R-tree over ``vectors[indices]``, bulk-loaded top-down by splitting each bounding box on its longest axis."""

    def __init__(self, vectors: np.ndarray, indices: np.ndarray):
        self._points, self._members = vectors, indices
        node_vectors = vectors[indices]
        self._sizes = node_vectors.sum(axis=1)
        self._low = node_vectors.min(axis=0)
        self._high = node_vectors.max(axis=0)
        self._children = []
        if len(indices) > _LEAF_POINTS:
            sort_order = np.argsort(
                node_vectors[:, np.argmax(self._high - self._low)], kind="stable"
            )
            self._children = [
                CountTree(vectors, chunk)
                for chunk in np.array_split(indices[sort_order], _FANOUT)
            ]

    def search(
        self, query_indices: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per leaf, each query index with the candidate indices whose similarity may reach ``threshold_pct``."""
        query_vectors = self._points[query_indices]
        sizes = query_vectors.sum(axis=1)
        max_overlap = np.minimum(query_vectors, self._high).sum(axis=1)
        # The lower corner and minimum set size each give a lower bound on candidate tokens absent from the query.
        min_extra = np.maximum(
            np.maximum(self._low - query_vectors, 0).sum(axis=1),
            self._sizes.min() - max_overlap,
        )
        may_match = 100 * max_overlap >= threshold_pct * (sizes + min_extra)
        if not may_match.any():
            return
        for child in self._children:
            yield from child.search(query_indices[may_match], threshold_pct)
        if not self._children:
            overlaps = np.minimum(
                query_vectors[may_match, None], self._points[self._members]
            ).sum(axis=2)
            is_candidate = 100 * overlaps >= threshold_pct * (
                sizes[may_match, None] + self._sizes - overlaps
            )
            yield from (
                (index, self._members[mask])
                for index, mask in zip(query_indices[may_match], is_candidate)
            )
