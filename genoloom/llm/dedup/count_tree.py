"""An R-tree over count vectors that generates candidate pairs of sets for a Jaccard threshold.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. In each bucket, two
sets share at most the smaller of their counts, so the sum of element-wise minima is an upper bound on their overlap.
The same sum over the upper corners of two bounding boxes bounds the overlap of any sets they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np

from genoloom.llm.support.arrays import lengths_to_row_indices

MAX_LEAF_POINTS = 32
# With a few tokens per bucket, the overlap bound for unrelated sets is about 70%; with many, it approaches 100%.
_TOKENS_PER_GROUP = 3
_MIN_GROUPS, _MAX_GROUPS = 16, 2048


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether two sets with this overlap and summed size meet the threshold, using exact integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


@dataclass(frozen=True)
class _TreeNode:
    """A tree node holding its set indices, the upper corner of their bounding box, and their min and max size."""

    sets: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: tuple[_TreeNode, ...]


class CountTree:
    """An index of non-empty sets of hashed tokens, bulk-loaded by median splits along each box's longest axis."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        n_buckets = int(
            np.clip(sizes.mean() // _TOKENS_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
        )
        flat_indices = lengths_to_row_indices(sizes) * n_buckets + (
            tokens % n_buckets
        ).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
            -1, n_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._sizes = sizes
        self._root = self._load(np.arange(len(sizes)))

    def _load(self, set_indices: np.ndarray) -> _TreeNode:
        points = self._points[set_indices]
        sizes = self._sizes[set_indices]
        children = ()
        if len(set_indices) > MAX_LEAF_POINTS:
            coords = np.column_stack([sizes, points])
            split_order = np.argsort(
                coords[:, np.ptp(coords, axis=0).argmax()], kind="stable"
            )
            children = tuple(
                map(self._load, np.array_split(set_indices[split_order], 2))
            )
        return _TreeNode(
            set_indices,
            points.max(axis=0),
            int(sizes.min()),
            int(sizes.max()),
            children,
        )

    def candidate_pairs(
        self, threshold: Fraction, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs in `pair_mask` whose upper bound meets the threshold. There are no false negatives."""
        symmetric_mask = pair_mask | pair_mask.T
        is_candidate = np.zeros_like(pair_mask)
        for first, second in self._leaf_pairs(self._root, self._root, threshold):
            left, right = np.nonzero(symmetric_mask[np.ix_(first.sets, second.sets)])
            left, right = first.sets[left], second.sets[right]
            bounds = np.minimum(self._points[left], self._points[right]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate[left, right] = meets_jaccard_threshold(
                bounds, self._sizes[left] + self._sizes[right], threshold
            )
        return np.nonzero((is_candidate | is_candidate.T) & pair_mask)

    def _leaf_pairs(
        self, first: _TreeNode, second: _TreeNode, threshold: Fraction
    ) -> Iterator[tuple[_TreeNode, _TreeNode]]:
        """Yield leaf pairs by dual-tree traversal, pruning node pairs whose upper bound is below the threshold."""
        bound = min(
            int(np.minimum(first.upper, second.upper).sum()),
            first.largest,
            second.largest,
        )
        if not meets_jaccard_threshold(
            bound, max(first.smallest, bound) + max(second.smallest, bound), threshold
        ):
            return
        if not first.children and not second.children:
            yield first, second
        elif first is second:
            for pair in combinations_with_replacement(first.children, 2):
                yield from self._leaf_pairs(*pair, threshold)
        else:
            for pair in product(first.children or [first], second.children or [second]):
                yield from self._leaf_pairs(*pair, threshold)
