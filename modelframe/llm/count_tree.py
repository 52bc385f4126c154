"""Packed R-trees over count vectors, used to generate candidates for set similarity joins.

A set is mapped to a point by hashing its elements into buckets and counting each bucket (Zhang et
al., 2020). The intersection size of two sets is at most the sum of their coordinate-wise minima.
The upper corner of a bounding box bounds all its points, so the same sum prunes pairs of subtrees.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from modelframe.llm.ragged import (
    segment_ids,
    slices_by_size,
    concat_ranges,
    run_offsets,
)

_FANOUT = 8
_PAIR_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    """The nodes of one tree level: upper corners, size and label ranges, and child offsets."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray
    children: np.ndarray


class CountForest:
    """One R-tree per id in ``tree_ids`` (consecutive from 0), all built and searched together.

    Points are packed in order of their coordinate sum, the direction in which count vectors
    vary most. Ties are broken by the sum over the first half of the buckets.
    """

    def __init__(self, points: np.ndarray, tree_ids: np.ndarray, labels: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        first_half_sums = points[:, : points.shape[1] // 2].sum(axis=1)
        self._order = order = np.lexsort((first_half_sums, sizes, tree_ids))
        tree_ids = tree_ids[order]
        sizes = sizes[order]
        labels = labels[order]
        self._levels = [
            _Level(points[order], sizes, sizes, labels, labels, np.zeros(0))
        ]
        while len(tree_ids) > tree_ids[-1] + 1:
            child_level = self._levels[-1]
            offsets = np.flatnonzero(
                concat_ranges(0, np.diff(run_offsets(tree_ids))) % _FANOUT == 0
            )
            self._levels.append(
                _Level(
                    np.maximum.reduceat(child_level.corner, offsets),
                    np.minimum.reduceat(child_level.smallest, offsets),
                    np.maximum.reduceat(child_level.largest, offsets),
                    np.minimum.reduceat(child_level.low_label, offsets),
                    np.maximum.reduceat(child_level.high_label, offsets),
                    np.append(offsets, len(tree_ids)),
                )
            )
            tree_ids = tree_ids[offsets]

    def join(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs of differently labelled points that may meet the Jaccard ``threshold``.

        ``left`` and ``right`` list the pairs of trees to join; self-joins are allowed. Each batch
        holds the left and right point indices and an upper bound on their similarity.
        """
        return self._descend(len(self._levels) - 1, left, right, threshold)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ):
        level = self._levels[height]
        ratio_num = threshold.numerator
        ratio_den = threshold.numerator + threshold.denominator
        size_sum = level.smallest[left] + level.smallest[right]
        is_candidate = (
            np.minimum(level.largest[left], level.largest[right]) * ratio_den
            >= size_sum * ratio_num
        )
        is_candidate &= (level.low_label[left] != level.high_label[right]) | (
            level.high_label[left] != level.low_label[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        size_sum = size_sum[is_candidate]
        max_overlap = np.minimum(level.corner[left], level.corner[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = max_overlap * ratio_den >= size_sum * ratio_num
        left = left[is_candidate]
        right = right[is_candidate]
        if height == 0:
            upper_bound = (
                max_overlap[is_candidate] / (size_sum - max_overlap)[is_candidate]
            )
            yield self._order[left], self._order[right], upper_bound
            return
        n_left = level.children[left + 1] - level.children[left]
        n_right = level.children[right + 1] - level.children[right]
        for chunk in slices_by_size(n_left * n_right, _PAIR_BATCH_SIZE):
            pair = segment_ids(n_left[chunk] * n_right[chunk]) + chunk.start
            row, column = np.divmod(
                concat_ranges(0, n_left[chunk] * n_right[chunk]), n_right[pair]
            )
            left_child = level.children[left[pair]] + row
            right_child = level.children[right[pair]] + column
            is_canonical = (left[pair] != right[pair]) | (left_child <= right_child)
            yield from self._descend(
                height - 1,
                left_child[is_canonical],
                right_child[is_canonical],
                threshold,
            )
