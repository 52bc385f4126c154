"""Word shingle sets for a batch of texts, and their sketches for similarity joins."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelframe.llm.ragged import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from modelframe.llm.texts import Texts, Words

GROUPS = 256
FREQUENCY_SLOTS = 1 << 20

_SIGNATURE_BITS = np.uint64(50)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets in a flat array. A shingle is a high byte encoding length plus a 56-bit hash."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` words. A shorter text yields one shingle of all its words."""
        words = Words.between_spaces(Texts.of(texts).ascii_lower())
        hashes = words.hashes()
        cumulative_lengths = sizes_to_offsets(words.ends - words.starts)
        rolling_hashes = np.zeros(len(hashes), np.uint64)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingle_widths = np.repeat(np.minimum(words.counts, width), counts)
        values = np.zeros(len(starts), np.uint64)
        for step in range(min(width, len(hashes))):
            rolling_hashes = (
                rolling_hashes[: len(hashes) - step] * GOLDEN_RATIO_64 + hashes[step:]
            )
            is_complete = shingle_widths == step + 1
            values[is_complete] = rolling_hashes[starts[is_complete]]
        inverted_lengths = 255 - np.minimum(
            cumulative_lengths[starts + shingle_widths] - cumulative_lengths[starts],
            255,
        )
        values = inverted_lengths.astype(np.uint64) << np.uint64(56) | mix64(
            values
        ) >> np.uint64(8)
        offsets = sizes_to_offsets(counts)
        _sort_segments(values, offsets)
        is_distinct = changes(values)
        is_distinct[offsets[:-1][counts > 0]] = True
        return cls(
            values[is_distinct], sizes_to_offsets(segment_sums(is_distinct, offsets))
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def slots(self) -> np.ndarray:
        """The index of each shingle's counter in the frequency table."""
        return self.values.view(np.int64) & (FREQUENCY_SLOTS - 1)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        halves = [
            segment_sums(values, self.offsets)
            for values in (self.values, mix64(self.values))
        ]
        return pa.array(
            np.stack(halves, axis=1).view("V16").ravel().tolist(), pa.binary()
        )

    def points(self, threshold: Fraction) -> pa.Array:
        """Encode each set's count vector: one byte for the item size, then the count per group.

        For two unrelated sets of n shingles hashed into m groups, the L1 distance is about
        1.1 sqrt(nm). For large sets, m is doubled until that exceeds what ``threshold`` allows.
        """
        min_groups = self.sizes * min(
            5 * float((1 - threshold) / (1 + threshold)) ** 2, 1
        )
        doublings = np.ceil(np.log2(np.maximum(min_groups / GROUPS, 1))).astype(
            np.int64
        )
        encoded = []
        for index, num_groups in enumerate((GROUPS << doublings).tolist()):
            counts = np.bincount(
                self[index].view(np.int64) & (num_groups - 1), minlength=num_groups
            )
            counts = counts.astype(np.min_scalar_type(counts.max()))
            encoded.append(bytes([counts.itemsize]) + counts.tobytes())
        return pa.array(encoded, pa.binary())

    def prefixes(self, frequencies: np.ndarray, threshold: Fraction) -> pa.ListArray:
        """Return the prefix filter signatures of each set (Chaudhuri et al., 2006).

        Any two sets whose similarity meets ``threshold`` share a signature. Signatures are a set's
        first shingles in a global order. Any order is correct; this one puts rare shingles first,
        sorting by slot ``frequencies`` and then by descending length.
        """
        sort_keys = frequencies[self.slots].astype(np.uint64) << np.uint64(58)
        sort_keys |= self.values >> np.uint64(6)
        _sort_segments(sort_keys, self.offsets)
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(self.sizes - min_overlap + 1, self.sizes)
        prefix_keys = sort_keys[concat_ranges(self.offsets[:-1], prefix_lengths)]
        return to_list_array(
            prefix_keys % (np.uint64(1) << _SIGNATURE_BITS),
            sizes_to_offsets(prefix_lengths),
        )


class CountVectors:
    """Count vectors decoded from ``ShingleSets.points``. Each can be folded into fewer groups."""

    def __init__(self, encoded: pa.Array):
        self._rows = [
            np.frombuffer(row[1:], f"u{row[0]}") for row in encoded.to_pylist()
        ]
        self._groups = np.array([len(row) for row in self._rows])

    def folded(
        self, num_groups: int = GROUPS, indices: np.ndarray | None = None
    ) -> np.ndarray:
        rows = (
            self._rows if indices is None else [self._rows[index] for index in indices]
        )
        matrix = np.stack(
            [
                (
                    row
                    if len(row) == num_groups
                    else row.reshape(-1, num_groups).sum(axis=0)
                )
                for row in rows
            ]
        )
        return matrix.astype(np.min_scalar_type(matrix.max()))

    def tighten(
        self, left: np.ndarray, right: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Tighten similarity upper bounds where both sets have more than ``GROUPS`` groups."""
        common_groups = np.minimum(self._groups[left], self._groups[right])
        bounds = bounds.copy()
        for num_groups in np.unique(common_groups[common_groups > GROUPS]).tolist():
            pairs = np.flatnonzero(common_groups == num_groups)
            for chunk in slices_by_size(common_groups[pairs], 1 << 21):
                indices, inverse = np.unique(
                    [left[pairs[chunk]], right[pairs[chunk]]], False, True
                )
                counts = self.folded(num_groups, indices)[inverse.reshape(2, -1)]
                bounds[pairs[chunk]] = counts.min(axis=0).sum(axis=1) / counts.max(
                    axis=0
                ).sum(axis=1)
        return bounds


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
