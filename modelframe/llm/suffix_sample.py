"""Winnowing to select the few suffixes that must be sorted to find all repeated windows.

Each window has an *anchor* (its minimizer): the position with the smallest hash among its leading
bytes (Schleimer, Wilkerson and Aiken, 2003). The anchor depends only on the window's content, so
equal windows have anchors at the same offset, and adjacent windows usually share one. A *piece* is
a run of windows with the same anchor: the suffix starting at the anchor, plus some left context.
Its *core* is the prefix of that suffix which all its windows contain. Equal windows have equal
cores.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelframe.llm.ragged import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    segment_ids,
    concat_ranges,
)
from modelframe.llm.texts import Texts

MAX_WINDOW = 4096

_CHUNK_SIZE = 1 << 16


class Pieces(NamedTuple):
    """The text index, anchor, first and last window start, and core length of each piece."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Pieces":
        return Pieces(*(column[indexer] for column in self))

    @classmethod
    def concatenate(cls, parts: Sequence["Pieces"]) -> "Pieces":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


class Windows:
    """Sliding windows of ``size`` bytes over a text batch, whose margin must be ``size + 8``."""

    def __init__(self, texts: Texts, size: int):
        self.texts, self.size = texts, size

    def pieces(self) -> Pieces:
        """Group the windows into pieces so that each window belongs to exactly one."""
        core_size = max(self.size // 8, min(self.size, 4))
        anchors, first = self._anchors(core_size)
        last = np.append(first[1:], len(self.texts.data)) - 1
        text_ids = np.maximum(
            np.searchsorted(self.texts.starts, anchors, "right") - 1, 0
        )
        first = np.maximum(first, self.texts.starts[text_ids])
        last = np.minimum(last, self.texts.ends[text_ids] - self.size)
        return Pieces(
            text_ids, anchors, first, last, np.full(len(text_ids), core_size)
        ).take(first <= last)

    def suffixes(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's bytes from its anchor onward as padded rows, with their lengths."""
        sizes = pieces.last + self.size - pieces.anchor
        return padded_rows(self.texts.data, pieces.anchor, sizes, self.size), sizes

    def contexts(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's bytes before its anchor as padded rows, with their lengths."""
        sizes = pieces.anchor - pieces.first
        return padded_rows(self.texts.data, pieces.first, sizes, self.size), sizes

    def cores(self, pieces: Pieces) -> np.ndarray:
        width = -(-int(pieces.core.max(initial=1)) // 8) * 8
        return padded_rows(self.texts.data, pieces.anchor, pieces.core, width)

    def core_hashes(self, pieces: Pieces) -> np.ndarray:
        blocks = self.cores(pieces).view("<u8")
        multipliers = mix64(np.arange(blocks.shape[1])) | np.uint64(1)
        return mix64(
            (blocks ^ blocks >> np.uint64(32)) @ multipliers
            + pieces.core.astype(np.uint64)
        )

    def thin_out(
        self, pieces: Pieces, is_hot_core: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[Pieces, Pieces]:
        """Return the pieces that need sorting and the duplicates found within this batch.

        Two steps keep a frequent passage from skewing the task that receives its core. Identical
        pieces are deduplicated. Distinct pieces with a hot core are split into pieces with fewer
        windows and longer cores, down to single windows if necessary.
        """
        unresolved = [pieces.take(slice(0))]
        duplicates = [pieces.take(slice(0))]
        while len(pieces.text):
            hashes = self.core_hashes(pieces)
            is_duplicate, has_duplicate = self._copies(pieces, hashes)
            duplicates.append(pieces.take(has_duplicate))
            pieces = pieces.take(~is_duplicate)
            needs_split = is_hot_core(hashes[~is_duplicate]) & (pieces.core < self.size)
            unresolved.append(pieces.take(~needs_split))
            pieces = self._subdivide(pieces.take(needs_split))
        return Pieces.concatenate(unresolved), Pieces.concatenate(duplicates)

    def _anchors(self, core_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct anchors across all texts, and the first window of each."""
        blocks = self.texts.octets()
        num_candidates = self.size - core_size + 1
        multiplier = np.uint64(
            int(GOLDEN_RATIO_64) << 8 * max(8 - core_size, 0) & (1 << 64) - 1
        )
        positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
        anchor_chunks = []
        first_chunks = []
        for start in range(
            0, len(blocks) - num_candidates + 1, _CHUNK_SIZE - num_candidates + 1
        ):
            # Pack the hash above the position so that ties resolve to the leftmost position.
            minima = (
                blocks[start : start + _CHUNK_SIZE] * multiplier >> np.uint64(48)
            ).astype(np.uint32)
            minima = minima << 16 | positions[: len(minima)]
            covered = 1
            while covered < num_candidates:
                step = min(covered, num_candidates - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            first = np.flatnonzero(changes(minima))
            anchor_chunks.append(start + (minima[first] & 0xFFFF).astype(np.int64))
            first_chunks.append(start + first)
        anchors = np.concatenate(anchor_chunks)
        first = np.concatenate(first_chunks)
        is_distinct = changes(anchors)
        return anchors[is_distinct], first[is_distinct]

    def _copies(
        self, pieces: Pieces, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: pieces equal to an earlier piece, and pieces equal to any other."""
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        candidate_ids = np.flatnonzero(counts[group_ids] > 1)
        candidates = pieces.take(candidate_ids)
        content_keys = to_sort_keys(
            *self.suffixes(candidates), *self.contexts(candidates)
        )
        _, first_indices, group_ids, counts = np.unique(content_keys, True, True, True)
        is_duplicate, has_duplicate = np.zeros((2, len(hashes)), dtype=bool)
        is_duplicate[candidate_ids], has_duplicate[candidate_ids] = (
            first_indices[group_ids] != np.arange(len(candidate_ids)),
            counts[group_ids] > 1,
        )
        return is_duplicate, has_duplicate

    def _subdivide(self, pieces: Pieces) -> Pieces:
        """Split pieces at a fixed stride from the anchor, so equal windows split consistently."""
        stride = np.maximum((self.size - pieces.core + 1) // 5, 1)
        min_steps = (pieces.anchor - pieces.last) // stride
        counts = (pieces.anchor - pieces.first) // stride - min_steps + 1
        parts = pieces.take(segment_ids(counts))
        stride = np.repeat(stride, counts)
        anchors = parts.anchor - concat_ranges(min_steps, counts) * stride
        first = np.maximum(parts.first, anchors - stride + 1)
        last = np.minimum(parts.last, anchors)
        return Pieces(parts.text, anchors, first, last, self.size - stride + 1)


def prefix_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``sizes[i]`` columns of row ``i``."""
    return np.tri(width + 1, width, -1, dtype=bool)[sizes]


def padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return each ``data[start:start + size]`` as a row, zero-padded to ``width``."""
    rows = sliding_window_view(data, width)[starts]
    rows *= prefix_mask(sizes, width).view(np.uint8)
    return rows


def to_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Concatenate padded rows and small integers into composite byte-string sort keys."""
    parts = [
        column if column.ndim == 2 else column.astype(">u2")[:, None].view(np.uint8)
        for column in columns
    ]
    key_bytes = np.hstack(parts)
    return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each padded row shares with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return np.minimum(mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
