"""Front coding of sorted suffix runs, and a k-way merge using a loser tree.

Both follow Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from modelframe.llm.ragged import sizes_to_offsets

# Per-suffix metadata: row key, start offset, truncated suffix length, length of the prefix
# shared with the previous suffix, and left context length. Offsets and lengths are in bytes.
ENTRY = np.dtype(
    [
        ("key", "V16"),
        ("at", "<i4"),
        ("size", "<i2"),
        ("shared", "<i2"),
        ("context", "<i2"),
    ]
)


class Run(NamedTuple):
    """Sorted suffixes. ``tails`` holds each one without the prefix shared with its predecessor."""

    entries: np.ndarray
    tails: bytes
    contexts: bytes

    def pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        header = np.array([len(self.entries), len(self.tails)], "<i8").tobytes()
        # Transpose the entries into byte planes; most are nearly constant and compress well.
        byte_planes = (
            self.entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()
        )
        return compressor.compress(header + byte_planes + self.tails + self.contexts)

    @classmethod
    def unpack(cls, packed: bytes) -> "Run":
        data = zstandard.decompress(packed)
        num_entries, tail_bytes = np.frombuffer(data, "<i8", 2).tolist()
        byte_planes = np.frombuffer(data, np.uint8, num_entries * ENTRY.itemsize, 16)
        entries = byte_planes.reshape(-1, num_entries).T.copy().view(ENTRY).ravel()
        tails_start = 16 + len(byte_planes)
        return cls(
            entries,
            data[tails_start : tails_start + tail_bytes],
            data[tails_start + tail_bytes :],
        )


def merge(runs: Sequence[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs into a suffix array and a longest common prefix (LCP) array.

    Suffixes are indexed consecutively across runs. Each tree node stores the losing run and its
    LCP with the winner. That winner is the suffix just emitted, and front coding also gives its
    LCP with its successor. Of the loser and the successor, the one with the longer LCP sorts
    first, so no bytes need to be read. Bytes are compared only on a tie, starting after the
    common prefix.
    """
    entries = np.concatenate([run.entries for run in runs])
    tails = b"".join(run.tails for run in runs)
    entry_lcps = entries["shared"].tolist()
    tail_offsets = sizes_to_offsets(entries["size"] - entries["shared"]).tolist()
    run_bounds = sizes_to_offsets([len(run.entries) for run in runs]).tolist()
    cursors = run_bounds[:-1]
    ends = run_bounds[1:]
    num_runs = len(runs)
    heads = [tails[tail_offsets[start] : tail_offsets[start + 1]] for start in cursors]

    losers = [0] * num_runs
    node_lcps = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        node_lcps[node], left_wins = compare_from(heads[left], heads[right], 0)
        winners[node], losers[node] = (left, right) if left_wins else (right, left)

    suffix_array = []
    lcp_array = []
    winner = winners[1]
    winner_lcp = 0
    while winner_lcp >= 0:
        suffix_array.append(cursors[winner])
        lcp_array.append(winner_lcp)
        cursors[winner] = next_index = cursors[winner] + 1
        if next_index < ends[winner]:
            winner_lcp = entry_lcps[next_index]
            tail = tails[tail_offsets[next_index] : tail_offsets[next_index + 1]]
            heads[winner] = heads[winner][:winner_lcp] + tail
        else:
            winner_lcp = -1
        node = (winner + num_runs) >> 1
        while node:
            loser_lcp = node_lcps[node]
            if loser_lcp > winner_lcp:
                losers[node], winner = winner, losers[node]
                node_lcps[node], winner_lcp = winner_lcp, loser_lcp
            elif loser_lcp == winner_lcp >= 0:
                node_lcps[node], keep_winner = compare_from(
                    heads[winner], heads[losers[node]], winner_lcp
                )
                if not keep_winner:
                    losers[node], winner = winner, losers[node]
            node >>= 1
    return np.array(suffix_array), np.array(lcp_array)


def compare_from(left: bytes, right: bytes, at: int) -> tuple[int, bool]:
    """Return the LCP length and ``left <= right`` for strings that match before offset ``at``."""
    try:
        if left[at] == right[at]:
            if left[at + 1 :] == right[at + 1 :]:
                return len(left), True
            at += 1
            while left[at] == right[at]:
                at += 1
        return at, left[at] < right[at]
    except IndexError:
        return at, len(left) <= len(right)
