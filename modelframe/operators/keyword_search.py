"""Exact keyword search that ranks documents by the distinct tokens they share with a query."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName
from modelframe.functions.text import token_set
from modelframe.plans.blocks import COST, FEATURES, SCOPE, SCOPES, WANTED, Matches
from modelframe.plans.matching import EntryTable, find_top_matches

# Maximum number of 64-bit bitmap words that a task holds in memory at a time.
_BITMAP_WORDS = 1 << 20


def corpus_search_columns(
    text: ColumnOrName, scope: Column | None = None
) -> list[Column]:
    """Return the search columns for a corpus row, optionally searchable only within ``scope``."""
    columns = [token_set(text).alias(FEATURES)]
    return columns if scope is None else [*columns, scope.alias(SCOPE)]


def query_search_columns(
    text: ColumnOrName, scope: Column | None = None
) -> list[Column]:
    """Return the search columns for a query row, optionally restricted to one ``scope``."""
    columns = [token_set(text).alias(FEATURES)]
    return columns if scope is None else [*columns, F.array(scope).alias(SCOPES)]


def keyword_search(
    corpus: DataFrame | EntryTable,
    key: str,
    queries: DataFrame,
    query_keys: Sequence[str],
    count: int = 1,
    *,
    large_corpus: bool = False,
    each_scope: str | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return the top ``count`` documents per query, with ``rank`` and the ``shared`` token count.

    ``corpus`` must include ``corpus_search_columns`` and ``queries`` must include
    ``query_search_columns``; all other columns are passed through. A match shares at least one
    token, and ties are broken by ascending ``key``. Common tokens are not filtered out.
    Corpus tokens may also be a space-delimited string of distinct tokens, which reduces shuffle
    size. See ``find_top_matches`` for the other options.
    """
    matches = find_top_matches(
        corpus,
        queries.withColumn(WANTED, F.lit(count)),
        _OverlapScorer,
        entry_key=key,
        query_keys=query_keys,
        expect_small=None if large_corpus else "entries",
        each_scope=each_scope,
        keep_unmatched=keep_unmatched,
    )
    return matches.withColumn("shared", (-F.col(COST)).cast("int")).drop(COST)


class _OverlapScorer:
    """Scores token overlap for 64 documents per machine word.

    Each token maps to a bitmap of the documents that contain it. A query's bitmaps are summed in
    bit-sliced counters (Rinfret, O'Neil and O'Neil, 2001), so a common token costs no more
    than a rare one.
    """

    def __init__(self, entries: pa.Array, queries: pa.Array):
        vocabulary = queries.flatten().unique()
        if not isinstance(entries, (pa.ListArray, pa.LargeListArray)):
            entries = pc.split_pattern(entries, " ")
        self.entries = _TokenLists(entries, vocabulary)
        self.queries = _TokenLists(queries, vocabulary)

    def best(
        self, entries: np.ndarray, queries: np.ndarray, match_limits: np.ndarray
    ) -> Iterator[Matches]:
        index = _BitmapIndex(*self.entries.gather(entries), len(entries))
        lengths = self.queries.lengths
        longest_first = queries[np.argsort(-lengths[queries])]
        chunk_ids = np.cumsum(lengths[longest_first] + 1) * index.width // _BITMAP_WORDS
        for rows in np.split(longest_first, np.flatnonzero(np.diff(chunk_ids)) + 1):
            tokens, bitmap_indices = np.unique(
                self.queries.gather(rows)[1], return_inverse=True
            )
            counters = _add_bitmaps(
                index.bitmaps(tokens), bitmap_indices, lengths[rows]
            )
            for _ in range(min(match_limits.max(), len(entries))):
                overlap, doc_indices = _pop_highest(counters)
                yield rows[overlap > 0], entries[doc_indices[overlap > 0]], -overlap[
                    overlap > 0
                ]


class _TokenLists:
    """Dictionary-encoded token lists, one per row. Out-of-vocabulary tokens are dropped."""

    def __init__(self, token_lists: pa.Array, vocabulary: pa.Array):
        codes = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
        row_indices = token_lists.value_parent_indices().to_numpy()[codes >= 0]
        self.codes = codes[codes >= 0].astype(np.int64)
        self.lengths = np.bincount(row_indices, minlength=len(token_lists))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of ``rows`` as parallel arrays: index into ``rows`` and token code."""
        row_indices, positions = _concat_ranges(self.starts[rows], self.lengths[rows])
        return row_indices, self.codes[positions]


class _BitmapIndex:
    """Sparse inverted index storing the non-zero words of each token's bitmap, sorted by token."""

    def __init__(self, doc_indices: np.ndarray, tokens: np.ndarray, num_docs: int):
        self.width = (num_docs + 63) // 64
        bits = np.sort(tokens * self.width * 64 + doc_indices)
        starts = np.flatnonzero(np.diff(bits >> 6, prepend=-1))
        self._places = bits[starts] >> 6
        self._words = np.bitwise_or.reduceat(
            np.uint64(1) << (bits & 63).astype(np.uint64), starts
        )

    def bitmaps(self, tokens: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(
            self._places, np.stack([tokens, tokens + 1]) * self.width
        )
        rows, positions = _concat_ranges(starts, ends - starts)
        bitmaps = np.zeros((len(tokens), self.width), np.uint64)
        bitmaps[rows, self._places[positions] % self.width] = self._words[positions]
        return bitmaps


def _add_bitmaps(
    bitmaps: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum each query's bitmaps into bit-sliced counters of shape (bit, query, word).

    ``lengths`` must be sorted in descending order.
    """
    num_bits = int(lengths[0]).bit_length()
    counters = np.zeros((num_bits, len(lengths), bitmaps.shape[1]), np.uint64)
    starts = np.cumsum(lengths) - lengths
    for token_pos in range(lengths[0]):
        carry = bitmaps[indices[starts[lengths > token_pos] + token_pos]]
        for bit_slice in counters[: (token_pos + 1).bit_length(), : len(carry)]:
            bit_slice ^= carry
            carry &= ~bit_slice
    return counters


def _pop_highest(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's maximum count and the first document with it, and zero that counter."""
    candidates = np.full(counters.shape[1:], ~np.uint64(0))
    queries = np.arange(len(candidates))
    max_counts = np.zeros(len(candidates))
    for bit_slice in counters[::-1]:
        masked = candidates & bit_slice
        is_set = masked.any(axis=1)
        np.copyto(candidates, masked, where=is_set[:, None])
        max_counts = 2 * max_counts + is_set
    word_indices = (candidates != 0).argmax(axis=1)
    lowest_bit = candidates[queries, word_indices] & -candidates[queries, word_indices]
    counters[:, queries, word_indices] &= ~lowest_bit
    return max_counts, word_indices * 64 + np.bitwise_count(lowest_bit - np.uint64(1))


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate index ranges, returning parallel arrays of range ids and positions."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )
