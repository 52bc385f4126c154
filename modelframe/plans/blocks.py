"""Task-level top-k matching between one block of entries and one block of queries."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelframe.plans.matrices import is_packed

FEATURES = "_features"  # both sides: the array that the scorer compares
SCOPE = "_scope"  # entries, optional: the logical partition that the entry belongs to
SCOPES = "_scopes"  # queries, with SCOPE: the distinct logical partitions to search
WANTED = "_wanted"  # queries: the number of matches to return (k), at least 1
COST = "_cost"  # result: lower is better

# Emit results in small batches, since a single large entry may match every query.
_OUTPUT_ROWS = 1024

# Batch size for unpacking packed queries.
_UNPACKED_ROWS = 8192

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Scorer(Protocol):
    """Compares the features of one block of entries with those of one block of queries."""

    def best(
        self, entries: np.ndarray, queries: np.ndarray, k_per_query: np.ndarray
    ) -> Iterator[Matches]:
        """Yield (query rows, entry rows, costs) candidates that include each query's top k.

        ``entries`` and ``queries`` are row indices. Ties are broken by position in ``entries``.
        """


@dataclass(frozen=True)
class BlockMatcher:
    """Ranks a block of entries for each query in a block and yields the top-k matches."""

    scorer: Callable[[pa.Array, pa.Array], Scorer]
    entry_key: str
    entry_columns: list[str]
    query_columns: list[str]
    each_scope: str | None
    keep_unmatched: bool

    def __call__(
        self, entries: pa.Table, queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        entries = entries.combine_chunks()
        batch_size = (
            _UNPACKED_ROWS if is_packed(queries[FEATURES]) else max(len(queries), 1)
        )
        for start in range(0, len(queries), batch_size):
            yield from self._winners(
                entries, queries[start : start + batch_size].combine_chunks()
            )

    def _winners(
        self, entries: pa.Table, queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, dtype=np.int64)
        ranked_chunks = [
            (empty, empty, np.empty(0), empty),
            *self._ranked(entries, queries),
        ]
        query_rows, entry_rows, costs, ranks = map(
            np.concatenate, zip(*ranked_chunks, strict=True)
        )
        unmatched = empty
        if self.keep_unmatched:
            unmatched = np.flatnonzero(
                np.bincount(query_rows, minlength=len(queries)) == 0
            )

        def pad_with_nulls(values: np.ndarray, dtype: pa.DataType) -> pa.Array:
            return pa.concat_arrays(
                [pa.array(values, dtype), pa.nulls(len(unmatched), dtype)]
            )

        query_rows = np.append(query_rows, unmatched)
        entry_rows = pad_with_nulls(entry_rows, pa.int64())
        scores = pa.table(
            {
                COST: pad_with_nulls(costs, pa.float64()),
                "rank": pad_with_nulls(ranks, pa.int32()),
            }
        )
        names = [*self.query_columns, *self.entry_columns, *scores.column_names]
        for start in range(0, len(scores), _OUTPUT_ROWS):
            batch = slice(start, start + _OUTPUT_ROWS)
            query_batch = queries.select(self.query_columns).take(query_rows[batch])
            entry_batch = entries.select(self.entry_columns).take(entry_rows[batch])
            columns = [
                *query_batch.columns,
                *entry_batch.columns,
                *scores[batch].columns,
            ]
            yield from pa.table(columns, names=names).to_batches()

    def _ranked(
        self, entries: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if not len(entries) or not len(queries):
            return
        scorer = self.scorer(
            entries[FEATURES].combine_chunks(), queries[FEATURES].combine_chunks()
        )
        k_per_query = queries[WANTED].to_numpy()
        sorted_rows = (
            pc.sort_indices(entries[self.entry_key]).to_numpy().astype(np.int64)
        )
        key_ranks = np.argsort(sorted_rows)
        scope_matches = [
            list(scorer.best(scope_entries, scope_queries, k_per_query[scope_queries]))
            for scope_entries, scope_queries in self._groups(
                entries, queries, sorted_rows
            )
        ]
        candidate_groups = (
            scope_matches
            if self.each_scope
            else [list(chain.from_iterable(scope_matches))]
        )
        for candidates in filter(None, candidate_groups):
            query_rows, entry_rows, costs = map(
                np.concatenate, zip(*candidates, strict=True)
            )
            order = np.lexsort((key_ranks[entry_rows], costs, query_rows))
            query_rows = query_rows[order]
            ranks = np.arange(len(order)) - np.searchsorted(query_rows, query_rows) + 1
            in_top_k = ranks <= k_per_query[query_rows]
            yield query_rows[in_top_k], entry_rows[order[in_top_k]], costs[
                order[in_top_k]
            ], ranks[in_top_k]

    def _groups(
        self, entries: pa.Table, queries: pa.Table, sorted_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each scope's entries, sorted by key, and of its queries."""
        all_query_rows = np.arange(len(queries))
        scope_column = self.each_scope or SCOPE
        if scope_column not in entries.column_names:
            yield sorted_rows, all_query_rows
            return
        entries_by_scope = _group_rows_by_value(
            entries[scope_column].take(sorted_rows), sorted_rows
        )
        if self.each_scope:
            queries_by_scope = dict.fromkeys(entries_by_scope, all_query_rows)
        else:
            scopes = queries[SCOPES].combine_chunks()
            query_scopes = scopes.flatten()
            query_rows = scopes.value_parent_indices()
            # Filter first: the queries may reference far more scopes than this block contains.
            if query_scopes.type == entries[SCOPE].type:
                in_block = pc.is_in(query_scopes, entries[SCOPE].unique())
                query_scopes = query_scopes.filter(in_block)
                query_rows = query_rows.filter(in_block)
            queries_by_scope = _group_rows_by_value(query_scopes, query_rows.to_numpy())
        for scope in entries_by_scope.keys() & queries_by_scope.keys() - {None}:
            yield np.asarray(entries_by_scope[scope]), np.asarray(
                queries_by_scope[scope]
            )


def _group_rows_by_value(values: pa.Array, rows: np.ndarray) -> dict[object, list[int]]:
    grouped = defaultdict(list)
    for value, row in zip(values.to_pylist(), rows.tolist(), strict=True):
        grouped[value].append(row)
    return grouped
