"""Exact nearest-neighbour search over any table of vectors."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from modelframe.functions.vectors import is_valid_vector
from modelframe.models.embedding import Embedder
from modelframe.plans.blocks import COST, FEATURES, SCOPE, SCOPES, WANTED, Matches
from modelframe.plans.matching import SmallSide, find_top_matches
from modelframe.plans.matrices import is_packed, pack, to_list_array, to_matrix
from modelframe.plans.workspace import materialize, prepare_workers

METRICS = ("euclidean", "cosine", "dot")

# Maximum number of elements in any intermediate matrix within a task.
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class VectorTable:
    """Rows with a unique ``key`` and a ``vector`` column. Searches return the other columns."""

    rows: DataFrame
    key: str
    vector: str
    dimension: int

    @classmethod
    def embedding(
        cls, df: DataFrame, key: str, text_column: str, model: Embedder
    ) -> "VectorTable":
        """Build a table by replacing ``text_column`` with its embedding, dropping null texts."""
        embedded_df = df.filter(F.isnotnull(text_column)).withColumn(
            text_column, model(text_column)
        )
        return cls(embedded_df, key, text_column, model.dimension)

    def with_rows(self, df: DataFrame) -> "VectorTable":
        return replace(self, rows=df)

    def keeping(self, *columns: str) -> "VectorTable":
        """Select only the key, the vector and ``columns``."""
        return self.with_rows(
            self.rows.select(*dict.fromkeys([self.key, *columns, self.vector]))
        )

    def sound(self) -> "VectorTable":
        """Filter to rows whose vector has the expected dimension and only finite elements."""
        if self.is_packed:
            return self
        return self.with_rows(
            self.rows.filter(is_valid_vector(self.vector, self.dimension))
        )

    @property
    def is_packed(self) -> bool:
        return self.rows.select(self.vector).schema[0].dataType == BinaryType()

    def packed(self) -> "VectorTable":
        """Return the valid rows with their vectors compressed for storage and shuffles."""
        if self.is_packed:
            return self
        prepare_workers(self.rows.sparkSession)
        pack_udf = F.arrow_udf(pack, "binary").asNondeterministic()
        return self.with_rows(
            self.sound().rows.withColumn(self.vector, pack_udf(self.vector))
        )

    def unpacked(self) -> "VectorTable":
        @F.arrow_udf("array<double>")
        def unpack_udf(vectors: pa.Array) -> pa.Array:
            return to_list_array(to_matrix(vectors).astype(np.float64))

        if not self.is_packed:
            return self
        return self.with_rows(
            self.rows.withColumn(self.vector, unpack_udf(self.vector))
        )

    def materialized(self) -> "VectorTable":
        return self.with_rows(materialize(self.rows))


def nearest(
    entries: VectorTable,
    queries: VectorTable,
    k: int | Column = 2,
    metric: str = "euclidean",
    *,
    same: str | None = None,
    expect_small: SmallSide = "queries",
    scope_order: Sequence[int] | None = None,
) -> DataFrame:
    """Return the ``k`` nearest entries for each valid query, with a 1-based ``rank``.

    Euclidean search returns a ``distance``. Cosine and dot return a ``score``, rounded to nine
    decimals before ranking; cosine excludes zero vectors on both sides. Ties are broken by the
    lower key. ``k`` may be a column of the queries. ``same`` names a join key on which an entry
    and a query must be equal. ``expect_small`` names the side to broadcast if its measured size
    is small enough. See ``find_top_matches`` for ``scope_order``.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRICS}")
    if entries.dimension != queries.dimension:
        raise ValueError(
            f"entries have {entries.dimension} dimensions, not {queries.dimension}"
        )
    prepare_workers(entries.rows.sparkSession)
    entries_df = entries.rows
    if not entries.is_packed:
        entries_df = entries_df.filter(
            F.array_size(entries.vector) == entries.dimension
        )
    queries_df = (
        queries.sound().rows.withColumn(WANTED, F.lit(k)).filter(F.col(WANTED) > 0)
    )
    if same:
        entries_df = entries_df.withColumn(SCOPE, F.col(same))
        queries_df = (
            queries_df.filter(F.isnotnull(same))
            .withColumn(SCOPES, F.array(same))
            .drop(same)
        )
    matches = find_top_matches(
        entries_df.withColumnRenamed(entries.vector, FEATURES),
        queries_df.withColumnRenamed(queries.vector, FEATURES),
        partial(_VectorScorer, metric),
        entry_key=entries.key,
        query_keys=[queries.key],
        expect_small=expect_small,
        scope_order=scope_order,
    )
    if metric == "euclidean":
        return matches.withColumnRenamed(COST, "distance")
    return matches.withColumn("score", F.lit(0.0) - F.col(COST)).drop(COST)


def nearest_to(
    entries: VectorTable,
    vector: Sequence[float] | None,
    k: int,
    columns: Sequence[str],
    metric: str = "euclidean",
) -> DataFrame:
    """Return rank, ``columns`` and distance or score for the ``k`` entries nearest to ``vector``.

    The result is empty if ``vector`` is None. Raises ``ValueError`` if it has the wrong dimension
    or non-finite elements.
    """
    query_matrix = np.array([] if vector is None else [vector], dtype=np.float32)
    if vector is not None and (
        query_matrix.size != entries.dimension or not np.isfinite(query_matrix).all()
    ):
        raise ValueError(f"a query vector needs {entries.dimension} finite elements")
    query_table = pa.table(
        {
            "_query": np.arange(len(query_matrix)),
            "_vector": to_list_array(query_matrix.reshape(-1, entries.dimension)),
        }
    )
    query_df = entries.rows.sparkSession.createDataFrame(query_table)
    queries = VectorTable(query_df, "_query", "_vector", entries.dimension)
    matches = nearest(entries.keeping(*columns), queries, k, metric)
    return matches.select(
        "rank", *columns, "distance" if metric == "euclidean" else "score"
    )


class _VectorScorer:
    """Scores blocks of vectors with one matrix product, in double precision."""

    def __init__(self, metric: str, entries: pa.Array, queries: pa.Array):
        self.metric = metric
        self.entries = entries if is_packed(entries) else to_matrix(entries)
        self.queries = to_matrix(queries)

    def best(
        self, entries: np.ndarray, queries: np.ndarray, k_per_query: np.ndarray
    ) -> Iterator[Matches]:
        batch_size = max(1, _MATRIX_CELLS // self.queries.shape[1])
        for start in range(0, len(entries), batch_size):
            yield from self._best_among(
                entries[start : start + batch_size], queries, k_per_query
            )

    def _best_among(
        self, entries: np.ndarray, queries: np.ndarray, k_per_query: np.ndarray
    ) -> Iterator[Matches]:
        is_unpacked = isinstance(self.entries, np.ndarray)
        entry_matrix = (
            self.entries[entries]
            if is_unpacked
            else to_matrix(self.entries.take(entries))
        )
        is_candidate = _first_duplicates_mask(entry_matrix, k_per_query.max())
        entries = entries[is_candidate]
        entry_matrix = entry_matrix[is_candidate].astype(np.float64)
        entry_sq_norms = np.einsum("ij,ij->i", entry_matrix, entry_matrix)
        kth_per_query = np.minimum(k_per_query, len(entries)) - 1
        batch_size = max(1, _MATRIX_CELLS // max(entry_matrix.shape))
        for start in range(0, len(queries), batch_size):
            query_rows = queries[start : start + batch_size]
            kth = kth_per_query[start : start + batch_size]
            query_matrix = self.queries[query_rows].astype(np.float64)
            costs, error_bound = self._costs(query_matrix, entry_matrix, entry_sq_norms)
            cutoff = np.partition(costs, np.unique(kth), axis=1)[
                np.arange(len(query_rows)), kth
            ]
            # Invalid pairs have NaN costs and sort last, so a NaN cutoff keeps all valid pairs.
            i, j = np.nonzero(
                costs <= np.nan_to_num(cutoff + error_bound, nan=np.inf)[:, None]
            )
            exact_costs = (
                _distances(query_matrix, entry_matrix, i, j)
                if self.metric == "euclidean"
                else costs[i, j]
            )
            top_k = np.lexsort((exact_costs, i))[
                np.arange(len(i)) - np.searchsorted(i, i) <= kth[i]
            ]
            yield query_rows[i[top_k]], entries[j[top_k]], exact_costs[top_k]

    def _costs(
        self,
        query_matrix: np.ndarray,
        entry_matrix: np.ndarray,
        entry_sq_norms: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray | float]:
        """Return the pairwise costs and a per-query bound on their floating-point error."""
        products = query_matrix @ entry_matrix.T
        query_sq_norms = np.einsum("ij,ij->i", query_matrix, query_matrix)
        if self.metric == "euclidean":
            max_sq_norm = np.max(
                entry_sq_norms, where=np.isfinite(entry_sq_norms), initial=0
            )
            error_bound = (
                4
                * entry_matrix.shape[1]
                * np.finfo(np.float64).eps
                * (query_sq_norms + max_sq_norm)
            )
            return entry_sq_norms - 2 * products, error_bound
        if self.metric == "cosine":
            with np.errstate(invalid="ignore"):
                products /= np.outer(np.sqrt(query_sq_norms), np.sqrt(entry_sq_norms))
        return -np.trunc(products * 1e9 + np.copysign(0.5, products)) / 1e9, 0.0


def _first_duplicates_mask(vectors: np.ndarray, k: int) -> list[bool]:
    """Flag the first ``k`` copies of each vector; later duplicates always lose the tie-break."""
    counts, mask = Counter(), []
    for vector_bytes in map(np.ndarray.tobytes, vectors):
        counts[vector_bytes] += 1
        mask.append(counts[vector_bytes] <= k)
    return mask


def _distances(
    query_matrix: np.ndarray, entry_matrix: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances by subtraction so identical vectors tie exactly across tasks."""
    distances = np.empty(len(i))
    batch_size = max(1, (1 << 17) // entry_matrix.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        diffs = query_matrix[i[batch]] - entry_matrix[j[batch]]
        distances[batch] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    return distances
