"""Streaming ingestion into a vector index.

The index keeps the highest sequence number per key, so replayed, duplicate and late records
need no additional state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from modelframe.models.embedding import Embedder
from modelframe.operators.index_sync import sync_changes
from modelframe.operators.standing_searches import refresh_results
from modelframe.operators.vector_index import VectorIndex
from modelframe.operators.vector_search import VectorTable
from modelframe.streaming.runner import Stream


def build_upsert_stream(records: DataFrame, index: VectorIndex) -> Stream:
    """Build a stream that upserts client-supplied records; the index quarantines invalid ones."""
    return _build_index_stream(
        index, records, lambda batch_df: index.reopened().upsert(batch_df)
    )


def build_sync_stream(
    changes: DataFrame,
    index: VectorIndex,
    text_column: str,
    model: Embedder,
    reuse_vectors: bool = False,
) -> Stream:
    """Build a stream that embeds text and applies inserts, updates and deletes to the index.

    The checkpoint tracks processed files, so a file is picked up regardless of arrival or event
    time. ``reuse_vectors`` avoids re-embedding unchanged text but reads the index's vectors.
    """

    def handle_batch(batch_df: DataFrame) -> None:
        sync_changes(index.reopened(), batch_df, text_column, model, reuse_vectors)

    return _build_index_stream(index, changes, handle_batch)


def build_search_stream(
    records: DataFrame, index: VectorIndex, queries: VectorTable, k: int, path: str
) -> Stream:
    """Upsert records and maintain each query's top ``k`` matches in ``results`` at ``path``."""

    def handle_batch(batch_df: DataFrame) -> None:
        current_index = index.reopened()
        current_index.upsert(batch_df)
        refresh_results(current_index, queries, k, path)

    return _build_index_stream(index, records, handle_batch, path)


def _build_index_stream(
    index: VectorIndex,
    source: DataFrame,
    handle_batch: Callable,
    path: str | None = None,
) -> Stream:
    """Build a stream with a per-index checkpoint, so a recreated index reprocesses all input."""
    return Stream(
        source,
        handle_batch,
        path or index.store.folder.path,
        f"progress-{index.identity}",
    )
