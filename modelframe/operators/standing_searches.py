"""Saved searches whose stored results are refreshed incrementally as the index changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.vectors import fingerprint
from modelframe.operators.vector_index import VectorIndex
from modelframe.operators.vector_search import VectorTable, nearest
from modelframe.plans.ordering import top_n_per_group
from modelframe.plans.workspace import materialize
from modelframe.sources.keyed import COMMIT_COLUMN, DELETED_COLUMN
from modelframe.sources.store import Store


def refresh_results(
    index: VectorIndex, queries: VectorTable, count: int, path: str
) -> DataFrame:
    """Refresh the ``results`` table at ``path`` to the current index version and return it.

    Normally only entries changed since the last refresh are searched, and the matches are merged
    with the stored results. A query needs a full index search only if it is new or modified, or
    if an entry in its results was updated or deleted, since the next best entry may replace it.
    """
    store = Store(index.store.spark, path)
    queries = queries.keeping().sound()
    sequence_cols = [index.spec.sequence_column] if index.spec.sequence_column else []
    query_hash = fingerprint(queries.vector, F.lit(count)).alias("settings")
    current_queries = queries.rows.select(queries.key, query_hash)

    def search_full_index(query_table: VectorTable) -> DataFrame:
        return nearest(index.entries().keeping(*sequence_cols), query_table, count)

    if store.properties.get("index") != index.identity:
        results = search_full_index(queries)
    else:
        key = index.spec.primary_key
        previous_results = store.read("results").join(
            current_queries, queries.key, "left_semi"
        )
        changes = index.table.read_with_tombstones().filter(
            F.col(COMMIT_COLUMN) > store.properties["index_version"]
        )
        stale_keys = materialize(
            previous_results.join(changes, key, "left_semi")
            .select(queries.key)
            .union(current_queries.subtract(store.read("asked")).select(queries.key))
            .distinct()
        )
        upserts = index.spec.vectors(changes.filter(~F.col(DELETED_COLUMN))).keeping(
            *sequence_cols
        )
        merged = previous_results.unionByName(nearest(upserts, queries, count))
        results = top_n_per_group(
            merged.join(stale_keys, queries.key, "left_anti"),
            [queries.key],
            ["distance", key],
            count,
        )
        if not stale_keys.isEmpty():
            stale_queries = queries.with_rows(
                queries.rows.join(stale_keys, queries.key, "left_semi")
            )
            results = results.unionByName(search_full_index(stale_queries))
    stored_results = store.replace("results", results)
    store.replace("asked", current_queries)
    store.properties.update(index=index.identity, index_version=index.version)
    store.commit()
    return stored_results
