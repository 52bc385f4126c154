"""Similarity joins for query sets as large as the index, and approximate search evaluation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.functions.vectors import fingerprint
from modelframe.operators.cell_search import (
    RECALL,
    calibrate_probes,
    search_cells,
    adaptive_search,
)
from modelframe.operators.cells import CELL, CLOSEST, CellSettings, train_cells
from modelframe.operators.vector_search import VectorTable, nearest
from modelframe.plans.blocks import SCOPES
from modelframe.plans.joins import LookupTable
from modelframe.plans.ordering import top_n_per_group
from modelframe.plans.workspace import materialize

# Split cells into hash buckets so that a small scan budget can still cover part of a large cell.
_PARTS_PER_CELL = 8


def similarity_join(
    entries: VectorTable,
    queries: VectorTable,
    count: int,
    recall: float = RECALL,
    settings: CellSettings | None = None,
) -> DataFrame:
    """Return each query with ``neighbors``, its approximate top ``count`` entries, nearest first.

    Each neighbor holds its distance and the entry's other columns. Both sides are packed and
    shuffled by groups of nearby cells; neither is broadcast. Query vectors are deduplicated
    before the search. Among duplicate entry vectors only the ``count`` lowest keys are kept,
    since the others can never be returned.
    """
    entries = entries.packed()
    hashed = entries.rows.withColumn("_content", fingerprint(entries.vector))
    candidates = top_n_per_group(hashed, ["_content"], [entries.key], count).drop(
        "_content", "rank"
    )
    candidate_table = entries.with_rows(candidates).materialized()
    centroids, means = train_cells(candidate_table, settings or CellSettings())
    assigned = centroids.assign(candidate_table).materialized()
    probes = calibrate_probes(assigned, assigned.rows.count(), means, count, recall)

    query_df = queries.rows.withColumn("_content", fingerprint(queries.vector))
    packed = (
        VectorTable(query_df, "_content", queries.vector, queries.dimension)
        .keeping()
        .packed()
    )
    deduped = packed.with_rows(packed.rows.dropDuplicates(["_content"]))
    matches = adaptive_search(
        assigned, means, probes, deduped, count, recall, many_queries=True
    )
    return (
        LookupTable(matches, "_content")
        .attach(query_df.drop(queries.vector))
        .drop("_content")
    )


def neighbor_graph(
    table: VectorTable, count: int, settings: CellSettings | None = None
) -> DataFrame:
    """Build an approximate k-NN graph with up to ``count`` neighbors per row and no self-edges.

    The result has the key, rank, neighbor_id and distance.
    """
    table, key = table.keeping().packed().materialized(), table.key
    neighbors = F.filter("neighbors", lambda neighbor: neighbor[key] != F.col(key))
    return (
        similarity_join(table, table, count + 1, settings=settings)
        .select(
            key, F.posexplode(F.slice(neighbors, 1, count)).alias("place", "neighbor")
        )
        .select(
            key,
            (F.col("place") + 1).alias("rank"),
            F.col("neighbor")[key].alias("neighbor_id"),
            "neighbor.distance",
        )
    )


def recall_by_budget(
    entries: VectorTable,
    queries: VectorTable,
    count: int,
    percentages: Sequence[int],
    settings: CellSettings | None = None,
) -> DataFrame:
    """Measure recall when a search may scan only a given percentage of the index.

    Returns one row per ``budget_pct``, with wanted, hits and recall. A hit is a result no farther
    than the query's exact ``count``-th nearest neighbor. A larger budget scans a superset of the
    cells scanned by a smaller one.
    """
    entries = entries.keeping().materialized()
    queries = queries.keeping().sound().materialized()
    centroids, means = train_cells(entries, settings or CellSettings())
    bucket = F.col(CELL) * _PARTS_PER_CELL + F.pmod(
        F.hash(entries.key), F.lit(_PARTS_PER_CELL)
    )
    index = entries.with_rows(
        centroids.assign(entries).rows.withColumn(CELL, bucket)
    ).materialized()
    size = index.rows.count()
    buckets = index.rows.groupBy(F.col(CELL).alias("part")).count()
    buckets = materialize(
        buckets.withColumn(CELL, F.floor(F.col("part") / _PARTS_PER_CELL))
    )

    ranked_cells = means.with_closest(queries, means.count).select(
        queries.key, F.posexplode(CLOSEST).alias("place", CELL)
    )
    rows_scanned = F.sum("count").over(
        Window.partitionBy(queries.key).orderBy("place", "part")
    )
    budgets = [
        F.struct(
            F.lit(pct).alias("budget_pct"),
            F.lit(math.ceil(size * pct / 100)).alias("budget"),
        )
        for pct in percentages
    ]
    trials = (
        LookupTable(buckets, CELL)
        .attach(ranked_cells, "inner")
        .withColumn("spent", rows_scanned)
        .select("*", F.inline(F.array(*budgets)))
        .filter("spent <= budget")
        .groupBy(queries.key, "budget_pct")
        .agg(F.collect_list("part").alias(SCOPES))
        .join(queries.rows, queries.key)
        .select(
            F.struct(queries.key, "budget_pct").alias("trial"), queries.vector, SCOPES
        )
    )
    trial_queries = VectorTable(
        trials, "trial", queries.vector, queries.dimension
    ).materialized()
    matches = search_cells(index, trial_queries, count).select("trial.*", "distance")
    ground_truth = nearest(entries, queries, count).groupBy(queries.key)
    hits = matches.join(
        ground_truth.agg(F.max("distance").alias("reach")), queries.key
    ).filter(F.col("distance") <= F.col("reach"))
    expected_count = F.lit(queries.rows.count() * min(count, size)).cast("long")

    def build_recall_metrics(pct: int) -> Column:
        hit_count = F.count_if(F.col("budget_pct") == pct)
        return F.struct(
            F.lit(pct).alias("budget_pct"),
            expected_count.alias("wanted"),
            hit_count.alias("hits"),
            F.try_divide(hit_count, expected_count).alias("recall"),
        )

    metrics = hits.agg(
        F.array(*map(build_recall_metrics, percentages)).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes"))
