"""Approximate nearest neighbor search over the cells closest to each query.

This is the inverted file (IVF) index of Jégou et al. (2011) without compression: distances are
exact, and only cell selection is approximate. Each query probes more cells until it converges.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.operators.cells import CELL, CLOSEST, Centres, drawn
from modelframe.operators.vector_search import VectorTable, nearest
from modelframe.plans.blocks import SCOPE, SCOPES
from modelframe.plans.workspace import materialize

RECALL = 0.98

_CALIBRATION_QUERIES = 200
_CALIBRATION_CELLS = 1024
_MIN_PROBES = 8
_PROBE_GROWTH_FACTOR = 4
_MAX_PUSHDOWN_CELLS = 4096


def calibrate_probes(
    entries: VectorTable,
    num_entries: int,
    centroids: Centres,
    k: int = 10,
    recall: float = RECALL,
) -> int:
    """Estimate how many cells to probe initially to reach ``recall`` on the top ``k`` neighbors.

    Runs one exact search, using a small sample of the entries as calibration queries.
    """
    sample_df = drawn(entries, num_entries, _CALIBRATION_QUERIES).select(
        entries.key, entries.vector
    )
    queries = VectorTable(
        sample_df.toDF("_trial", "_at"), "_trial", "_at", entries.dimension
    )
    max_probes = min(centroids.count, _CALIBRATION_CELLS)
    routed_queries = queries.with_rows(centroids.with_closest(queries, max_probes))
    matches_df = nearest(entries.keeping(CELL), routed_queries, k + 1)
    neighbors_df = matches_df.filter(F.col(entries.key) != F.col("_trial"))
    ranks = (
        neighbors_df.select(F.array_position(CLOSEST, F.col(CELL)))
        .toArrow()[0]
        .to_numpy()
    )
    if not len(ranks):
        return max_probes
    return int(
        np.quantile(np.where(ranks > 0, ranks, max_probes), recall, method="higher")
    )


def search_cells(
    entries: VectorTable,
    queries: VectorTable,
    k: int,
    many_queries: bool = False,
    cell_order: Sequence[int] | None = None,
) -> DataFrame:
    """Return the ``k`` nearest entries within the cells in each query's ``SCOPES``.

    A pushdown filter skips all other cells, unless ``many_queries`` is set or the queries probe
    thousands of cells. With ``cell_order``, large query sets are shuffled once per group of nearby
    cells instead of once per cell.
    """
    entries_df = entries.rows
    if not many_queries:
        cells_df = queries.rows.select(F.explode(SCOPES)).distinct()
        cell_ids = cells_df.limit(_MAX_PUSHDOWN_CELLS + 1).toArrow()[0].to_pylist()
        if len(cell_ids) <= _MAX_PUSHDOWN_CELLS:
            entries_df = entries_df.filter(
                f"{CELL} IN ({', '.join(map(str, sorted(cell_ids) or [-1]))})"
            )
    scoped_entries = entries.with_rows(entries_df.withColumnRenamed(CELL, SCOPE))
    small_side = None if many_queries else "queries"
    return nearest(
        scoped_entries, queries, k, expect_small=small_side, scope_order=cell_order
    )


def adaptive_search(
    entries: VectorTable,
    centroids: Centres,
    num_probes: int,
    queries: VectorTable,
    k: int,
    recall: float = RECALL,
    many_queries: bool = False,
) -> DataFrame:
    """Return each valid query with its ``neighbors`` (distance and entry), sorted by distance.

    Calibrating on the entries can underestimate the probe count, for example when they have
    near-duplicates. A query therefore converges only when at least ``recall * k`` results come from
    the nearer half of its probed cells. The remaining queries probe more cells. A query's result
    never depends on the other queries, and no query searches a cell twice.
    """
    entry_cols = [
        entries.key,
        *entries.rows.drop(entries.key, entries.vector, CELL).columns,
    ]
    entries = entries.with_rows(entries.rows.withColumn("_found_in", F.col(CELL)))
    hit = F.struct(F.struct("distance", *entry_cols).alias("entry"), "_found_in")
    state_df = queries.sound().rows.withColumn("_probed", F.array().cast("array<int>"))
    num_probes = max(num_probes, _MIN_PROBES)
    converged_dfs = []
    cell_order = centroids.tour() if many_queries else None
    while True:
        ranked_df = centroids.with_closest(queries.with_rows(state_df), num_probes)
        routed_df = materialize(
            ranked_df.withColumn(SCOPES, F.array_except(CLOSEST, "_probed"))
        )
        pending_queries = queries.with_rows(routed_df).keeping(SCOPES)
        matches_df = search_cells(entries, pending_queries, k, many_queries, cell_order)
        new_hits_df = matches_df.groupBy(queries.key).agg(
            F.collect_list(hit).alias("_new")
        )
        hits = F.concat(
            F.coalesce("_new", F.array()), *(["_hits"] if converged_dfs else [])
        )
        near_cells = F.slice(CLOSEST, 1, (num_probes + 1) // 2)
        num_near_hits = F.size(
            F.filter("_hits", lambda x: F.array_contains(near_cells, x["_found_in"]))
        )
        state_df = materialize(
            routed_df.join(new_hits_df.hint("merge"), queries.key, "left")
            .withColumn("_hits", F.slice(F.sort_array(hits), 1, k))
            .withColumn(
                "_open",
                (num_near_hits < recall * k) & F.lit(num_probes < centroids.count),
            )
            .withColumn("_probed", F.when(F.col("_open"), F.concat("_probed", SCOPES)))
            .withColumn(queries.vector, F.when(F.col("_open"), F.col(queries.vector)))
            .drop("_new", CLOSEST, SCOPES)
        )
        converged_dfs.append(state_df.filter("NOT _open"))
        state_df = state_df.filter("_open")
        if num_probes >= centroids.count or state_df.count() == 0:
            result_df = reduce(DataFrame.unionByName, converged_dfs).drop(
                queries.vector, "_open", "_probed"
            )
            return result_df.withColumn("neighbors", F.col("_hits.entry")).drop("_hits")
        num_probes *= _PROBE_GROWTH_FACTOR
        if 2 * num_probes > centroids.count:
            num_probes = centroids.count
