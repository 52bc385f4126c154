"""Cluster rows with near-duplicate embeddings.

Identical vectors are deduplicated first. The distinct vectors are self-joined on the spherical-cap
filters they pass, and each candidate pair is verified by cosine similarity in double precision.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.llm.cap_filters import cap_filters, l2_normalize
from modelframe.llm.components import connected_components, find_component_roots
from modelframe.llm.ragged import segment_ids, run_offsets
from modelframe.llm.rows import attach, id_from_key, row_key
from modelframe.llm.tiles import (
    FIRST,
    ONLY,
    SECOND,
    assign_block,
    block_count,
    replicate_to_tiles,
    map_tiles,
    find_shared_cells,
)
from modelframe.plans.joins import LookupTable
from modelframe.plans.matrices import to_matrix
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, ship_package

_DECODE_BATCH_SIZE = 1024


def group_near_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    *,
    recall: float = 0.999,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by linking pairs whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the row's neighbour count), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (true for rows with that id). Pairs below the threshold are never
    linked. A pair at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability.

    Rows are compared only if their vectors have the same dimension and, when ``within`` is set,
    they have equal non-null values in that column. Vectors that are null, empty or zero, or that
    contain a null, NaN or infinity, are never linked. Links are counted in ``block_rows`` by
    ``block_rows`` tiles, so the full edge list is never materialized.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    ship_package(df.sparkSession)
    key = row_key(id_column, vector, *filter(None, [within]))
    embedding = F.col(vector)
    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_rows = repartition_if_small(df).filter(
        scope.isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    valid_rows = valid_rows.select(
        key.alias("key"),
        F.xxhash64(scope, embedding).alias("high"),
        F.xxhash64(embedding, scope, F.lit(1)).alias("low"),
        F.xxhash64(scope, F.size(embedding)).alias("scope"),
        embedding.alias("vector"),
    )
    distinct_vectors = materialize(
        valid_rows.groupBy("high", "low", "scope").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    links = _links(distinct_vectors, threshold, recall, block_rows, seed)
    roots = connected_components(links.filter("key != root").select("key", "root"))
    results = (
        distinct_vectors.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(roots, "key", "left")
        .select(
            "high",
            "low",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            id_from_key(F.coalesce("root", "key")).alias("component_id"),
        )
    )
    component_lookup = LookupTable(
        materialize(results.filter("n_links > 0")), "high", "low"
    )
    components_by_key = component_lookup.attach(
        valid_rows.select("key", "high", "low").distinct(), "inner"
    )
    row_id = F.col(id_column).cast("long")
    return (
        attach(df, key, materialize(components_by_key.drop("high", "low")))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", row_id))
        .withColumn("kept", row_id.eqNullSafe(F.col("component_id")))
    )


def _links(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Return the neighbour count (``links``) and local component ``root`` per vector and tile."""
    settings = distinct_vectors.count(), threshold, recall, seed
    cell_assignments = repartition_if_small(
        distinct_vectors.select("key", "scope", "vector")
    ).mapInArrow(partial(_decode, settings=settings), "key binary, cell long")
    cells = (
        find_shared_cells(materialize(cell_assignments))
        .groupBy("key")
        .agg(F.collect_list(F.struct("cell", "size")).alias("cells"))
    )
    members = distinct_vectors.join(cells.hint("merge"), "key").select(
        "key",
        "copies",
        "vector",
        F.col("cells.cell").alias("all_cells"),
        F.inline("cells"),
    )
    n_blocks = block_count(F.col("size"), block_rows)
    tiles = replicate_to_tiles(
        members, assign_block(n_blocks), F.sequence(F.lit(0), n_blocks - 1)
    )
    compare = partial(_compare_tiles, threshold=threshold)
    return materialize(map_tiles(tiles, compare, "key binary, root binary, links long"))


def _decode(
    batches: Iterator[pa.RecordBatch], settings: tuple
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            same_dim_rows = batch.filter(dimensions == dimension)
            filters = cap_filters(dimension, *settings)
            for start in range(0, len(same_dim_rows), _DECODE_BATCH_SIZE):
                chunk = same_dim_rows[start : start + _DECODE_BATCH_SIZE]
                row, filter_id = filters.passed(
                    l2_normalize(to_matrix(chunk["vector"]).astype(np.float64))
                )
                cell = filter_id ^ chunk["scope"].to_numpy()[row]
                yield pa.record_batch({"key": chunk["key"].take(row), "cell": cell})


def _compare_tiles(batch: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    link_counts = np.zeros(len(batch), np.int64)
    root = np.arange(len(batch))
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
        tile = batch[start:end]
        left, right = _find_tile_pairs(tile, threshold)
        copies = tile["copies"].to_numpy()
        np.add.at(
            link_counts, start + np.append(left, right), copies[np.append(right, left)]
        )
        root[start:end] = start + find_component_roots(len(tile), left, right)
    result = {
        "key": batch["key"],
        "root": batch["key"].take(root),
        "links": link_counts,
    }
    yield pa.record_batch(result).filter(link_counts > 0)


def _find_tile_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's similar pairs that share no earlier cell, to avoid double counting."""
    side = tile["side"].to_numpy()
    rows = np.flatnonzero(side != SECOND)
    columns = np.flatnonzero(side != FIRST)
    vectors = l2_normalize(to_matrix(tile["vector"]).astype(np.float64))
    is_match = vectors[rows] @ vectors[columns].T >= threshold
    if side[0] == ONLY:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        cells = tile["all_cells"].flatten().to_numpy()
        is_earlier = cells < tile["cell"][0].as_py()
        earlier_cells, cell_idx = np.unique(cells[is_earlier], return_inverse=True)
        membership = np.zeros((len(tile), len(earlier_cells)), np.float32)
        membership[
            segment_ids(pc.list_value_length(tile["all_cells"]).to_numpy())[is_earlier],
            cell_idx,
        ] = 1
        is_match &= membership[rows] @ membership[columns].T == 0
    left, right = np.nonzero(is_match)
    return rows[left], columns[right]
