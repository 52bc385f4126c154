"""Connected components of a graph whose nodes are row keys."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.plans.joins import salted_join
from modelframe.plans.workspace import materialize, ship_package

LINKS_SCHEMA = "key binary, root binary"


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return ``(key, root)`` for each non-root node; the root is its component's smallest node.

    ``edges`` must be materialized, with one column per endpoint. Each task contracts its edges
    into stars. Pointer jumping, repartitioning by node and contraction then repeat until the
    whole graph is a star forest. Edges are partitioned by their larger endpoint, which avoids
    skew on the root of a large component.
    """
    ship_package(edges.sparkSession)
    contract = partial(_contract_edges, limit=2 * edges_per_task)
    n_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    forest = materialize(
        edges.toDF("key", "root")
        .coalesce(n_partitions)
        .mapInArrow(contract, LINKS_SCHEMA)
    )
    while not _is_star_forest(forest):
        parents = forest.groupBy("key").agg(F.min("root")).toDF("root", "above")
        with_grandparents = salted_join(forest, parents, ["root"], "left")
        forest = materialize(
            with_grandparents.select("key", F.coalesce("above", "root").alias("root"))
            .repartition(n_partitions, "key")
            .sortWithinPartitions("key")
            .mapInArrow(contract, LINKS_SCHEMA)
        )
    return forest


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``(left, right)``."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return root


def dense_ranks(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    return pc.rank(keys, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a parent."""
    endpoints = forest.select(F.posexplode(F.array("key", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("uses")
    )
    return degrees.filter("end = 0 AND uses > 1").count() == 0


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_forest(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_forest(pa.concat_batches(buffer))


def _to_star_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns)
    node_ids = dense_ranks(endpoints)
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    root = find_component_roots(
        len(nodes), node_ids[: len(edges)], node_ids[len(edges) :]
    )
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"key": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )
