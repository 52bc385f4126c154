"""K-means clustering of vectors into the cells of an inverted file (IVF) index.

Centres are stored in a DataFrame, so their number is unbounded. Cells are grouped into regions
for a two-level search: a vector is compared with the region centres first, then only with the
cell centres in its nearest regions. A single region is used up to about 16 million vectors.
"""

import math
import warnings
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.operators.vector_search import VectorTable, nearest
from modelframe.plans.blocks import SCOPE, SCOPES
from modelframe.plans.joins import LookupTable
from modelframe.plans.matrices import to_list_array, to_matrix
from modelframe.plans.ordering import with_position
from modelframe.plans.workspace import (
    materialize,
    prepare_workers,
    materialize_if_nondeterministic,
)

CELL = "cell"
CLOSEST = "_closest"

_CENTRES_SCHEMA = f"{CELL} int, region int, centre array<double>"
_SUMS_SCHEMA = f"{CELL} int, size long, total array<double>"

_SAMPLE_PER_CENTRE = 64
_CENTRES_PER_TASK = 512
_SAMPLE_PASSES = 25
_SEED_DIMENSIONS = 128
_MIN_REGIONS = 4
_SUMS_PER_TASK = 4096
_SLICE_ROWS = 1024


@dataclass(frozen=True)
class CellSettings:
    """Settings for clustering an index of n vectors into cells.

    There are at most ceil(sqrt(n)) cells, or more if those would exceed ``cell_rows`` each, which
    bounds the cost of probing a cell. Training converges when the fraction of vectors that would
    be reassigned is at most ``tolerance``; otherwise it stops with a warning at ``max_passes``.
    """

    cell_rows: int = 8192
    cells_per_region: int = 4096
    tolerance: float = 0.02
    max_passes: int = 50


@dataclass(frozen=True)
class Centres:
    """Centres of ``count`` cells. ``table`` holds each cell's zero-based ID, region and centre."""

    table: DataFrame
    count: int
    regions: np.ndarray

    def with_closest(self, vectors: VectorTable, k: int) -> DataFrame:
        """Add ``CLOSEST``, the ``k`` nearest cells sorted by distance; null for a null vector."""
        if len(self.regions) == 1:
            return vectors.rows.withColumn(
                CLOSEST, _closest(vectors.vector, self._all, k)
            )
        df = materialize_if_nondeterministic(vectors.rows)
        num_probes = max(
            _MIN_REGIONS, math.ceil(2 * k * len(self.regions) / self.count)
        )
        queries = df.select(
            F.col(vectors.key).alias("_asker"),
            F.col(vectors.vector).alias("_at"),
            _closest(vectors.vector, self._regions, num_probes).alias(SCOPES),
        )
        centres = self.table.select(CELL, F.col("region").alias(SCOPE), "centre")
        matches = nearest(
            VectorTable(centres, CELL, "centre", vectors.dimension),
            VectorTable(queries, "_asker", "_at", vectors.dimension),
            k,
            expect_small="entries",
        )
        ranked_cells = F.sort_array(F.collect_list(F.struct("rank", CELL)))[CELL]
        closest_cells = (
            matches.groupBy("_asker").agg(ranked_cells).toDF(vectors.key, CLOSEST)
        )
        return df.join(closest_cells.hint("merge"), vectors.key, "left")

    def assign(self, vectors: VectorTable) -> VectorTable:
        """Set ``CELL`` to the nearest cell; null for a null vector."""
        df = self.with_closest(vectors, 1)
        return vectors.with_rows(df.withColumn(CELL, F.get(CLOSEST, 0)).drop(CLOSEST))

    def with_distance(self, vectors: VectorTable) -> DataFrame:
        """Add the Euclidean ``distance`` from each vector to the centre of its ``CELL``."""
        sq_diffs = F.zip_with(vectors.vector, "centre", lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x))
        joined = LookupTable(self.table.select(CELL, "centre"), CELL).attach(
            vectors.rows
        )
        return joined.withColumn("distance", distance).drop("centre")

    def tour(self) -> list[int]:
        """Return all cell IDs, grouped by region and ordered to keep nearby cells together."""

        def order_cells(region: pa.Table) -> pa.Table:
            region = region.sort_by(CELL)
            ordered = region.drop_columns("centre").take(
                _prim_order(to_matrix(region["centre"]))
            )
            return ordered.append_column("place", pa.array(np.arange(len(region))))

        prepare_workers(self.table.sparkSession)
        regions = self.table.select(CELL, "region", "centre").groupBy("region")
        ranks = regions.applyInArrow(
            order_cells, f"{CELL} int, region int, place long"
        ).toArrow()
        return ranks.sort_by([("region", "ascending"), ("place", "ascending")])[
            CELL
        ].to_pylist()

    @cached_property
    def _all(self) -> Broadcast:
        """Broadcast all centres of a single-region index (at most ``cells_per_region``)."""
        return self._share(to_matrix(self.table.toArrow().sort_by(CELL)["centre"]))

    @cached_property
    def _regions(self) -> Broadcast:
        return self._share(self.regions)

    def _share(self, matrix: np.ndarray) -> Broadcast:
        prepare_workers(self.table.sparkSession)
        return self.table.sparkSession.sparkContext.broadcast(matrix)


def train_cells(
    vectors: VectorTable, settings: CellSettings
) -> tuple[Centres, Centres]:
    """Run k-means and return the centres used to ``assign`` the vectors, and the cell means.

    Executors train each region's centres on a sample. The centres are then refined in passes
    over all vectors until convergence, so ``vectors`` should be materialized.
    """
    spark = vectors.rows.sparkSession
    vectors = vectors.keeping()
    prepare_workers(spark)
    num_rows = vectors.rows.count()
    if not num_rows:
        origin = F.array_repeat(F.lit(0.0), vectors.dimension)
        table = (
            spark.range(1)
            .select(F.lit(0), F.lit(0), origin)
            .toDF(CELL, "region", "centre")
        )
        return (Centres(table, 1, np.zeros((1, vectors.dimension))),) * 2
    num_cells = max(
        math.ceil(math.sqrt(num_rows)), math.ceil(num_rows / settings.cell_rows)
    )
    regions = _train_regions(
        vectors, num_rows, math.ceil(num_cells / settings.cells_per_region)
    )
    centres = _train_centres(vectors, num_rows, num_cells, regions)
    passes = 0
    while True:
        centres, means = _compute_cell_means(vectors, centres)
        assigned = centres.assign(vectors)
        is_unchanged = F.col(CELL) == F.get(CLOSEST, 0)
        change_rate = (
            means.with_closest(assigned, 1).filter(~is_unchanged).count() / num_rows
        )
        if change_rate <= settings.tolerance:
            return centres, means
        if (passes := passes + 1) >= settings.max_passes:
            warnings.warn(
                f"{change_rate:.0%} of the vectors are unsettled; raise max_passes",
                stacklevel=2,
            )
            return centres, means
        centres = means


def drawn(vectors: VectorTable, num_rows: int, n: int) -> DataFrame:
    """Sample about ``n`` of ``num_rows`` rows by key hash, independently of partitioning."""
    return vectors.rows.filter(
        F.pmod(F.xxhash64(vectors.key), F.lit(max(num_rows, 1))) < n
    )


def _train_regions(vectors: VectorTable, num_rows: int, num_regions: int) -> np.ndarray:
    if num_regions == 1:
        return np.zeros((1, vectors.dimension))
    # Import lazily: every Python worker loads this module, and MLlib is slow to import.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    sample = drawn(vectors, num_rows, _SAMPLE_PER_CENTRE * num_regions)
    num_partitions = math.ceil(num_regions / _SAMPLE_PER_CENTRE)
    ordered = sample.repartition(num_partitions, vectors.key).sortWithinPartitions(
        vectors.key
    )
    unpacked = vectors.with_rows(ordered).unpacked().rows
    features = materialize(
        unpacked.select(array_to_vector(vectors.vector).alias("features"))
    )
    return np.array(KMeans(k=num_regions, seed=0).fit(features).clusterCenters())


def _train_centres(
    vectors: VectorTable, num_rows: int, k: int, regions: np.ndarray
) -> Centres:
    """Train centres per region, in proportion to its size. Large regions are split into shards."""
    spark = vectors.rows.sparkSession
    sample = drawn(vectors, num_rows, _SAMPLE_PER_CENTRE * k).toDF("key", "vector")
    if len(regions) == 1:
        sample, quotas = sample.withColumn("region", F.lit(0)), {0: k}
    else:
        region = _closest("vector", spark.sparkContext.broadcast(regions), 1)[0]
        sample = materialize(sample.withColumn("region", region))
        counts = dict(sorted(sample.groupBy("region").count().collect()))
        remaining = k - len(counts)
        total = sum(counts.values())
        quotas = {
            region_id: 1 + remaining * count // total
            for region_id, count in counts.items()
        }
    shard_counts = [
        math.ceil(quotas.get(i, 0) / _CENTRES_PER_TASK) for i in range(len(regions))
    ]
    shard_id = F.pmod(F.hash("key"), F.get(F.lit(shard_counts), "region"))
    nonempty = list(quotas)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        region_id = first_batch["region"][0].as_py()
        matrices = (
            to_matrix(batch["vector"]) for batch in chain([first_batch], batches)
        )
        centres = _k_means(
            _Sample(matrices), quotas[region_id] // shard_counts[region_id]
        )
        cells = np.arange(len(centres))
        region = np.full(len(centres), nonempty.index(region_id))
        columns = [
            cells.astype(np.int32),
            region.astype(np.int32),
            to_list_array(centres),
        ]
        yield pa.record_batch(columns, [CELL, "region", "centre"])

    shards = sample.withColumn("part", shard_id).groupBy("region", "part")
    table = materialize(shards.applyInArrow(train_shard, _CENTRES_SCHEMA))
    table, num_cells = (
        _renumber_cells(table) if sum(shard_counts) > 1 else (table, table.count())
    )
    return Centres(table, num_cells, regions[nonempty])


def _compute_cell_means(
    vectors: VectorTable, centres: Centres
) -> tuple[Centres, Centres]:
    """Return the centres of the non-empty cells and the means of their assigned vectors."""
    assigned = centres.assign(vectors).rows.select(
        CELL, F.lit(1).cast("long"), vectors.vector
    )
    partial_sums = assigned.mapInArrow(
        partial(_sum_by_cell, most=_SUMS_PER_TASK), _SUMS_SCHEMA
    )
    sums = partial_sums.repartition(CELL).mapInArrow(_sum_by_cell, _SUMS_SCHEMA)
    mean = F.transform("total", lambda total: total / F.col("size")).alias("mean")
    table = materialize(centres.table.join(sums.select(CELL, mean), CELL))
    num_cells = table.count()
    if num_cells < centres.count:
        table, _ = _renumber_cells(table)
    tables = (
        table.select(CELL, "region", F.col(name).alias("centre"))
        for name in ("centre", "mean")
    )
    return tuple(Centres(df, num_cells, centres.regions) for df in tables)


def _renumber_cells(table: DataFrame) -> tuple[DataFrame, int]:
    numbered, num_cells = with_position(table, "region", "centre")
    return (
        numbered.withColumn(CELL, F.col("position").cast("int")).drop("position"),
        num_cells,
    )


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch], most: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Sum counts and vectors by cell, flushing when more than ``most`` cells are buffered."""
    sizes, totals = Counter(), {}

    def flush() -> pa.RecordBatch:
        cells = list(sizes)
        size, total = (
            np.array([sums.pop(cell) for cell in cells]) for sums in (sizes, totals)
        )
        return pa.record_batch(
            {CELL: np.int32(cells), "size": size, "total": to_list_array(total)}
        )

    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            cells, counts, vectors = batch[start : start + _SLICE_ROWS].columns
            rows = zip(
                cells.to_pylist(), counts.to_pylist(), to_matrix(vectors), strict=True
            )
            for cell, count, vector in rows:
                if cell not in totals:
                    totals[cell] = np.zeros(len(vector))
                totals[cell] += vector
                sizes[cell] += count
            if len(sizes) > most:
                yield flush()
    if sizes:
        yield flush()


def _prim_order(centres: np.ndarray) -> list[int]:
    """Return centre indices in the visit order of Prim's algorithm, keeping clusters together."""
    points = centres - centres.mean(axis=0)
    if points.shape[1] > _SEED_DIMENSIONS:
        shape = points.shape[1], _SEED_DIMENSIONS
        points = points @ np.random.default_rng(0).standard_normal(shape)
    sq_norms = np.square(points).sum(axis=1)
    dists = np.full(len(points), np.inf)
    order, unvisited = [0], np.arange(1, len(points))
    while len(unvisited):
        dists = np.minimum(
            dists, sq_norms + sq_norms[order[-1]] - 2 * (points @ points[order[-1]])
        )
        order.append(unvisited[dists[unvisited].argmin()])
        unvisited = unvisited[unvisited != order[-1]]
    return order


class _Sample:
    """Deduplicated vectors in deterministic order, stored once and upcast to float64 in chunks."""

    def __init__(self, matrices: Iterable[np.ndarray]):
        unique_rows = set()
        for matrix in matrices:
            self.kind = matrix.dtype
            self.dimension = matrix.shape[1]
            unique_rows.update((row + 0.0).tobytes() for row in matrix)
        self.rows = np.array(sorted(unique_rows), dtype=object)

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        values = np.frombuffer(b"".join(self.rows[indices]), self.kind)
        return values.reshape(-1, self.dimension).astype(np.float64)

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return np.concatenate(list(map(func, self._slices(np.arange(len(self.rows))))))

    def mean(self, indices: np.ndarray) -> np.ndarray:
        return sum(chunk.sum(axis=0) for chunk in self._slices(indices)) / len(indices)

    def closest(self, centres: np.ndarray) -> np.ndarray:
        return self.map(lambda chunk: _gaps(chunk, centres).argmin(axis=1))

    def _slices(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(indices), _SLICE_ROWS):
            yield self.take(indices[start : start + _SLICE_ROWS])


def _k_means(sample: _Sample, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on a bounded sample and return up to ``k`` centres."""
    centres, labels = sample.take(_init_centres(sample, k)), None
    for _ in range(_SAMPLE_PASSES):
        previous_labels, labels = labels, sample.closest(centres)
        if np.array_equal(previous_labels, labels):
            break
        clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
        centres = np.array(list(map(sample.mean, clusters)))
    return centres


def _init_centres(sample: _Sample, k: int) -> list[int]:
    """Pick seeds by greedy k-means++ (Arthur and Vassilvitskii, 2007) on a random projection."""
    rng = np.random.default_rng(0)
    mean = sample.mean(np.arange(len(sample.rows)))
    if sample.dimension > _SEED_DIMENSIONS:
        projection = rng.standard_normal((sample.dimension, _SEED_DIMENSIONS))
        points = sample.map(lambda chunk: (chunk - mean) @ projection)
    else:
        points = sample.map(lambda chunk: chunk - mean)
    sq_norms = np.square(points).sum(axis=1)
    seed_indices = [0]
    min_dists = np.square(points - points[0]).sum(axis=1)
    while len(seed_indices) < k and min_dists.sum() > 0:
        trials = rng.choice(len(points), 6, p=min_dists / min_dists.sum())
        dists = np.clip(
            sq_norms[:, None] + _gaps(points, points[trials]), 0, min_dists[:, None]
        )
        best = dists.sum(axis=0).argmin()
        seed_indices.append(trials[best])
        min_dists = dists[:, best]
        min_dists[seed_indices[-1]] = 0
    return seed_indices


def _closest(vector_col: str, centres: Broadcast, k: int) -> Column:
    """Return the indices of the ``k`` nearest centres, nearest first; null for a null vector."""

    def rank_centres(vectors: pa.Array) -> np.ndarray:
        dists = _gaps(to_matrix(vectors).astype(np.float64), centres.value)
        if k == 1:
            return dists.argmin(axis=1, keepdims=True)
        return dists.argsort(kind="stable")[:, :k]

    @F.arrow_udf("array<int>")
    def closest_centres(vectors: pa.Array) -> pa.Array:
        valid = vectors.drop_null()
        ranked = [
            rank_centres(valid[i : i + 1024]).astype(np.int32)
            for i in range(0, len(valid), 1024)
        ]
        matrix = np.concatenate(ranked) if ranked else np.zeros((0, 1), np.int32)
        return to_list_array(matrix, vectors.is_valid().to_numpy(zero_copy_only=False))

    return closest_centres.asNondeterministic()(vector_col)


def _gaps(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres, minus each vector's squared norm."""
    return np.einsum("ij,ij->i", centres, centres) - 2 * (vectors @ centres.T)
