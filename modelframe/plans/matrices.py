"""NumPy helpers for Spark tasks: Arrow conversion and matrix aggregation over a DataFrame."""

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelframe.plans.sizing import get_broadcast_limit, get_task_count
from modelframe.plans.workspace import ship_package

_MATRIX_ROW_SCHEMA = "row bigint, values array<double>"

AddBatch = Callable[[np.ndarray, pa.RecordBatch], None]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length vectors, plain or packed, to the rows of a matrix."""
    if is_packed(vectors):
        return _unpack(vectors.to_pylist())
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def pack(vectors: pa.Array) -> pa.Array:
    """Losslessly compress non-null, equal-length vectors. Equal vectors yield identical bytes.

    Values are split into byte planes, since signs and exponents compress better than mantissas.
    """

    def compress_row(row: np.ndarray) -> bytes:
        row = row + 0.0
        compressor = zlib.compressobj(1, wbits=-15, strategy=zlib.Z_RLE)
        byte_planes = row.view(np.uint8).reshape(-1, row.itemsize).T.tobytes()
        return (
            bytes([row.itemsize])
            + compressor.compress(byte_planes)
            + compressor.flush()
        )

    return pa.array(map(compress_row, to_matrix(vectors)), pa.binary())


def is_packed(vectors: pa.Array | pa.ChunkedArray) -> bool:
    return vectors.type in (pa.binary(), pa.large_binary())


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, inserting a null wherever ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.append(0, np.cumsum(valid_mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def add_rows(total: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``total[row_indices]`` in place, accumulating over repeated indices."""
    if values.shape[1] <= 64:
        for col_index in range(values.shape[1]):
            total[:, col_index] += np.bincount(
                row_indices, values[:, col_index], len(total)
            )
    else:
        for row_index, row_values in zip(row_indices, values, strict=True):
            total[row_index] += row_values


def aggregate_matrix(
    df: DataFrame, add_batch: AddBatch, shape: tuple[int, int], dense: bool = False
) -> np.ndarray:
    """Sum a fixed-size matrix over ``df``; ``add_batch(total, batch)`` adds one batch in place.

    Each task emits only the non-zero rows of its partial sum. If the partial sums could be large
    in total, or are known to be ``dense``, they are first merged with a shuffle on row index, so
    the driver collects at most one matrix.
    """
    spark = df.sparkSession
    ship_package(spark)
    num_tasks = min(max(df.rdd.getNumPartitions(), 1), get_task_count(spark))
    sums_df = df.coalesce(num_tasks).mapInArrow(
        _make_partition_aggregator(add_batch, shape), _MATRIX_ROW_SCHEMA
    )
    if dense or num_tasks * shape[0] * shape[1] * 8 > 4 * get_broadcast_limit(spark):
        sums_df = sums_df.repartition("row").mapInArrow(
            _make_partition_aggregator(_merge_partial_sums, shape), _MATRIX_ROW_SCHEMA
        )
    return _sum_batches(sums_df.toArrow().to_batches(), _merge_partial_sums, shape)


def _unpack(packed: list[bytes]) -> np.ndarray:
    if not packed:
        return np.zeros((0, 0))
    itemsize = packed[0][0]
    raw_bytes = b"".join(zlib.decompress(row[1:], -15) for row in packed)
    byte_planes = np.frombuffer(raw_bytes, np.uint8).reshape(len(packed), itemsize, -1)
    return np.stack([byte_planes[:, i] for i in range(itemsize)], axis=2).view(
        f"f{itemsize}"
    )[..., 0]


def _merge_partial_sums(total: np.ndarray, batch: pa.RecordBatch) -> None:
    add_rows(total, batch["row"].to_numpy(), to_matrix(batch["values"]))


def _sum_batches(
    batches: Iterable[pa.RecordBatch], add_batch: AddBatch, shape: tuple[int, int]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        if batch.num_rows:
            add_batch(total, batch)
    return total


def _make_partition_aggregator(add_batch: AddBatch, shape: tuple[int, int]) -> Callable:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _sum_batches(batches, add_batch, shape)
        row_indices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": row_indices, "values": to_list_array(total[row_indices])}
        )

    return sum_partition
