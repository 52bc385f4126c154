"""DataFrame size measurement for choosing between broadcast and shuffle plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

BROADCAST_BYTES_KEY = "spark.modelframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# At or above this size per core, Spark already splits an input across all cores.
_BYTES_PER_CORE = 4 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit.

    This runs an aggregation over ``df``, so materialize it first if it is expensive to compute.
    """
    return measure_size_bytes(df) <= get_broadcast_limit(df.sparkSession)


def measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [F.sum(_value_bytes(field)) for field in df.schema.fields]
    return sum(size or 0 for size in df.agg(*size_exprs).collect()[0])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast limit, and a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before heavy per-row work, such as inference.

    Spark sizes tasks by bytes and would process a few megabytes on a single core. Larger inputs
    are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _BYTES_PER_CORE
        else df
    )


def _value_bytes(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        variable_bytes = F.octet_length(column)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        variable_bytes = F.array_size(column) * 8
    elif isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        variable_bytes = F.octet_length(F.to_json(column))
    else:
        return F.lit(16)
    return F.coalesce(variable_bytes, F.lit(0)) + 16
