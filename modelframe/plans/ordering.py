"""Deduplication, ranking and row numbering without shuffling a whole group to one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize, materialize_if_nondeterministic

# Up to this rank, Spark's window group limit optimization prunes rows before the shuffle.
WINDOW_LIMIT = 1000

# Number of partial rankings per group when its candidates come from many tasks.
_RANKING_FAN_IN = 64

# monotonically_increasing_id stores the row number in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row per key by ``order_by``, with partial aggregation before the shuffle."""
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group with a one-based ``rank`` column.

    Spark limits each task's output to its local top ``n`` rows per group. With ``few_groups``,
    even those could overload one downstream task, so they are ranked in two stages.
    A very large ``n`` uses a global sort, which spreads even a single group over all tasks.
    """
    if n > WINDOW_LIMIT:
        sorted_df, _ = with_position(
            materialize_if_nondeterministic(df), *group_cols, *order_by
        )
        keyed_df = sorted_df.withColumn("_group", F.struct(*group_cols))
        offsets_df = materialize(
            keyed_df.groupBy("_group").agg(F.min("position").alias("_first"))
        )
        rank = F.col("position") - F.col("_first") + 1
        top_df = LookupTable(offsets_df, "_group").attach(keyed_df).filter(rank <= n)
        return top_df.withColumn("rank", rank.cast("int")).drop(
            "_group", "_first", "position"
        )

    def select_top_n(candidates_df: DataFrame, *salt_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        ranked_df = candidates_df.withColumn("rank", F.row_number().over(window))
        return ranked_df.filter(F.col("rank") <= n).drop(*salt_cols)

    if few_groups:
        df = select_top_n(
            df.withColumn("_part", F.spark_partition_id() % _RANKING_FAN_IN), "_part"
        )
    return select_top_n(df)


def with_position(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` by ``order_by`` and return the result and its row count.

    Rows are range-partitioned, and each partition is offset by the rows in earlier partitions.
    Unlike a window function, this spreads even a single large group over all tasks.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(row_counts, default=0) + 1)
    offsets = list(accumulate((row_counts.get(i, 0) for i in partition_ids), initial=0))
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    local_index = F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn("position", offset + local_index), offsets[-1]
