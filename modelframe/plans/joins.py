"""Skew-tolerant joins, where a single key may account for a third of the large side's rows."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.text import digest
from modelframe.plans.sizing import fits_broadcast, repartition_if_small, get_task_count
from modelframe.plans.workspace import materialize, materialize_if_nondeterministic

DIGEST = "_digest"

# Count rows per hash slot so the count table stays bounded regardless of key cardinality.
_SALT_SLOTS = 1 << 16


class LookupTable:
    """A table with few rows per key that can be joined to multiple skewed fact tables.

    Its size is measured once. Small tables are broadcast; large tables use ``salted_join``.
    """

    def __init__(self, table: DataFrame, *join_keys: str):
        self.table = table
        self.keys = list(join_keys)

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def attach(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``fact_df`` to the table; ``how`` is inner, left, left_semi or left_anti."""
        if self._is_small:
            return fact_df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(fact_df, self.table, self.keys, how)


def salted_join(
    fact_df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``fact_df`` in proportion to its row count.

    Only rows of ``table`` with hot keys are replicated. The salt is derived from the input
    partition ID, which is stable across task retries and also distributes identical rows.
    """
    slot = F.pmod(F.xxhash64(*join_keys), F.lit(_SALT_SLOTS))
    slot_counts = fact_df.groupBy(slot.alias("slot")).count().toArrow().to_pydict()
    # Target well below the average rows per task, since several salts may hash to one task.
    rows_per_salt = max(
        sum(slot_counts["count"]) / get_task_count(fact_df.sparkSession) / 4, 1
    )
    hot_slots = {
        slot_id: math.ceil(row_count / rows_per_salt)
        for slot_id, row_count in zip(
            slot_counts["slot"], slot_counts["count"], strict=True
        )
        if row_count > 2 * rows_per_salt
    }
    table = table.withColumns(
        {key: table[key].cast(fact_df.schema[key].dataType) for key in join_keys}
    )
    if not hot_slots:
        return fact_df.join(table.hint("merge"), list(join_keys), how)
    salts_by_slot = F.map_from_arrays(
        F.lit(list(hot_slots)), F.lit(list(hot_slots.values()))
    )
    num_salts = F.coalesce(salts_by_slot[slot.cast("int")], F.lit(1))
    salted_df = fact_df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def compute_on_distinct(
    df: DataFrame, input_cols: Sequence[str], compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive ``compute`` on distinct ``input_cols`` values and join the results back.

    ``compute`` receives the input columns and their unique ``DIGEST``, and adds its own columns.
    Identical inputs get identical results, even if the model is nondeterministic.
    """
    hashed_df = materialize_if_nondeterministic(df).withColumn(
        "_value_digest", digest(*input_cols)
    )
    distinct_df = hashed_df.select(
        F.col("_value_digest").alias(DIGEST), *input_cols
    ).dropDuplicates([DIGEST])
    results_df = materialize(
        compute(repartition_if_small(distinct_df)).drop(*input_cols)
    )
    lookup = LookupTable(
        results_df.withColumnRenamed(DIGEST, "_value_digest"), "_value_digest"
    )
    return lookup.attach(hashed_df).drop("_value_digest")
