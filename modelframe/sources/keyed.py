"""Upserts and deletes by primary key on a ``Store`` table."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelframe.plans.ordering import latest
from modelframe.plans.sizing import broadcast_if_small
from modelframe.sources.store import Store

DELETED_COLUMN = "_deleted"
COMMIT_COLUMN = "_commit"

# Batches of up to this many keys are looked up with range predicates to enable data skipping.
_MAX_LOOKUP_KEYS = 100_000
_MAX_RANGES = 64
# Below this key index size, a full scan is faster than data skipping.
_MIN_SKIPPED_BYTES = 1 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the change with the highest sequence number per key.

    An upsert appends only the effective changes, without rewriting the table; reads filter out
    superseded rows. Deletes are kept as tombstones, so a late change with a lower sequence number
    cannot restore the key. Applying changes is idempotent and order-independent.

    Keys and sequence numbers are also stored in a narrow index table sorted by key. A small batch
    scans only the index ranges around its keys, regardless of the main table's layout.
    """

    store: Store
    name: str
    key: str
    sequence: str
    cluster_by: str | None = None

    def create(self, schema: StructType) -> None:
        table_schema = StructType(list(schema.fields))
        self.store.declare(
            self.name,
            table_schema.add(DELETED_COLUMN, "boolean").add(COMMIT_COLUMN, "long"),
        )
        self.store.declare(
            self._keys_table,
            StructType([table_schema[self.key], table_schema[self.sequence]]),
        )

    @property
    def segment_count(self) -> int:
        return len(self.store.locations(self.name))

    @property
    def _keys_table(self) -> str:
        return f"{self.name}_keys"

    def read(self) -> DataFrame:
        return (
            self.read_with_tombstones()
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, COMMIT_COLUMN)
        )

    def read_with_tombstones(self) -> DataFrame:
        """Return the latest change per key, including ``DELETED_COLUMN`` and ``COMMIT_COLUMN``."""
        df = self.store.read(self.name)
        if self.segment_count < 2:
            return df
        newer_df = self.store.read(self.name, 1).select(
            F.col(self.key).alias("_newer_key"),
            F.col(COMMIT_COLUMN).alias("_newer_commit"),
        )
        is_superseded = (df[self.key] == F.col("_newer_key")) & (
            df[COMMIT_COLUMN] < F.col("_newer_commit")
        )
        return df.join(broadcast_if_small(newer_df), is_superseded, "left_anti")

    def winners(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, if its sequence number exceeds the stored one."""
        changes_df = changes_df.withColumn(
            COMMIT_COLUMN, F.lit(self.store.version + 1).cast("long")
        )
        latest_df = latest(changes_df, [self.key], self.sequence)
        if not self.segment_count:
            return latest_df
        existing_df = self.held(changes_df.select(self.key)).toDF(
            "_held_key", "_held_sequence"
        )
        is_stale = (latest_df[self.key] == F.col("_held_key")) & (
            latest_df[self.sequence] <= F.col("_held_sequence")
        )
        return latest_df.join(existing_df, is_stale, "left_anti")

    def held(self, keys_df: DataFrame) -> DataFrame:
        """Return stored keys and sequence numbers for ``keys_df``; may include other keys too."""
        index_df = self.store.read(self._keys_table)
        if self.store.size(self._keys_table) < _MIN_SKIPPED_BYTES:
            return index_df
        lookup_keys = keys_df.dropna().limit(_MAX_LOOKUP_KEYS + 1).toArrow()
        if not 0 < len(lookup_keys) <= _MAX_LOOKUP_KEYS:
            return index_df if len(lookup_keys) else index_df.limit(0)
        ranges = _covering_ranges(sorted(set(lookup_keys[0].to_pylist())))
        pruned_df = index_df.filter(
            reduce(operator.or_, starmap(F.col(self.key).between, ranges))
        )
        lookup_df = self.store.spark.createDataFrame(lookup_keys)
        return pruned_df.join(F.broadcast(lookup_df), self.key, "left_semi")

    def apply(self, changes_df: DataFrame) -> int:
        """Stage the output of ``winners`` for the store's next commit and return its row count."""
        written_df = self.store.append(self.name, self._laid_out(changes_df))
        row_count = written_df.count()
        if not row_count:
            self.store.undo_append(self.name)
            return 0
        self.store.append(
            self._keys_table,
            written_df.select(self.key, self.sequence).orderBy(self.key),
        )
        self.store.compact(
            self.name, lambda df: self._laid_out(latest(df, [self.key], COMMIT_COLUMN))
        )
        self.store.compact(
            self._keys_table,
            lambda df: latest(df, [self.key], self.sequence).orderBy(self.key),
        )
        return row_count

    def rewrite(self, df: DataFrame) -> None:
        """Stage rows from ``read_with_tombstones``, optionally modified, as the only segment."""
        self.store.replace(self.name, self._laid_out(df))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Sort by the clustering column, if any, so Parquet statistics enable data skipping."""
        df = df.select(*self.store.schema(self.name).names)
        if self.cluster_by is None:
            return df
        return df.hint("rebalance", self.cluster_by).sortWithinPartitions(
            self.cluster_by
        )


def _covering_ranges(keys: Sequence) -> list[tuple]:
    """Return a few inclusive ranges covering sorted keys, splitting integers at the widest gaps."""
    if isinstance(keys[0], int):
        split_indices = (
            np.argsort(np.diff(np.array(keys, np.float64)))[1 - _MAX_RANGES :] + 1
        )
    else:
        split_indices = np.arange(1, _MAX_RANGES) * len(keys) // _MAX_RANGES
    boundaries = sorted({0, *split_indices.tolist(), len(keys)})
    return [(keys[start], keys[end - 1]) for start, end in pairwise(boundaries)]
