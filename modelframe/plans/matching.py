"""Exact top-k matching of a query table against an entry table.

Vector search and keyword search share this plan. Each task receives a block of queries and a
block of entries, compares them with a ``Scorer``, and emits only the top ``k`` per query. The
query-entry cross product is never materialized as rows.

If the side expected to be small fits the broadcast limit, it is broadcast and the other side is
not shuffled; queries may be broadcast in several chunks. Otherwise both sides are hash-bucketed
by scope, and a bucket too large for one task is split into a grid of blocks, so a hot scope is
spread over many tasks but still searched in full. Scopes known to be searched together are
range-bucketed instead, so a query is replicated to few buckets even if it has many scopes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from modelframe.plans.blocks import (
    COST,
    FEATURES,
    SCOPE,
    SCOPES,
    WANTED,
    BlockMatcher,
    Scorer,
)
from modelframe.plans.joins import LookupTable
from modelframe.plans.ordering import WINDOW_LIMIT, top_n_per_group
from modelframe.plans.sizing import (
    get_broadcast_limit,
    fits_broadcast,
    measure_size_bytes,
)
from modelframe.plans.workspace import materialize, ship_package

BLOCK_ELEMENTS_KEY = "spark.modelframe.blockElements"
DEFAULT_BLOCK_ELEMENTS = 8 << 20

# Per-row overhead on top of the features, so that blocks of tiny rows stay bounded too.
_ROW_OVERHEAD_ELEMENTS = 200

# Each query chunk requires a scan of the entries. Beyond this many, a shuffle is cheaper.
_MAX_BROADCAST_CHUNKS = 16

SmallSide = Literal["entries", "queries"] | None


class EntryTable:
    """An entry table that caches its size check and broadcast across searches."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def shared(self) -> Broadcast | None:
        return (
            _share(self.rows.toArrow(), self.rows)
            if fits_broadcast(self.rows)
            else None
        )


def find_top_matches(
    entries: DataFrame | EntryTable,
    queries: DataFrame,
    scorer_factory: Callable[[pa.Array, pa.Array], Scorer],
    *,
    entry_key: str,
    query_keys: Sequence[str],
    expect_small: SmallSide,
    each_scope: str | None = None,
    keep_unmatched: bool = False,
    scope_order: Sequence[int] | None = None,
) -> DataFrame:
    """Return each query's top entries, with both sides' other columns, ``COST`` and ``rank``.

    Ties are broken by ascending ``entry_key``. ``each_scope`` names an entry column to partition
    the ranking by. ``keep_unmatched`` emits one null-padded row for each unmatched query.
    ``scope_order`` lists all zero-based scope IDs, with those searched together placed nearby.
    When it is set, both inputs are scanned several times and should already be materialized.
    """
    entry_table = entries if isinstance(entries, EntryTable) else EntryTable(entries)
    entries = entry_table.rows
    ship_package(entries.sparkSession)
    internal_cols = (FEATURES, SCOPE, SCOPES)
    query_fields = [
        field for field in queries.schema if field.name not in internal_cols
    ]
    entry_fields = [
        field for field in entries.schema if field.name not in internal_cols
    ]
    fields = [
        StructField(field.name, field.dataType) for field in query_fields + entry_fields
    ]
    schema = StructType(fields).add(COST, "double").add("rank", "integer")
    if len(set(schema.names)) < len(schema.names):
        raise ValueError(
            f"queries and entries need distinct column names: {schema.names}"
        )
    matcher = BlockMatcher(
        scorer_factory,
        entry_key,
        [field.name for field in entry_fields],
        [field.name for field in query_fields],
        each_scope,
        keep_unmatched,
    )
    if expect_small == "entries" and entry_table.shared:
        return _match_broadcast(queries, entry_table.shared, matcher, schema).drop(
            WANTED
        )

    def prepare_input(df: DataFrame) -> DataFrame:
        df = df.withColumn("_bucket", F.lit(0))
        return materialize(df) if scope_order is None else df

    queries, num_chunks = prepare_input(queries), math.inf
    if expect_small == "queries" and not keep_unmatched:
        max_bytes = get_broadcast_limit(queries.sparkSession)
        num_chunks = (
            measure_size_bytes(queries) // max_bytes + 1
            if max_bytes > 0
            else num_chunks
        )
    few_queries = num_chunks <= _MAX_BROADCAST_CHUNKS
    if few_queries:
        candidates_df, max_k = _match_broadcast_chunks(
            entries, queries, matcher, schema, query_keys, num_chunks
        )
    else:
        max_k = queries.agg(F.max(WANTED)).collect()[0][0] or 1
        candidates_df = _match_shuffled_blocks(
            prepare_input(entries), queries, matcher, schema, query_keys, scope_order
        )

    def select_top_k(df: DataFrame, k: int) -> DataFrame:
        group_cols = [*query_keys, each_scope] if each_scope else query_keys
        order_by = [F.asc_nulls_last(COST), entry_key]
        top_df = top_n_per_group(
            df.drop("rank"), group_cols, order_by, k, few_groups=few_queries
        )
        return top_df.where(F.col("rank") <= F.col(WANTED))

    if max_k <= WINDOW_LIMIT:
        ranked_df = select_top_k(candidates_df, max_k)
    else:
        # Rank large-k queries separately so the rest still benefit from the pre-shuffle limit.
        candidates_df = materialize(candidates_df)
        has_small_k = F.col(WANTED) <= WINDOW_LIMIT
        ranked_df = select_top_k(candidates_df.where(has_small_k), WINDOW_LIMIT)
        ranked_df = ranked_df.unionByName(
            select_top_k(candidates_df.where(~has_small_k), max_k)
        )
    if keep_unmatched:
        is_matched = F.col(COST).isNotNull()
        ranked_df = ranked_df.where(is_matched | (F.col("rank") == 1))
        ranked_df = ranked_df.withColumn("rank", F.when(is_matched, F.col("rank")))
    return ranked_df.drop(WANTED)


def _share(arrow_table: pa.Table, source_df: DataFrame) -> Broadcast:
    return source_df.sparkSession.sparkContext.broadcast(arrow_table.combine_chunks())


def _match_broadcast_chunks(
    entries: DataFrame,
    queries: DataFrame,
    matcher: BlockMatcher,
    schema: StructType,
    query_keys: Sequence[str],
    num_chunks: int,
) -> tuple[DataFrame, int]:
    """Broadcast the queries in chunks and return the matches and the largest requested k."""
    entries = materialize(entries) if num_chunks > 1 else entries
    match_dfs = []
    max_k = 1
    for chunk_id in range(num_chunks):
        chunk = queries.where(
            F.pmod(F.xxhash64(*query_keys), F.lit(num_chunks)) == chunk_id
        ).toArrow()
        max_k = max(max_k, pc.max(chunk[WANTED]).as_py() or 1)
        broadcast = _share(chunk, queries)
        match_dfs.append(
            _match_broadcast(
                entries,
                broadcast,
                lambda query_block, entry_block: matcher(entry_block, query_block),
                schema,
            )
        )
    return reduce(DataFrame.union, match_dfs), max_k


def _match_broadcast(
    large_df: DataFrame, broadcast: Broadcast, matcher: Callable, schema: StructType
) -> DataFrame:
    """Match a broadcast table against each batch of ``large_df`` without a shuffle."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matcher(broadcast.value, pa.Table.from_batches([batch]))

    return large_df.mapInArrow(match_batches, schema)


def _match_shuffled_blocks(
    entries: DataFrame,
    queries: DataFrame,
    matcher: BlockMatcher,
    schema: StructType,
    query_keys: Sequence[str],
    scope_order: Sequence[int] | None,
) -> DataFrame:
    """Shuffle both sides into pairs of blocks of bounded size and match each pair."""
    spark = entries.sparkSession
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    block_size = int(spark.conf.get(BLOCK_ELEMENTS_KEY, str(DEFAULT_BLOCK_ELEMENTS)))
    if scope_order is not None:
        entries, queries = _bucket_by_range(entries, queries, scope_order, block_size)
    elif SCOPE in entries.columns:
        total_elements = entries.agg(_count_elements(entries)).collect()[0][0] or 0
        num_buckets = max(num_cores, math.ceil(2 * total_elements / block_size))
        entries, queries = _bucket_by_hash(entries, queries, num_buckets)

    def count_blocks_per_bucket(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("_bucket").agg(
            F.ceil(_count_elements(df) / block_size).alias(output_col)
        )

    grid_df = materialize(
        count_blocks_per_bucket(queries, "_query_blocks")
        .join(count_blocks_per_bucket(entries, "_entry_blocks"), "_bucket", "left")
        .fillna(1)
    )
    num_pairs = (
        grid_df.agg(F.sum(F.col("_query_blocks") * F.col("_entry_blocks"))).collect()[
            0
        ][0]
        or 1
    )
    grid_lookup = LookupTable(grid_df, "_bucket")

    def group_by_block_pair(
        df: DataFrame, keys: Sequence[str], block_col: str, other_block_col: str
    ) -> GroupedData:
        """Hash each row to one block and replicate it for every block on the other side."""
        pair_id = F.col("_query_block") * F.col("_entry_blocks") + F.col("_entry_block")
        return (
            grid_lookup.attach(df, "inner")
            .withColumn(
                block_col,
                F.pmod(F.xxhash64(F.lit(block_col), *keys), F.col(f"{block_col}s")),
            )
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
            )
            .select(*df.columns, pair_id.alias("_pair"))
            .repartition(max(num_cores, num_pairs), "_bucket", "_pair")
            .groupBy("_bucket", "_pair")
        )

    empty_result = to_arrow_schema(schema).empty_table()

    def match_blocks(entry_block: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = list(matcher(entry_block, query_block))
        return pa.Table.from_batches(batches) if batches else empty_result

    entry_blocks = group_by_block_pair(
        entries, [matcher.entry_key], "_entry_block", "_query_block"
    )
    query_blocks = group_by_block_pair(
        queries, query_keys, "_query_block", "_entry_block"
    )
    return entry_blocks.cogroup(query_blocks).applyInArrow(match_blocks, schema)


def _count_elements(df: DataFrame) -> Column:
    """Sum feature elements and row overhead. Non-array features count as one element per 8 bytes."""
    is_array = isinstance(df.schema[FEATURES].dataType, ArrayType)
    num_elements = (
        F.array_size(FEATURES) if is_array else F.ceil(F.octet_length(FEATURES) / 8)
    )
    return F.sum(F.coalesce(num_elements, F.lit(0)) + _ROW_OVERHEAD_ELEMENTS)


def _bucket_by_range(
    entries: DataFrame, queries: DataFrame, scope_order: Sequence[int], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Pack consecutive scopes into buckets. Each query replica keeps only its bucket's scopes."""
    scope_sizes = dict(entries.groupBy(SCOPE).agg(_count_elements(entries)).collect())
    capacity = min(
        block_size,
        sum(scope_sizes.values())
        / entries.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_ids = [0] * len(scope_order)
    bucket_id = 0
    bucket_size = 0
    for scope in scope_order:
        scope_size = scope_sizes.get(scope, 0)
        if bucket_size + scope_size > capacity:
            bucket_id, bucket_size = bucket_id + 1, 0
        bucket_ids[scope], bucket_size = bucket_id, bucket_size + scope_size
    bucket_by_scope = F.split(F.lit(",".join(map(str, bucket_ids))), ",").cast(
        "array<int>"
    )
    query_buckets = F.array_distinct(
        F.transform(SCOPES, lambda scope: F.get(bucket_by_scope, scope))
    )
    bucket_scopes = F.filter(
        SCOPES, lambda scope: F.get(bucket_by_scope, scope) == F.col("_bucket")
    )
    return (
        entries.withColumn("_bucket", F.get(bucket_by_scope, F.col(SCOPE))),
        queries.withColumn("_bucket", F.explode_outer(query_buckets))
        .fillna(-1, ["_bucket"])
        .withColumn(SCOPES, bucket_scopes),
    )


def _bucket_by_hash(
    entries: DataFrame, queries: DataFrame, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Hash scopes into buckets, replicating each query once per bucket that its scopes map to."""

    def get_bucket_id(scope: Column) -> Column:
        return F.pmod(F.xxhash64(scope), F.lit(num_buckets))

    scopes = F.col(SCOPES).cast(ArrayType(entries.schema[SCOPE].dataType))
    query_bucket = F.explode_outer(F.array_distinct(F.transform(scopes, get_bucket_id)))
    return (
        entries.withColumn("_bucket", get_bucket_id(F.col(SCOPE))),
        queries.withColumn("_bucket", query_bucket).fillna(-1, ["_bucket"]),
    )
