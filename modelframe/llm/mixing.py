"""Mix sources into training shards according to the given weights.

Each source's documents are shuffled deterministically and packed into fixed-length word blocks.
An output shard is a sequence of slots. The number of slots per source is sampled for each shard,
and a source's slots are mapped to a permutation of its blocks, reshuffled on every pass. Slots
are then joined to blocks on source and block index. Planning uses only word counts, so the text
itself is shuffled once, at the end.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelframe.llm.ragged import mix64, segment_ids, concat_ranges
from modelframe.llm.rows import collect_bounded, id_from_key, row_key
from modelframe.llm.texts import Texts, Words, split_batches, utf8, with_text_results
from modelframe.plans.sizing import repartition_if_small, get_task_count
from modelframe.plans.workspace import materialize, ship_package
from modelframe.sources.tables import create_local_dataframe

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_SHARES_SCHEMA = "source string, source_no int, source_size long, target double"
_SLOTS_SCHEMA = "shard long, slot long, source_no int, block long, room long"
_PLACEMENT_COLUMNS = ["shard", "slot", "position", "n_words"]


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. ``segments`` maps document word ranges to output slots."""

    id_column: str
    texts: DataFrame
    shares: DataFrame
    packed: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return id, ``source``, ``size``, ``source_size``, ``target``, ``taken`` per input row."""
        join_keys = ["source_no", "start"]
        taken_df = self.segments.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        non_empty_df = self.packed.filter("size > 0").join(taken_df, join_keys, "left")
        usage_df = non_empty_df.unionByName(
            self.packed.filter("size = 0"), allowMissingColumns=True
        )
        return usage_df.join(F.broadcast(self.shares), "source_no").select(
            id_from_key("key").alias(self.id_column),
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def excerpts(self) -> DataFrame:
        """Return the mixed text with one row per document segment in each slot.

        The columns are the id, ``source``, ``shard``, ``slot``, ``position`` (the word offset
        within the slot), ``n_words`` and ``text``. Whitespace between words is preserved.
        """
        doc_segments_df = self.segments.groupBy("key", "source_no", "start").agg(
            F.collect_list(F.struct("first_word", *_PLACEMENT_COLUMNS)).alias(
                "segments"
            )
        )
        documents_df = doc_segments_df.join(
            self.texts.dropDuplicates(["key"]).hint("merge"), "key"
        )
        fields = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
        excerpts_df = documents_df.mapInArrow(
            _slice_segments, f"key binary, source_no int, {fields}, text binary"
        )
        return excerpts_df.join(F.broadcast(self.shares), "source_no").select(
            id_from_key("key").alias(self.id_column),
            "source",
            *_PLACEMENT_COLUMNS,
            F.col("text").cast("string"),
        )

    def blocks(self, separator: str = "\n\n") -> DataFrame:
        """Return the mixed text with one row per slot, joining documents with ``separator``."""
        parts = F.sort_array(F.collect_list(F.struct("position", "text")))
        return (
            self.excerpts()
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum("n_words").alias("n_words"),
                F.array_join(parts["text"], separator).alias("text"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    *,
    budget: float = 1.0,
    max_passes: int = 2,
    block_words: int = 1024,
    shard_slots: int = 4096,
    max_sources: int = 100_000,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, splitting on ASCII whitespace.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    function of the list of sources in code point order. Null is a valid source and sorts last.
    No source is read more than ``max_passes`` times; any shortfall is redistributed to the other
    sources by weight. Each source's last slot is truncated to meet its target to the nearest
    word. Documents without words use no slot capacity. More than ``max_sources`` sources is an
    error.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = repartition_if_small(docs).select(
        row_key(id_column, text, source).alias("key"),
        F.col(source).cast("string").alias("source"),
        utf8(text).alias("text"),
    )
    word_counts_df = materialize(
        with_text_results(texts_df, "text", _count_words, "size long").drop("text")
    )
    totals = dict(
        collect_bounded(
            word_counts_df.groupBy("source").sum("size"), max_sources, "max_sources"
        )
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        budget * sum(sizes), source_weights, [max_passes * size for size in sizes]
    )
    rows = [
        {"source": name, "source_no": source_no, "source_size": size, "target": target}
        for source_no, (name, size, target) in enumerate(
            zip(names, sizes, targets, strict=True)
        )
    ]
    shares_df = create_local_dataframe(spark, rows, _SHARES_SCHEMA)
    indexed_df = word_counts_df.join(
        F.broadcast(shares_df), word_counts_df["source"].eqNullSafe(shares_df["source"])
    )
    packed_df = materialize(
        _assign_word_offsets(indexed_df.select("key", "source_no", "size"), seed)
    )
    target_words = np.rint(targets).astype(np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), target_words, block_words, shard_slots, seed
    )
    num_partitions = min(max(schedule.shards, 1), get_task_count(spark))
    slots_df = spark.range(0, schedule.shards, 1, num_partitions).mapInArrow(
        schedule.fill, _SLOTS_SCHEMA
    )
    segments_df = _build_segments(packed_df, slots_df, block_words)
    return Mix(id_column, texts_df.drop("source"), shares_df, packed_df, segments_df)


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess to shares still below their cap."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of 0 or more")
    weights, remaining = [Fraction(weight) for weight in weights], Fraction(total)
    remaining_weight = sum(weights)
    shares = [0.0] * len(caps)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        share = min(remaining * weights[i] / remaining_weight, caps[i])
        shares[i] = float(share)
        remaining -= share
        remaining_weight -= weights[i]
    return shares


@dataclass(frozen=True)
class Schedule:
    """Assignment of blocks to slots. Any task can compute any shard independently."""

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shard_slots: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The total number of slots allocated to each source."""
        passes, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return passes * -(-self.sizes // self.block_words) - (
            -remainder // self.block_words
        )

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_slots)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts before ``shard`` and within it.

        The shard range is bisected until one shard remains. At each step, the first half samples
        its counts from a multinomial over the range's counts and the second half gets the
        remainder, so the counts always sum to the quotas.
        """
        low, high, counts = 0, self.shards, self.quotas
        offsets = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            sampled = np.zeros_like(counts)
            rng = np.random.default_rng([self.seed, low, high])
            while unfilled := (middle - low) * self.shard_slots - sampled.sum():
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(unfilled, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                high, counts = middle, sampled
            else:
                low = middle
                counts = counts - sampled
                offsets = offsets + sampled
        return offsets, counts

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield slot assignments and word capacities for each shard in the ``id`` column."""
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, counts = self.counts(shard)
            source_ids = segment_ids(counts)
            sizes = self.sizes[source_ids]
            passes, index = np.divmod(
                concat_ranges(offsets, counts), -(-sizes // self.block_words)
            )
            keys = mix64(
                mix64(mix64(source_ids) + np.uint64(self.seed))
                + passes.astype(np.uint64)
            )
            consumed_words = passes * sizes + index * self.block_words
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_ids), shard),
                    "slot": np.random.default_rng([self.seed, shard]).permutation(
                        len(source_ids)
                    ),
                    "source_no": source_ids.astype(np.int32),
                    # Keep a source's partial final block last so that all earlier blocks are full.
                    "block": permute(index, sizes // self.block_words, keys),
                    "room": np.minimum(
                        self.targets[source_ids] - consumed_words, self.block_words
                    ),
                }
            )


def permute(index: np.ndarray, count: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``range(count)``, leaving out-of-range indices unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the
    value is in range (Black and Rogaway, 2002).
    """
    half_bits = ((np.frexp(count)[1] + 1) // 2).astype(np.uint64)
    values = index.astype(np.uint64)
    pending = np.flatnonzero(index < count)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(6):
            key = mix64(key)
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= count[pending]]
    return values.astype(np.int64)


def _count_words(texts: pa.Array) -> list:
    return [Words.between_spaces(Texts.of(texts)).counts]


def _assign_word_offsets(
    word_counts_df: DataFrame, seed: int, rows_per_bucket: int = 64
) -> DataFrame:
    """Add ``start``, the word offset of each document within its source.

    Each source is hash-partitioned into buckets. The per-source running sum covers only the
    bucket totals, so even a very large source is distributed across all tasks.
    """
    num_buckets = min(word_counts_df.count() // rows_per_bucket + 1, 1 << 16)
    hashed_df = word_counts_df.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    hashed_df = hashed_df.withColumn("bucket", F.pmod("draw", F.lit(num_buckets)))

    def count_preceding_words(window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(preceding_rows), F.lit(0))

    bucket_keys = ["source_no", "bucket"]
    totals_df = hashed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offset = count_preceding_words(
        Window.partitionBy("source_no").orderBy("bucket")
    )
    start = F.col("base") + count_preceding_words(
        Window.partitionBy(*bucket_keys).orderBy("draw", "key")
    )
    offsets_df = hashed_df.join(
        totals_df.select(*bucket_keys, bucket_offset.alias("base")).hint("merge"),
        bucket_keys,
    )
    return offsets_df.select("key", "source_no", "size", start.alias("start"))


def _build_segments(
    packed_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    spanned_blocks = F.expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    blocks_df = packed_df.filter("size > 0").withColumn(
        "block", F.explode(spanned_blocks)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    segment_end = F.least(F.col("start") + F.col("size"), block_start + F.col("room"))
    return (
        blocks_df.join(slots_df.hint("merge"), ["source_no", "block"])
        .filter(segment_end > segment_start)
        .select(
            "key",
            "source_no",
            "start",
            "shard",
            "slot",
            (segment_start - block_start).alias("position"),
            (segment_start - F.col("start")).alias("first_word"),
            (segment_end - segment_start).alias("n_words"),
        )
    )


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.between_spaces(Texts.of(batch["text"]))
        row_indices = segment_ids(pc.list_value_length(batch["segments"]).to_numpy())
        segments = batch["segments"].flatten()
        first_word = (
            words.offsets[row_indices] + segments.field("first_word").to_numpy()
        )
        last_word = first_word + segments.field("n_words").to_numpy() - 1
        data = words.texts.data.tobytes()
        bounds = zip(
            words.starts[first_word].tolist(),
            words.ends[last_word].tolist(),
            strict=True,
        )
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in ("key", "source_no")}
            | {name: segments.field(name) for name in _PLACEMENT_COLUMNS}
            | {
                "text": pa.array(
                    [data[start:end] for start, end in bounds], pa.binary()
                )
            }
        )
