"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) is a hash of the words at the 1 positions of a mask; words
at the 0 positions may differ. The benchmark and corpus are joined on their seeds, and each
candidate match is verified by comparing the surrounding words.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.llm.ragged import mix64
from modelframe.llm.rows import attach, unique_column_name, row_key
from modelframe.llm.texts import Words, split_batches, utf8
from modelframe.plans.joins import LookupTable
from modelframe.plans.matrices import to_list_array
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, prepare_workers

_MAX_BITMAP_BITS = 27


@dataclass(frozen=True)
class OverlapCriteria:
    """Defines a match as ``words`` consecutive words with at most ``substitutions`` mismatches.

    A shorter item matches if it has at least ``min_words`` words and appears in full, unchanged.
    Case and punctuation are ignored. Masks that could miss a match raise ``ValueError``.
    """

    words: int = 13
    substitutions: int = 2
    min_words: int = 8
    # Two substitutions affect at most two of four 3-word groups; the masks cover any intact pair.
    masks: tuple[str, ...] = ("111111", "111000111", "111000000111")

    def __post_init__(self):
        if not max(map(len, self.masks)) <= self.words <= 31:
            raise ValueError(
                "words must lie between the length of the longest mask and 31"
            )
        for size, n_substitutions in (
            (self.words, self.substitutions),
            (self.min_words, 0),
        ):
            shifted_masks = [
                int(mask, 2) << shift
                for mask in self.masks
                for shift in range(size - len(mask) + 1)
            ]
            for positions in combinations(range(size), n_substitutions):
                if all(
                    mask & sum(1 << pos for pos in positions) for mask in shifted_masks
                ):
                    raise ValueError(
                        f"the masks miss {size} words with {n_substitutions} substitutions"
                    )

    @property
    def margin(self) -> int:
        """The maximum number of words that can precede a seed within a match."""
        return self.words - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapCriteria | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``item_ids`` of the matching benchmark items.

    ``benchmark`` has ``item_id`` and ``text`` columns. Null, empty or too short texts on either
    side never match. An item with a null id sets the flag but is omitted from ``item_ids``.
    """
    key = row_key(id_column, text)
    contaminated = _find_contaminated_docs(
        docs, key, text, benchmark, overlap or OverlapCriteria()
    )
    flagged = attach(docs, key, contaminated).withColumn(
        "contaminated", F.col("item_ids").isNotNull()
    )
    return flagged.withColumn("item_ids", F.coalesce("item_ids", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapCriteria | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input schema."""
    key = row_key(id_column, text)
    flag_column = unique_column_name(docs, "leaked")
    contaminated = _find_contaminated_docs(
        docs, key, text, benchmark, overlap or OverlapCriteria()
    )
    flagged = attach(
        docs, key, contaminated.select("key", F.lit(True).alias(flag_column))
    )
    return flagged.filter(F.col(flag_column).isNull()).drop(flag_column)


def _find_contaminated_docs(
    docs: DataFrame,
    key: Column,
    text: str,
    benchmark: DataFrame,
    overlap: OverlapCriteria,
) -> DataFrame:
    """Return the ``key`` and ``item_ids`` of every contaminated document."""
    prepare_workers(docs.sparkSession)
    items = benchmark.select("item_id", utf8("text").alias("text")).distinct()
    item_seeds = materialize(
        _generate_seeds(items, overlap).withColumnRenamed("around", "item_around")
    )
    prefilter = docs.sparkSession.sparkContext.broadcast(_build_seed_bitmap(item_seeds))
    texts = repartition_if_small(docs).select(
        key.alias("key"), utf8(text).alias("text")
    )
    candidates = LookupTable(item_seeds, "seed").attach(
        _generate_seeds(texts, overlap, prefilter).drop("size"), "inner"
    )
    verified = candidates.filter(_is_overlap(overlap)).groupBy("key")
    return materialize(
        verified.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a seed bitmap (at most 16 MB) that filters out most non-matches before the join."""
    index_bits = min(max((seeds.count() * 4096).bit_length(), 6), _MAX_BITMAP_BITS)
    slot = F.col("seed").bitwiseAND((1 << index_bits) - 1)
    entries = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")
    )
    entries = entries.toArrow()
    bitmap = np.zeros(1 << index_bits - 6, "<i8")
    bitmap[entries["at"].to_numpy()] = entries["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bitmap(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bit is set."""
    probed_bytes = bitmap.take((seeds >> 3) & (len(bitmap) - 1))
    indices = np.flatnonzero(probed_bytes)
    return indices[(probed_bytes[indices] >> (seeds[indices] & 7)) & 1 == 1]


def _generate_seeds(
    texts: DataFrame, overlap: OverlapCriteria, prefilter: Broadcast | None = None
) -> DataFrame:
    """Emit one row per mask and position with the text id, word count, seed and context words.

    Words are represented by their hashes. Context outside the text is padded with 0.
    """
    id_field = texts.schema[0]
    context_offsets = np.arange(-overlap.margin, overlap.words)

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.without_punctuation(batch["text"])
        hashes = words.hashes().view(np.int64)
        offsets = words.offsets
        for mask in overlap.masks:
            seeds = _masked_hashes(hashes, mask)
            positions = (
                _probe_bitmap(seeds, prefilter.value)
                if prefilter
                else np.arange(len(seeds))
            )
            for starts in np.array_split(positions, len(positions) // 50_000 + 1):
                row = np.searchsorted(offsets, starts, "right") - 1
                mask_fits = starts + len(mask) <= offsets[row + 1]
                starts, row = starts[mask_fits], row[mask_fits]
                context_idx = starts[:, None] + context_offsets
                in_bounds = (context_idx >= offsets[row, None]) & (
                    context_idx < offsets[row + 1, None]
                )
                context = to_list_array(
                    hashes.take(context_idx, mode="clip") * in_bounds
                )
                columns = [
                    batch[0].take(row),
                    words.counts[row],
                    seeds[starts],
                    context,
                ]
                yield pa.record_batch(
                    columns, [id_field.name, "size", "seed", "around"]
                )

    return texts.mapInArrow(
        lambda batches: (
            result
            for batch in split_batches(batches)
            for result in extract_seeds(batch)
        ),
        f"{id_field.name} {id_field.dataType.simpleString()}, size long, seed long, around array<long>",
    )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    multipliers = mix64(np.arange(len(mask)) + (int(mask, 2) << 8)).view(np.int64) | 1
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.int64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
    return seeds


def _is_overlap(overlap: OverlapCriteria) -> Column:
    """Check whether a candidate's context matches a window of a long item or a full short item."""
    doc_words = F.col("around")
    item_words = F.col("item_around")
    positions = range(overlap.margin + overlap.words)
    in_bounds = [(doc_words[i] != 0) & (item_words[i] != 0) for i in positions]
    match_bits = sum(
        F.shiftleft(
            ((doc_words[i] == item_words[i]) & (doc_words[i] != 0)).cast("long"), i
        )
        for i in positions
    )

    def meets_criteria(bits: Column) -> Column:
        window_mask = (1 << overlap.words) - 1
        min_matches = overlap.words - overlap.substitutions
        window_matches = [
            in_bounds[start]
            & in_bounds[start + overlap.words - 1]
            & (F.bit_count(bits.bitwiseAND(window_mask << start)) >= min_matches)
            for start in range(overlap.margin + 1)
        ]
        full_match = (F.col("size") >= overlap.min_words) & (
            F.bit_count(bits) == F.col("size")
        )
        return reduce(operator.or_, window_matches, full_match)

    # Bind the comparison to a lambda argument so that it is evaluated once for all windows.
    return F.exists(F.array(match_bits), meets_criteria)
