"""Exact substring deduplication using a suffix array (Lee et al., 2022).

The array is built with a distributed merge sort. Each map task sorts the suffixes of its own
texts, range-partitions them on shared splitters and shuffles them as front-coded runs. Each
reducer merges its runs with a loser tree, which also yields the longest common prefix (LCP) array.

The array is sparse: it holds about one suffix in ninety, each with some left context, sampled so
that no repeat is missed (see ``suffix_sample``). Matches are always verified on the actual bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import evaluate_once
from modelframe.llm.ragged import (
    changes,
    mix64,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    to_list_array,
)
from modelframe.llm.rows import attach, excerpt, unique_column_name, row_key, uniform
from modelframe.llm.suffix_runs import ENTRY, Run, merge
from modelframe.llm.suffix_sample import (
    MAX_WINDOW,
    Pieces,
    Windows,
    to_sort_keys,
    common_prefix_lengths,
    prefix_mask,
    padded_rows,
)
from modelframe.llm.texts import Texts, split_batches, utf8
from modelframe.plans.sizing import repartition_if_small, get_task_count
from modelframe.plans.workspace import materialize, prepare_workers

_BATCH_BYTES = 4 << 20
_RUN_BYTES = 12 << 20
_EXCERPT_WINDOWS = 10
_MAX_SAMPLE_BYTES = 12 << 20
_MAX_RANGES = 4096
# Once this cap is reached, each task merges more buckets sequentially.
_MAX_TASKS = 50_000

# A row holds either a serialized run or a span (start << 32 | end) already resolved map-side.
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "key": pa.binary(), "span": pa.int64()}
)
_LOW_32_MASK = (1 << 32) - 1


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``spans`` (byte ranges of repeated substrings) and ``kept`` (the remaining bytes).

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs at any other position,
    in the same text or another. Occurrences may overlap but never cross texts, and all of them
    are removed. ``spans`` lists the maximal ``(start, end)`` byte ranges in order. Null or shorter
    texts have no spans, and a long enough duplicate row loses all its text. Each merge handles the
    suffixes of about ``bucket_bytes`` of text and needs roughly twenty times that in memory.
    """
    key = row_key(id_column, text)
    joined_df = attach(
        docs, key, _find_repeated_spans(docs, key, text, min_bytes, bucket_bytes)
    )
    spans = F.coalesce("spans", F.array())
    span_structs = F.transform(
        spans, lambda span: F.struct(_span_start(span), _span_end(span))
    )
    remaining_bytes = evaluate_once(utf8(text), lambda data: _remove_spans(data, spans))
    return joined_df.withColumn("kept", remaining_bytes).withColumn(
        "spans", span_structs
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from the ``text`` column.

    A character is removed entirely if any of its bytes is in a span. Rows left with only
    whitespace are dropped. Rows without repeats are unchanged, including those with null text.
    """
    key = row_key(id_column, text)
    spans_column = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(docs, key, text, min_bytes, bucket_bytes).toDF(
        "key", spans_column
    )
    has_no_repeats = F.col(spans_column).isNull()

    def remove_repeated_chars(data: Column) -> Column:
        return _remove_spans(
            data,
            F.transform(
                spans_column, lambda span: _expand_to_char_boundaries(data, span)
            ),
        ).cast("string")

    cleaned_text = F.when(has_no_repeats, F.col(text)).otherwise(
        evaluate_once(utf8(text), remove_repeated_chars)
    )
    cleaned_df = attach(docs, key, spans_df).withColumn(text, cleaned_text)
    return cleaned_df.filter(has_no_repeats | F.col(text).rlike(r"\S")).drop(
        spans_column
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns suffixes to merge buckets by core: first by range, then by hash within the range.

    Ranges are subdivided only when a bounded sample cannot supply splitters for all the buckets.
    """

    window: int
    splitters: np.ndarray
    per_range: int
    crowded: np.ndarray

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.per_range

    def bucket_of(self, windows: Windows, pieces: Pieces) -> np.ndarray:
        sub_buckets = (windows.core_hashes(pieces) % np.uint64(self.per_range)).astype(
            np.int64
        )
        cores = to_sort_keys(windows.cores(pieces))
        return np.searchsorted(self.splitters, cores) * self.per_range + sub_buckets


def _find_repeated_spans(
    docs: DataFrame, key: Column, text: str, window_size: int, bucket_bytes: int
) -> DataFrame:
    if not 1 <= window_size <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}")
    prepare_workers(docs.sparkSession)
    texts_df = repartition_if_small(docs).select(
        key.alias("key"), utf8(text).alias("text")
    )
    texts_df = texts_df.filter(F.octet_length("text") >= window_size)
    partitioner_bc = docs.sparkSession.sparkContext.broadcast(
        _plan_partitions(texts_df, window_size, bucket_bytes)
    )

    def merge_bucket(bucket_table: pa.Table) -> pa.Table:
        return _reduce_suffix_runs(bucket_table, window_size)

    @F.arrow_udf("array<long>")
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        row_ids = segment_ids(pc.list_value_length(spans).to_numpy())
        row_ids, merged = _merge_spans(row_ids, spans.flatten().to_numpy())
        return to_list_array(
            merged, np.searchsorted(row_ids, np.arange(len(spans) + 1))
        )

    mapped_df = texts_df.mapInArrow(
        lambda batches: _map_suffix_runs(batches, partitioner_bc.value),
        "bucket long, run binary, key binary, span long",
    )
    num_partitions = max(
        min(partitioner_bc.value.buckets // 2, _MAX_TASKS),
        get_task_count(docs.sparkSession),
    )
    bucket_groups = mapped_df.repartition(num_partitions, "bucket").groupBy("bucket")
    spans_df = bucket_groups.applyInArrow(merge_bucket, "key binary, span long")
    doc_spans_df = spans_df.groupBy("key").agg(F.collect_set("span").alias("spans"))
    return materialize(doc_spans_df.withColumn("spans", merge_spans_udf("spans")))


def _plan_partitions(
    texts_df: DataFrame, window_size: int, bucket_bytes: int
) -> _SuffixPartitioner:
    """Choose splitters and detect hot cores from a sample. Both affect only load balancing."""
    text_size = F.octet_length("text")
    excerpt_bytes = _EXCERPT_WINDOWS * window_size
    total_bytes = texts_df.agg(F.sum(text_size)).first()[0] or 1
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes), 4 * get_task_count(texts_df.sparkSession)
    )
    sample_size = min(num_buckets * 16, _MAX_SAMPLE_BYTES // excerpt_bytes)
    excerpts_df = texts_df.select(
        (uniform("key") / text_size).alias("draw"),
        excerpt(F.col("text"), excerpt_bytes, uniform("key", F.lit(0))).alias("text"),
    )
    sample = (
        excerpts_df.filter(F.col("draw") < sample_size / total_bytes)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return _SuffixPartitioner(
            window_size, np.zeros(0, "S1"), num_buckets, np.zeros(0, np.uint64)
        )
    windows = Windows(
        Texts.of(sample["text"].combine_chunks(), window_size + 8), window_size
    )
    pieces, hot_hashes = windows.pieces(), []
    pieces = pieces.take(
        slice(None, None, len(pieces.text) * window_size // _RUN_BYTES + 1)
    )
    skew_threshold = max(len(pieces.text) / num_buckets / 2, 3)

    def detect_hot_cores(hashes: np.ndarray) -> np.ndarray:
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        hot_hashes.append(unique_hashes[counts > skew_threshold])
        return np.isin(hashes, hot_hashes[-1])

    cores = np.sort(
        to_sort_keys(windows.cores(windows.thin_out(pieces, detect_hot_cores)[0]))
    )
    num_ranges = min(num_buckets, _MAX_RANGES)
    splitters = np.unique(cores[np.arange(1, num_ranges) * len(cores) // num_ranges])
    buckets_per_range = max(num_buckets // (len(splitters) + 1), 1)
    return _SuffixPartitioner(
        window_size, splitters, buckets_per_range, np.concatenate(hot_hashes)
    )


def _map_suffix_runs(
    batches: Iterator[pa.RecordBatch], partitioner: _SuffixPartitioner
) -> Iterator[pa.RecordBatch]:
    pieces_per_run = _RUN_BYTES // max(partitioner.window, 200)
    for batch in split_batches(batches, _BATCH_BYTES):
        windows = Windows(
            Texts.of(batch["text"], partitioner.window + 8), partitioner.window
        )
        keys = np.array(batch["key"].to_pylist(), "V16")
        all_pieces = windows.pieces()
        for start in range(0, len(all_pieces.text), pieces_per_run):
            pieces, duplicates = windows.thin_out(
                all_pieces.take(slice(start, start + pieces_per_run)),
                lambda hashes: np.isin(hashes, partitioner.crowded),
            )
            runs = _build_sorted_runs(
                windows, pieces, partitioner.bucket_of(windows, pieces), keys
            )
            yield pa.RecordBatch.from_pylist(list(runs), _SHUFFLE_SCHEMA)
            text_starts = windows.texts.starts[duplicates.text]
            spans = (duplicates.first - text_starts) << 32 | (
                duplicates.last + partitioner.window - text_starts
            )
            text_ids, spans = _merge_spans(duplicates.text, spans)
            hash_buckets = mix64(keys.view("<u8")[1::2][text_ids]) % np.uint64(
                partitioner.buckets
            )
            null_runs = pa.nulls(len(text_ids), pa.binary())
            columns = [
                hash_buckets.astype(np.int64),
                null_runs,
                batch["key"].take(text_ids),
                spans,
            ]
            yield pa.record_batch(columns, schema=_SHUFFLE_SCHEMA)


def _build_sorted_runs(
    windows: Windows, pieces: Pieces, buckets: np.ndarray, keys: np.ndarray
) -> Iterator[dict]:
    order = np.argsort(to_sort_keys(*windows.suffixes(pieces)))
    order = order[np.argsort(buckets[order], kind="stable")]
    pieces = pieces.take(order)
    buckets = buckets[order]
    rows, sizes = windows.suffixes(pieces)
    lcp = np.where(changes(buckets), 0, common_prefix_lengths(rows, sizes))
    entries = np.zeros(len(order), ENTRY)
    entries["key"], entries["size"], entries["shared"] = keys[pieces.text], sizes, lcp
    entries["at"] = pieces.anchor - windows.texts.starts[pieces.text]
    tails = rows[
        prefix_mask(sizes, windows.size) ^ prefix_mask(lcp, windows.size)
    ].tobytes()
    rows, entries["context"] = windows.contexts(pieces)
    contexts = rows[prefix_mask(entries["context"], windows.size)].tobytes()
    tail_offsets = sizes_to_offsets(sizes - lcp)
    context_offsets = sizes_to_offsets(entries["context"])
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(run_offsets(buckets)):
        run = Run(
            entries[start:end],
            tails[tail_offsets[start] : tail_offsets[end]],
            contexts[context_offsets[start] : context_offsets[end]],
        )
        yield {"bucket": buckets[start], "run": run.pack(compressor)}


def _reduce_suffix_runs(bucket_table: pa.Table, window_size: int) -> pa.Table:
    resolved_spans = bucket_table.filter(pc.is_null(bucket_table["run"])).select(
        ["key", "span"]
    )
    runs = [Run.unpack(packed.as_py()) for packed in bucket_table["run"].drop_null()]
    if not runs:
        return resolved_spans
    suffix_array, lcp = merge(runs)
    entries = np.concatenate([run.entries for run in runs])
    context_ends = sizes_to_offsets(entries["context"])[1:]
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    candidates = np.flatnonzero(
        max_lcp + entries["context"][suffix_array] >= window_size
    )
    if not len(candidates):
        return resolved_spans
    # The LCP of two suffixes is the minimum of the adjacent LCPs between them.
    lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    entries = entries[suffix_array[candidates]]
    context_ends = context_ends[suffix_array[candidates]]
    context_bytes = b"".join([bytes(window_size), *(run.contexts for run in runs)])
    reversed_bytes = np.frombuffer(context_bytes, np.uint8)[::-1]
    starts = len(reversed_bytes) - window_size - context_ends
    contexts = padded_rows(reversed_bytes, starts, entries["context"], window_size)
    min_distance, max_distance = _find_repeated_windows(
        lcp, contexts, entries["context"], window_size
    )
    has_repeat = max_distance >= 0
    anchors = entries["at"].astype(np.int64)
    spans = ((anchors - max_distance) << 32 | (anchors - min_distance + window_size))[
        has_repeat
    ]
    keys = pa.array(entries["key"][has_repeat].tolist(), pa.binary())
    return pa.concat_tables(
        [resolved_spans, pa.table([keys, spans], schema=resolved_spans.schema)]
    )


def _find_repeated_windows(
    lcp: np.ndarray, contexts: np.ndarray, sizes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max distance before each suffix at which a repeated window starts.

    The window at distance d is repeated if another suffix matches ``window_size - d`` bytes of
    this one and d bytes of its reversed context. Each condition defines an interval in a sort
    order, so the window is repeated if two suffixes share both intervals. The max distance is -1
    for suffixes with no repeated window.
    """
    context_order = np.argsort(to_sort_keys(contexts, sizes))
    context_lcp = common_prefix_lengths(contexts[context_order], sizes[context_order])
    context_rank = np.argsort(context_order)
    lower_bound = window_size - np.maximum(lcp, np.append(lcp[1:], 0))
    upper_bound = np.maximum(context_lcp, np.append(context_lcp[1:], 0))[context_rank]
    min_distance = np.full(len(sizes), window_size)
    max_distance = np.full(len(sizes), -1)
    for distance in range(lower_bound.min(), upper_bound.max() + 1):
        candidates = np.flatnonzero(
            (lower_bound <= distance) & (distance <= upper_bound)
        )
        suffix_intervals = np.cumsum(lcp < window_size - distance)[candidates]
        interval_keys = (
            suffix_intervals * (len(sizes) + 1)
            + np.cumsum(context_lcp < distance)[context_rank[candidates]]
        )
        order = np.argsort(interval_keys, kind="stable")
        is_group_start = changes(interval_keys[order])
        repeated = candidates[order[~(is_group_start & np.roll(is_group_start, -1))]]
        min_distance[repeated], max_distance[repeated] = (
            np.minimum(min_distance[repeated], distance),
            distance,
        )
    return min_distance, max_distance


def _merge_spans(
    row_ids: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    order = np.lexsort((spans, row_ids))
    row_ids, spans = row_ids[order], spans[order]
    running_max_end = np.maximum.accumulate(row_ids << 32 | spans & _LOW_32_MASK)
    is_start = changes(row_ids) | (
        (row_ids << 32 | spans >> 32) > np.roll(running_max_end, 1)
    )
    return (
        row_ids[is_start],
        spans[is_start] & ~_LOW_32_MASK
        | running_max_end[np.roll(is_start, -1)] & _LOW_32_MASK,
    )


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int").alias("start")


def _span_end(span: Column) -> Column:
    return span.bitwiseAND(_LOW_32_MASK).cast("int").alias("end")


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    """Expand both ends of a span to UTF-8 character boundaries."""

    def count_continuation_bytes(offset: Column, direction: int) -> Column:
        count = F.lit(3)
        for distance in (2, 1, 0):
            byte = F.substring(data, offset + 1 + distance * direction, 1)
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            count = F.when(is_continuation, count).otherwise(distance)
        return count.cast("long")

    return (
        span
        - F.shiftleft(count_continuation_bytes(_span_start(span), -1), 32)
        + count_continuation_bytes(_span_end(span), 1)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``, which must be sorted."""
    starts = F.array_prepend(F.transform(spans, _span_end), 0)
    ends = F.array_append(F.transform(spans, _span_start), F.octet_length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
