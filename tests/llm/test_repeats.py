import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from modelframe.llm import jobs, repeats, suffix_runs
from modelframe.llm.repeats import find_repeats, remove_repeats
from modelframe.llm.rows import row_key
from modelframe.llm.suffix_runs import ENTRY, Run, merge
from modelframe.llm.suffix_sample import Windows
from modelframe.llm.texts import Texts, utf8
from tests.llm.corpus import prose, make_texts_df, with_conflicting_columns
from tests.support import rows


def brute_force_repeats(texts: list[bytes], min_bytes: int) -> list[tuple[list, bytes]]:
    windows = [
        [text[start : start + min_bytes] for start in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    results = []
    for text, text_windows in zip(texts, windows, strict=True):
        repeat_mask = np.zeros(len(text), dtype=bool)
        for start, window in enumerate(text_windows):
            if window_counts[window] > 1:
                repeat_mask[start : start + min_bytes] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append((list(map(tuple, spans.tolist())), deduplicated))
    return results


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    actual = find_repeats(make_texts_df(spark, texts), min_bytes, **options).collect()
    expected = brute_force_repeats(
        [(row.text or "").encode() for row in actual], min_bytes
    )
    assert len(actual) == len(texts)
    assert [
        (list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ] == expected


def make_front_coded_run(strings: list[bytes]) -> Run:
    entries = np.zeros(len(strings), ENTRY)
    entries["size"] = list(map(len, strings))
    entries["shared"] = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    suffixes = b"".join(
        string[prefix_len:]
        for string, prefix_len in zip(strings, entries["shared"], strict=True)
    )
    return Run.unpack(Run(entries, suffixes, b"").pack(zstandard.ZstdCompressor()))


SORTED_BYTE_STRINGS = st.lists(
    st.text("a\0b", max_size=7).map(str.encode), min_size=1, max_size=8
).map(sorted)


@settings(deadline=None)
@given(st.lists(SORTED_BYTE_STRINGS, min_size=1, max_size=9))
def test_loser_tree_sorts_and_returns_common_prefix_lengths(runs):
    strings = [string for run in runs for string in run]
    order, prefix_lengths = merge([make_front_coded_run(run) for run in runs])
    merged = [strings[i] for i in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(strings)
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_loser_tree_scans_common_prefix_once_per_run(monkeypatch):
    bytes_scanned = []
    original_compare = suffix_runs.compare_from

    def compare_and_count(left, right, offset):
        bytes_scanned.append(original_compare(left, right, offset)[0] - offset)
        return original_compare(left, right, offset)

    monkeypatch.setattr(suffix_runs, "compare_from", compare_and_count)
    merge(
        [
            make_front_coded_run([b"x" * 100 + bytes([n]) for n in range(run, 200, 8)])
            for run in range(8)
        ]
    )
    assert sum(bytes_scanned) == 7 * 100


def test_finds_all_occurrences_of_repeats_of_at_least_200_bytes(spark):
    passage = prose("passage", 60)[:200]
    texts = [
        f"A{passage}B",
        f"CC{passage}D",
        f"E{passage[:199]}F",
        passage[:120],
        passage[120:],
    ]
    repeats_df = find_repeats(make_texts_df(spark, texts))
    assert rows(repeats_df, "doc_id", "spans") == [
        (0, [(1, 201)]),
        (1, [(2, 202)]),
        (2, []),
        (3, []),
        (4, []),
    ]


@pytest.mark.parametrize("size", [1, 12, 40])
def test_repetitive_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    fragments = [
        "".join(rng.choices("a\0é", k=rng.randint(1, size + 9))) for _ in range(12)
    ]
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(60)],
        size,
    )


def test_edge_case_rows_match_brute_force(spark):
    shared_text = prose("shared", 50)
    long_text = prose("long", 30_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, f"{prose(1, 40)} {shared_text}"),
        (None, prose(2, 40)),
        (3, prose(3, 40)),
        (3, prose(3, 40)),
        (3, prose(4, 40)),
        (-4, "a" * 200),
        (5, "b" * 201),
        (6, "cd" * 40_000),
        (7, f"{long_text} {shared_text} {long_text[70_000:70_300]}"),
    ]
    assert_matches_brute_force(spark, edge_cases, 200, bucket_bytes=5000)


def test_passage_shared_by_all_documents_does_not_skew_merges(spark):
    passage = prose("popular", 45)
    texts = [f"{prose(n, 22)} {passage} {prose(-n, 22)}" for n in range(1, 1500)]
    assert_matches_brute_force(spark, texts, 200)

    keyed_df = make_texts_df(spark, texts).select(
        row_key("doc_id", "text"), utf8("text")
    )
    keyed_df = keyed_df.toDF("key", "text")
    partition_plan = repeats._plan_partitions(keyed_df, 200, 1 << 20)
    windows = Windows(Texts.of(pa.array(texts), 208), 200)
    pieces, _ = windows.thin_out(
        windows.pieces(), lambda hashes: np.isin(hashes, partition_plan.crowded)
    )
    assert max(Counter(windows.core_hashes(windows.pieces())).values()) >= len(texts)
    assert max(Counter(windows.core_hashes(pieces)).values()) < len(texts) / 2


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark, either_plan):
    # In UTF-8, "é" and "©" share their last byte; "é" and "è" share their first.
    passage = prose("passage", 40)
    texts = [
        f"one é{passage}é two",
        f"three ©{passage}è four",
        f" {passage}\n",
        None,
        "",
        "short",
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, texts))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "spans") == [
        (doc_id, text, "mine")
        for doc_id, text in [
            (0, "one  two"),
            (1, "three  four"),
            (3, None),
            (4, ""),
            (5, "short"),
        ]
    ]


def test_empty_input_has_no_repeats(spark):
    assert (
        find_repeats(with_conflicting_columns(make_texts_df(spark, []))).collect() == []
    )


def test_job_matches_brute_force(spark, data_root):
    docs = rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    texts = [text.encode() for _, text in docs]
    expected = [
        (
            doc[0],
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc, text, (spans, deduplicated) in zip(
            docs, texts, brute_force_repeats(texts, 200), strict=True
        )
    ]
    assert rows(jobs.repeated_passages(spark, f"{data_root}/sf0.001")) == expected
    assert len(list(groupby(row[2] > 0 for row in expected))) > 2
