import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from modelframe.llm import jobs
from modelframe.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import edited, prose, make_texts_df, with_conflicting_columns
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def is_contaminated(text: str, item: str) -> bool:
    text_hashes, item_hashes = (
        np.array([*map(hash, re.findall(r"[^\W_]+", t.lower()))]) for t in (text, item)
    )
    ngram_size, max_mismatches = (
        (13, 2) if len(item_hashes) >= 13 else (len(item_hashes), 0)
    )
    if not 8 <= ngram_size <= len(text_hashes):
        return False
    mismatches = sliding_window_view(text_hashes, ngram_size)[
        :, None
    ] != sliding_window_view(item_hashes, ngram_size)
    return mismatches.sum(axis=2).min() <= max_mismatches


def test_edited_quotes_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    items = [prose(f"item{size}", size) for size in (7, 8, 12, 13, 14, 20, 40)]
    texts = []
    for doc_id in range(300):
        words = rng.choice(items).split()[rng.randint(0, 1) :][:16]
        quote = edited(
            " ".join(words), rng.sample(range(len(words)), rng.randint(0, 3))
        )
        texts.append(
            f"{prose(doc_id, rng.randint(0, 9))} {quote} {prose(-doc_id, rng.randint(0, 9))}"
        )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    flagged = flag_contaminated(make_texts_df(spark, texts), benchmark)
    expected = [
        [item_id for item_id, item in enumerate(items) if is_contaminated(text, item)]
        for text in texts
    ]
    assert 60 < sum(map(bool, expected)) < 240
    assert rows(flagged, "doc_id", "contaminated", "item_ids") == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in enumerate(expected)
    ]


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    item = prose("item", 14, "bb")
    null_id_item = prose("unnamed", 14)
    halves = item.split()[:7], item.split()[7:]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(halves[0])),
        (4, " ".join(halves[1])),
        (None, "clean"),
    ]
    docs += [
        (None, "“" + "”,\n".join(item.upper().split())),
        (5, item),
        (5, item),
        (5, "clean"),
    ]
    docs += [(6, f"{prose(0, 200_000)} {item}"), (7, null_id_item)]
    docs = with_conflicting_columns(make_texts_df(spark, docs, partitions=1))
    items = [(1, item), (1, item), (2, item), (3, None), (4, ""), (None, null_id_item)]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    flagged = flag_contaminated(docs, benchmark).filter("contaminated")
    assert rows(flagged, "doc_id", "item_ids") == [
        *((n, [1, 2]) for n in (None, 5, 5, 6)),
        (7, []),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id") == [(None,), (1,), (2,), (3,), (4,), (5,)]


def test_empty_tables(spark):
    docs = make_texts_df(spark, [prose(0, 20)])
    benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert rows(flag_contaminated(docs, benchmark), "contaminated") == [(False,)]
    assert (
        flag_contaminated(docs.limit(0), docs.toDF("item_id", "text")).collect() == []
    )


def test_rejects_masks_that_could_miss_contamination():
    with pytest.raises(ValueError, match="miss"):
        OverlapCriteria(substitutions=3)


def test_job_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    items = rows(spark.read.parquet(f"{data_dir}/benchmark.parquet"), "text")
    docs = rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (doc_id, sum(is_contaminated(text, item) for (item,) in items))
        for doc_id, text in docs
    ]
    assert rows(jobs.benchmark_leaks(spark, data_dir), "doc_id", "n_items") == expected
    assert any(count for _, count in expected)
