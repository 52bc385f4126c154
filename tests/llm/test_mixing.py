import re
from collections import Counter

import numpy as np
import pytest

from modelframe.llm import jobs
from modelframe.llm.mixing import Schedule, allocate_capped_shares, mix_sources, permute
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def numbered(spark):
    """Return documents with unique words, so each sampled word can be traced to its origin."""
    texts = [
        " ".join(f"{doc_id}.{position}" for position in range(doc_id % 37))
        for doc_id in range(300)
    ]
    records = [
        (doc_id, text, ["a", "a", "b", None][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 1000, 1000]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_indexes_are_permuted_by_key(count):
    index = np.arange(count + 1)
    permutations = [
        permute(index, np.full(count + 1, count), np.full(count + 1, key, "u8"))
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == list(index) and permutations[0][-1] == count
    assert count < 64 or (permutations[0] == permutations[1]).mean() < 0.2


def test_schedule_fills_shards_and_meets_quotas_with_multinomial_variance():
    schedule = Schedule(
        np.array([10**6] * 3), np.array([500_000, 200_000, 35]), 10, 100, seed=0
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.counts, range(schedule.shards)), strict=True)
    )
    assert counts.sum(axis=0).tolist() == [50_000, 20_000, 4]
    assert set(counts.sum(axis=1)[:-1]) == {100}
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert 3 < counts[:-1, 0].std() < 8


def test_block_contents_match_reported_usage(numbered):
    options = {"budget": 1.5, "block_words": 16, "shard_slots": 20}
    mix = mix_sources(numbered, {"a": 1, "b": 5, None: 1}, **options)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert all(row.taken == words_per_doc[row.doc_id] for row in usage) and set(
        word_counts.values()
    ) == {1, 2}
    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks) <= 6
    assert sorted(block.shard * 20 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    for source in ("a", "b", None):
        source_usage = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_usage) == round(source_usage[0].target)
    repartitioned_mix = mix_sources(
        numbered.repartition(5), {"a": 1, "b": 5, None: 1}, **options
    )
    assert rows(repartitioned_mix.excerpts()) == rows(mix.excerpts())


def test_usage_reports_each_edge_case_row_separately(spark):
    edge_cases = [
        (1, None, "a"),
        (2, " \n", "empty"),
        (None, "x\u00a0y z", "a"),
        (3, "p\nq", "a"),
    ]
    edge_cases += [
        (3, "p\nq", "a"),
        (4, "w " * 300_000, None),
        (5, "not wanted", "other"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(edge_cases, DOCUMENTS_SCHEMA)
    )
    mix = mix_sources(docs_df, {"a": 1, "empty": 1, None: 1}, budget=9)
    assert rows(mix.usage(), "doc_id", "size", "taken") == [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 4),
        (3, 2, 4),
        (4, 300_000, 600_000),
        (5, 2, 0),
    ]
    assert rows(mix.excerpts().filter("doc_id = 3"), "text") == [("p\nq",)] * 4


def test_empty_input_produces_empty_mix(numbered):
    mix = mix_sources(numbered.limit(0), {})
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_rejects_too_many_sources(numbered):
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(numbered, {}, max_sources=2)


def test_job_meets_per_source_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    source_sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += len(re.findall(r"[^\x20\x09-\x0D]+", doc.text))
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    low, high = 0, 2 * source_sizes.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * source_sizes[source])
            for source in source_sizes
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * source_sizes.total()
            else (low, scale)
        )
    usage = jobs.source_mix(spark, f"{data_root}/sf0.01").collect()
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert len(usage) == len(docs) and dict(sampled_words) == pytest.approx(
        targets, abs=0.51
    )
