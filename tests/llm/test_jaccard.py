import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from modelframe.llm import jobs, jobs_sql
from modelframe.llm.components import connected_components
from modelframe.llm.count_tree import CountForest
from modelframe.llm.jaccard import JaccardJoin
from modelframe.llm.rows import id_from_key, row_key
from modelframe.llm.shingles import CountVectors, ShingleSets
from tests.llm.corpus import (
    find_connected_components,
    edited,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(texts: list, width: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    pairs = [
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    ]
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(threshold)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate chains and clusters of near-duplicates around the threshold, plus short texts."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t",
        "a",
        "A",
        "a b",
        "b a",
        "a\nB c",
        "a b c",
        "É",
        "é",
    ]
    for cluster_id in range(6):
        members = [prose(cluster_id, rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([3, 40])):
            parent = rng.choice(members)
            members.append(edited(parent, rng.sample(range(30), rng.randint(0, 2))))
        texts += members
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, "0.9", 512), (5, "0.8", 6)]
)
def test_edges_and_components_match_brute_force(spark, width, threshold, block_rows):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(
        make_texts_df(spark, texts), width, float(threshold), block_rows=block_rows
    )
    edges = brute_force_similar_pairs(texts, width, threshold)
    shingle_sets = [shingles(text, width) for text in texts]
    original_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    component_ids = find_connected_components(
        range(len(texts)), [edge[:2] for edge in edges]
    )
    assert rows(
        join.groups(), "doc_id", "n_shingles", "original_id", "component_id"
    ) == [
        (doc_id, len(shingle_set), original_ids[doc_id], component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected_pairs = [
        edge for edge in edges if all(original_ids[node] == node for node in edge[:2])
    ]
    assert len(expected_pairs) > 20
    assert_same_rows(join.pairs().collect(), expected_pairs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = prose(0, 12).split()
    long_text = prose("long", 90_000)
    texts = [" ".join(words[:size]) for size in (12, 11, 9)]
    texts += [
        long_text,
        edited(long_text, [89_000]),
        long_text[: len(long_text) // 2] + " " + prose("other", 45_000),
    ]
    groups = JaccardJoin(make_texts_df(spark, texts), 3, 0.9).groups()
    assert [row[1] for row in rows(groups, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_groups_large_cluster_without_enumerating_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    texts = [f"{prose('crowd', 150)} number{i}" for i in range(900)]
    groups = JaccardJoin(make_texts_df(spark, texts), block_rows=100).groups()
    assert rows(groups.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_group_regardless_of_id(spark, nothing_fits):
    first, second, third = (prose(seed, 200) for seed in range(3))
    edge_cases = [
        (5, first),
        (5, first),
        (None, first),
        (9, edited(first, [7])),
        (None, second),
    ]
    edge_cases += [
        (5, third),
        (1, None),
        (2, None),
        (3, ""),
        (3, ""),
        (-7, "x"),
        (4, "X"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, edge_cases))
    deduplicated = JaccardJoin(docs).one_per_group()
    assert deduplicated.columns == docs.columns
    expected = [
        (5, first),
        (None, second),
        (5, third),
        (1, None),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [*expected, (-7, "x")]
    )


def test_empty_input_returns_no_groups(spark):
    join = JaccardJoin(make_texts_df(spark, []))
    assert join.groups().collect() == join.pairs().collect() == []


def test_tree_join_returns_exactly_the_pairs_satisfying_the_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.uniform(0.5, 6, (300, 1)), (300, 8)).astype(np.uint8) + 1
    tree_ids = np.sort(rng.integers(3, size=300))
    labels = rng.integers(40, size=300)
    candidates = CountForest(points, tree_ids, labels).join(
        np.array([0, 1]), np.array([0, 2]), Fraction(2, 3)
    )
    pairs = [
        tuple(sorted(pair))
        for left, right, _ in candidates
        for pair in zip(left, right, strict=True)
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (tree_ids[a], tree_ids[b]) in ((0, 0), (1, 2))
        and labels[a] != labels[b]
        and 3 * points[[a, b]].min(axis=0).sum() >= 2 * points[[a, b]].max(axis=0).sum()
    ]
    assert expected and sorted(pairs) == expected


def test_tightened_bound_separates_unrelated_long_texts():
    texts = [
        prose(0, 30_000),
        prose(1, 30_000),
        edited(prose(0, 30_000), range(0, 30_000, 50)),
    ]
    count_vectors = CountVectors(
        ShingleSets.of(pa.array(texts), 5).points(Fraction(4, 5))
    )
    coarse_counts = count_vectors.folded()[:2]
    unrelated_bound, similar_bound = count_vectors.tighten(
        np.array([0, 0]), np.array([1, 2]), np.ones(2)
    )
    assert (
        unrelated_bound
        < 0.8
        < coarse_counts.min(axis=0).sum() / coarse_counts.max(axis=0).sum()
    )
    assert similar_bound >= brute_force_similar_pairs(texts, 5, "0.8")[0][2]


def test_finds_connected_components_across_tasks(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 501),
    ]
    random.Random(2).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = connected_components(
        edges_df.select(row_key("a", "a"), row_key("b", "b")), 30
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(actual.select(id_from_key("key"), id_from_key("root"))) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_row_keys_preserve_id_order_and_round_trip(spark):
    ids = [-(1 << 63), -1, 0, 1, 255, 1 << 40, (1 << 63) - 1, None]
    df = make_texts_df(spark, [(doc_id, "text") for doc_id in reversed(ids)])
    sorted_keys = df.select(row_key("doc_id", "text").alias("key")).orderBy("key")
    assert [row[0] for row in sorted_keys.select(id_from_key("key")).collect()] == ids


def test_job_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = jobs.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, data_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
