from itertools import product

import numpy as np
import pytest

from modelframe.llm import jobs
from modelframe.llm.cap_filters import CapFilters, ProductCode, l2_normalize
from modelframe.llm.embedding_dedup import group_near_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_list_decoding_returns_exactly_the_codewords_above_threshold(monkeypatch):
    monkeypatch.setattr("modelframe.llm.cap_filters._MAX_WORDS", 5)
    rng = np.random.default_rng(0)
    code = ProductCode(80, 5**4, rng)
    vectors = l2_normalize(rng.normal(size=(200, 80)))
    scores = code.block_scores(vectors)
    cosines = [
        scores[range(4), :, word_indices].sum(axis=0)
        for word_indices in product(range(5), repeat=4)
    ]
    expected = np.argwhere(np.transpose(cosines) > code.level)
    assert len(expected) > 50 and np.array_equal(
        np.transpose(code.decode(vectors)), expected
    )


@pytest.mark.parametrize(
    ("dimension", "count"), [(3, 1000), (64, 1000), (64, 10**8), (384, 10**5)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimension, count):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(500, dimension)))
    noise = rng.normal(size=(500, dimension))
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    filters = CapFilters(dimension, count, 0.98, 0.999, seed=0)
    similar = 0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal
    filter_hits = [
        set(zip(*filters.passed(vectors), strict=True))
        for vectors in (base, similar, orthogonal)
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 490
    assert len({row for row, _ in filter_hits[0] & filter_hits[2]}) <= 10


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_edges_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(40, 64)))[
        np.minimum(rng.integers(60, size=300), 39)
    ]
    vectors = (
        centres + rng.normal(size=(300, 64)) * rng.uniform(0, 0.03, (300, 1))
    ).astype("f4")
    vectors[250:], labels = vectors[:50], rng.integers(2, size=300)
    data = list(zip(range(300), vectors.tolist(), labels.tolist(), strict=True))
    data = spark.createDataFrame(data, VECTORS_SCHEMA)
    grouped = group_near_vectors(
        data, within="label", recall=1 - 1e-9, block_rows=block_rows
    )
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(300, dtype=bool)
    )
    component_ids = find_connected_components(
        range(300), np.argwhere(adjacency).tolist()
    )
    assert rows(grouped, "vec_id", "n_links", "component_id", "kept") == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(300)
    ]


def test_invalid_vectors_and_labels_have_no_matches(spark, nothing_fits):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [(valid_vector, None)] * 2
        + [
            (valid_vector, 2),
            (valid_vector + [0.0], 1),
        ]
    )
    data = [(10 + i, *row) for i, row in enumerate(singletons)]
    data += [
        (1, valid_vector, 1),
        (1, valid_vector, 1),
        (None, valid_vector, 1),
        (2, [2e30, 4e30, 6.1e30], 1),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(data, VECTORS_SCHEMA))
    grouped = group_near_vectors(vectors, within="label")
    assert grouped.columns == [*vectors.columns, "n_links", "component_id", "kept"]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [(10 + i, 0, 10 + i, True) for i in range(len(singletons))]
    assert_same_rows(
        grouped.select("vec_id", *grouped.columns[-3:]).collect(), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []


def test_job_edge_counts_match_brute_force(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    ids, vectors, labels = map(np.array, zip(*rows(df, "vec_id", "embedding", "label")))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    actual = jobs.near_duplicate_vectors(spark, f"{data_root}/sf0.01")
    assert rows(actual, "vec_id", "n_links") == list(
        zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    )
