"""Test vector and keyword search against brute-force reference results."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelframe.jobs import indexing, search
from modelframe.jobs.shared_sql import INDEX_ENTRIES, is_valid_vector
from modelframe.operators.cells import CellSettings, _k_means, _Sample, train_cells
from modelframe.operators.keyword_search import (
    keyword_search,
    corpus_search_columns,
    query_search_columns,
)
from modelframe.operators.neighbors import neighbor_graph, recall_by_budget
from modelframe.operators.vector_index import Indexes, IndexSpec
from modelframe.operators.vector_search import METRICS, VectorTable, nearest, nearest_to
from modelframe.plans.blocks import FEATURES, SCOPE, SCOPES, WANTED, BlockMatcher
from modelframe.plans.matching import BLOCK_ELEMENTS_KEY
from modelframe.plans.sizing import BROADCAST_BYTES_KEY
from tests.support import (
    assert_same_rows,
    disk_use,
    get_executed_plan,
    rows,
    run_sql,
    settings,
)


def make_vector_table(spark, key, vectors, **columns) -> VectorTable:
    data = list(zip(range(len(vectors)), vectors, *columns.values(), strict=True))
    schema = ", ".join(
        [f"{key} long", "vector array<float>", *(f"{name} int" for name in columns)]
    )
    return VectorTable(
        spark.createDataFrame(data, schema), key, "vector", len(vectors[0])
    )


def reference_cost(metric, query, entry):
    if metric == "euclidean":
        return math.dist(query, entry)
    scale = math.hypot(*query) * math.hypot(*entry) if metric == "cosine" else 1
    return -round(math.sumprod(query, entry) / scale, 9) if scale else None


@pytest.mark.parametrize("same", [None, "sender"])
@pytest.mark.parametrize("metric", METRICS)
def test_nearest_matches_brute_force(spark, either_plan, metric, same):
    rng = random.Random(6)

    def make_vectors(count):
        return [[float(rng.randint(-2, 2)) for _ in range(3)] for _ in range(count)]

    entry_vectors = make_vectors(200) + [[1.0, 1.0, 0.0]] * 100 + [[0.0] * 3]
    entry_senders = rng.choices([1, 1, 2, 3, None], k=len(entry_vectors))
    query_vectors = [
        [0.0] * 3,
        [1.0, 1.0, 0.0],
        *make_vectors(60),
        None,
        [1.0],
        [math.nan] * 3,
    ]
    k_values = rng.choices([1, 2, 7, 500, 0, -1], k=len(query_vectors))
    query_senders = rng.choices([1, 2, 4, None], k=len(query_vectors))
    queries = make_vector_table(
        spark, "query", query_vectors, wanted=k_values, sender=query_senders
    )
    entries = make_vector_table(spark, "id", entry_vectors, sender=entry_senders)
    entries = entries if same else entries.keeping()
    result_df = nearest(entries, queries, F.col("wanted"), metric, same=same)

    expected = []
    for query_id, vector in enumerate(query_vectors[:-3]):
        costs = [
            (reference_cost(metric, vector, entry), entry_id)
            for entry_id, entry in enumerate(entry_vectors)
            if not same or entry_senders[entry_id] == (query_senders[query_id] or -1)
        ]
        top_k = sorted(pair for pair in costs if pair[0] is not None)[
            : max(k_values[query_id], 0)
        ]
        expected += [
            (query_id, rank, entry_id, cost)
            for rank, (cost, entry_id) in enumerate(top_k, 1)
        ]
    cost_col = F.col("distance") if metric == "euclidean" else -F.col("score")
    assert_same_rows(
        result_df.select("query", "rank", "id", cost_col).collect(), expected
    )


def test_small_distances_between_large_vectors_keep_precision(spark):
    entries = make_vector_table(
        spark, "id", [[2.0**30, offset / 1024] for offset in (3, 1, 2)]
    )
    assert rows(nearest_to(entries, [2.0**30, 0.0], 1, ["id"])) == [(1, 1, 1 / 1024)]


def test_nearest_to_validates_query_vector(spark):
    entries = make_vector_table(spark, "id", [[1.0, 0.0]])
    assert rows(nearest_to(entries, None, 2, ["id"])) == []
    for vector in ([1.0], [1.0, math.inf]):
        with pytest.raises(ValueError, match="2 finite elements"):
            nearest_to(entries, vector, 2, ["id"])


@pytest.mark.parametrize("mode", ["whole", "scoped", "each_scope"])
def test_keyword_search_matches_brute_force(spark, either_plan, mode):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(80)]

    def make_text_data(count, key):
        weights = [1 / (i + 1) for i in range(80)]
        lengths = rng.choices([0, 1, 3, 8, 200], k=count)
        texts = [" ".join(rng.choices(vocabulary, weights, k=n)) for n in lengths] + [
            None,
            key,
        ]
        data = [(i, text, rng.choice([1, 1, 2, None])) for i, text in enumerate(texts)]
        return data, spark.createDataFrame(data, f"{key} long, text string, box int")

    (corpus_rows, corpus_df), (query_rows, queries_df) = make_text_data(
        300, "id"
    ), make_text_data(60, "query")
    scope = F.col("box") if mode == "scoped" else None
    result_df = keyword_search(
        corpus_df.select("id", "box", *corpus_search_columns("text", scope)),
        "id",
        queries_df.select("query", *query_search_columns("text", scope)),
        ["query"],
        count=3,
        each_scope="box" if mode == "each_scope" else None,
        keep_unmatched=mode != "each_scope",
    )

    expected = []
    for query_id, query_text, query_scope in query_rows:
        scope_groups = {
            "whole": [[1, 2, None]],
            "scoped": [[query_scope or 0]],
            "each_scope": [[1], [2]],
        }
        for allowed_scopes in scope_groups[mode]:
            query_terms = set((query_text or "").split())
            costs = [
                (-len(query_terms.intersection((text or "").split())), doc_id)
                for doc_id, text, doc_scope in corpus_rows
                if doc_scope in allowed_scopes
            ]
            top_k = [
                (query_id, r, i, -c)
                for r, (c, i) in enumerate(sorted(costs)[:3], 1)
                if c
            ]
            expected += (
                top_k
                if top_k or mode == "each_scope"
                else [(query_id, None, None, None)]
            )
    assert_same_rows(rows(result_df, "query", "rank", "id", "shared"), expected)


def test_neighbor_graph_has_high_recall_on_unclustered_vectors(spark):
    points = np.random.default_rng(8).standard_normal((900, 24)).astype(np.float32)
    points[::3] = points[0]
    graph_df = neighbor_graph(make_vector_table(spark, "id", points.tolist()), 2)
    vectors = dict(enumerate(points.astype(float)))
    assert_high_recall(rows(graph_df), vectors, vectors, 2, without_self=True)


def test_neighbor_graph_does_not_replicate_vectors_per_probed_cell(spark):
    rng = np.random.default_rng(16)
    points = 4 * rng.standard_normal((4, 512)).repeat(300, axis=0) + rng.normal(
        size=(1200, 512)
    )
    points = points.astype(np.float32)
    with settings(spark, {BLOCK_ELEMENTS_KEY: 150_000}), disk_use(
        spark
    ) as get_disk_bytes:
        edges = rows(neighbor_graph(make_vector_table(spark, "id", points.tolist()), 2))
        assert get_disk_bytes() < 26 * points.nbytes
    vectors = dict(enumerate(points.astype(float)))
    assert_high_recall(edges, vectors, vectors, 2, without_self=True)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_packing_is_lossless_for_valid_vectors(spark, kind):
    vectors = [[0.1, -3e38], [1e-45, 0.0], None, [1.0], [None, 1.0], [math.nan, 1.0]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), f"id long, vector array<{kind}>"
    )
    assert (
        rows(VectorTable(df, "id", "vector", 2).packed().unpacked().rows)
        == rows(df)[:2]
    )


def test_neighbor_graph_has_high_recall_across_regions(spark):
    points = np.random.default_rng(17).standard_normal((200, 4)).astype(np.float32)
    cell_settings = CellSettings(cells_per_region=6, tolerance=1)
    graph_df = neighbor_graph(
        make_vector_table(spark, "id", points.tolist()), 2, cell_settings
    )
    vectors = dict(enumerate(points.astype(float)))
    assert_high_recall(rows(graph_df), vectors, vectors, 2, without_self=True)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_small_graph_returns_all_available_neighbors(spark, size):
    table = make_vector_table(spark, "id", [[float(i**2)] for i in range(size)])
    assert neighbor_graph(table, 2).count() == size * (size - 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def entries(data_dir):
    return dict(run_sql(data_dir, f"SELECT id, text_vector FROM {INDEX_ENTRIES}")[1])


@pytest.fixture(scope="module")
def searches(data_dir):
    valid_queries_sql = f"SELECT query_id, query_vector FROM search_queries WHERE {is_valid_vector('query_vector')}"
    return dict(run_sql(data_dir, valid_queries_sql)[1])


def assert_high_recall(actual, queries, entries, k, without_self=False):
    """Assert that each query has ``k`` correctly ranked results and overall recall@k is >= 0.9."""
    neighbors_by_query = defaultdict(list)
    matrix = np.array(list(entries.values()))
    hits = 0
    for query_id, rank, entry_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(queries[query_id], entries[entry_id])
        )
        assert rank == len(neighbors_by_query[query_id]) + 1 and not (
            without_self and entry_id == query_id
        )
        neighbors_by_query[query_id].append((distance, entry_id))
    assert neighbors_by_query.keys() == queries.keys()
    for query_id, neighbors in neighbors_by_query.items():
        assert neighbors == sorted(set(neighbors)) and len(neighbors) == k
        kth_distance = np.sort(np.linalg.norm(matrix - queries[query_id], axis=1))[
            k - 1 + without_self
        ]
        hits += sum(distance <= kth_distance + 1e-9 for distance, _ in neighbors)
    assert hits >= 0.9 * len(actual)


@pytest.mark.parametrize(
    "job", [search.vector_search_indexed, search.indexed_search_after_upserts]
)
def test_indexed_search_has_high_recall(spark, data_dir, entries, searches, job):
    actual = rows(job(spark, data_dir), "query_id", "rank", "id", "distance")
    assert_high_recall(actual, searches, entries, 10)


def test_approximate_search_has_high_recall_with_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(13)
    points = rng.standard_normal((150, 16)).repeat(12, axis=0) + rng.normal(
        0, 1e-3, (1800, 16)
    )
    points, query_vectors = points.astype(np.float32), rng.standard_normal(
        (60, 16), dtype=np.float32
    )
    spec = IndexSpec("id long, vector array<float>", "id", "vector", 16)
    index = Indexes(spark, tmp_path).create("copies", spec)
    index.upsert(make_vector_table(spark, "id", points.tolist()).rows)
    index.build_cells()
    assert index.store.properties["cells"]["probes"] == 1

    result_df = index.search_cells(
        make_vector_table(spark, "query", query_vectors.tolist()), 10
    )
    queries, entries = (
        dict(enumerate(vectors.astype(float))) for vectors in (query_vectors, points)
    )
    assert_high_recall(
        rows(result_df, "query", "rank", "id", "distance"), queries, entries, 10
    )
    single_query_df = index.search_cells(
        make_vector_table(spark, "query", query_vectors[:1].tolist()), 10
    )
    assert rows(single_query_df) == rows(result_df.filter("query = 0"))


def test_two_level_index_has_high_recall(spark, data_dir, entries, searches, tmp_path):
    cell_settings = CellSettings(cells_per_region=3)
    result_df = search.vector_search_indexed(
        spark, data_dir, cells=cell_settings, work_dir=tmp_path
    )
    assert (
        len(indexing.open_indexes(spark, tmp_path).open("records").centres().regions)
        > 4
    )
    assert_high_recall(rows(result_df), searches, entries, 10)


def test_train_cells_bounds_cell_size_and_warns_if_not_converged(spark, nothing_fits):
    points = np.random.default_rng(14).standard_normal((3000, 2)).tolist()
    table = make_vector_table(spark, "id", points).materialized()
    centroids, _ = train_cells(
        table, CellSettings(cell_rows=20, cells_per_region=30, tolerance=0.2)
    )
    assert centroids.count > 140
    assert max(Counter(rows(centroids.assign(table).rows, "cell")).values()) < 100
    with pytest.warns(UserWarning, match="unsettled"):
        train_cells(table, CellSettings(tolerance=-1, max_passes=1))


def test_nearest_batches_queries_and_ranks_large_k_without_window(spark):
    entries = make_vector_table(spark, "id", [[float(i)] for i in range(1500)])
    queries = make_vector_table(spark, "query", [[-1.0]] * 40, wanted=[1200] + [2] * 39)
    with settings(spark, {BROADCAST_BYTES_KEY: 1500}):
        result_df = nearest(entries, queries, F.col("wanted"))
    expected = [
        (query_id, n + 1, n)
        for query_id in range(40)
        for n in range(2 if query_id else 1200)
    ]
    assert rows(result_df, "query", "rank", "id") == expected
    assert "1000, Partial" in get_executed_plan(result_df)


def test_similar_email_graph_has_high_recall(spark, data_dir, entries):
    edges = rows(search.similar_email_graph(spark, data_dir))
    assert_high_recall(edges, entries, entries, 2, without_self=True)


def test_cell_training_converges_to_few_compact_cells(spark, data_dir, entries):
    assignments = rows(indexing.index_cell_training(spark, data_dir))
    ids, cells, distances = map(np.array, zip(*assignments, strict=True))
    assert ids.tolist() == sorted(entries)
    assert len(set(cells)) == cells.max() + 1 <= math.ceil(math.sqrt(len(ids)))
    points = np.array([entries[key] for key in ids])
    centroids = np.array(
        [points[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), cells])
    assert (centroid_distances.argmin(axis=1) == cells).mean() >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.65 * np.square(points - points.mean(axis=0)).sum()
    )


def test_recall_increases_with_search_budget(spark, data_dir, searches):
    recall_rows = rows(search.search_recall_tuning(spark, data_dir))
    budgets, neighbor_counts, _, recall = zip(*recall_rows, strict=True)
    assert budgets == (2, 10, 30, 100) and set(neighbor_counts) == {10 * len(searches)}
    assert (
        list(recall) == sorted(recall)
        and recall[0] < 0.75 <= recall[2] <= recall[3] == 1
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_arrow_batch_size_is_capped_unless_set_in_session(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    entries, queries = (
        make_vector_table(session, key, [[0.0], [1.0]]) for key in ("id", "query")
    )
    assert rows(recall_by_budget(entries, queries, 1, [100])) == [(100, 2, 2, 1.0)]
    wide_df = session.range(0, 6000, 1, 1).selectExpr("array_repeat(float(id), 1024)")
    batch_sizes_df = wide_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(rows(batch_sizes_df)) < (9_000_000,)
    session.conf.set(config_key, "12345")
    nearest(entries, queries)
    assert session.conf.get(config_key) == "12345"


def test_scopes_absent_from_block_use_no_memory():
    class ConstantScorer:
        def __init__(self, entries, queries):
            pass

        def best(self, entries, queries, k):
            yield queries, np.full(len(queries), entries[0]), np.zeros(len(queries))

    entries = pa.table({"id": [5], SCOPE: [7], FEATURES: [[0.0]]})
    query_fields = {WANTED: 1, FEATURES: [0.0], SCOPES: np.arange(20_000)}
    queries = pa.Table.from_pylist(
        [{"query": query_id, **query_fields} for query_id in range(20)]
    )
    matcher = BlockMatcher(ConstantScorer, "id", ["id"], ["query"], None, False)
    list(matcher(entries, queries[:1]))
    matches, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(matcher(entries, queries))
    )
    assert matches["id"].to_pylist() == [5] * 20 and peak_bytes < 1_000_000


def test_k_means_does_not_duplicate_sample_in_memory():
    rng = np.random.default_rng(18)
    true_centroids = 10 * rng.standard_normal((4, 1024), dtype=np.float32)
    points = true_centroids.repeat(4000, axis=0) + rng.standard_normal(
        (16000, 1024), dtype=np.float32
    )
    centroids, peak_bytes = measure_peak_memory(
        lambda: _k_means(_Sample(np.split(points, 8) * 2), 4)
    )
    means = points.reshape(4, 4000, 1024).mean(axis=1, dtype=np.float64)
    assert centroids[centroids[:, 0].argsort()] == pytest.approx(
        means[means[:, 0].argsort()]
    )
    assert peak_bytes < 2 * points.nbytes


def test_semantic_search_finds_emails_without_keyword_overlap(spark, tmp_path):
    # Generate synthetic emails on 100 topics with disjoint six-word vocabularies.
    rng = random.Random(9)
    topics = [[f"t{t}w{w}" for w in range(6)] for t in range(100)]
    contents = [" ".join(rng.sample(topics[i % 100], 3)) for i in range(2000)]
    emails_df = spark.createDataFrame(
        list(enumerate(contents)), "id long, content string"
    )
    blank_columns = [f"'' AS {name}" for name in ("from_email", "to_email", "title")]
    emails_df = emails_df.selectExpr(
        "*", "1 AS version", "false AS deleted", *blank_columns
    )
    emails_df.write.parquet(f"{tmp_path}/emails.parquet")
    queries_df = spark.createDataFrame(
        [(1, "t0w0")], "query_id long, query_text string"
    )
    queries_df.write.parquet(f"{tmp_path}/search_queries.parquet")

    with pytest.raises(LookupError, match="no model named"):
        search.pretrained_semantic_search(spark, tmp_path, work_dir=tmp_path / "work")
    search.latent_embedder_training(spark, tmp_path, work_dir=tmp_path / "work")
    result_df = search.pretrained_semantic_search(
        spark, tmp_path, count=20, work_dir=tmp_path / "work"
    )
    assert {email_id % 100 for (email_id,) in rows(result_df, "id")} == {0}
    assert (
        Counter("t0w0" in content for (content,) in rows(result_df, "content"))[False]
        > 0
    )
