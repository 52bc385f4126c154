"""Tests for the persisted vector index: upserts, deletes, incremental sync and cell search."""

import dataclasses
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelframe.jobs import indexing as jobs
from modelframe.jobs.indexing_sql import INDEX_SYNC_STREAM
from modelframe.models.standins import hashing_embedder
from modelframe.operators.cell_search import search_cells
from modelframe.operators.index_migration import Migration
from modelframe.operators.index_sync import sync_changes
from modelframe.operators.standing_searches import refresh_results
from modelframe.operators.vector_index import Indexes, IndexSpec
from modelframe.operators.vector_search import VectorTable, nearest, nearest_to
from modelframe.plans.blocks import SCOPES
from modelframe.sources import store
from tests.fakes import make_length_embedder
from tests.support import get_executed_plan, rows, run_sql, settings

INDEX_SPEC = IndexSpec(
    "id long, seq int, text string, v array<float>", "id", "v", 2, "seq"
)


@pytest.fixture
def indexes(spark, tmp_path):
    return Indexes(spark, tmp_path)


@pytest.fixture
def index(indexes):
    return indexes.create("notes", INDEX_SPEC)


@pytest.fixture
def records(spark):
    return lambda *data: spark.createDataFrame(list(data), INDEX_SPEC.schema).coalesce(
        2
    )


def make_query_vectors(spark, *vectors) -> VectorTable:
    df = spark.createDataFrame(list(enumerate(vectors)), "query int, at array<float>")
    return VectorTable(df, "query", "at", 2)


def test_index_name_is_reserved_until_dropped(indexes, index, records):
    index.upsert(records((1, 1, "a", [0.0, 1.0])))
    with pytest.raises(FileExistsError):
        indexes.create("notes", INDEX_SPEC)
    with pytest.raises(ValueError, match="was created as"):
        indexes.open_or_create("notes", dataclasses.replace(INDEX_SPEC, dimension=3))
    indexes.drop("notes")
    with pytest.raises(LookupError):
        indexes.open("notes")
    with pytest.raises(LookupError):
        indexes.open("notes", index.version)
    assert rows(indexes.create("notes", INDEX_SPEC).entries().rows) == []
    with pytest.raises(LookupError, match="dropped"):
        indexes.open("notes", index.version)


def test_lifecycle_job_is_idempotent_but_rejects_populated_index(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    first_result, second_result = (
        rows(jobs.index_lifecycle(spark, data_dir, work_dir=tmp_path)) for _ in range(2)
    )
    assert first_result == second_result
    records_df = spark.read.parquet(f"{data_dir}/index_records.parquet")
    jobs.open_indexes(spark, tmp_path).open("trial").upsert(records_df)
    with pytest.raises(FileExistsError):
        jobs.index_lifecycle(spark, data_dir, work_dir=tmp_path)


def test_small_key_lookup_uses_data_skipping_on_large_index(spark, index):
    num_rows = 600_000
    permuted_id_expr = f"id * 7919 % {num_rows} AS id"
    index.upsert(
        spark.range(num_rows).selectExpr(
            permuted_id_expr, "1 seq", "'' text", "array(0F, 1F) v"
        )
    )
    keys_df = spark.createDataFrame(
        [(5,), (6,), (400_000,), (num_rows + 1,)], "id long"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        existing_df = index.table.held(keys_df)
        assert rows(existing_df) == [(5, 1), (6, 1), (400_000, 1)]
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < num_rows / 10


def test_data_skipping_finds_all_scattered_string_keys(spark, indexes, monkeypatch):
    monkeypatch.setattr("modelframe.sources.keyed._MIN_SKIPPED_BYTES", 0)
    index = indexes.create(
        "named", IndexSpec("id string, seq int, v array<float>", "id", "v", 1, "seq")
    )
    batch_df = spark.range(500).selectExpr(
        "concat(md5(string(id)), '\\'?{') id", "2 seq", "array(1F) v"
    )
    assert [
        index.upsert(batch_df),
        index.upsert(batch_df.withColumn("seq", F.lit(1))),
    ] == [500, 0]


def test_highest_sequence_wins_across_out_of_order_writes_and_compaction(
    spark, index, records, either_plan, monkeypatch
):
    monkeypatch.setattr(store, "MAX_SEGMENTS", 2)
    rng = random.Random(10)
    changes = [
        (rng.randrange(12), n, rng.choice([None, "a"]), [n / 2, 0.0]) for n in range(60)
    ]
    shuffled = rng.sample(changes, 60)
    index.upsert(records(*shuffled[10:30]))
    index.delete(records(*shuffled[:10]).select("id", "seq"))
    index.upsert(records(*shuffled[25:55], *shuffled[30:35]))
    index.upsert(records(*shuffled[55:]))

    latest_by_id = {change[0]: change for change in changes}
    expected = sorted(
        change for change in latest_by_id.values() if change not in shuffled[:10]
    )
    assert rows(index.reopened().entries().rows) == expected
    index.compact()
    assert (rows(index.reopened().entries().rows), index.table.segment_count) == (
        expected,
        1,
    )


def test_upsert_is_idempotent_and_quarantines_invalid_records_once(index, records):
    assert rows(index.refused()) == []
    valid_row = (1, 1, "a", [0.0, 0.0])
    invalid_rows = [
        (1, 2, "b", [1.0]),
        (None, 3, "c", [1.0, 1.0]),
        (2, 4, "d", [math.nan] * 2),
    ]
    batch_df = records(valid_row, *invalid_rows)
    assert index.upsert(batch_df.union(batch_df)) == 1
    version = index.version
    assert (index.upsert(batch_df), index.version) == (0, version)
    assert rows(index.entries().rows) == [valid_row]
    assert rows(index.refused(), "verdict") == [
        ("not_finite",),
        ("null_key",),
        ("wrong_length",),
    ]


def test_failed_upsert_leaves_index_unchanged(index, records):
    index.upsert(records((1, 1, "a", [0.0, 1.0])))
    failing_expr = F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise("b")
    batch_df = records((1, 2, "", [1.0, 1.0]), (2, 3, "", [1.0, 1.0])).withColumn(
        "text", failing_expr
    )
    with pytest.raises(Exception, match="lost"):
        index.upsert(batch_df)
    assert rows(index.reopened().entries().rows) == [(1, 1, "a", [0.0, 1.0])]


def test_upsert_fails_fast_on_column_type_mismatch(index, records):
    with pytest.raises(ValueError, match="v must be array<float>"):
        index.upsert(records().withColumn("v", F.col("v").cast("array<double>")))


def test_upsert_without_sequence_keeps_last_write_and_downcasts_keys(indexes, records):
    index = indexes.create(
        "plain", IndexSpec("id int, text string, v array<float>", "id", "v", 2)
    )
    index.upsert(records((1, 9, "old", [0.0, 0.0]), (2, 9, "other", [5.0, 5.0])))
    index.upsert(records((1, 0, "new", [9.0, 9.0]), (2**40, 0, "huge", [0.0, 0.0])))
    assert rows(nearest_to(index.entries(), [0, 0], 5, ["text"]), "rank", "text") == [
        (1, "other"),
        (2, "new"),
    ]
    assert rows(index.refused(), "id", "verdict") == [(2**40, "key_out_of_range")]
    with pytest.raises(ValueError, match="differing records"):
        index.upsert(records((3, 0, "a", [0.0, 0.0]), (3, 0, "b", [0.0, 0.0])))
    index.delete(records((1, 0, None, None)).select("id"))
    assert rows(index.entries().rows, "id") == [(2,)]


def test_upsert_does_not_recompute_embeddings(index, records, log):
    index.upsert(records((1, 1, "old", [0.0, 0.0])))
    texts_df = records((1, 2, "new", None), (2, 3, None, None))
    index.upsert(texts_df.withColumn("v", make_length_embedder(log)("text")))
    assert (rows(index.entries().rows), log.entries()) == (
        [(1, 2, "new", [3, 1])],
        ["new"],
    )


def test_sync_embeds_only_new_text_and_matches_rebuild(spark, indexes, index, log):
    change_rows = [
        (1, 1, "kept", False, 1),
        (2, 1, "before", False, 1),
        (3, 1, "removed", False, 1),
        (4, 5, None, True, 2),
        (1, 2, "kept", False, 3),
        (2, 2, "Before", False, 3),
        (3, 2, None, False, 3),
        (4, 4, "too late", False, 3),
    ]
    schema = "id long, seq int, text string, deleted boolean, at int"
    model = make_length_embedder(log)
    changes_df = spark.createDataFrame(change_rows, schema)
    for cutoff in (2, 3, 3):
        sync_changes(index, changes_df.filter(f"at <= {cutoff}"), "text", model)
    assert sorted(log.entries()) == ["Before", "before", "kept", "removed"]

    rebuilt_index = indexes.create("rebuilt", INDEX_SPEC)
    sync_changes(rebuilt_index, changes_df, "text", model)
    expected = [(1, 2, "kept", [4, 1]), (2, 2, "Before", [6, 1])]
    assert rows(index.entries().rows) == rows(rebuilt_index.entries().rows) == expected


def test_sync_with_late_arriving_file_matches_rebuild(spark, data_root, tmp_path):
    emails = pq.read_table(f"{data_root}/sf0.001/emails.parquet")
    input_dir = tmp_path / "emails.parquet"
    input_dir.mkdir()
    for name, batch in (
        ("newer", emails[len(emails) // 10 :]),
        ("older", emails[: len(emails) // 10]),
    ):
        pq.write_table(batch, input_dir / f"{name}.parquet")
        jobs.index_sync_incremental(spark, str(tmp_path), work_dir=tmp_path / "work")
    entries_df = (
        jobs.open_indexes(spark, tmp_path / "work").open("emails").entries().rows
    )
    rebuild_sql = f"SELECT id, version FROM ({INDEX_SYNC_STREAM}) ORDER BY ALL"
    assert (
        rows(entries_df, "id", "version")
        == run_sql(f"{data_root}/sf0.001", rebuild_sql)[1]
    )


def test_migration_preserves_all_changes_and_embeds_each_once(
    spark, indexes, records, log
):
    old_vector = [0.0] * 3
    index = indexes.create("moving", dataclasses.replace(INDEX_SPEC, dimension=3))
    index.upsert(
        records(
            *(
                (n, 1, text, old_vector)
                for n, text in enumerate(["a", "bb", "ccc", None, "e"])
            )
        )
    )
    Migration(index, "text", make_length_embedder(log)).catch_up()
    index.upsert(
        records(
            (1, 2, "edited", old_vector),
            (3, 2, "late", old_vector),
            (4, 2, None, old_vector),
        )
    )
    index.delete(records((2, 2, None, None)).select("id", "seq"))
    assert (
        nearest_to(indexes.open("moving").entries(), old_vector, 9, ["id"]).count() == 4
    )

    Migration(index, "text", make_length_embedder(log)).switch()
    migrated_index = index.reopened()
    assert migrated_index.spec == indexes.open("moving").spec == INDEX_SPEC
    assert sorted(log.entries()) == ["a", "bb", "ccc", "e", "edited", "late"]
    assert rows(migrated_index.store.read("set_aside"), "id") == [(4,)]
    migrated_index.upsert(
        records(
            (1, 3, "new", [9.0, 9.0]),
            (5, 1, "x", old_vector),
            (2, 1, "gone", [0.0, 0.0]),
        )
    )
    expected = [(0, 1, "a", [1, 1]), (1, 3, "new", [9, 9]), (3, 2, "late", [4, 1])]
    assert rows(migrated_index.entries().rows) == expected
    assert rows(migrated_index.refused(), "id", "verdict") == [(5, "wrong_length")]
    with pytest.raises(FileExistsError):
        index.upsert(records((6, 1, "from an outdated handle", old_vector)))


def test_sync_rejects_different_embedding_model(index, records):
    sync_changes(index, records((1, 1, "a", None)), "text", hashing_embedder(2))
    sync_changes(
        index.reopened(), records((2, 1, "b", None)), "text", hashing_embedder(2)
    )
    with pytest.raises(ValueError, match="another model"):
        sync_changes(
            index.reopened(), records(), "text", hashing_embedder(2, unit_length=True)
        )


@pytest.mark.parametrize("built_from", [0, 400])
def test_cells_reflect_upserts_and_deletes_without_rebuild(
    spark, index, records, built_from
):
    grid = [(n, 1, None, [n % 20 * 1.0, n // 20 * 1.0]) for n in range(400)]
    index.upsert(records(*grid[:built_from]))
    index.build_cells()
    index.upsert(records(*grid, (0, 2, None, [19.0, 19.5])))
    index.delete(records((1, 2, None, None)).select("id", "seq"))

    neighbors_df = index.reopened().search_cells(
        make_query_vectors(spark, [0.1, 0.0], [19.0, 20.0]), 1
    )
    assert rows(neighbors_df, "query", "id") == [(0, 20), (1, 0)]
    assert index.members().rows.dropna(subset="cell").count() == 399
    assert index.store.properties["cells"]["probes"] <= 6

    queries = make_query_vectors(spark, [0.0, 0.0])
    routed_queries = queries.with_rows(queries.rows.withColumn(SCOPES, F.lit([0, 3])))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "In(cell, [0,3])" in get_executed_plan(
            search_cells(index.members(), routed_queries, 1)
        )


def test_saved_search_results_stay_exact_as_entries_and_queries_change(
    spark, index, records, tmp_path
):
    def assert_refresh_matches_exact_search(*vectors):
        queries = make_query_vectors(spark, *vectors)
        refreshed_df = refresh_results(index, queries, 2, tmp_path / "results")
        assert rows(refreshed_df) == rows(
            nearest(index.entries().keeping("seq"), queries, 2)
        )

    index.upsert(records(*((n, 1, None, [float(n), 0.0]) for n in range(10))))
    assert_refresh_matches_exact_search([0.0, 0.0], [9.0, 0.0])
    index.upsert(records((0, 2, None, [50.0, 0.0]), (10, 1, None, [9.0, 0.5])))
    assert_refresh_matches_exact_search([0.0, 0.0], [9.0, 0.0])
    index.delete(records((9, 2, None, None)).select("id", "seq"))
    assert_refresh_matches_exact_search([4.0, 0.0], [9.0, 0.0], [60.0, 0.0])
    assert_refresh_matches_exact_search([4.0, 0.0])
