"""Streaming jobs match batch results under split, duplicate or late input and after failures."""

import shutil
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelframe.jobs.indexing import index_upsert_stream, open_indexes
from modelframe.jobs.listing import all_jobs
from modelframe.models.backend import PermanentError
from modelframe.sources.catalog import Database
from modelframe.sources.store import Store
from tests.fakes import make_failing_chat_model, make_failing_translator
from tests.support import assert_matches_sql, rows, read_reference_sql

STREAMED_TABLES = {
    "extraction_stream": "emails",
    "endpoint_usage_stream": "model_calls",
    "index_upsert_stream": "index_records",
    "index_sync_stream": "emails",
    "saved_search_stream": "index_records",
    "classify_stream": "tagged_prompts",
    "translation_stream": "translation_requests",
    "agent_request_stream": "agent_requests",
}
STATIC_TABLES = ("search_queries", "lexicon", "agent_configs", "report_passages")


@pytest.fixture(scope="module")
def power_cuts():
    """Inject commit failures: map a folder to "before" or "after" each commit in its work dir."""
    failure_points, original_commit = {}, Store.commit

    def failing_commit(store):
        failure_point = failure_points.get(store.folder.path.rpartition("/work/")[0])
        version = None if failure_point == "before" else original_commit(store)
        if failure_point:
            raise OSError("power cut")
        return version

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        yield failure_points


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_rows_duplicates_and_commit_failures(
    spark, data_root, tmp_path, power_cuts, side_by_side
):
    def check_job(name):
        job = all_jobs()[name]
        source_dir = f"{data_root}/sf0.001"
        job_dir = tmp_path / name
        input_dir = job_dir / f"{STREAMED_TABLES[name]}.parquet"
        input_dir.mkdir(parents=True)
        for table_name in STATIC_TABLES:
            shutil.copy(f"{source_dir}/{table_name}.parquet", job_dir)
        table = pq.read_table(f"{source_dir}/{input_dir.name}")
        table = table.take(np.random.default_rng(12).permutation(len(table)))
        run_job = partial(job, spark, str(job_dir), work_dir=f"{job_dir}/work")

        assert run_job().isEmpty()
        pq.write_table(table[: len(table) // 2], input_dir / "first.parquet")
        for failure_point in ("before", "after"):
            power_cuts[str(job_dir)] = failure_point
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_job()
        del power_cuts[str(job_dir)]
        pq.write_table(table[len(table) // 3 :], input_dir / "second.parquet")
        assert_matches_sql(run_job(), source_dir, read_reference_sql(job))

    side_by_side(check_job)


@pytest.mark.parametrize(
    ("name", "folder", "reasons"),
    [
        ("translation_stream", "translation_stream", ["no_text", "unsupported"]),
        ("agent_request_stream", "agent_stream", ["no_question", "unknown_agent"]),
    ],
)
def test_every_request_is_served_or_quarantined(
    spark, data_root, tmp_path, name, folder, reasons
):
    data_dir = f"{data_root}/sf0.01"
    served_df = all_jobs()[name](spark, data_dir, work_dir=tmp_path)
    quarantine_df = Store(spark, tmp_path / folder).read("quarantine")
    requests_df = spark.read.parquet(f"{data_dir}/{STREAMED_TABLES[name]}.parquet")
    processed_ids = sorted(
        rows(served_df, "request_id") + rows(quarantine_df, "request_id")
    )
    assert processed_ids == rows(requests_df.select("request_id").distinct())
    assert [
        status for (status,) in rows(quarantine_df.select("status").distinct())
    ] == reasons


@pytest.mark.parametrize(
    "name",
    [
        "extraction_stream",
        "classify_stream",
        "translation_stream",
        "agent_request_stream",
    ],
)
def test_restart_after_model_outage_matches_batch_result(
    spark, data_root, tmp_path, side_by_side
):
    def check_job(name):
        job = all_jobs()[name]
        data_dir = f"{data_root}/sf0.001"
        failing_model = make_failing_chat_model(OSError("outage"))
        if name == "translation_stream":
            lexicon = pq.read_table(f"{data_dir}/lexicon.parquet")
            failing_model = make_failing_translator(
                OSError("outage"), lexicon["src_lang"].unique().to_pylist()
            )
        # Only blank text can be served without the model, because it passes through unchanged.
        served_rows = job(
            spark, data_dir, model=failing_model, work_dir=tmp_path / name
        ).collect()
        assert all(
            name == "translation_stream" and not row.translation.strip()
            for row in served_rows
        )
        for _ in range(2):
            result_df = job(spark, data_dir, work_dir=tmp_path / name)
            assert_matches_sql(result_df, data_dir, read_reference_sql(job))

    side_by_side(check_job)


def test_permanent_failure_is_quarantined_with_error_message(
    spark, data_root, tmp_path
):
    job = all_jobs()["classify_stream"]
    model = make_failing_chat_model(PermanentError("too long"))
    assert job(spark, f"{data_root}/sf0.001", model=model, work_dir=tmp_path).isEmpty()
    store = Store(spark, tmp_path / "classify_stream")
    assert set(rows(store.read("quarantine"), "error")) == {
        ("PermanentError: too long",)
    }
    assert store.read("pending").isEmpty()


def test_recreated_index_reprocesses_stream_from_start(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    first_result = rows(index_upsert_stream(spark, data_dir, work_dir=tmp_path))
    open_indexes(spark, tmp_path).drop("records")
    assert (
        first_result
        and rows(index_upsert_stream(spark, data_dir, work_dir=tmp_path))
        == first_result
    )


@pytest.mark.parametrize("name", ["classify_stock_model", "classify_stream"])
def test_job_reads_input_from_catalog(spark, data_root, tmp_path, name):
    data_dir = f"{data_root}/sf0.001"
    job = all_jobs()[name]
    database = Database.ensure(spark, f"for_{name}", str(tmp_path))
    database.overwrite(
        "tagged_prompts", spark.read.parquet(f"{data_dir}/tagged_prompts.parquet")
    )
    assert_matches_sql(
        job(spark, f"catalog:{database.name}"), data_dir, read_reference_sql(job)
    )
