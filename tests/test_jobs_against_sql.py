"""Compare each job that has an exact expected result against its DuckDB reference query."""

import re

import pytest

from modelframe.jobs.listing import all_jobs
from tests.damage import write_corrupted_copy
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    get_executed_plan,
    settings,
    read_reference_sql,
)

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if read_reference_sql(job)
}
JOB_PREREQUISITES = {
    "pretrained_semantic_search": ["latent_embedder_training"],
    "chat_model_finetuning": ["reply_ranker_pretraining"],
}
JOBS_WITHOUT_SQL = [
    name
    for name in all_jobs()
    if name not in JOBS_WITH_SQL and [name] not in JOB_PREREQUISITES.values()
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, side_by_side):
    def check(name):
        data_dir = f"{data_root}/sf0.01"
        job = JOBS_WITH_SQL[name]
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, data_dir, read_reference_sql(job))
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result_df)
        )

    side_by_side(check)


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory):
    return write_corrupted_copy(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("damaged")
    )


@pytest.fixture(scope="class")
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.mark.usefixtures("no_broadcasts")
class TestWithoutBroadcasts:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql_on_corrupted_tables(
        self, spark, damaged_dir, side_by_side
    ):
        def check(name):
            job = JOBS_WITH_SQL[name]
            assert_matches_sql(
                job(spark, damaged_dir), damaged_dir, read_reference_sql(job)
            )

        side_by_side(check)

    @pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
    def test_job_without_reference_sql_handles_corrupted_tables(
        self, spark, damaged_dir, tmp_path, side_by_side
    ):
        def check(name):
            options = {"work_dir": tmp_path / name} if name in JOB_PREREQUISITES else {}
            for step in [*JOB_PREREQUISITES.get(name, []), name]:
                result = all_jobs()[step](spark, damaged_dir, **options).collect()
                assert 0 < len(result) == len(set(map(repr, result)))
                assert not any(value != value for row in result for value in row)

        side_by_side(check)
