"""Tests for the CLI, run in-process using the shared test SparkSession."""

import pytest

from modelframe import __main__ as command_line
from modelframe.jobs.listing import all_jobs
from modelframe.models.standins import KeywordClassifier
from tests.support import rows

MUSIC_LOVER = KeywordClassifier(default="Music")


@pytest.fixture
def run(spark, data_root, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return lambda *arguments: command_line.main(
        [*arguments, "--data", f"{data_root}/sf0.001"]
    )


def test_lists_all_jobs_with_descriptions(capsys):
    command_line.main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_passes_options_to_job_and_writes_output(spark, run, tmp_path):
    run(
        "chat_completion_capped",
        "--set",
        "max_tokens=2",
        "--output",
        f"{tmp_path}/capped",
    )
    output = spark.read.parquet(f"{tmp_path}/capped")
    assert rows(output.agg({"completion_tokens": "max"})) == [(2,)]


def test_loads_model_from_import_path(spark, run, tmp_path):
    model_option = f"model=@{__name__}:MUSIC_LOVER"
    run(
        "classify_stock_model", "--set", model_option, "--output", f"{tmp_path}/classes"
    )
    output = spark.read.parquet(f"{tmp_path}/classes")
    assert rows(output.agg({"predicted": "mode"})) == [("Music",)]


@pytest.mark.parametrize(
    ("arguments", "hint"),
    [
        (["chat_completion_capped", "--set", "cap=2"], "max_tokens"),
        (["agent_btach_job"], "did you mean agent_batch_job"),
        (["email_embedding", "--set", "model=@nowhere:MODEL"], "cannot import"),
        (["eval_set_load", "--output", __file__], "already exists"),
    ],
)
def test_invalid_arguments_fail_fast_with_hint(run, capsys, arguments, hint):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert hint in capsys.readouterr().err
