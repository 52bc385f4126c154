"""Tests for evaluation runs and LLM-as-a-judge scoring. All questions and answers are synthetic."""

import json

import pytest

from modelframe.jobs import evaluation as jobs
from modelframe.models.standins import address_client
from modelframe.operators.eval_runs import store_summaries
from modelframe.operators.evaluation import load_cases
from modelframe.operators.judging import judge_answers
from modelframe.sources.store import Store
from tests.fakes import make_scripted_chat_model
from tests.support import rows


@pytest.mark.parametrize("present", ["inputs", "expected_response"])
def test_load_cases_rejects_missing_required_columns(spark, present):
    with pytest.raises(ValueError, match="lacks the columns"):
        load_cases(spark.range(1).selectExpr("id AS case_id", f"null AS {present}"))


def test_each_evaluation_is_stored_as_separate_run(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    first_run = jobs.agent_evaluation_job(spark, data_dir, work_dir=tmp_path)
    jobs.agent_evaluation_job(
        spark, data_dir, model=address_client(), work_dir=tmp_path
    )
    store = Store(spark, tmp_path / "evaluations")
    mean_f1 = first_run.selectExpr("avg(f1)").first()[0]
    assert rows(store.read("runs"), "run_no", "agent_version", "mean_f1") == [
        (1, 1, pytest.approx(mean_f1)),
        (2, 2, 0),
    ]
    assert mean_f1 > 0 and store.read("results").count() == 2 * first_run.count()


def test_store_summaries_overwrites_only_matching_runs(spark, tmp_path):
    for metrics in ([(1, 0.1), (2, 0.2)], [(2, 0.9)]):
        store_summaries(
            spark.createDataFrame(metrics, "run_no int, match_rate double"), tmp_path
        )
    assert rows(Store(spark, tmp_path).read("summaries")) == [(1, 0.1), (2, 0.9)]


def test_confidence_interval_contains_match_rate_for_each_run(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    intervals = rows(jobs.eval_score_intervals(spark, data_dir))
    summaries = rows(
        jobs.eval_run_summary(spark, data_dir), "run_no", "cases", "match_rate"
    )
    assert [row[:3] for row in intervals] == summaries
    assert all(0 < low < rate < high < 1 for *_, rate, low, high in intervals)


def test_judge_errors_do_not_mark_answers_incorrect(spark, log):
    def build_judge_prompt(answer):
        return json.dumps(
            {"question": "q", "expected": "e", "answer": answer}, separators=",:"
        )

    script = {
        build_judge_prompt("b"): '{"correct": "yes"}',
        build_judge_prompt("c"): TimeoutError("down"),
    }
    judge = make_scripted_chat_model(
        log, script, '{"rationale": "Off.", "correct": false, "relevant": true}'
    )
    answers = spark.createDataFrame(
        [("q", "e", answer) for answer in (None, "a", "b", "c")],
        "question string, expected_response string, answer string",
    )
    assert rows(
        judge_answers(answers, judge).drop("question", "expected_response")
    ) == [
        (None, "no_answer", None, None, None),
        ("a", "judged", False, True, "Off."),
        ("b", "bad_reply", None, None, None),
        ("c", "failed", None, None, None),
    ]


def test_stub_judge_is_consistent_with_token_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    judged = jobs.eval_model_judge(spark, data_dir)
    scored = jobs.eval_row_scores(spark, data_dir)
    for row in scored.join(judged, ["run_no", "case_id"], "full").collect():
        assert (row.status == "judged") == bool(row.rationale) == row.answered
        if row.exact_match:
            assert row.correct and row.relevant
        if row.f1 == 0:
            assert not row.correct
