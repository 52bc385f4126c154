"""Score and compare the evaluation runs recorded in a model call log.

A run's answer to a case is the reply from its latest call for that case. Skipped and failed
cases score 0 and are included in every denominator.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.messages import reply_text
from modelframe.functions.scores import (
    edit_similarity,
    exact_match,
    token_f1,
    wilson_interval,
)
from modelframe.functions.text import tokens
from modelframe.operators.evaluation import filter_scorable
from modelframe.plans.joins import LookupTable
from modelframe.plans.ordering import latest, with_position
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store


def logged_answers(calls: DataFrame) -> DataFrame:
    """Return the latest ``answer`` for each run_no and case_id."""
    replies = calls.filter(F.isnotnull("run_no")).select(
        "run_no",
        "case_id",
        "called_at",
        "call_id",
        reply_text("response").alias("answer"),
    )
    latest_replies = latest(replies, ["run_no", "case_id"], "called_at", "call_id")
    return latest_replies.select("run_no", "case_id", "answer")


def score_answers(calls: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute answered, exact_match, f1 and edit_similarity for each run and scorable case."""
    runs, run_count = _numbered_runs(calls)
    run_positions = F.posexplode(F.array_repeat(F.lit(0), run_count)).alias(
        "position", "_"
    )
    return (
        LookupTable(runs, "position")
        .attach(_expected_tokens(cases).select("*", run_positions), "inner")
        .join(logged_answers(calls), ["run_no", "case_id"], "left")
        .withColumn("given", tokens("answer"))
        .select(
            "run_no",
            "case_id",
            F.isnotnull("answer").alias("answered"),
            exact_match("given", "expected").alias("exact_match"),
            token_f1("given", "expected").alias("f1"),
            edit_similarity("given", "expected").alias("edit_similarity"),
        )
    )


def summarize_runs(calls: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute cases, answered, match_rate and mean_f1 per run. Only logged answers need scoring."""
    expected = _expected_tokens(cases)
    return (
        logged_answers(calls)
        .join(expected, "case_id", "left")
        .withColumn("given", tokens("answer"))
        .groupBy("run_no")
        .agg(
            F.count_if(F.isnotnull("answer") & F.isnotnull("expected")).alias(
                "answered"
            ),
            F.count_if(exact_match("given", "expected")).alias("matches"),
            F.coalesce(F.sum(token_f1("given", "expected")), F.lit(0.0)).alias("f1"),
        )
        .withColumn("cases", filter_scorable(cases).groupBy().count().scalar())
        .select(
            "run_no",
            "cases",
            "answered",
            F.try_divide("matches", "cases").alias("match_rate"),
            F.try_divide("f1", "cases").alias("mean_f1"),
        )
    )


def store_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Upsert run metrics into the ``summaries`` table, keyed by run_no."""
    store = Store(summaries.sparkSession, path)
    updates = materialize(summaries)
    merged = updates
    if "summaries" in store:
        merged = (
            store.read("summaries")
            .join(updates, "run_no", "left_anti")
            .unionByName(updates)
        )
    store.replace("summaries", merged)
    store.commit()
    return updates


def with_intervals(summaries: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the bounds of a 95% confidence interval for each match rate."""
    low, high = wilson_interval(F.col("match_rate"), F.col("cases"))
    return summaries.withColumns({"low": low, "high": high})


def find_regressions(calls: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the cases fixed or broken since the previous run, with both answers.

    Each answer is exploded to its own run and the next, so a single aggregation pairs consecutive
    answers without generating rows for cases that neither run answered.
    """
    runs, _ = _numbered_runs(calls)
    previous_runs = runs.select("run_no", F.col("position") + 1).toDF(
        "previous_run", "position"
    )
    outcome = F.struct(
        exact_match(tokens("answer"), "expected").alias("passed"), "answer"
    )
    answers = logged_answers(calls).join(_expected_tokens(cases), "case_id")
    paired = (
        LookupTable(runs, "run_no")
        .attach(answers.select("run_no", "case_id", outcome.alias("outcome")), "inner")
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy((F.col("position") + F.col("ahead")).alias("position"), "case_id")
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("outcome"))).alias("now"),
            F.max(F.when(F.col("ahead") == 1, F.col("outcome"))).alias("before"),
        )
    )
    is_passing, was_passing = (
        F.col(f"{run}.passed").eqNullSafe(True) for run in ("now", "before")
    )
    return (
        LookupTable(runs.join(previous_runs, "position"), "position")
        .attach(paired.filter(is_passing != was_passing), "inner")
        .select(
            "run_no",
            "case_id",
            "previous_run",
            F.when(is_passing, "fixed").otherwise("broken").alias("change"),
            F.col("before.answer").alias("previous_answer"),
            "now.answer",
        )
    )


def _expected_tokens(cases: DataFrame) -> DataFrame:
    return filter_scorable(cases).select(
        "case_id", tokens("expected_response").alias("expected")
    )


def _numbered_runs(calls: DataFrame) -> tuple[DataFrame, int]:
    return with_position(calls.select("run_no").dropna().distinct(), "run_no")
