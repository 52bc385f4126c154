"""Jobs that score agent responses against expected answers and track quality across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.jobs.agents import AGENT_REGISTRY, agent_packaging_job
from modelframe.models.chat import ChatModel
from modelframe.models.registry import Registry
from modelframe.models.standins import OverlapJudge, RetrievalModel
from modelframe.operators import eval_runs
from modelframe.operators.agents import MAX_TURNS, REQUEST_SIGNATURE, Agent
from modelframe.operators.evaluation import (
    compare_configs,
    evaluate_agent,
    evaluate_packages,
    load_cases,
    retrieval_recall,
    filter_scorable,
)
from modelframe.operators.judging import judge_answers
from modelframe.operators.packaging import load_agents
from modelframe.operators.tools import PassageSearch
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.store import Store, save_tables
from modelframe.sources.tables import read_table

SEARCH_ALL_REPORTS = "reports.all.search"


def agent_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    endpoint: str = "chat",
    prompt: str = "Hi there.",
    max_turns: int = MAX_TURNS,
    name: str = "report_agent",
    work_dir: str | None = None,
) -> DataFrame:
    """Save an agent that searches all reports, evaluate the saved agent, and record the run."""
    work_path = resolve_work_dir(spark, work_dir)
    agent = Agent(
        endpoint, prompt, [SEARCH_ALL_REPORTS], model or RetrievalModel(fallback=None)
    )
    registry = Registry(spark, f"{work_path}/models")
    saved_agent = registry.load(name, registry.save(name, agent, REQUEST_SIGNATURE))
    passages = read_table(spark, data_dir, "report_passages")
    tools = PassageSearch.as_one_tool(passages, SEARCH_ALL_REPORTS)
    cases = repartition_if_small(eval_set_load(spark, data_dir))
    results = evaluate_agent(
        saved_agent, cases, tools, f"{work_path}/evaluations", max_turns
    )
    passage_id = F.col("source_id").alias("passage_id")
    return results.select("case_id", passage_id, "response", "recall", "f1")


def packaged_agent_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    name: str | None = None,
    version: int | None = None,
    max_turns: int = MAX_TURNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Package the agents, then evaluate each packaged agent with its own prompt and tools.

    ``name`` and ``version`` select one package. Each request's endpoint is passed to the model.
    """
    work_path = resolve_work_dir(spark, work_dir)
    agent_packaging_job(spark, data_dir, work_dir=work_path)
    results = evaluate_packages(
        load_agents(Store(spark, f"{work_path}/{AGENT_REGISTRY}"), name, version),
        repartition_if_small(eval_set_load(spark, data_dir)),
        model or RetrievalModel(fallback=None),
        PassageSearch(read_table(spark, data_dir, "report_passages")),
        f"{work_path}/package_evaluations",
        max_turns,
    )
    passage_id = F.col("source_id").alias("passage_id")
    return results.select(
        "agent_id", "case_id", "endpoint", "system_message", passage_id, "passed"
    )


def eval_set_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evaluation cases, and flag those without a question or an expected answer."""
    return load_cases(read_table(spark, data_dir, "eval_cases"))


def eval_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged run on every case, counting skipped cases as failures."""
    return eval_runs.score_answers(*_read_calls_and_cases(spark, data_dir))


def eval_run_summary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Aggregate and save answer quality metrics per run, to track an agent across iterations."""
    summaries = eval_runs.summarize_runs(*_read_calls_and_cases(spark, data_dir))
    return eval_runs.store_summaries(
        summaries, f"{resolve_work_dir(spark, work_dir)}/run_summaries"
    )


def eval_run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed and regressed cases in each run, relative to the previous run."""
    return eval_runs.find_regressions(*_read_calls_and_cases(spark, data_dir))


def eval_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 95% confidence interval to each run's match rate, to distinguish gains from noise."""
    summaries = eval_runs.summarize_runs(*_read_calls_and_cases(spark, data_dir))
    return eval_runs.with_intervals(summaries).drop("answered", "mean_f1")


def eval_model_judge(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Use an LLM judge to grade logged answers for correctness and relevance, with a rationale."""
    calls, cases = _read_calls_and_cases(spark, data_dir)
    targets = filter_scorable(cases).select("case_id", "question", "expected_response")
    answers = repartition_if_small(eval_runs.logged_answers(calls)).join(
        targets, "case_id"
    )
    judgements = judge_answers(answers, model or OverlapJudge()).select(
        "run_no", "case_id", "status", "correct", "relevant", "rationale"
    )
    path = f"{resolve_work_dir(spark, work_dir)}/judgements"
    return save_tables(spark, path, judgements=judgements).read("judgements")


def eval_retrieval_recall(
    spark: SparkSession, data_dir: str, *, counts: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute retrieval recall@k against the expected answers for each k in ``counts``."""
    passages = read_table(spark, data_dir, "report_passages")
    return retrieval_recall(
        repartition_if_small(eval_set_load(spark, data_dir)), passages, counts
    )


def eval_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agent configurations on the same cases, to choose the one to deploy."""
    return compare_configs(
        repartition_if_small(eval_set_load(spark, data_dir)),
        read_table(spark, data_dir, "agent_configs"),
        read_table(spark, data_dir, "report_passages"),
    )


def _read_calls_and_cases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_calls"), eval_set_load(spark, data_dir)
