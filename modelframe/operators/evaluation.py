"""Evaluate agents and their search tools on a table of cases with expected answers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.functions.arrays import contains_all
from modelframe.functions.messages import last_message_content
from modelframe.functions.scores import token_f1, token_recall
from modelframe.functions.text import digest, has_tokens, token_set, tokens
from modelframe.models.chat import ChatModel
from modelframe.models.registry import SavedModel
from modelframe.operators.agents import MAX_TURNS, run_agents
from modelframe.operators.keyword_search import (
    keyword_search,
    corpus_search_columns,
    query_search_columns,
)
from modelframe.operators.tools import Tools
from modelframe.plans.joins import LookupTable
from modelframe.plans.ordering import with_position
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store
from modelframe.sources.tables import require_columns

# The cases table is small, but each row fans out per agent and then per tool call.
_TRIALS_PER_TASK = 50_000


def load_cases(table: DataFrame) -> DataFrame:
    """Return the cases with ``inputs`` renamed to ``request``, plus ``question`` and ``status``.

    The status is no_question, no_target (the expected answer has no tokens) or ready.
    """
    require_columns(table, "case_id", "inputs", "expected_response")
    status = (
        F.when(F.isnull("question"), "no_question")
        .when(~has_tokens("expected_response"), "no_target")
        .otherwise("ready")
    )
    return (
        table.withColumnRenamed("inputs", "request")
        .withColumn("question", last_message_content("request.messages"))
        .select(
            "case_id",
            "request",
            "question",
            "expected_response",
            status.alias("status"),
        )
    )


def filter_scorable(cases: DataFrame) -> DataFrame:
    """Keep cases whose expected answer has tokens. Those without a question count as failures."""
    return cases.filter(has_tokens("expected_response"))


def evaluate_agent(
    saved_agent: SavedModel,
    cases: DataFrame,
    tools: Tools,
    path: str,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Run a saved ``Agent`` on all cases and return each response with its recall and F1.

    Appends these rows to ``results``, their means to ``runs`` and the calls to ``traces`` in the
    store at ``path``, under a new run number. Earlier runs are preserved.
    """
    store = Store(cases.sparkSession, path)
    run_cols = [
        F.lit(store.version + 1).alias("run_no"),
        F.lit(saved_agent.name).alias("agent_name"),
        F.lit(saved_agent.version).alias("agent_version"),
    ]
    requests = cases.select("case_id", "request.messages")
    agent_output = saved_agent.model.answer(requests, tools, "case_id", max_turns)
    store.append("traces", agent_output.traces.select(run_cols[0], "*"))
    targets = cases.select("case_id", "expected_response")
    tokenized = agent_output.answers.join(targets.hint("merge"), "case_id").withColumns(
        {"given": tokens("answer"), "expected": tokens("expected_response")}
    )
    results = store.append(
        "results",
        tokenized.select(
            *run_cols,
            "case_id",
            "status",
            "source_id",
            F.col("answer").alias("response"),
            token_recall("given", "expected").alias("recall"),
            token_f1("given", "expected").alias("f1"),
            "error",
        ),
    )
    means = [F.avg(metric).alias(f"mean_{metric}") for metric in ("recall", "f1")]
    store.append(
        "runs", results.agg(*run_cols, F.count("f1").alias("scored_cases"), *means)
    )
    for table in store.tables():
        store.compact(table)
    store.commit()
    return results


def evaluate_packages(
    agents: DataFrame,
    cases: DataFrame,
    model: ChatModel,
    tools: Tools,
    path: str,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Run each agent from ``load_agents`` on every case with a question and return the results.

    ``passed`` is true if the answer contains every expected token, and null if none are expected.
    Appends these rows to ``results``, and per-version ``pass_rates``, in the store at ``path``.
    """
    store = Store(cases.sparkSession, path)
    agents = materialize(agents)
    agent_ids = agents.agg(F.collect_list("agent_id")).scalar()
    prompts = cases.filter(F.isnotnull("question")).select(
        "case_id", "request.messages"
    )
    num_partitions = math.ceil(prompts.count() * agents.count() / _TRIALS_PER_TASK)
    trials = (
        prompts.repartition(
            max(num_partitions, cases.sparkSession.sparkContext.defaultParallelism),
            "case_id",
        )
        .withColumn("everyone", agent_ids)
        .select("case_id", "messages", F.explode("everyone").alias("agent_id"))
        .withColumn("trial", F.struct("agent_id", "case_id"))
    )
    requests = LookupTable(agents.drop("tool_names"), "agent_id").attach(trials)
    toolsets = LookupTable(agents.select("agent_id", "tool_names"), "agent_id")
    case_id = F.col("trial.case_id")
    run = run_agents(
        requests,
        model,
        tools,
        "trial",
        max_turns,
        toolsets=toolsets,
        cohort=case_id,
        traced=False,
    )
    versions = LookupTable(
        agents.select("agent_id", "agent_name", "version"), "agent_id"
    )
    has_expected_tokens = F.coalesce(contains_all("given", "expected"), F.lit(False))
    results = store.append(
        "results",
        versions.attach(run.outcomes.select("trial.*", "*").drop("trial"))
        .join(cases.select("case_id", _expected_tokens()), "case_id")
        .withColumn("given", token_set("answer"))
        .withColumn("passed", F.when(F.size("expected") > 0, has_expected_tokens))
        .withColumn("run_no", F.lit(store.version + 1))
        .drop("given", "expected"),
    )
    pass_rates = results.groupBy("run_no", "agent_name", "version").agg(
        F.count("passed").alias("judged_cases"),
        F.avg(F.col("passed").cast("int")).alias("pass_rate"),
        F.count_if(F.col("status") != "ok").alias("unanswered"),
    )
    store.append("pass_rates", pass_rates)
    for table in store.tables():
        store.compact(table)
    store.commit()
    return results


def retrieval_recall(
    cases: DataFrame, passages: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute recall@k and MRR of keyword search for each cutoff ``k``.

    A passage is relevant if it contains every token of the expected answer. A single search covers
    all cutoffs. ``mrr`` is the mean reciprocal rank of the first relevant passage.
    """
    search_results = keyword_search(
        passages.select("passage_id", *corpus_search_columns("text")),
        "passage_id",
        filter_scorable(cases).select(
            "case_id", _expected_tokens(), *query_search_columns("question")
        ),
        ["case_id"],
        max(k_values),
        keep_unmatched=True,
    )
    first_relevant_rank = F.min(F.when(F.col("relevant"), F.col("rank"))).alias("first")

    def metrics_at_k(k: int) -> Column:
        is_hit = F.col("first") <= k
        case_count = F.count("*")
        return F.struct(
            F.lit(k).alias("k"),
            case_count.alias("cases"),
            F.count_if(is_hit).alias("hits"),
            F.try_divide(F.count_if(is_hit), case_count).alias("recall"),
            F.avg(F.when(is_hit, 1 / F.col("first")).otherwise(0.0)).alias("mrr"),
        )

    per_case = (
        _with_relevance(search_results, passages)
        .groupBy("case_id")
        .agg(first_relevant_rank)
    )
    return per_case.agg(F.array(*map(metrics_at_k, k_values)).alias("rows")).select(
        F.inline("rows")
    )


def compare_configs(
    cases: DataFrame, configs: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return each agent's rank and the total, answered and passed case counts of its search tools.

    An agent passes a case if the top passage across its tools contains every expected token. Each
    case is searched once per tool, and agents with the same toolset are scored together.
    """
    best_per_tool = keyword_search(
        passages.select("passage_id", "tool_name", *corpus_search_columns("text")),
        "passage_id",
        filter_scorable(cases).select(
            "case_id", _expected_tokens(), *query_search_columns("question")
        ),
        ["case_id"],
        each_scope="tool_name",
    )
    # Pack rank and relevance into one integer: lower is better, and the low bit is the relevance.
    rank_window = Window.partitionBy("case_id").orderBy(F.desc("shared"), "passage_id")
    packed_rank = F.row_number().over(rank_window) * 2 + F.col("relevant").cast("int")
    results = _with_relevance(best_per_tool, passages).select(
        "case_id", "tool_name", packed_rank.alias("standing")
    )

    tools = F.sort_array(F.array_distinct(F.array_compact("tool_names"))).alias("tools")
    agents = configs.select("agent_id", tools).withColumn("toolset", digest("tools"))
    toolset_tools = agents.select(
        "toolset", F.explode("tools").alias("tool_name")
    ).distinct()
    per_toolset = (
        LookupTable(toolset_tools, "tool_name")
        .attach(results, "inner")
        .groupBy("case_id", "toolset")
        .agg((F.min("standing") % 2).alias("passed"))
        .groupBy("toolset")
        .agg(F.count("*").alias("answered"), F.sum("passed").alias("passed"))
    )
    case_count = filter_scorable(cases).groupBy().count().scalar().alias("cases")
    scores = agents.join(per_toolset, "toolset", "left").fillna(
        0, ["answered", "passed"]
    )
    scores = materialize(scores.select("agent_id", case_count, "answered", "passed"))
    ordered, _ = with_position(scores, F.desc("passed"), "agent_id")
    ranks = ordered.groupBy("passed").agg(
        (F.min("position") + 1).cast("int").alias("rank")
    )
    return ordered.join(ranks, "passed").select(*scores.columns, "rank")


def _expected_tokens() -> Column:
    return token_set("expected_response").alias("expected")


def _with_relevance(results: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``relevant``: whether the retrieved passage contains every ``expected`` token."""
    passage_tokens = LookupTable(
        passages.select("passage_id", token_set("text").alias("held")), "passage_id"
    )
    return passage_tokens.attach(materialize(results)).withColumn(
        "relevant", contains_all("held", "expected")
    )
