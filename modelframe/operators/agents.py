"""Run tool-calling agents over a DataFrame of chat requests.

All requests are processed together, one turn at a time. Each turn calls the model on the pending
requests, executes the requested tool calls as one batch, and appends the results to the messages.
Each turn is materialized without derivable columns, and answers and traces are built from those
tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import evaluate_once, size_or_zero
from modelframe.functions.messages import (
    REQUEST_TIME_PREFIX,
    USER_CONTEXT_PREFIX,
    first_choice,
    last_message_content,
    message,
    user_email,
)
from modelframe.functions.text import ascii_lower
from modelframe.models.chat import RESPONSE_SCHEMA, ChatModel, ChatOptions
from modelframe.models.signature import Signature
from modelframe.operators.tools import Tools
from modelframe.plans.joins import LookupTable
from modelframe.plans.sizing import get_task_count
from modelframe.plans.workspace import materialize, mark_nondeterministic
from modelframe.sources.tables import MESSAGES_TYPE, TOOL_CALLS_TYPE, TOOLS_TYPE

# Tool type that serving endpoints expect for catalog functions in a request.
CATALOG_TOOL = "uc_function"

REQUEST_SIGNATURE = Signature(
    inputs={"messages": MESSAGES_TYPE, "custom_inputs": "map<string,string>"},
    outputs={"response": RESPONSE_SCHEMA},
    params={"user_email": ""},
)

MAX_TURNS = 6

_SOURCE_SCHEMA = "struct<cost:int,source_id:bigint,source_tool:string>"


@dataclass(frozen=True)
class AgentRun:
    """The result of ``run_agents``. Every DataFrame includes the request key.

    ``answers`` has status, answer, error, and the source_tool and source_id of the top search
    result. ``outcomes`` adds the endpoint and the system_message sent to the model.
    ``traces``, if tracing is enabled, has one row per model or tool call, numbered by ``step``.
    ``sent`` has the endpoint and the messages of the first model call.
    """

    outcomes: DataFrame
    traces: DataFrame | None
    sent: DataFrame

    @property
    def answers(self) -> DataFrame:
        return self.outcomes.drop("endpoint", "system_message")


@dataclass(frozen=True)
class Agent:
    """An agent's configuration and model, in a form that can be saved to the registry."""

    endpoint: str
    prompt: str | None
    tool_names: Sequence[str]
    model: ChatModel

    def answer(
        self,
        requests: DataFrame,
        tools: Tools,
        key: str = "request_id",
        max_turns: int = MAX_TURNS,
    ) -> AgentRun:
        """Run this agent on every request using ``run_agents``."""
        settings = {
            "endpoint": F.lit(self.endpoint),
            "agent_prompt": F.lit(self.prompt).cast("string"),
            "tool_names": F.lit(list(self.tool_names)).cast("array<string>"),
        }
        return run_agents(
            requests.withColumns(settings), self.model, tools, key, max_turns
        )


def agent_settings(configs: DataFrame) -> LookupTable:
    """Build a lookup table of endpoint, agent_prompt and tool_names, keyed by agent_id."""
    endpoint = F.col("llm_endpoint").alias("endpoint")
    return LookupTable(
        configs.select("agent_id", endpoint, "agent_prompt", "tool_names"), "agent_id"
    )


def with_user_context(requests: DataFrame) -> DataFrame:
    """Prepend a system message with ``agent_prompt`` and the user's email to ``messages``.

    Without custom inputs, the message contains only the prompt. A null email is rendered as None.
    If custom inputs are non-empty but have no ``user_email`` key, no system message is added.
    """
    prompt = F.coalesce("agent_prompt", F.lit(""))
    email = F.coalesce(
        F.try_element_at("custom_inputs", F.lit("user_email")), F.lit("None")
    )
    content = F.when(F.coalesce(F.size("custom_inputs"), F.lit(0)) <= 0, prompt).when(
        F.map_contains_key("custom_inputs", "user_email"),
        F.concat(prompt, F.lit(USER_CONTEXT_PREFIX), email),
    )
    prepended = F.concat(F.array(message("system", content)), "messages")
    return requests.withColumn(
        "messages", F.when(F.isnull(content), F.col("messages")).otherwise(prepended)
    )


def with_tools(requests: DataFrame) -> DataFrame:
    """Set ``tools`` from the agent's ``tool_names``, and enable ``return_trace`` if it has any.

    An empty ``tool_names`` preserves the caller's tools; a null one results in no tools.
    """
    has_tools = size_or_zero("tool_names") > 0
    agent_tools = F.transform(
        F.coalesce("tool_names", F.array()),
        lambda name: F.struct(F.lit(CATALOG_TOOL).alias("type"), name.alias("name")),
    )
    tools = F.when(has_tools | F.isnull("tool_names"), agent_tools).otherwise(
        F.col("tools")
    )
    return requests.withColumns({"tools": tools, "return_trace": has_tools})


def with_request_time(requests: DataFrame) -> DataFrame:
    """Prepend a system message with the ``sent_at`` timestamp to ``messages``."""
    time_message = message(
        "system", F.concat(F.lit(REQUEST_TIME_PREFIX), F.col("sent_at").cast("string"))
    )
    return requests.withColumn("messages", F.concat(F.array(time_message), "messages"))


def run_agents(
    requests: DataFrame,
    model: ChatModel,
    tools: Tools,
    key: str = "request_id",
    max_turns: int = MAX_TURNS,
    *,
    toolsets: LookupTable | None = None,
    cohort: Column | None = None,
    traced: bool = True,
) -> AgentRun:
    """Run the agent loop on distinct requests with ``messages`` and ``agent_settings`` columns.

    The status is ok, unknown_agent, no_question, failed, or turn_limit if the model still requests
    tools after ``max_turns`` turns. Only tools in the agent's ``tool_names`` are executed.
    Every turn is materialized, so no model call is repeated.

    ``toolsets`` supplies ``tool_names`` to requests without that column, which avoids storing long
    lists with every request. ``cohort`` is an expression over the key that identifies small groups
    of similar requests, which are co-located to improve compression. If ``traced`` is false, tool
    results are passed to the model but not recorded as traces.
    """
    keys = list(dict.fromkeys([key, *(toolsets.keys if toolsets else [])]))

    def attach_toolsets(df: DataFrame) -> DataFrame:
        return toolsets.attach(df) if toolsets else df

    def materialize_turn(df: DataFrame, history: Column) -> DataFrame:
        turn_df = _run_model_turn(df, model, tools).withColumn("messages", history)
        turn_df = turn_df.drop("tool_names") if toolsets else turn_df
        return materialize(turn_df if traced else turn_df.drop("heard", "tool_spans"))

    first_turn_df = materialize_turn(
        _initial_state(attach_toolsets(requests), keys), F.col("messages")
    )
    has_tool_calls = size_or_zero("calls.names") > 0
    turns = [first_turn_df]
    while (
        len(turns) < max_turns
        and not (pending_df := turns[-1].filter(has_tool_calls)).isEmpty()
    ):
        results_df = mark_nondeterministic(
            _run_tool_turn(attach_toolsets(pending_df), tools, key)
        )
        joined_df = _join_tool_results(
            pending_df, results_df if traced else results_df.drop("error"), key, cohort
        )
        history = F.when(has_tool_calls, F.col("messages"))
        turns.append(
            materialize_turn(_append_tool_messages(attach_toolsets(joined_df)), history)
        )

    status = (
        F.when(F.isnotnull("error"), "failed")
        .when(has_tool_calls, "turn_limit")
        .otherwise("ok")
    )
    outcome_cols = [F.coalesce("refusal", status).alias("status"), "answer", "error"]
    outcome_cols += [
        "source.source_tool",
        "source.source_id",
        "endpoint",
        "system_message",
    ]
    final_turns = [*(turn.filter(~has_tool_calls) for turn in turns[:-1]), turns[-1]]
    return AgentRun(
        outcomes=_union([turn.select(key, *outcome_cols) for turn in final_turns]),
        traces=(
            _build_traces(list(map(attach_toolsets, turns)), key) if traced else None
        ),
        sent=first_turn_df.select(key, "endpoint", "messages"),
    )


def weekly_users(requests: DataFrame) -> DataFrame:
    """Count requests, anonymous requests and distinct users (HLL, ~1% error) per agent and week."""
    email = ascii_lower(user_email("custom_inputs")).alias("address")
    week_start = F.trunc(F.to_date("sent_at"), "week").alias("week_start")
    return (
        requests.filter(F.isnotnull("agent_id"))
        .select("request_id", "agent_id", week_start, email)
        .distinct()
        .groupBy("agent_id", "week_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.isnull("address")).alias("anonymous"),
            F.hll_sketch_estimate(F.hll_sketch_agg("address", 14)).alias("users"),
        )
    )


def _initial_state(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the first turn's input. Rejected requests get null messages and skip the model call."""
    for name, data_type in (
        ("custom_inputs", "map<string,string>"),
        ("tools", TOOLS_TYPE),
    ):
        if name not in requests.columns:
            requests = requests.withColumn(name, F.lit(None).cast(data_type))
    REQUEST_SIGNATURE.check(requests)
    rejection_reason = F.when(F.isnull("endpoint"), "unknown_agent").when(
        F.isnull(last_message_content("messages")), "no_question"
    )
    messages = F.transform("messages", lambda msg: _turn(msg["role"], msg["content"]))
    return with_user_context(requests.withColumn("refusal", rejection_reason)).select(
        *keys,
        "refusal",
        "endpoint",
        "tools",
        "tool_names",
        user_email("custom_inputs").alias("user_email"),
        *({"other_values"} & set(requests.columns)),
        F.when(F.isnull("refusal"), messages).alias("messages"),
        F.lit(None).cast(_SOURCE_SCHEMA).alias("source"),
        F.lit(0).alias("step"),
    )


def _run_model_turn(pending_df: DataFrame, model: ChatModel, tools: Tools) -> DataFrame:
    response_message = first_choice("response")["message"]
    tool_specs = F.transform(
        "tools",
        lambda tool: tool.withField("parameters", tools.parameters(tool["name"])),
    )
    requests_df = with_tools(pending_df.withColumn("_tools", F.col("tools"))).drop(
        "return_trace"
    )
    responses_df = model.complete(
        requests_df.withColumn("tools", tool_specs), ChatOptions()
    )
    first = F.get("messages", 0)
    last = F.try_element_at("messages", F.lit(-1))
    # After tool calls, the last message is a tool result that is already stored in the tool spans.
    input_cols = (
        {} if "tool_spans" in pending_df.columns else {"heard": last["content"]}
    )
    return responses_df.withColumns(
        {
            "answer": response_message["content"],
            "calls": _pack_tool_calls(response_message["tool_calls"]),
            **input_cols,
            "system_message": F.when(first["role"] == "system", first["content"]),
            "tools": F.col("_tools"),
        }
    ).drop("response", "_tools")


def _pack_tool_calls(calls: Column) -> Column:
    """Dictionary-encode tool call names and arguments as 1-based indices.

    Positive indices refer to ``tool_names``. Negative indices refer to ``texts``, which holds all
    other strings, deduplicated.
    """

    def build_struct(raw_calls: Column, texts: Column) -> Column:
        def encode_text(text: Column) -> Column:
            tool_pos = F.array_position("tool_names", text)
            text_pos = F.array_position(texts, text)
            return F.when(text_pos > 0, -text_pos).otherwise(tool_pos)

        return F.struct(
            texts.alias("texts"),
            F.transform(raw_calls["name"], encode_text)
            .cast("array<int>")
            .alias("names"),
            F.transform(raw_calls["arguments"], encode_text)
            .cast("array<int>")
            .alias("arguments"),
        )

    def encode_calls(raw_calls: Column) -> Column:
        tool_names = F.coalesce("tool_names", F.array())
        other_texts = F.array_except(
            F.concat(raw_calls["arguments"], raw_calls["name"]), tool_names
        )
        return F.when(
            F.isnotnull(raw_calls),
            evaluate_once(other_texts, lambda texts: build_struct(raw_calls, texts)),
        )

    return evaluate_once(calls, encode_calls)


def _unpack_tool_calls() -> Column:
    def decode_text(pos: Column) -> Column:
        tool_name = F.get("tool_names", pos - 1)
        other_text = F.get("calls.texts", -pos - 1)
        return F.when(pos > 0, tool_name).otherwise(other_text)

    def decode_call(name: Column, arguments: Column) -> Column:
        return F.struct(
            decode_text(name).alias("name"), decode_text(arguments).alias("arguments")
        )

    return F.zip_with("calls.names", "calls.arguments", decode_call)


def _run_tool_turn(pending_df: DataFrame, tools: Tools, key: str) -> DataFrame:
    """Execute the pending tool calls and return one result row per call."""
    allowed_name = F.when(
        F.array_contains("tool_names", F.col("call.name")), F.col("call.name")
    )
    calls_df = pending_df.select(
        "*", F.posexplode(_unpack_tool_calls()).alias("place", "call")
    ).select(
        key,
        (F.col("step") + F.col("place") + 1).alias("step"),
        allowed_name.alias("name"),
        "call.arguments",
        "user_email",
    )
    results_df = tools.run(calls_df)
    result_cols = [name for name in results_df.columns if name not in calls_df.columns]
    source = F.lit(None)
    if "source_id" in result_cols:
        source = F.when(
            F.isnotnull("source_id"), F.struct(-F.col("shared"), "source_id", "name")
        )
    return results_df.select(
        key,
        "step",
        F.to_json(F.struct(*result_cols)).alias("content"),
        F.nullif("status", F.lit("ok")).alias("error"),
        source.cast(_SOURCE_SCHEMA).alias("source"),
    )


def _join_tool_results(
    pending_df: DataFrame, results_df: DataFrame, key: str, cohort: Column | None
) -> DataFrame:
    """Attach each request's tool results, ordered by step, and their top-ranked source."""
    requests_df = pending_df.select(
        key, F.struct(*pending_df.columns).alias("_request")
    )
    combined_df = requests_df.unionByName(results_df, allowMissingColumns=True)
    result = F.when(
        F.isnull("_request"), F.struct(*results_df.drop(key, "source").columns)
    )
    by_request = combined_df.groupBy(key)
    if cohort is not None:
        num_partitions = max(
            pending_df.rdd.getNumPartitions(), get_task_count(pending_df.sparkSession)
        )
        by_request = (
            combined_df.withColumn("_set", cohort)
            .repartition(num_partitions, "_set")
            .groupBy("_set", key)
        )
    return by_request.agg(
        F.first("_request", ignorenulls=True).alias("_request"),
        F.sort_array(F.collect_list(result)).alias("_results"),
        F.min("source").alias("_source"),
    ).select("_request.*", "_results", "_source")


def _append_tool_messages(df: DataFrame) -> DataFrame:
    """Append the assistant's tool call message and each tool's result to ``messages``."""

    def build_messages(calls: Column) -> Column:
        assistant_message = _turn(F.lit("assistant"), F.col("answer"), tool_calls=calls)
        return F.concat(
            F.array(assistant_message), F.zip_with(calls, "_results", to_tool_message)
        )

    def to_tool_message(call: Column, result: Column) -> Column:
        return _turn(
            F.lit("tool"), result["content"], name=F.coalesce(call["name"], F.lit(""))
        )

    def to_span(call: Column, result: Column) -> Column:
        return result.withField("call", call)

    return df.withColumns(
        {
            "tool_spans": F.zip_with(_unpack_tool_calls(), "_results", to_span),
            "messages": F.concat(
                "messages", evaluate_once(_unpack_tool_calls(), build_messages)
            ),
            "source": F.least("source", "_source"),
            "step": F.col("step") + size_or_zero("_results") + 1,
        }
    ).drop(
        "answer",
        "calls",
        "heard",
        "system_message",
        "attempts",
        "error",
        "_results",
        "_source",
    )


def _build_traces(turns: Sequence[DataFrame], key: str) -> DataFrame:
    llm_output = F.coalesce("answer", F.to_json(_unpack_tool_calls()))
    tool_span_cols = [
        key,
        "step",
        F.lit("tool"),
        "call.name",
        "call.arguments",
        "content",
        "error",
    ]
    last_result = F.try_element_at("tool_spans", F.lit(-1))["content"]
    llm_inputs = ["heard", *[last_result] * (len(turns) - 1)]
    spans = [
        turn.filter("attempts > 0").select(
            key, "step", F.lit("llm"), "endpoint", llm_input, llm_output, "error"
        )
        for turn, llm_input in zip(turns, llm_inputs, strict=True)
    ]
    spans += [
        turn.select(key, F.inline("tool_spans")).select(tool_span_cols)
        for turn in turns[1:]
    ]
    return _union(spans).toDF(key, "step", "kind", "name", "input", "output", "error")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _turn(
    role: Column,
    content: Column,
    name: Column | None = None,
    tool_calls: Column | None = None,
) -> Column:
    """Build a message struct with optional ``tool_calls`` or, for a tool result, its ``name``."""
    return F.struct(
        role.alias("role"),
        content.alias("content"),
        F.lit(name).cast("string").alias("name"),
        F.lit(tool_calls).cast(TOOL_CALLS_TYPE).alias("tool_calls"),
    )
