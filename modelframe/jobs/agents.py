"""Jobs that package and run agents, execute their tools and analyse their traces."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.arrays import size_or_zero
from modelframe.functions.messages import first_choice, last_message_content, user_email
from modelframe.models.chat import ChatModel
from modelframe.models.registry import Registry
from modelframe.models.standins import InboxModel, RetrievalModel, citing_client
from modelframe.operators import traces
from modelframe.operators.agents import (
    MAX_TURNS,
    REQUEST_SIGNATURE,
    Agent,
    AgentRun,
    agent_settings,
    run_agents,
    weekly_users,
    with_request_time,
    with_tools,
    with_user_context,
)
from modelframe.operators.conversations import assemble_requests
from modelframe.operators.emails import current_emails
from modelframe.operators.evaluation import load_cases
from modelframe.operators.function_tools import (
    Function,
    function_tools,
    inbox_function,
    title_function,
)
from modelframe.operators.packaging import list_resources, register_agents
from modelframe.operators.passage_links import fetch_trace, search_and_follow
from modelframe.operators.tools import (
    MailboxSearch,
    PassageSearch,
    ToolRouter,
    catalog_of,
    with_expanded_tools,
)
from modelframe.plans.joins import LookupTable
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, resolve_work_dir
from modelframe.sources.store import save_tables
from modelframe.sources.tables import read_table_stream, read_table
from modelframe.streaming.inference import build_agent_stream

AGENT_REGISTRY = "agent_registry"
SEARCH_OWN_MAIL = "mail.own.search"
INBOX = "mail.own.inbox"
TITLE_OF = "mail.own.title_of"


def agent_batch_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    max_turns: int = MAX_TURNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Answer each request with its agent's prompt and tools; save answers and traces separately."""
    tools = PassageSearch(read_table(spark, data_dir, "report_passages"))
    requests = _load_agent_settings(spark, data_dir).attach(
        repartition_if_small(_read_requests(spark, data_dir))
    )
    run = run_agents(requests, model or RetrievalModel(), tools, max_turns=max_turns)
    path = f"{resolve_work_dir(spark, work_dir)}/agent_answers"
    return _with_passage_id(_store_answers(run, path))


def agent_generated_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    max_turns: int = MAX_TURNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Generate a free-text answer to each request with a tool-calling chat client.

    The model needs explicit tool names, so wildcards are first expanded to the available search
    tools. Pass a ``ClientChatModel`` as ``model``; the default is a rule-based stub client.
    """
    passages = read_table(spark, data_dir, "report_passages")
    configs = read_table(spark, data_dir, "agent_configs")
    expanded_configs = materialize(with_expanded_tools(configs, catalog_of(passages)))
    requests = agent_settings(expanded_configs).attach(
        repartition_if_small(_read_requests(spark, data_dir))
    )
    tools = PassageSearch(passages)
    run = run_agents(requests, model or citing_client(), tools, max_turns=max_turns)
    path = f"{resolve_work_dir(spark, work_dir)}/generated_answers"
    return _with_passage_id(_store_answers(run, path))


def agent_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    max_turns: int = MAX_TURNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and answer streaming requests; quarantine those missing an agent or question."""
    stream = build_agent_stream(
        read_table_stream(spark, data_dir, "agent_requests"),
        read_table(spark, data_dir, "agent_configs"),
        model or RetrievalModel(),
        PassageSearch(read_table(spark, data_dir, "report_passages")),
        f"{resolve_work_dir(spark, work_dir)}/agent_stream",
        max_turns,
    )
    return _with_passage_id(stream.drain().read("answers"))


def agent_packaging_job(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """List each agent's endpoint and expanded tools, and register agents that have no errors."""
    configs = read_table(spark, data_dir, "agent_configs")
    resources = materialize(
        list_resources(configs, read_table(spark, data_dir, "tool_catalog"))
    )
    register_agents(
        configs, resources, f"{resolve_work_dir(spark, work_dir)}/{AGENT_REGISTRY}"
    )
    return resources


def agent_user_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the agent's prompt and user's email to each request, and return one row per message."""
    requests = with_user_context(_read_requests_with_settings(spark, data_dir))
    messages = requests.select(
        "request_id", F.posexplode("messages").alias("pos", "message")
    )
    return messages.select("request_id", "pos", "message.*")


def agent_tool_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the agent's endpoint and tools to each request; enable tracing if it has tools."""
    requests = with_tools(_read_requests_with_settings(spark, data_dir))
    return requests.select("request_id", "endpoint", "tools", "return_trace")


def requests_from_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble replayable chat requests, with their logged answers, from a turn-per-row log."""
    return assemble_requests(read_table(spark, data_dir, "conversations"))


def tool_call_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each tool call in the call log against the requested tool."""
    tool_calls = first_choice("response")["message"]["tool_calls"]
    calls = (
        read_table(spark, data_dir, "model_calls")
        .select("call_id", F.posexplode(tool_calls).alias("pos", "call"))
        .select("call_id", "pos", "call.*")
        .distinct()
    )
    tools = PassageSearch(
        read_table(spark, data_dir, "report_passages"),
        read_table(spark, data_dir, "tool_catalog"),
    )
    results = tools.run(calls).drop("name", "arguments", "shared")
    return results.withColumnsRenamed({"source_id": "passage_id", "text": "result"})


def agent_tool_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fetches: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Run multi-hop retrieval over passage links for each evaluation case and save the traces."""
    cases = load_cases(read_table(spark, data_dir, "eval_cases"))
    passages = read_table(spark, data_dir, "report_passages")
    traversals = search_and_follow(cases, "case_id", passages, max_fetches)
    path = f"{resolve_work_dir(spark, work_dir)}/tool_steps"
    save_tables(spark, path, traces=fetch_trace(traversals, "case_id"))
    return traversals.select(
        "case_id",
        "outcome",
        size_or_zero("path").alias("rounds"),
        F.try_element_at("path", F.lit(-1)).alias("passage_id"),
    )


def agent_mailbox_search(
    spark: SparkSession, data_dir: str, *, count: int = 2
) -> DataFrame:
    """Return the top ``count`` hits for each question, searching only the caller's mailbox."""
    requests = read_table(spark, data_dir, "agent_requests").select(
        "request_id",
        user_email("custom_inputs").alias("user_email"),
        last_message_content("messages").alias("question"),
    )
    mailbox_search = MailboxSearch(
        current_emails(read_table(spark, data_dir, "emails"))
    )
    results = mailbox_search.search(requests.distinct(), F.col("question"), count)
    return results.select("request_id", F.inline("hits"))


def agent_mail_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    max_turns: int = MAX_TURNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Answer each request with its agent's tools plus a search tool for the caller's mailbox."""
    mailbox_search = MailboxSearch(
        current_emails(read_table(spark, data_dir, "emails"))
    )
    passage_search = PassageSearch(read_table(spark, data_dir, "report_passages"))
    tools = ToolRouter({SEARCH_OWN_MAIL: mailbox_search}, default=passage_search)
    tool_names = F.array_append(F.coalesce("tool_names", F.array()), SEARCH_OWN_MAIL)
    requests = _load_agent_settings(spark, data_dir).attach(
        repartition_if_small(_read_requests(spark, data_dir))
    )
    requests = requests.withColumn("tool_names", tool_names)
    run = run_agents(requests, model or RetrievalModel(), tools, max_turns=max_turns)
    return _store_answers(run, f"{resolve_work_dir(spark, work_dir)}/mail_answers")


def agent_function_tools(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    functions: Mapping[str, Function] | None = None,
    max_turns: int = MAX_TURNS,
    name: str = "inbox_agent",
    work_dir: str | None = None,
) -> DataFrame:
    """Run a packaged agent with typed function tools, and return the tool results per request."""
    base_dir = resolve_work_dir(spark, work_dir)
    if functions is None:
        emails = current_emails(read_table(spark, data_dir, "emails"))
        emails = materialize(emails.select("id", "to_email", "changed_at", "title"))
        functions = {INBOX: inbox_function(emails), TITLE_OF: title_function(emails)}
    prompt = "You help with the user's mail."
    packaged_agent = Agent(
        "chat", prompt, list(functions), model or InboxModel(INBOX, TITLE_OF)
    )
    registry = Registry(spark, f"{base_dir}/models")
    agent = registry.load(
        name, registry.save(name, packaged_agent, REQUEST_SIGNATURE)
    ).model
    requests = _read_requests(spark, data_dir).filter(
        F.isnotnull(last_message_content("messages"))
    )
    run = agent.answer(
        with_request_time(repartition_if_small(requests)),
        function_tools(functions),
        max_turns=max_turns,
    )
    store = save_tables(
        spark, f"{base_dir}/function_answers", answers=run.answers, traces=run.traces
    )

    def extract_result(tool_name: str, json_path: str, data_type: str) -> Column:
        output = F.when(F.col("name") == tool_name, F.try_parse_json("output"))
        return F.max(F.try_variant_get(output, f"$.result{json_path}", data_type))

    return (
        store.read("traces")
        .groupBy("request_id")
        .agg(
            F.count_if(F.col("kind") == "tool").cast("int").alias("tool_calls"),
            extract_result(INBOX, ".mails", "bigint").alias("mails"),
            extract_result(INBOX, ".latest_id", "bigint").alias("latest_id"),
            extract_result(TITLE_OF, "", "string").alias("title"),
        )
    )


def agent_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per agent and week."""
    return weekly_users(read_table(spark, data_dir, "agent_requests"))


def agent_trace_split(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Store logged responses and their traces as separate tables, and return the spans."""
    calls = read_table(spark, data_dir, "model_calls")
    tables = {"spans": traces.span_table(calls), "answers": traces.answer_table(calls)}
    return save_tables(
        spark, f"{resolve_work_dir(spark, work_dir)}/traces", **tables
    ).read("spans")


def trace_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each agent's execution time by span kind (model, tool or agent)."""
    return traces.time_breakdown(read_table(spark, data_dir, "model_calls"))


def tool_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of every tool from the traces."""
    return traces.tool_latencies(read_table(spark, data_dir, "model_calls"))


def tool_use_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's declared tools with its actual tool usage."""
    resources = list_resources(
        read_table(spark, data_dir, "agent_configs"),
        read_table(spark, data_dir, "tool_catalog"),
    )
    return traces.audit_tool_use(read_table(spark, data_dir, "model_calls"), resources)


def _store_answers(run: AgentRun, path: str) -> DataFrame:
    spark = run.answers.sparkSession
    store = save_tables(spark, path, "zstd", answers=run.answers, traces=run.traces)
    return store.read("answers").drop("error")


def _with_passage_id(answers: DataFrame) -> DataFrame:
    return answers.drop("source_tool").withColumnRenamed("source_id", "passage_id")


def _read_requests_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_agent_settings(spark, data_dir).attach(
        _read_requests(spark, data_dir), "inner"
    )


def _load_agent_settings(spark: SparkSession, data_dir: str) -> LookupTable:
    return agent_settings(read_table(spark, data_dir, "agent_configs"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_requests").dropDuplicates(["request_id"])
