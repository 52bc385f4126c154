"""Streaming model inference. Each stream writes its tables to the store at ``path``.

Records whose model call fails are excluded from results and totals. They are queued in the
``pending`` table for retry, or written to ``quarantine`` with their ``error`` if it is permanent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.formats import ResponseFormat
from modelframe.models.chat import ChatModel
from modelframe.models.translation import Translator
from modelframe.operators.agents import MAX_TURNS, agent_settings, run_agents
from modelframe.operators.call_log import USAGE_KEYS, hourly_usage, usage_per_call
from modelframe.operators.classification import classify
from modelframe.operators.extraction import extract
from modelframe.operators.inference import is_retryable
from modelframe.operators.tools import Tools
from modelframe.operators.translation import translate_requests
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store
from modelframe.streaming.runner import (
    Stream,
    update_running_totals,
    build_deduplicated_stream,
)


def build_extraction_stream(
    emails: DataFrame, response_format: ResponseFormat, model: ChatModel, path: str
) -> Stream:
    """Extract structured data into ``results`` from each non-deleted email version with content."""
    columns = ["id", "version", "changed_at"]

    def process_batch(batch_df: DataFrame, store: Store) -> DataFrame:
        extracted = extract(
            batch_df, "content", response_format, model, raise_errors=False
        )
        results = materialize(
            extracted.select(*columns, "json", "verdict", "status", "error")
        )
        store.append("results", _filter_successful(results))
        return _quarantine_failures(results, batch_df, ["id", "version"], store)

    with_content = emails.filter(~F.col("deleted") & F.isnotnull("content")).select(
        *columns, "content"
    )
    return build_deduplicated_stream(
        with_content, ["id", "version"], "changed_at", path, process_batch
    )


def build_classification_stream(
    prompts: DataFrame, classes: Sequence[str], model: ChatModel, path: str
) -> Stream:
    """Classify questions into ``predictions`` and maintain ``daily_counts`` per predicted class."""

    def process_batch(batch_df: DataFrame, store: Store) -> DataFrame:
        classified = classify(batch_df, "question", classes, model, raise_errors=False)
        output_columns = (
            "prompt_id",
            "asked_at",
            "tagged_category",
            "predicted",
            "verdict",
        )
        results = materialize(classified.select(*output_columns, "status", "error"))
        counts = (
            store.append("predictions", _filter_successful(results))
            .groupBy(F.to_date("asked_at").alias("day"), "predicted")
            .agg(
                F.count("*").alias("prompts"),
                F.count_if(F.col("tagged_category") == F.col("predicted")).alias(
                    "agreed"
                ),
            )
        )
        update_running_totals(store, "daily_counts", counts, ["day", "predicted"])
        return _quarantine_failures(results, batch_df, ["prompt_id"], store)

    valid_prompts = prompts.filter(F.isnotnull("question"))
    return build_deduplicated_stream(
        valid_prompts, ["prompt_id"], "asked_at", path, process_batch
    )


def build_translation_stream(
    requests: DataFrame, model: Translator, defaults: Mapping[str, str], path: str
) -> Stream:
    """Translate requests into ``translations``; quarantine permanent failures with their status."""

    def process_batch(batch_df: DataFrame, store: Store) -> DataFrame:
        translated = translate_requests(batch_df, model, defaults, "error")
        results = materialize(translated.drop("text", "params"))
        store.append("translations", _filter_successful(results))
        return _quarantine_failures(results, batch_df, ["request_id"], store)

    return build_deduplicated_stream(
        requests, ["request_id"], "sent_at", path, process_batch
    )


def build_agent_stream(
    requests: DataFrame,
    configs: DataFrame,
    model: ChatModel,
    tools: Tools,
    path: str,
    max_turns: int = MAX_TURNS,
) -> Stream:
    """Run agents, write ``answers`` and ``traces``, and quarantine permanent failures."""
    settings = agent_settings(configs)

    def process_batch(batch_df: DataFrame, store: Store) -> DataFrame:
        run = run_agents(settings.attach(batch_df), model, tools, max_turns=max_turns)
        store.append("answers", _filter_successful(run.answers))
        pending = _quarantine_failures(run.answers, batch_df, ["request_id"], store)
        store.append("traces", run.traces.join(pending, "request_id", "left_anti"))
        return pending

    return build_deduplicated_stream(
        requests, ["request_id"], "sent_at", path, process_batch
    )


def build_usage_stream(calls: DataFrame, path: str) -> Stream:
    """Aggregate a streaming call log into ``usage`` by endpoint and hour."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        update_running_totals(store, "usage", hourly_usage(batch_df), USAGE_KEYS)

    return build_deduplicated_stream(
        usage_per_call(calls), ["call_id"], "hour_start", path, process_batch
    )


def _filter_successful(results: DataFrame) -> DataFrame:
    return results.filter(F.col("status") == "ok").drop("status", "error")


def _quarantine_failures(
    results: DataFrame, records: DataFrame, keys: list[str], store: Store
) -> DataFrame:
    """Quarantine permanent failures and return the keys and errors of retryable ones."""
    failures = results.filter(F.col("status") != "ok").select(*keys, "status", "error")
    store.append(
        "quarantine", records.join(failures.filter(~is_retryable("error")), keys)
    )
    return failures.filter(is_retryable("error")).drop("status")
