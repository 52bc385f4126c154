"""Chat models: the interface, a base class for column-expression models, and Python clients."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import lru_cache
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from modelframe.functions.arrays import size_or_zero
from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import last_message_content
from modelframe.functions.text import words
from modelframe.models.backend import Backend, CallResult
from modelframe.plans.joins import compute_on_distinct
from modelframe.plans.workspace import ship_package
from modelframe.sources.tables import CHOICES_TYPE, TOOL_CALLS_TYPE, USAGE_TYPE

RESPONSE_SCHEMA = f"struct<choices:{CHOICES_TYPE},usage:{USAGE_TYPE}>"

# Only these request columns are passed to the client.
_REQUEST_COLUMNS = ("messages", "tools", "endpoint", "other_values")


@dataclass(frozen=True)
class ChatOptions:
    response_format: ResponseFormat | None = None
    max_tokens: int | None = None


class ChatModel(Protocol):
    def complete(self, requests: DataFrame, options: ChatOptions) -> DataFrame:
        """Add ``response``, ``attempts`` and ``error`` columns to a DataFrame with ``messages``.

        The ``tools``, ``endpoint`` and ``other_values`` columns are optional. Rows with null
        ``messages`` are not sent to the model and get no reply.
        """


class ExpressionChatModel(ABC):
    """A chat model whose reply is a column expression. Each word counts as one token."""

    @abstractmethod
    def reply(self, question: Column, options: ChatOptions) -> Column:
        """Return the reply to ``question``, the last user message in ``messages``."""

    def tool_calls(self, question: Column) -> Column:
        """Return the tool calls to make before replying, or null to reply immediately."""
        return F.lit(None).cast(TOOL_CALLS_TYPE)

    def complete(self, requests: DataFrame, options: ChatOptions) -> DataFrame:
        question = F.col("_question")
        raw_reply = F.col("_draft")
        tool_calls = F.col("_calls")
        replies_df = (
            requests.withColumn("_question", last_message_content("messages"))
            .withColumn("_calls", self.tool_calls(question))
            .withColumn(
                "_draft", F.when(F.isnull(tool_calls), self.reply(question, options))
            )
            .withColumn("_words", words(raw_reply))
        )
        completion_tokens = F.array_size("_words")
        is_truncated = F.lit(False)
        content = raw_reply
        if options.max_tokens is not None:
            is_truncated = completion_tokens > options.max_tokens
            truncated_reply = F.array_join(
                F.slice("_words", 1, options.max_tokens), " "
            )
            content = F.when(is_truncated, truncated_reply).otherwise(raw_reply)
            completion_tokens = F.when(is_truncated, options.max_tokens).otherwise(
                completion_tokens
            )
        finish_reason = (
            F.when(F.isnotnull(tool_calls), "tool_calls")
            .when(F.isnull(raw_reply), "error")
            .when(is_truncated, "length")
            .otherwise("stop")
        )
        message = F.struct(
            F.lit("assistant").alias("role"),
            content.alias("content"),
            tool_calls.alias("tool_calls"),
        )
        prompt_tokens = size_or_zero(words(F.array_join("messages.content", " ")))
        response = F.struct(
            F.array(
                F.struct(message.alias("message"), finish_reason.alias("finish_reason"))
            ).alias("choices"),
            F.struct(
                prompt_tokens.alias("prompt_tokens"),
                completion_tokens.alias("completion_tokens"),
            ).alias("usage"),
        )
        return replies_df.withColumns(
            {
                "response": response,
                "attempts": F.isnotnull("messages").cast("int"),
                "error": F.lit(None).cast("string"),
            }
        ).drop("_question", "_calls", "_draft", "_words")


@dataclass(frozen=True)
class ChatRequest:
    """A request passed to a chat client. ``attempt`` is 1-based."""

    messages: list[dict[str, Any]]
    options: ChatOptions = ChatOptions()
    tools: list[dict[str, str]] = field(default_factory=list)
    endpoint: str | None = None
    other_values: dict[str, Any] = field(default_factory=dict)
    attempt: int = 1

    @property
    def question(self) -> str | None:
        prompts = [
            message["content"] for message in self.messages if message["role"] == "user"
        ]
        return prompts[-1] if prompts else None


@dataclass(frozen=True)
class ClientChatModel:
    """A user-supplied chat model, hosted or local, called from Python workers.

    The backend's callable takes a ``ChatRequest`` and returns the reply text or a dict matching
    ``RESPONSE_SCHEMA``. With ``share_replies``, identical requests are deduplicated, which saves
    calls at the cost of a shuffle. A request that keeps failing has ``error`` set on its row.
    """

    backend: Backend
    share_replies: bool = True
    raise_errors: bool = False

    def complete(self, requests: DataFrame, options: ChatOptions) -> DataFrame:
        ship_package(requests.sparkSession)
        input_cols = [name for name in _REQUEST_COLUMNS if name in requests.columns]
        result_type = StructType.fromDDL(
            f"response {RESPONSE_SCHEMA}, attempts int, error string"
        )
        arrow_type = to_arrow_type(result_type)

        @F.arrow_udf(result_type)
        def call_chat_model(rows: pa.Array) -> pa.Array:
            batch = [_to_request(row, options) for row in rows.to_pylist()]
            return pa.array(
                map(tuple, self.send(batch, arrow_type["response"].type)), arrow_type
            )

        def add_responses(df: DataFrame) -> DataFrame:
            result = call_chat_model.asNondeterministic()(F.struct(*input_cols))
            return (
                df.withColumn("_outcome", result)
                .select("*", "_outcome.*")
                .drop("_outcome")
            )

        return (
            compute_on_distinct(requests, input_cols, add_responses)
            if self.share_replies
            else add_responses(requests)
        )

    def send(
        self, requests: Sequence[ChatRequest | None], schema: pa.DataType | None = None
    ) -> list[CallResult]:
        """Call the model on a worker. Responses that do not match ``schema`` count as failures."""
        client = self.backend.load()

        def call_client(batch: Sequence[ChatRequest], attempt: int) -> list[dict]:
            response = client(replace(batch[0], attempt=attempt))
            if isinstance(response, str):
                message = {"role": "assistant", "content": response}
                response = {"choices": [{"message": message, "finish_reason": "stop"}]}
            if schema is not None:
                pa.array([response], schema)
            return [response]

        non_null_requests = [request for request in requests if request is not None]
        results = iter(
            self.backend.run(call_client, non_null_requests, 1, self.raise_errors)
        )
        return [
            next(results) if request else CallResult(None, 0, None)
            for request in requests
        ]


@lru_cache(maxsize=256)
def parse_format(envelope: str) -> ResponseFormat:
    """Parse a row's response format. Cached because there are usually few distinct formats."""
    return ResponseFormat.parse(envelope)


def _to_request(row: dict[str, Any], options: ChatOptions) -> ChatRequest | None:
    if row["messages"] is None:
        return None
    extra_params = dict(row.get("other_values") or [])
    return ChatRequest(
        messages=[message for message in row["messages"] if message is not None],
        options=(
            _pop_request_options(extra_params, options) if extra_params else options
        ),
        tools=[
            tool for tool in row.get("tools") or [] if tool and tool["name"] is not None
        ],
        endpoint=row.get("endpoint"),
        other_values={key: json.loads(value) for key, value in extra_params.items()},
    )


def _pop_request_options(
    extra_params: dict[str, str], options: ChatOptions
) -> ChatOptions:
    """Move ``response_format`` and ``max_tokens`` from ``extra_params`` to the request's options.

    Values set in ``options`` take precedence. Unrecognised values are passed through unchanged.
    """
    request_format = request_max_tokens = None
    if extra_params.get("max_tokens", "").isdigit():
        request_max_tokens = int(extra_params.pop("max_tokens"))
    with suppress(KeyError, ValueError):
        request_format = parse_format(extra_params["response_format"])
        del extra_params["response_format"]
    max_tokens = (
        request_max_tokens if options.max_tokens is None else options.max_tokens
    )
    return ChatOptions(options.response_format or request_format, max_tokens)
