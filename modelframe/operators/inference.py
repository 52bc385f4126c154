"""Batch inference over a DataFrame and validation of model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.arrays import ColumnOrName, to_column
from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import first_choice, message, reply_text
from modelframe.models.backend import PERMANENT_ERROR_PREFIX
from modelframe.models.chat import ChatModel, ChatOptions
from modelframe.sources.tables import require_columns, require_no_column_conflicts


def ask(
    df: DataFrame,
    question: ColumnOrName,
    model: ChatModel,
    options: ChatOptions | None = None,
    system_prompt: Column | None = None,
    raise_errors: bool = False,
) -> DataFrame:
    """Send each row's question to the model; add ``reply``, ``attempts``, ``error``, ``status``.

    The status is ok, failed (retries exhausted) or skipped (null question). With
    ``raise_errors``, a failed call fails any query that reads its reply.
    """
    require_no_column_conflicts(
        df, "messages", "response", "attempts", "error", "reply", "status"
    )
    messages = [message("user", question)]
    if system_prompt is not None:
        messages.insert(0, message("system", system_prompt))
    requests = df.withColumn(
        "messages", F.when(F.isnotnull(question), F.array(*messages))
    )
    status = (
        F.when(F.isnotnull("error") | F.isnull("attempts"), "failed")
        .when(F.col("attempts") == 0, "skipped")
        .otherwise("ok")
    )
    reply = reply_text("response")
    if raise_errors:
        call_error = F.raise_error(F.format_string("a model call failed: %s", "error"))
        reply = F.when(status == "failed", call_error).otherwise(reply)
    return (
        model.complete(requests, options or ChatOptions())
        .withColumns({"reply": reply, "status": status})
        .drop("messages", "response")
    )


def is_retryable(error: ColumnOrName) -> Column:
    """Return whether a call failed with a transient error, such as an outage. Never null."""
    return F.coalesce(
        ~to_column(error).startswith(PERMANENT_ERROR_PREFIX), F.lit(False)
    )


def complete_chats(
    chats: DataFrame, model: ChatModel, max_tokens: int | None = None
) -> DataFrame:
    """Complete each row's ``messages`` and add the reply content, finish reason and token usage.

    The finish reason is error if the model returned no reply.
    """
    require_columns(chats, "messages")
    require_no_column_conflicts(
        chats, "response", "attempts", "error", "content", "finish_reason"
    )
    choice = first_choice("response")
    return (
        model.complete(chats, ChatOptions(max_tokens=max_tokens))
        .withColumns(
            {
                "content": choice["message"]["content"],
                "finish_reason": F.coalesce(choice["finish_reason"], F.lit("error")),
                "prompt_tokens": F.coalesce("response.usage.prompt_tokens", F.lit(0)),
                "completion_tokens": F.col("response.usage.completion_tokens"),
            }
        )
        .drop("response")
    )


def check_replies(
    df: DataFrame, reply: ColumnOrName, response_format: ResponseFormat
) -> DataFrame:
    """Validate replies against the format; add ``verdict`` and, if valid, the parsed ``value``."""
    require_no_column_conflicts(df, "verdict", "value")
    return (
        df.withColumn("value", strict_json.parse(reply))
        .withColumn(
            "verdict", response_format.verdict(to_column(reply), F.col("value"))
        )
        .withColumn("value", F.when(F.col("verdict") == "valid", F.col("value")))
    )
