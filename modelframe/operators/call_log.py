"""Reports on the model call log, which has one row per attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.arrays import size_or_zero
from modelframe.functions.formats import matches_schema_column
from modelframe.functions.messages import first_choice
from modelframe.models.chat import ClientChatModel
from modelframe.operators.inference import complete_chats
from modelframe.operators.raw_requests import parse_requests

USAGE_KEYS = ("endpoint", "hour_start")

_TOKEN_COUNTS = ("prompt_tokens", "completion_tokens")


def unwrap_completions(calls: DataFrame) -> DataFrame:
    """Flatten each response to its first choice and total token usage."""
    choice = first_choice("response")
    usage = F.col("response.usage")
    return calls.select(
        "call_id",
        size_or_zero("response.choices").alias("choice_count"),
        choice["message"]["role"].alias("role"),
        choice["message"]["content"].alias("content"),
        choice["finish_reason"].alias("finish_reason"),
        (usage["prompt_tokens"].cast("long") + usage["completion_tokens"]).alias(
            "total_tokens"
        ),
    )


def check_declared_formats(calls: DataFrame) -> DataFrame:
    """Filter to calls whose ``request`` declares a schema and validate ``reply`` against it.

    Adds a ``verdict`` column: no_reply, not_json, mismatch or valid. Each row is validated against
    its own schema without a shuffle, so the log may contain any number of distinct schemas.
    """
    # Explode to reuse the parsed schema; filtering on it would parse the request again.
    return _with_verdict(
        calls.withColumn("_schema", F.explode(_declared_schemas())), "reply"
    )


def replay(requests: DataFrame, model: ClientChatModel) -> DataFrame:
    """Resend each raw ``request`` with its own format, token limit, user context and other fields.

    Adds the reply's ``content``, its ``verdict`` if the request declared a schema, the ``error``
    and a ``status``: malformed (not sent), failed, bad_reply (failed schema validation) or ok.
    """
    responses_df = complete_chats(
        parse_requests(requests, keep_custom_inputs=True), model
    )
    succeeded = F.col("parsed") & F.isnull("error")
    schema = F.when(succeeded, F.get(_declared_schemas(), 0))
    status = (
        F.when(~F.col("parsed"), "malformed")
        .when(~succeeded, "failed")
        .when(F.col("verdict") != "valid", "bad_reply")
        .otherwise("ok")
    )
    validated_df = _with_verdict(responses_df.withColumn("_schema", schema), "content")
    return validated_df.select(
        *requests.columns, status.alias("status"), "content", "verdict", "error"
    )


def failed_requests(calls: DataFrame) -> DataFrame:
    """Return the latest attempt for each request that never succeeded.

    Timeouts, rate limits and server errors are ``retryable``. Request text is shuffled only for
    failed attempts.
    """
    succeeded = F.col("status_code").eqNullSafe(200)
    attempt = F.struct(
        "endpoint",
        F.col("called_at").alias("last_called_at"),
        F.col("status_code").alias("last_status"),
        "request",
    )
    failures_df = (
        calls.filter(~succeeded)
        .dropDuplicates(["call_id"])
        .groupBy("origin_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(attempt, F.struct("called_at", "call_id")).alias("last"),
        )
    )
    successes_df = calls.filter(succeeded).select("origin_id").distinct()
    status = F.col("last.last_status")
    return failures_df.join(successes_df, "origin_id", "left_anti").select(
        "origin_id",
        "attempts",
        "last.endpoint",
        "last.last_called_at",
        "last.last_status",
        (status.isNull() | (status == 429) | (status >= 500)).alias("retryable"),
        "last.request",
    )


def usage_per_call(calls: DataFrame) -> DataFrame:
    """Project each call to only the keys and metrics needed to aggregate endpoint usage."""
    day_start = F.to_date("called_at").cast("timestamp_ntz")
    return calls.select(
        "call_id",
        "endpoint",
        F.timestamp_add("HOUR", F.hour("called_at"), day_start).alias("hour_start"),
        (~F.col("status_code").eqNullSafe(200)).alias("failed"),
        (first_choice("response")["finish_reason"] == "length").alias("capped"),
        *(
            F.coalesce(f"response.usage.{name}", F.lit(0)).alias(name)
            for name in _TOKEN_COUNTS
        ),
    )


def hourly_usage(usage: DataFrame) -> DataFrame:
    """Aggregate ``usage_per_call`` rows by endpoint and hour. Expects deduplicated calls."""
    return usage.groupBy(*USAGE_KEYS).agg(
        F.count("*").alias("calls"),
        F.count_if("failed").alias("failed"),
        F.count_if("capped").alias("capped"),
        *(F.sum(name).alias(name) for name in _TOKEN_COUNTS),
    )


def _declared_schemas() -> Column:
    """Return an array with the schema declared in ``request``, or an empty array if it has none."""
    declared_schema = F.try_variant_get(
        strict_json.parse("request"), "$.response_format.json_schema.schema", "variant"
    )
    return F.filter(
        F.array(declared_schema), lambda schema: strict_json.is_type(schema, "object")
    )


def _with_verdict(calls: DataFrame, reply_col: str) -> DataFrame:
    """Replace ``_schema`` with ``verdict``, the reply's validation result (null if no schema)."""
    validation_result = (
        F.when(F.isnull(reply_col), "no_reply")
        .when(F.isnull("_value"), "not_json")
        .when(matches_schema_column(F.col("_value"), F.col("_schema")), "valid")
        .otherwise("mismatch")
    )
    return (
        calls.withColumn("_value", strict_json.parse(reply_col))
        .withColumn("verdict", F.when(F.isnotnull("_schema"), validation_result))
        .drop("_schema", "_value")
    )
