"""Jobs that validate and summarise the model call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.messages import reply_text
from modelframe.jobs.classification import CLASSES
from modelframe.models.chat import ClientChatModel
from modelframe.models.standins import address_client
from modelframe.operators.call_log import (
    check_declared_formats,
    failed_requests,
    replay,
    unwrap_completions,
)
from modelframe.operators.classification import check_class_replies
from modelframe.operators.extraction import ADDRESS_FORMAT, typed_fields
from modelframe.operators.inference import check_replies
from modelframe.operators.raw_requests import (
    check_requests,
    infer_signatures,
    parse_requests,
)
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.tables import read_table_stream, read_table
from modelframe.streaming.inference import build_usage_stream


def completion_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every logged call to its first choice's text, finish reason and token usage."""
    return unwrap_completions(read_table(spark, data_dir, "model_calls")).distinct()


def extraction_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw extraction replies and return the email address or the rejection reason."""
    validated = check_replies(
        _read_replies(spark, data_dir, "extraction"), "reply", ADDRESS_FORMAT
    )
    email_cols = typed_fields("value", {"email": "string"})
    return validated.select("call_id", "verdict", *email_cols).distinct()


def class_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw classification replies and extract quoted or unquoted class labels."""
    validated = check_class_replies(
        _read_replies(spark, data_dir, "class"), "reply", CLASSES
    )
    return validated.select(
        "call_id", "verdict", F.col("predicted").alias("label")
    ).distinct()


def declared_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reply against the JSON Schema declared in its request."""
    calls = read_table(spark, data_dir, "model_calls").select(
        "call_id",
        "endpoint",
        "format_name",
        "request",
        reply_text("response").alias("reply"),
    )
    return (
        check_declared_formats(repartition_if_small(calls))
        .drop("request", "reply")
        .distinct()
    )


def failed_call_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that never succeeded, and flag those that are retryable."""
    return failed_requests(read_table(spark, data_dir, "model_calls"))


def failed_call_replay(
    spark: SparkSession, data_dir: str, *, model: ClientChatModel | None = None
) -> DataFrame:
    """Replay retryable failed requests with their original fields, and validate the replies."""
    backlog = failed_call_backlog(spark, data_dir).filter("retryable")
    requests = repartition_if_small(backlog.select("origin_id", "endpoint", "request"))
    return replay(requests, model or address_client()).drop("request")


def endpoint_usage_stream(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stream hourly counts of calls, failures, truncated replies and tokens per endpoint."""
    path = f"{resolve_work_dir(spark, work_dir)}/endpoint_usage"
    return (
        build_usage_stream(read_table_stream(spark, data_dir, "model_calls"), path)
        .drain()
        .read("usage")
    )


def agent_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON agent requests into typed messages, the user email and other field names."""
    parsed = parse_requests(_read_agent_requests(spark, data_dir))
    return parsed.select(
        "call_id", "parsed", "messages", "user_email", "other_fields"
    ).distinct()


def request_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw agent requests against their signature and fill in the default user email."""
    validated = check_requests(_read_agent_requests(spark, data_dir))
    return validated.select("call_id", "verdict", "user_email").distinct()


def signature_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's input fields, their types and whether they are required."""
    return infer_signatures(
        repartition_if_small(read_table(spark, data_dir, "model_calls"))
    )


def _read_replies(spark: SparkSession, data_dir: str, format_name: str) -> DataFrame:
    calls = read_table(spark, data_dir, "model_calls").filter(
        F.col("format_name") == format_name
    )
    return calls.select("call_id", reply_text("response").alias("reply"))


def _read_agent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = read_table(spark, data_dir, "model_calls").filter(F.isnotnull("agent_id"))
    return repartition_if_small(calls.select("call_id", "request"))
