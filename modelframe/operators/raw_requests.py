"""Parse, validate and profile chat requests stored as JSON strings in a ``request`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.functions import strict_json as J
from modelframe.functions.arrays import size_or_zero
from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize


def parse_requests(df: DataFrame, keep_custom_inputs: bool = False) -> DataFrame:
    """Parse each request into typed ``messages`` and extract the caller's ``user_email``.

    ``parsed`` is true if the request is an object with well-formed messages; otherwise the
    other new columns are null. The remaining fields are listed in ``other_fields`` and stored as
    JSON strings in ``other_values``, which is passed to chat clients. Set ``keep_custom_inputs``
    to include the custom inputs, for clients that call an agent rather than a model directly.
    """
    messages = J.elements(J.get_member("_request", "messages"))
    excluded_keys = (
        ["messages"] if keep_custom_inputs else ["messages", "custom_inputs"]
    )
    other_fields = F.map_filter(
        J.members("_request"), lambda key, _: ~key.isin(*excluded_keys)
    )

    def parse_message(turn: Column) -> Column:
        fields = (
            J.string_value(J.get_member(turn, name)).alias(name)
            for name in ("role", "content")
        )
        return F.struct(*fields)

    return (
        df.withColumn("_request", J.parse("request"))
        .withColumn("parsed", F.coalesce(F.forall(messages, _is_message), F.lit(False)))
        .withColumn("_request", F.when(F.col("parsed"), F.col("_request")))
        .withColumns(
            {
                "messages": F.transform(messages, parse_message),
                "user_email": J.string_value(_user_email(F.col("_request"))),
                "other_fields": F.sort_array(F.map_keys(other_fields)),
                "other_values": F.transform_values(
                    other_fields, lambda _, value: F.to_json(value)
                ),
            }
        )
        .drop("_request")
    )


def check_requests(df: DataFrame, default_email: str = "") -> DataFrame:
    """Validate each request against the agent's request signature, without type coercion.

    Adds ``verdict``, the first match among not_json, not_object, no_messages, bad_message,
    bad_custom_inputs and valid. Valid requests also get ``user_email``, which falls back to
    ``default_email``.
    """
    request = F.col("_request")
    messages = J.elements(J.get_member(request, "messages"))
    email = _user_email(request)

    def has_type_mismatch(value: Column, expected_type: str) -> Column:
        return F.isnotnull(value) & ~J.is_type(value, expected_type, "null")

    verdict = (
        F.when(F.isnull(request), "not_json")
        .when(~J.is_type(request, "object"), "not_object")
        .when(size_or_zero(messages) == 0, "no_messages")
        .when(~F.forall(messages, _is_message), "bad_message")
        .when(
            has_type_mismatch(J.get_member(request, "custom_inputs"), "object"),
            "bad_custom_inputs",
        )
        .when(has_type_mismatch(email, "string"), "bad_custom_inputs")
        .otherwise("valid")
    )
    email_or_default = F.coalesce(J.string_value(email), F.lit(default_email))
    return (
        df.withColumn("_request", J.parse("request"))
        .withColumn("verdict", verdict)
        .withColumn("user_email", F.when(F.col("verdict") == "valid", email_or_default))
        .drop("_request")
    )


def infer_signatures(calls: DataFrame) -> DataFrame:
    """Count distinct calls by endpoint, top-level request field and JSON type.

    A field is ``required`` if it is present and non-null in every request object of the endpoint.
    Only field names and types are shuffled, not the request payloads.
    """
    schema = F.transform_values(
        J.members(J.parse("request")), lambda _, value: J.json_type(value)
    )
    # A null-key sentinel per request object lets the same aggregation count total requests.
    sentinel = F.expr("named_struct('key', string(null), 'value', string(null))")
    counts = materialize(
        calls.select("call_id", "endpoint", F.map_entries(schema).alias("shape"))
        .dropDuplicates(["call_id"])
        .select(
            "endpoint",
            F.inline(F.concat("shape", F.array(sentinel))).alias("field", "json_type"),
        )
        .groupBy("endpoint", "field", "json_type")
        .agg(F.count("*").alias("calls"))
    )
    totals = counts.filter(F.isnull("field")).select(
        "endpoint", F.col("calls").alias("total")
    )
    non_null_count = F.sum(
        F.when(F.col("json_type") != "null", F.col("calls")).otherwise(0)
    )
    return (
        LookupTable(totals, "endpoint")
        .attach(counts.filter(F.isnotnull("field")))
        .select(
            *counts.columns,
            (F.col("calls") / F.col("total")).alias("share"),
            (
                non_null_count.over(Window.partitionBy("endpoint", "field"))
                == F.col("total")
            ).alias("required"),
        )
    )


def _is_message(turn: Column) -> Column:
    role = J.get_member(turn, "role")
    content = J.get_member(turn, "content")
    return J.is_type(role, "string") & J.is_type(content, "string")


def _user_email(request: Column) -> Column:
    return J.get_member(J.get_member(request, "custom_inputs"), "user_email")
