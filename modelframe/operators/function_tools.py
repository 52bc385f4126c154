"""Agent tools backed by plain functions, each with its own typed parameters and result."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.formats import matches_schema
from modelframe.functions.text import ascii_lower
from modelframe.operators.extraction import typed_fields
from modelframe.operators.tools import ToolRouter
from modelframe.plans.joins import DIGEST, compute_on_distinct
from modelframe.plans.workspace import materialize

# Maps each Spark type to the JSON Schema used to declare a tool parameter to the model.
_JSON_SCHEMA_TYPES = {
    "string": {"type": "string"},
    "int": {"type": "integer"},
    "bigint": {"type": "integer"},
    "double": {"type": "number"},
    "boolean": {"type": "boolean"},
    "date": {"type": "string", "format": "date"},
    "timestamp_ntz": {"type": "string", "format": "date-time"},
}


@dataclass(frozen=True)
class Function:
    """A tool that is evaluated in batch over a DataFrame of calls.

    ``types`` maps parameter names to Spark types. ``body`` receives one row per distinct call,
    with a column for each parameter, and adds a ``result`` of any type: a scalar, a struct for
    one row, or an array of structs for a table. Calls with missing, extra or wrongly typed
    arguments are not passed to ``body`` and get the status bad_arguments.
    """

    types: Mapping[str, str]
    body: Callable[[DataFrame], DataFrame]

    def parameters(self, name: Column) -> Column:
        return F.lit(json.dumps(self._schema()))

    def run(self, calls: DataFrame) -> DataFrame:
        return compute_on_distinct(calls, ["arguments"], self._call)

    def _schema(self) -> dict:
        return {
            "type": "object",
            "properties": {
                name: _JSON_SCHEMA_TYPES[dtype] for name, dtype in self.types.items()
            },
            "required": list(self.types),
            "additionalProperties": False,
        }

    def _call(self, calls: DataFrame) -> DataFrame:
        arg_cols = typed_fields("_given", self.types)
        is_valid = matches_schema(F.col("_given"), self._schema())
        for column in (F.col("_given"), *arg_cols):
            is_valid &= F.isnotnull(column)
        parsed = calls.withColumn("_given", strict_json.parse("arguments"))
        validated = materialize(
            parsed.select(DIGEST, *arg_cols, is_valid.alias("_fits"))
        )
        wrapped_result = F.parse_json(
            F.to_json(F.struct("result"), {"ignoreNullFields": "false"})
        )
        results = self.body(validated.filter("_fits").drop("_fits")).select(
            DIGEST,
            F.lit("ok").alias("status"),
            strict_json.get_member(wrapped_result, "result").alias("result"),
        )
        rejected = validated.filter("NOT _fits").select(
            DIGEST, F.lit("bad_arguments").alias("status")
        )
        return results.unionByName(rejected, allowMissingColumns=True)


def function_tools(functions: Mapping[str, Function]) -> ToolRouter:
    """Expose the functions as agent tools. Calls to any other name get the status unknown_tool."""
    return ToolRouter(functions, _UnknownTool())


def inbox_function(emails: DataFrame) -> Function:
    """Build ``inbox(address, until)``: the received email count and latest ID as of ``until``."""
    return Function(
        {"address": "string", "until": "timestamp_ntz"}, partial(_inbox_as_of, emails)
    )


def title_function(emails: DataFrame) -> Function:
    """Build ``title_of(id)``: the title of an email, or null."""
    titles = emails.select("id", F.col("title").alias("result"))
    return Function({"id": "bigint"}, lambda calls: calls.join(titles, "id", "left"))


class _UnknownTool:
    def parameters(self, name: Column) -> Column:
        return F.lit(None).cast("string")

    def run(self, calls: DataFrame) -> DataFrame:
        return calls.withColumn("status", F.lit("unknown_tool"))


def _inbox_as_of(emails: DataFrame, calls: DataFrame) -> DataFrame:
    """As-of join calls to emails by unioning them and computing running totals per mailbox.

    Events are bucketed by hour and the per-mailbox window covers only the hourly totals. This
    spreads a skewed mailbox across many tasks and avoids joining each call to every email.
    """
    email_events = emails.dropna(subset="to_email").select(
        ascii_lower("to_email").alias("mailbox"),
        F.col("changed_at").alias("at"),
        F.struct("changed_at", "id").alias("mail"),
    )
    call_events = calls.withColumns(
        {"mailbox": ascii_lower("address"), "at": F.col("until")}
    )
    events = email_events.unionByName(call_events, allowMissingColumns=True)
    events = events.withColumn(
        "hour", F.unix_date(F.to_date("at")).cast("long") * 24 + F.hour("at")
    )
    mailbox_window = Window.partitionBy("mailbox").orderBy("hour")
    prior_hours_window = mailbox_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = events.groupBy("mailbox", "hour").agg(
        F.sum(F.count("mail")).over(prior_hours_window).alias("mails_before"),
        F.max(F.max("mail")).over(prior_hours_window).alias("latest_before"),
    )
    hour_window = Window.partitionBy("mailbox", "hour").orderBy("at")
    result = F.struct(
        (
            F.coalesce("mails_before", F.lit(0)) + F.count("mail").over(hour_window)
        ).alias("mails"),
        F.greatest("latest_before", F.max("mail").over(hour_window))["id"].alias(
            "latest_id"
        ),
    )
    totals = events.join(prior_totals.hint("merge"), ["mailbox", "hour"]).withColumn(
        "result", result
    )
    return totals.filter(F.isnull("mail")).select(*calls.columns, "result")
