"""Analyze the traces in logged agent responses.

A trace is an array of spans in ``response.trace``. Each span references its parent by index in
that array. Calls are deduplicated by ``call_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import size_or_zero


def span_table(calls: DataFrame) -> DataFrame:
    """Return one row per span, with its ``pos`` and its ``depth`` from the root span.

    The depth is null if the parent chain contains an out-of-range index or a cycle.
    """
    traces = _distinct_traces(calls).withColumn(
        "depth", _depths(F.col("trace.parent_pos"))
    )
    with_depths = F.arrays_zip("trace", "depth")
    spans = traces.select("call_id", F.posexplode(with_depths).alias("pos", "at"))
    detail_cols = (
        F.col(f"at.trace.{name}") for name in ("kind", "name", "duration_ms", "error")
    )
    return spans.select(
        "call_id", "pos", "at.trace.parent_pos", "at.depth", *detail_cols
    )


def answer_table(calls: DataFrame) -> DataFrame:
    """Return each call's non-null response with the trace field dropped."""
    answered = calls.filter(F.isnotnull("response"))
    response = F.col("response").dropFields("trace").alias("response")
    return answered.select("call_id", response).dropDuplicates(["call_id"])


def time_breakdown(calls: DataFrame) -> DataFrame:
    """Aggregate spans, errors, total_ms and own_ms (self time) by agent and span kind.

    Each span emits its duration at its own position and the negated duration at its parent's.
    Summing by position excludes the time spent in child spans without a self-join.
    """
    duration = F.coalesce("span.duration_ms", F.lit(0)).cast("long")
    span_metrics = F.struct(
        F.col("pos"),
        F.coalesce("span.kind", F.lit("unknown")).alias("kind"),
        F.isnotnull("span.error").alias("failed"),
        duration.alias("total_ms"),
        duration.alias("own_ms"),
    )
    parent_pos = F.nullif("span.parent_pos", "pos").alias("pos")
    parent_adjustment = F.struct(
        parent_pos,
        F.lit(None).alias("kind"),
        F.lit(False).alias("failed"),
        F.lit(0).alias("total_ms"),
        (-duration).alias("own_ms"),
    )
    return (
        _distinct_traces(calls.filter(F.isnotnull("agent_id")))
        .select("call_id", "agent_id", F.posexplode("trace").alias("pos", "span"))
        .filter(F.isnotnull("span"))
        .select(
            "call_id", "agent_id", F.inline(F.array(span_metrics, parent_adjustment))
        )
        .groupBy("call_id", "agent_id", "pos")
        .agg(
            F.max("kind").alias("kind"),
            F.max("failed").alias("failed"),
            F.sum("total_ms").alias("total_ms"),
            F.greatest(F.sum("own_ms"), F.lit(0)).alias("own_ms"),
        )
        .filter(F.isnotnull("kind"))
        .groupBy("agent_id", "kind")
        .agg(
            F.count("*").alias("spans"),
            F.count_if("failed").alias("errors"),
            F.sum("total_ms").alias("total_ms"),
            F.sum("own_ms").alias("own_ms"),
        )
    )


def tool_latencies(calls: DataFrame) -> DataFrame:
    """Return each tool's timed span count and approximate p50, p95 and p99 (0.01% rank error)."""
    quantiles = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], 10_000)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))
    ]
    timed_spans = _tool_spans(calls).filter(F.isnotnull("duration_ms"))
    return timed_spans.groupBy("tool_name").agg(
        F.count("*").alias("spans"), *quantile_cols
    )


def audit_tool_use(calls: DataFrame, resources: DataFrame) -> DataFrame:
    """Count ``uses`` per agent and tool, and flag whether the tool is a ``declared`` resource."""
    declared = resources.filter(F.col("kind") == "function").select(
        "agent_id", F.col("name").alias("tool_name"), F.lit(True).alias("declared")
    )
    used = _tool_spans(calls.filter(F.isnotnull("agent_id"))).select(
        "agent_id", "tool_name", F.lit(False).alias("declared")
    )
    return (
        declared.unionByName(used)
        .groupBy("agent_id", "tool_name")
        .agg(
            F.max("declared").alias("declared"),
            F.count_if(~F.col("declared")).alias("uses"),
        )
    )


def _distinct_traces(calls: DataFrame) -> DataFrame:
    traces = calls.select("call_id", "agent_id", "response.trace").filter(
        size_or_zero("trace") > 0
    )
    return traces.dropDuplicates(["call_id"])


def _tool_spans(calls: DataFrame) -> DataFrame:
    spans = _distinct_traces(calls).select("agent_id", F.inline("trace"))
    tool_spans = spans.filter((F.col("kind") == "tool") & F.isnotnull("name"))
    return tool_spans.withColumnRenamed("name", "tool_name")


def _depths(parents: Column) -> Column:
    """Compute each span's depth by pointer jumping, doubling the distance covered at each step.

    Each span tracks its current ancestor and the distance to it. The ancestor becomes null
    once a root is passed, and stays non-null if the parent chain is broken or cyclic.
    """

    def make_pointer(ancestor: Column, distance: Column) -> Column:
        return F.struct(
            ancestor.alias("ancestor"), distance.cast("long").alias("distance")
        )

    def jump_pointers(spans: Column, _: Column) -> Column:
        def advance_pointer(span: Column) -> Column:
            ancestor = F.get(spans, span["ancestor"])
            advanced = make_pointer(
                ancestor["ancestor"], span["distance"] + ancestor["distance"]
            )
            return F.when(F.isnull(ancestor), span).otherwise(advanced)

        return F.transform(spans, advance_pointer)

    initial = F.transform(
        parents, lambda parent: make_pointer(parent, F.isnotnull(parent))
    )
    steps = F.array_repeat(
        F.lit(0), F.ceil(F.log2(size_or_zero(parents) + 1)).cast("int")
    )
    return F.transform(
        F.aggregate(steps, initial, jump_pointers),
        lambda span: F.when(F.isnull(span["ancestor"]), span["distance"].cast("int")),
    )
