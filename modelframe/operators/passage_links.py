"""Multi-hop retrieval: run one keyword search, then follow the links between passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import size_or_zero
from modelframe.operators.keyword_search import (
    keyword_search,
    corpus_search_columns,
    query_search_columns,
)
from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize


def search_and_follow(
    questions: DataFrame, key: str, passages: DataFrame, max_fetches: int = 5
) -> DataFrame:
    """Return the ``path`` of fetched passage ids and the ``outcome`` for each ``question``.

    The outcome is no_match, answered (the last passage has no link), broken (it links to a missing
    passage), loop (it links to one already fetched) or limit. A path depends only on its start
    passage, so start passages are deduplicated across questions before the traversal.
    """
    starts = materialize(
        keyword_search(
            passages.select(
                F.col("passage_id").alias("start"), *corpus_search_columns("text")
            ),
            "start",
            questions.select(key, *query_search_columns("question")),
            [key],
            keep_unmatched=True,
        ).select(key, "start")
    )
    paths = _follow_links(
        starts.select("start").dropna().distinct(), passages, max_fetches
    )
    return (
        LookupTable(materialize(paths), "start")
        .attach(starts)
        .select(key, F.coalesce("outcome", F.lit("no_match")).alias("outcome"), "path")
    )


def fetch_trace(paths: DataFrame, key: str) -> DataFrame:
    """Return one row per fetched passage, with its 1-based ``step``, ``action`` and passage_id."""
    steps = paths.select(key, F.posexplode("path").alias("place", "passage_id"))
    action = F.when(F.col("place") == 0, "search").otherwise("follow")
    step = F.col("place") + 1
    return steps.select(key, step.alias("step"), action.alias("action"), "passage_id")


def _follow_links(
    starts: DataFrame, passages: DataFrame, max_fetches: int
) -> DataFrame:
    links = passages.select(F.col("passage_id").alias("next"), "refers_to")
    lookup = LookupTable(links.withColumn("exists", F.lit(True)), "next")
    paths = starts.select(
        "start",
        F.col("start").alias("next"),
        F.array().cast("array<bigint>").alias("path"),
        F.lit(None).cast("string").alias("outcome"),
    )
    is_active = F.isnull("outcome")
    extended_path = F.concat("path", F.array("next"))
    stop_reason = (
        F.when(F.isnull("next"), "answered")
        .when(F.isnull("exists"), "broken")
        .when(F.array_contains("path", F.col("next")), "loop")
        .when(size_or_zero("path") == max_fetches, "limit")
    )
    # The extra iteration only checks the last fetched passage's link to set the outcome.
    for _ in range(max_fetches + 1):
        paths = (
            lookup.attach(paths)
            .withColumn("outcome", F.coalesce("outcome", stop_reason))
            .select(
                "start",
                F.when(is_active, F.col("refers_to")).alias("next"),
                F.coalesce(F.when(is_active, extended_path), "path").alias("path"),
                "outcome",
            )
        )
    return paths.drop("next")
