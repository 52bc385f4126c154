"""Question classification over fixed classes, label validation and classifier evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.arrays import ColumnOrName, size_or_zero
from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import build_classifier_prompt
from modelframe.functions.text import ascii_lower, strip
from modelframe.models.chat import ChatModel, ChatOptions
from modelframe.models.embedding import Embedder
from modelframe.operators.inference import ask
from modelframe.operators.neighbors import similarity_join
from modelframe.operators.vector_search import VectorTable

# Hold out questions whose MD5 hash starts with one of these hex digits (3 in 16).
_HELD_OUT_DIGITS = ("0", "1", "2")


def split_of(question: ColumnOrName) -> Column:
    """Assign train or heldout by text hash, so duplicates cannot leak across splits."""
    is_held_out = F.substring(F.md5(question), 1, 1).isin(*_HELD_OUT_DIGITS)
    return F.when(is_held_out, "heldout").otherwise("train")


def with_split(prompts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``split``. Rows without a ``question`` or a ``label`` in ``classes`` are unlabelled."""
    is_labelled = F.isnotnull("question") & F.col("label").isin(*classes)
    split = F.when(is_labelled, split_of("question")).otherwise("unlabelled")
    return prompts.withColumn("split", split)


def classify(
    df: DataFrame,
    text_col: str,
    classes: Sequence[str],
    model: ChatModel,
    max_tokens: int = 256,
    raise_errors: bool = True,
) -> DataFrame:
    """Classify each text using a prompt that lists the classes and a strict response format.

    Adds the output columns of ``ask`` and ``check_class_replies``. A failed call fails the query
    unless ``raise_errors`` is False, in which case the caller must handle the ``error`` column.
    """
    options = ChatOptions(ResponseFormat.one_of(classes), max_tokens)
    replies = ask(
        df,
        text_col,
        model,
        options,
        build_classifier_prompt(F.lit(list(classes))),
        raise_errors,
    )
    return check_class_replies(replies, "reply", classes)


def check_class_replies(
    df: DataFrame, reply: ColumnOrName, classes: Sequence[str]
) -> DataFrame:
    """Add the ``predicted`` class and a ``verdict``: no_reply, bare, quoted or invalid.

    The prompt requests a bare class name and the response format a JSON string, so both are valid.
    """
    bare, quoted = F.col("_bare"), F.col("_quoted")
    verdict = (
        F.when(bare.isNull(), "no_reply")
        .when(bare.isin(*classes), "bare")
        .when(quoted.isin(*classes), "quoted")
        .otherwise("invalid")
    )
    predicted = F.when(bare.isin(*classes), bare).when(quoted.isin(*classes), quoted)
    return (
        df.withColumn("_bare", strip(reply))
        .withColumn("_quoted", strict_json.parse(bare))
        .withColumn("_quoted", strict_json.string_value(quoted))
        .withColumns({"verdict": verdict, "predicted": predicted})
        .drop("_bare", "_quoted")
    )


def discover_classes(prompts: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return one row with the ``classes`` in ``label``, their ``prompt`` and ``response_format``.

    A class must cover at least ``min_percent`` of the labelled rows, which excludes rare labels
    and bounds the number of classes.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be positive")
    counts = prompts.filter(F.col("label") != "").groupBy("label").count()
    total = counts.agg(F.sum("count")).scalar()
    format_template = F.lit(ResponseFormat.one_of([]).to_json())
    return (
        counts.filter(F.col("count") * 100 >= total * min_percent)
        .agg(F.sort_array(F.collect_list("label")).alias("classes"))
        .select(
            "classes",
            build_classifier_prompt(F.col("classes")).alias("prompt"),
            F.replace(format_template, F.lit("[]"), F.to_json("classes")).alias(
                "response_format"
            ),
        )
    )


def check_labels(prompts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the row count and ``fit`` (exact, near, unknown or untagged) of each ``label``.

    Near matches differ from a class only in ASCII case or surrounding spaces, so are fixable.
    """
    label = F.col("label")
    lowercase_classes = [ascii_lower(F.lit(name)) for name in classes]
    match_type = (
        F.when(label.isNull(), "untagged")
        .when(label.isin(*classes), "exact")
        .when(ascii_lower(F.trim(label)).isin(*lowercase_classes), "near")
        .otherwise("unknown")
    )
    stats = prompts.groupBy("label").agg(
        match_type.alias("fit"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("question")).alias("null_questions"),
    )
    return stats.withColumn(
        "share", F.col("row_count") / prompts.groupBy().count().scalar()
    )


def confusion_matrix(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return raw and normalized counts for every pair of ``label`` and ``predicted`` class.

    On the diagonal, ``label_share`` is the recall and ``predicted_share`` is the precision.
    """
    class_names = F.lit(list(classes))
    counts = predictions.filter(
        F.col("label").isin(*classes) & F.col("predicted").isin(*classes)
    )
    counts = counts.groupBy("label", "predicted").count()

    def sum_counts_by(*dimensions: str) -> Column:
        key = F.array(*dimensions)
        matching = F.filter(
            "cells", lambda cell: F.array(*(cell[d] for d in dimensions)) == key
        )
        return F.aggregate(
            matching["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    return (
        counts.agg(
            F.collect_list(F.struct("label", "predicted", "count")).alias("cells")
        )
        .withColumn("label", F.explode(class_names))
        .withColumn("predicted", F.explode(class_names))
        .withColumn("row_count", sum_counts_by("label", "predicted"))
        .withColumn("label_share", F.try_divide("row_count", sum_counts_by("label")))
        .withColumn(
            "predicted_share", F.try_divide("row_count", sum_counts_by("predicted"))
        )
        .drop("cells")
    )


def compare_classifiers(
    examples: DataFrame,
    classes: Sequence[str],
    base_model: ChatModel,
    tuned_model: ChatModel,
) -> DataFrame:
    """Count each class's examples and correct predictions by the base, tuned and both models."""
    df = examples.select("question", "label")
    for name, model in (("stock", base_model), ("tuned", tuned_model)):
        is_correct = F.col("predicted").eqNullSafe(F.col("label")).alias(name)
        df = classify(df, "question", classes, model).select(*df.columns, is_correct)

    def count_outcomes(name: str) -> Column:
        in_class = F.col("label") == name
        base_ok = F.col("stock")
        tuned_ok = F.col("tuned")
        return F.struct(
            F.lit(name).alias("label"),
            F.count_if(in_class).alias("heldout_rows"),
            F.count_if(in_class & base_ok).alias("stock_correct"),
            F.count_if(in_class & tuned_ok).alias("tuned_correct"),
            F.count_if(in_class & base_ok & tuned_ok).alias("both_correct"),
        )

    return df.agg(F.array(*map(count_outcomes, classes)).alias("tallies")).select(
        F.inline("tallies")
    )


def knn_classify(
    df: DataFrame, examples: DataFrame, key: str, model: Embedder, k: int, recall: float
) -> DataFrame:
    """Classify each ``question`` by the most frequent ``label`` among its ``k`` nearest examples.

    Replaces the question with ``predicted`` and ``neighbor_ids``. Ties go to the label that sorts
    first. ``recall`` is the target recall of the nearest-neighbour search.
    """
    train_df = examples.select(
        F.col(key).alias("voter"), F.col("label").alias("vote"), "question"
    )
    joined = similarity_join(
        VectorTable.embedding(train_df, "voter", "question", model),
        VectorTable.embedding(df, key, "question", model).materialized(),
        k,
        recall,
    )
    votes = F.col("neighbors.vote")
    sort_keys = F.transform(
        F.array_distinct(votes),
        lambda name: F.struct(
            -size_or_zero(F.filter(votes, lambda v: v == name)), name.alias("label")
        ),
    )
    return (
        joined.withColumn("predicted", F.array_min(sort_keys)["label"])
        .withColumn("neighbor_ids", F.coalesce("neighbors.voter", F.array()))
        .drop("neighbors")
    )
