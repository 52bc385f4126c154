"""Structured extraction of JSON that conforms to a response format from text."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.arrays import ColumnOrName
from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import ADDRESS_INSTRUCTION, prompt
from modelframe.models.chat import ChatModel, ChatOptions
from modelframe.operators.inference import ask, check_replies
from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store
from modelframe.sources.tables import require_columns

# The default format: an object with an optional email address.
ADDRESS_FORMAT = ResponseFormat(
    "extraction", {"type": "object", "properties": {"email": {"type": "string"}}}
)


def extract(
    df: DataFrame,
    text_column: str,
    response_format: ResponseFormat | Mapping | str,
    model: ChatModel,
    instruction: str = ADDRESS_INSTRUCTION,
    raise_errors: bool = True,
) -> DataFrame:
    """Send the instruction and each row's text to the model, and validate the reply.

    Adds the columns from ``ask`` and ``check_replies``, plus ``json``: the reply if it is valid.
    A failed call fails the query unless ``raise_errors`` is false, in which case the caller must
    handle ``error``. Warns about any schema keywords that are not validated.
    """
    require_columns(df, text_column)
    response_format = ResponseFormat.parse(response_format)
    if response_format.unchecked:
        warnings.warn(
            f"replies are not checked for {response_format.unchecked}", stacklevel=2
        )
    question = prompt(instruction, text_column)
    options = ChatOptions(response_format)
    replies = ask(df, question, model, options, raise_errors=raise_errors)
    validated = check_replies(replies, "reply", response_format)
    return validated.withColumn(
        "json", F.when(F.col("verdict") == "valid", F.col("reply"))
    )


def typed_fields(value: ColumnOrName, field_types: Mapping[str, str]) -> list[Column]:
    """Return the fields of a parsed object as columns of the given Spark types.

    A field is null if it is missing or cannot be cast, such as February 30 to a date.
    """
    fields = []
    for name, spark_type in field_types.items():
        field = F.try_variant_get(strict_json.get_member(value, name), "$", spark_type)
        if spark_type == "date":
            # Spark accepts year 0, which does not exist in the civil calendar.
            field = F.when(F.year(field) > 0, field)
        fields.append(field.alias(name))
    return fields


def extract_to_store(
    df: DataFrame,
    keys: Sequence[str],
    text_column: str,
    response_format: ResponseFormat,
    model: ChatModel,
    instruction: str,
    path: str,
) -> Store:
    """Extract the fields of an object format as typed columns, and store results and rejects.

    ``results`` has every row's keys and fields, and a ``status``: ok, no_text, mismatch or
    failed. Mismatched and failed rows also go to ``rejects`` with the ``reason`` and raw ``reply``.
    The store property ``unchecked_keywords`` lists the schema keywords that are not validated.
    """
    field_types = response_format.field_types()
    if conflicts := sorted(
        {*map(str.lower, field_types)} & {"status", *map(str.lower, keys)}
    ):
        raise ValueError(
            f"rename the format's fields {conflicts}; the result needs these names"
        )
    texts = df.select(*keys, F.col(text_column).alias("_text"))
    status = (
        F.when(F.col("status") == "skipped", "no_text")
        .when((F.col("status") == "ok") & (F.col("verdict") != "valid"), "mismatch")
        .otherwise(F.col("status"))
    )
    extracted = materialize(
        extract(
            texts, "_text", response_format, model, instruction, raise_errors=False
        ).select(
            *keys,
            status.alias("status"),
            "value",
            F.coalesce("error", "verdict").alias("reason"),
            F.when(F.isnull("json"), F.col("reply")).alias("reply"),
        )
    )
    store = Store(df.sparkSession, path)
    store.replace(
        "results",
        extracted.select(*keys, "status", *typed_fields("value", field_types)),
    )
    store.replace(
        "rejects",
        extracted.filter(F.col("status").isin("mismatch", "failed")).drop("value"),
    )
    store.properties["unchecked_keywords"] = response_format.unchecked
    store.commit()
    return store


def answer_new_texts(
    df: DataFrame,
    text_column: str,
    response_format: ResponseFormat,
    model: ChatModel,
    path: str,
    instruction: str = ADDRESS_INSTRUCTION,
) -> DataFrame:
    """Run extraction on distinct texts with no stored answer at ``path``, and return all answers.

    Each answer has text_digest, json, verdict and ``answered_in``, the number of the run that
    made the call. Failed calls are written to the ``failures`` table and retried on the next run.
    """
    store = Store(df.sparkSession, path)
    task_config = {
        "instruction": instruction,
        "response_format": response_format.envelope(),
    }
    if store.properties.setdefault("task", task_config) != task_config:
        raise ValueError(f"{path} holds answers to another instruction or format")

    pending_texts = (
        df.filter(F.isnotnull(text_column))
        .select(_text_digest(text_column), text_column)
        .dropDuplicates(["text_digest"])
    )
    if "answers" in store:
        pending_texts = pending_texts.join(
            store.read("answers"), "text_digest", "left_anti"
        )
    extracted = extract(
        pending_texts, text_column, response_format, model, instruction, False
    )
    answers = materialize(extracted.select("text_digest", "json", "verdict", "error"))
    store.replace(
        "failures", answers.filter(F.isnotnull("error")).select("text_digest", "error")
    )
    run_no = F.lit(store.version + 1).alias("answered_in")
    store.append(
        "answers",
        answers.filter(F.isnull("error")).select(
            "text_digest", "json", "verdict", run_no
        ),
    )
    store.compact("answers")
    store.commit()
    return store.read("answers")


def extract_resumably(
    df: DataFrame,
    text_column: str,
    response_format: ResponseFormat,
    model: ChatModel,
    path: str,
    instruction: str = ADDRESS_INSTRUCTION,
    raise_errors: bool = True,
) -> DataFrame:
    """Run ``answer_new_texts`` and join the answers back to the input rows by text digest.

    If any call failed, raises after committing the other answers, unless ``raise_errors`` is false.
    """
    answers = answer_new_texts(
        df, text_column, response_format, model, path, instruction
    )
    if raise_errors and (
        failure := Store(df.sparkSession, path).read("failures").first()
    ):
        raise RuntimeError(f"a model call failed; run again to retry: {failure.error}")
    keyed = df.select("*", _text_digest(text_column))
    return LookupTable(answers, "text_digest").attach(keyed).drop("text_digest")


def _text_digest(text_column: str) -> Column:
    return F.unhex(F.sha2(text_column, 256)).alias("text_digest")
