"""Model chaining: use one model's output as another's input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.models.chat import ChatModel
from modelframe.models.translation import LANGUAGE_PAIR_COLUMNS, Translator
from modelframe.operators.inference import ask
from modelframe.operators.translation import with_languages
from modelframe.plans.workspace import materialize

SUMMARY_PROMPT = "Summarise the user's text in one sentence."


def summarize_and_translate(
    df: DataFrame,
    key: str,
    text_col: str,
    summarizer: ChatModel,
    translator: Translator,
    languages: Mapping[str, str],
) -> DataFrame:
    """Return each row's key, ``status`` (ok, no_text or failed), ``summary`` and ``translation``.

    Summaries are materialized before translation, so a nondeterministic model is called only
    once and each translation matches the summary in its row. Failed rows have a null summary
    and translation, and report the ``failed_model`` and ``reason``.
    """
    translator.check_pair(*(languages[name] for name in LANGUAGE_PAIR_COLUMNS))
    replies = ask(
        df.select(key, text_col),
        text_col,
        summarizer,
        system_prompt=F.lit(SUMMARY_PROMPT),
    )
    no_reply_error = F.when(
        F.isnotnull(text_col) & F.isnull("reply"), "the model gave no reply"
    )
    summary_error = F.coalesce("error", no_reply_error)
    summaries = replies.select(
        key, F.when(F.isnull(summary_error), F.col("reply")), summary_error
    )
    summaries = with_languages(
        materialize(summaries.toDF(key, "summary", "fault")), languages
    )
    reason = F.coalesce("fault", "error")
    status = F.when(F.isnotnull(reason), "failed").when(F.isnull("summary"), "no_text")
    failed_model = F.when(F.isnotnull("fault"), "summarizer").when(
        F.isnotnull("error"), "translator"
    )
    return translator.translate(
        summaries, F.col("summary"), "translation", "error"
    ).select(
        key,
        status.otherwise("ok").alias("status"),
        F.when(F.isnull(reason), F.col("summary")).alias("summary"),
        "translation",
        failed_model.alias("failed_model"),
        reason.alias("reason"),
    )
