"""DataFrame translation with per-call or per-row languages, multiple targets and chunking."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.arrays import multiset_intersection_size, size_or_zero
from modelframe.functions.text import letter_runs, pieces
from modelframe.models.registry import SavedModel
from modelframe.models.signature import Signature
from modelframe.models.translation import LANGUAGE_PAIR_COLUMNS, Translator
from modelframe.plans.joins import DIGEST, compute_on_distinct

# A language code: three letters for the language and four for the script, as in eng_Latn.
_LANGUAGE_CODE = r"\A[a-z]{3}_[A-Z][a-z]{3}\z"

Languages = Mapping[str, str]


def with_languages(df: DataFrame, languages: Languages) -> DataFrame:
    """Add src_lang and tgt_lang as literal columns."""
    return df.withColumns(
        {name: F.lit(languages[name]) for name in LANGUAGE_PAIR_COLUMNS}
    )


def translate(
    df: DataFrame, model: Translator, languages: Languages, result: str = "translation"
) -> DataFrame:
    """Translate ``text`` into the ``result`` column using a single language pair."""
    model.check_pair(*(languages[name] for name in LANGUAGE_PAIR_COLUMNS))
    return model.translate(with_languages(df, languages), F.col("text"), result).drop(
        *LANGUAGE_PAIR_COLUMNS
    )


def translate_saved(
    df: DataFrame,
    saved_model: SavedModel,
    params: Languages | None = None,
    result: str = "translation",
) -> DataFrame:
    """Translate with a reloaded model; ``params`` override its saved defaults for this call."""
    saved_model.signature.check(df)
    return translate(
        df, saved_model.model, saved_model.signature.resolve(params), result
    )


def translate_requests(
    requests: DataFrame,
    model: Translator,
    defaults: Languages,
    error_column: str | None = None,
) -> DataFrame:
    """Translate ``text`` using each row's ``params``, falling back to ``defaults`` per key.

    Adds src_lang, tgt_lang, translation and a ``status``: unsupported, no_text, failed or ok.
    If ``error_column`` is set, also adds that column with the failure reason.
    """
    languages = {
        name: F.coalesce(F.try_element_at("params", F.lit(name)), F.lit(defaults[name]))
        for name in LANGUAGE_PAIR_COLUMNS
    }
    flagged_df = model.with_support(requests.withColumns(languages))
    status = (
        F.when(~F.col("supported"), "unsupported")
        .when(F.isnull("text"), "no_text")
        .when(F.isnull("translation"), "failed")
        .otherwise("ok")
    )
    text = F.when(F.col("supported"), F.col("text"))
    translated_df = model.translate(flagged_df, text, "translation", error_column)
    return translated_df.withColumn("status", status).drop("supported")


def check_requests(requests: DataFrame, signature: Signature) -> DataFrame:
    """Add a ``verdict`` (null_text, unknown_param, bad_code, valid) and the offending ``param``."""
    signature.check(requests)
    unknown_param = F.array_min(
        F.array_except(F.map_keys("params"), F.lit(list(signature.params)))
    )
    malformed_param = F.array_min(
        F.map_keys(F.map_filter("params", lambda _, code: ~code.rlike(_LANGUAGE_CODE)))
    )
    verdict = (
        F.when(F.isnull("text"), "null_text")
        .when(F.isnotnull(unknown_param), "unknown_param")
        .when(F.isnotnull(malformed_param), "bad_code")
        .otherwise("valid")
    )
    invalid_param = F.when(
        F.isnotnull("text"), F.coalesce(unknown_param, malformed_param)
    )
    return requests.withColumns({"verdict": verdict, "param": invalid_param})


def translate_columns(
    df: DataFrame,
    columns: Sequence[str],
    model: Translator,
    src_lang: str,
    tgt_langs: Sequence[str],
) -> DataFrame:
    """Return one row per input row and ``tgt_lang``, replacing ``columns`` with translations."""
    translated_df = _explode_target_languages(df, model, src_lang, tgt_langs)
    for name in columns:
        translated_df = model.translate(translated_df, F.col(name), "_translation")
        translated_df = translated_df.withColumn(name, F.col("_translation")).drop(
            "_translation"
        )
    return translated_df.drop("src_lang")


def translate_in_pieces(
    df: DataFrame,
    key: str,
    model: Translator,
    max_words: int,
    error_column: str | None = None,
) -> DataFrame:
    """Translate texts of any length by splitting them into chunks of up to ``max_words`` words.

    ``df`` must have a unique ``key``, text, src_lang and tgt_lang. Returns the key, the chunk
    count (``pieces``) and the reassembled ``translation``, which is null if any chunk failed.
    If ``error_column`` is set, also returns that column with the failure reason.
    """
    # Text with no words produces no chunks and is passed through unchanged.
    chunks_df = df.withColumn("_pieces", pieces("text", max_words)).select(
        key,
        *LANGUAGE_PAIR_COLUMNS,
        F.when(size_or_zero("_pieces") == 0, F.col("text")).alias("_wordless"),
        "_pieces",
    )
    chunks_df = chunks_df.select(
        key,
        *LANGUAGE_PAIR_COLUMNS,
        "_wordless",
        F.posexplode_outer("_pieces").alias("_place", "text"),
    )
    indexed_chunk = F.struct(
        "_place", F.coalesce("translation", "_wordless").alias("text")
    )
    sorted_chunks = F.col("_placed.text")
    full_translation = F.when(
        F.forall(sorted_chunks, F.isnotnull), F.array_join(sorted_chunks, "")
    )
    return (
        model.translate(chunks_df, F.col("text"), "translation", error_column)
        .groupBy(key)
        .agg(
            F.count("text").cast("int").alias("pieces"),
            F.sort_array(F.collect_list(indexed_chunk)).alias("_placed"),
            *([F.min(error_column).alias(error_column)] if error_column else []),
        )
        .withColumn("translation", full_translation)
        .drop("_placed")
    )


@dataclass(frozen=True)
class PiecewiseTranslator:
    """A drop-in translator that chunks long texts to fit the wrapped model's input limit."""

    model: Translator
    max_words: int

    def check_pair(self, src_lang: str, tgt_lang: str) -> None:
        self.model.check_pair(src_lang, tgt_lang)

    def with_support(self, df: DataFrame) -> DataFrame:
        return self.model.with_support(df)

    def translate(
        self, df: DataFrame, text: Column, result: str, error_column: str | None = None
    ) -> DataFrame:
        def translate_distinct(distinct_df: DataFrame) -> DataFrame:
            texts_df = distinct_df.withColumnsRenamed(
                {DIGEST: "_whole", "_long_text": "text"}
            )
            translated_df = translate_in_pieces(
                texts_df, "_whole", self.model, self.max_words, error_column
            )
            renames = {"_whole": DIGEST, "translation": result}
            return translated_df.drop("pieces").withColumnsRenamed(renames)

        texts_df = df.withColumn("_long_text", text)
        return compute_on_distinct(
            texts_df, [*LANGUAGE_PAIR_COLUMNS, "_long_text"], translate_distinct
        ).drop("_long_text")


def round_trip(
    df: DataFrame, model: Translator, src_lang: str, via_langs: Sequence[str]
) -> DataFrame:
    """Back-translate ``text`` through each ``via_lang`` and measure word overlap with the original.

    ``words`` is the original word count. ``untranslated`` counts the original words found in the
    forward translation, and ``recovered`` those found in the back-translation. A low ``recovery``
    ratio suggests a poor translation.
    """
    forward_df = model.translate(
        _explode_target_languages(df, model, src_lang, via_langs),
        F.col("text"),
        "_outward",
    )
    swapped_df = forward_df.withColumns(
        {"src_lang": F.col("tgt_lang"), "tgt_lang": F.col("src_lang")}
    )
    back_translated_df = model.translate(swapped_df, F.col("_outward"), "_returned")

    def count_shared_words(translation_column: str) -> Column:
        return multiset_intersection_size("_words", letter_runs(translation_column))

    return (
        back_translated_df.withColumn("_words", letter_runs("text"))
        .select(
            *(name for name in df.columns if name != "text"),
            F.col("src_lang").alias("via_lang"),
            size_or_zero("_words").alias("words"),
            count_shared_words("_outward").alias("untranslated"),
            count_shared_words("_returned").alias("recovered"),
        )
        .withColumn("recovery", F.try_divide("recovered", "words"))
    )


def _explode_target_languages(
    df: DataFrame, model: Translator, src_lang: str, tgt_langs: Sequence[str]
) -> DataFrame:
    for tgt_lang in tgt_langs:
        model.check_pair(src_lang, tgt_lang)
    return df.withColumn("src_lang", F.lit(src_lang)).withColumn(
        "tgt_lang", F.explode(F.lit(list(tgt_langs)))
    )
