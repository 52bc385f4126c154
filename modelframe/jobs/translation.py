"""Jobs that translate requests, emails and long documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.models.chat import ChatModel
from modelframe.models.registry import Registry
from modelframe.models.signature import Signature
from modelframe.models.standins import quoting_client
from modelframe.models.translation import LexiconTranslator, Translator
from modelframe.operators.chaining import summarize_and_translate
from modelframe.operators.emails import current_emails
from modelframe.operators.translation import (
    PiecewiseTranslator,
    check_requests,
    round_trip,
    translate,
    translate_columns,
    translate_in_pieces,
    translate_requests,
    translate_saved,
    with_languages,
)
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.store import Store, save_tables
from modelframe.sources.tables import (
    create_local_dataframe,
    read_table_stream,
    read_table,
)
from modelframe.streaming.inference import build_translation_stream

# Language codes, and the default language pair saved with a translator.
ENGLISH = "eng_Latn"
ITALIAN = "ita_Latn"
FRENCH = "fra_Latn"
GERMAN = "deu_Latn"
DEFAULT_LANGUAGES = {"src_lang": ENGLISH, "tgt_lang": ITALIAN}
TRANSLATOR_SIGNATURE = Signature(
    {"text": "string"}, {"translation": "string"}, DEFAULT_LANGUAGES
)


def translation_model_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    name: str = "translator",
    work_dir: str | None = None,
) -> DataFrame:
    """Register a translator, reload it, and translate with its defaults and into French."""
    model = model or _load_lexicon_translator(spark, data_dir)
    example = create_local_dataframe(
        spark, [{"text": "The report is ready."}], "text string"
    )
    output = translate(example, model, DEFAULT_LANGUAGES).select("translation")
    signature = Signature.infer(example, output, DEFAULT_LANGUAGES)
    registry = Registry(spark, f"{resolve_work_dir(spark, work_dir)}/models")
    saved = registry.load(name, registry.save(name, model, signature))

    texts = _read_requests(spark, data_dir).select("request_id", "text")
    translated = translate_saved(texts, saved, result="default_text")
    return translate_saved(
        translated, saved, {"tgt_lang": FRENCH}, "override_text"
    ).drop("text")


def translate_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    targets: Sequence[str] = (ITALIAN, FRENCH),
    work_dir: str | None = None,
) -> DataFrame:
    """Translate the current emails' titles and contents and save them partitioned by language."""
    model = model or _load_lexicon_translator(spark, data_dir)
    emails = current_emails(read_table(spark, data_dir, "emails")).select(
        "id", "title", "content"
    )
    translated = translate_columns(
        emails, ["title", "content"], model, ENGLISH, targets
    )
    store = Store(spark, f"{resolve_work_dir(spark, work_dir)}/translated_emails")
    results = store.replace("emails", translated, partition_by=["tgt_lang"])
    store.commit()
    return results.select("id", "tgt_lang", "title", "content")


def translate_row_override(
    spark: SparkSession, data_dir: str, *, model: Translator | None = None
) -> DataFrame:
    """Translate requests that may each override the source or the target language."""
    model = model or _load_lexicon_translator(spark, data_dir)
    translated = translate_requests(
        _read_requests(spark, data_dir), model, DEFAULT_LANGUAGES
    )
    return translated.select(
        "request_id", "src_lang", "tgt_lang", "status", "translation"
    )


def translation_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate translation requests against the model signature without running inference."""
    requests = read_table(spark, data_dir, "translation_requests")
    validated = check_requests(requests, TRANSLATOR_SIGNATURE)
    return validated.select("request_id", "verdict", "param").distinct()


def translate_long_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    max_words: int = 200,
) -> DataFrame:
    """Translate full English documents in chunks that fit the model's ``max_words`` input limit."""
    model = model or _load_lexicon_translator(spark, data_dir)
    english_docs = read_table(spark, data_dir, "documents").filter(
        F.col("lang") == "en"
    )
    texts = with_languages(
        repartition_if_small(english_docs.select("doc_id", "text")), DEFAULT_LANGUAGES
    )
    return translate_in_pieces(texts, "doc_id", model, max_words)


def neural_translation(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    max_words: int = 100,
    work_dir: str | None = None,
) -> DataFrame:
    """Translate all requests with an expensive, length-limited model and save the results.

    Pass the pretrained model as a ``BatchTranslator``; the default is the lexicon translator. Each
    distinct text is translated once per language pair, in chunks that fit the model's input limit.
    """
    model = PiecewiseTranslator(
        model or _load_lexicon_translator(spark, data_dir), max_words
    )
    translated = translate_requests(
        _read_requests(spark, data_dir), model, DEFAULT_LANGUAGES
    )
    results = translated.select(
        "request_id", "src_lang", "tgt_lang", "status", "translation"
    )
    path = f"{resolve_work_dir(spark, work_dir)}/translated_requests"
    return save_tables(spark, path, translations=results).read("translations")


def translation_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Translate each streamed request once and quarantine those that cannot be translated."""
    model = model or _load_lexicon_translator(spark, data_dir)
    requests = read_table_stream(spark, data_dir, "translation_requests")
    path = f"{resolve_work_dir(spark, work_dir)}/translation_stream"
    results = (
        build_translation_stream(requests, model, DEFAULT_LANGUAGES, path)
        .drain()
        .read("translations")
    )
    return results.select(
        "request_id", "sent_at", "src_lang", "tgt_lang", "translation"
    )


def translation_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Translator | None = None,
    via: Sequence[str] = (ITALIAN, FRENCH),
) -> DataFrame:
    """Estimate quality without reference translations by round-tripping English through ``via``."""
    src_lang = F.coalesce(F.try_element_at("params", F.lit("src_lang")), F.lit(ENGLISH))
    english_requests = _read_requests(spark, data_dir).filter(
        F.isnotnull("text") & (src_lang == ENGLISH)
    )
    texts = english_requests.select("request_id", "text")
    return round_trip(
        texts, model or _load_lexicon_translator(spark, data_dir), ENGLISH, via
    )


def model_chain_job(
    spark: SparkSession,
    data_dir: str,
    *,
    summarizer: ChatModel | None = None,
    translator: Translator | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Summarize each current email, translate the summary, and save failures to a separate table."""
    emails = current_emails(read_table(spark, data_dir, "emails"))
    models = summarizer or quoting_client(), translator or _load_lexicon_translator(
        spark, data_dir
    )
    translated_summaries = summarize_and_translate(
        emails, "id", "content", *models, DEFAULT_LANGUAGES
    )
    store = Store(spark, f"{resolve_work_dir(spark, work_dir)}/translated_summaries")
    results = store.replace("results", translated_summaries)
    store.replace(
        "failures",
        results.filter("status = 'failed'").select("id", "failed_model", "reason"),
    )
    store.commit()
    return results.drop("failed_model", "reason")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "translation_requests")
    return repartition_if_small(requests.dropDuplicates(["request_id"]))


def _load_lexicon_translator(spark: SparkSession, data_dir: str) -> LexiconTranslator:
    return LexiconTranslator(read_table(spark, data_dir, "lexicon"))
