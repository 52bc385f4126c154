"""Tests for lexicon-based and batch model translation, using a synthetic vocabulary."""

import re

import pytest
from pyspark.errors import AnalysisException, PythonException

from modelframe.jobs.translation import (
    DEFAULT_LANGUAGES,
    TRANSLATOR_SIGNATURE,
    model_chain_job,
    neural_translation,
)
from modelframe.jobs.translation_sql import TRANSLATE_ROW_OVERRIDE
from modelframe.models.registry import Registry
from modelframe.models.signature import Signature
from modelframe.models.sql import register_models, register_saved
from modelframe.models.translation import LexiconTranslator
from modelframe.operators.chaining import summarize_and_translate
from modelframe.operators.emails import current_emails
from modelframe.operators.translation import (
    PiecewiseTranslator,
    check_requests,
    translate,
    translate_requests,
    translate_saved,
)
from tests.fakes import make_scripted_chat_model, make_uppercase_translator
from tests.support import assert_matches_sql, rows

DEFAULT_PARAMS = {"src_lang": "en", "tgt_lang": "it"}
REQUESTS_SCHEMA = "id int, text string, params map<string,string>"


@pytest.fixture
def lexicon(spark):
    entries = [
        ("en", "it", "cat", "micio", 5),
        ("en", "it", "cat", "gatto", 5),
        ("en", "it", "cat", "animale", -(2**31)),
        ("en", "it", "café", "il bar", 1),
        ("en", "it", " ", "never", 1),
        ("en", "fr", "cat", "chat", 1),
    ]
    schema = "src_lang string, tgt_lang string, src_token string, tgt_token string, weight int"
    return LexiconTranslator(spark.createDataFrame(entries, schema))


def test_lexicon_replaces_only_whole_alphabetic_tokens(spark, lexicon, either_plan):
    expected = {
        None: None,
        "": "",
        " CAT, cats\n": " gatto, cats\n",
        "cat2cat_cat²🙂cat": "gatto2gatto_gatto²🙂gatto",
        "cat\u9fff \u9fffcat": "cat\u9fff \u9fffcat",
        "CAFÉ écat": "il bar écat",
        "cafe\N{COMBINING ACUTE ACCENT}": "cafe\N{COMBINING ACUTE ACCENT}",
        "cat\N{COMBINING ACUTE ACCENT}": "gatto\N{COMBINING ACUTE ACCENT}",
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string").coalesce(
        1
    )
    assert dict(rows(translate(df, lexicon, DEFAULT_PARAMS))) == expected


def test_param_override_applies_to_single_call(spark, lexicon, tmp_path):
    registry = Registry(spark, tmp_path)
    df = spark.createDataFrame([("cat",)], "text string")
    registry.save("words", lexicon, Signature({"text": "string"}, {}, DEFAULT_PARAMS))
    saved_model = registry.load("words")
    assert rows(translate_saved(df, saved_model, {"tgt_lang": "fr"})) == [
        ("cat", "chat")
    ]
    assert rows(translate_saved(df, saved_model)) == [("cat", "gatto")]


def test_unsupported_language_pair_warns_or_raises(spark, lexicon, log):
    df = spark.createDataFrame([("cat",)], "text string")
    params = DEFAULT_PARAMS | {"tgt_lang": "xx"}
    with pytest.warns(UserWarning, match="stay unchanged"):
        assert rows(translate(df, lexicon, params)) == [("cat", "cat")]
    with pytest.raises(ValueError, match="does not translate"):
        translate(df, make_uppercase_translator(log, ["en", "it"]), params)


def test_model_inputs_are_deduplicated_and_batched_by_language_pair(spark, log):
    requests = [
        (0, "a", None),
        (1, "a", {"tgt_lang": None, "other": "fr"}),
        (2, "a", {"tgt_lang": "fr"}),
        (3, "a", {"tgt_lang": ""}),
        (4, None, {}),
        (5, "poison", None),
        (6, " ", None),
    ]
    model = make_uppercase_translator(log, ["en", "it", "fr"], raise_errors=False)
    translated_df = translate_requests(
        spark.createDataFrame(requests, REQUESTS_SCHEMA), model, DEFAULT_PARAMS
    )
    assert [row[1:] for row in rows(translated_df, "id", "status", "translation")] == [
        *[("ok", "A")] * 3,
        ("unsupported", None),
        ("no_text", None),
        ("failed", None),
        ("ok", " "),
    ]
    assert sorted(log.entries()) == [["en", "fr", ["a"]], ["en", "it", ["a"]]]


def test_long_texts_are_chunked_without_truncation(spark, log):
    long_text = "\n " + " \t".join(f"w{i}" for i in range(1001)) + "\r\n"
    expected = {
        long_text: long_text.upper(),
        "": "",
        "\n": "\n",
        None: None,
        "a b c d e f g h poison": None,
    }
    model = PiecewiseTranslator(
        make_uppercase_translator(log, ["en", "it"], raise_errors=False), 7
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows(translate(df, model, DEFAULT_PARAMS))) == expected
    assert (
        max(len(text.split()) for _, _, texts in log.entries() for text in texts) == 7
    )


def test_validation_reports_first_invalid_param(spark):
    requests = [
        (0, None, {"x": "y"}),
        (1, "a", {"z": None, "Tgt_lang": "fra_Latn", "src_lang": "en"}),
        (2, "a", {"tgt_lang": "fr", "src_lang": "eng_Latn\n"}),
        (3, "", {"tgt_lang": None}),
    ]
    validated_df = check_requests(
        spark.createDataFrame(requests, REQUESTS_SCHEMA), TRANSLATOR_SIGNATURE
    )
    assert rows(validated_df, "id", "verdict", "param") == [
        (0, "null_text", None),
        (1, "unknown_param", "Tgt_lang"),
        (2, "bad_code", "src_lang"),
        (3, "valid", None),
    ]


def test_chunked_translation_matches_unchunked(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    chunked_df = neural_translation(spark, data_dir, max_words=5)
    assert_matches_sql(chunked_df, data_dir, TRANSLATE_ROW_OVERRIDE)


def test_sql_calls_saved_translator_by_name_and_version(
    spark, lexicon, tmp_path, either_plan
):
    registry = Registry(spark, tmp_path)
    for tgt_lang in ("it", "fr"):
        registry.save(
            "words", lexicon, Signature({}, {}, DEFAULT_PARAMS | {"tgt_lang": tgt_lang})
        )
    register_saved(registry, "words")
    df = spark.createDataFrame([("a Cat!",), ("",), (None,)], "word string")
    expressions = "words(word)", "words_v1(word)", "words_v1(word, tgt_lang => 'fr')"
    assert rows(df.selectExpr(*expressions)) == [
        (None,) * 3,
        ("",) * 3,
        ("a chat!", "a gatto!", "a chat!"),
    ]
    for invalid_expr in ("words_v3('a')", "words('a', target => 'fr')"):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT {invalid_expr}")
    with pytest.raises(LookupError):
        register_saved(registry, "words", [3])


def test_sql_raises_on_failed_translation(spark, log):
    register_models(
        spark, shout=make_uppercase_translator(log, ["en", "it"], raise_errors=False)
    )
    assert rows(spark.sql("SELECT shout('hi', 'en', 'it')")) == [("HI",)]
    with pytest.raises(PythonException, match="cannot translate"):
        spark.sql("SELECT shout('poison', 'en', 'it')").collect()


def test_chain_reports_which_model_failed(spark, log, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(["a", "b", "c", None])), "id int, text string"
    )
    summarizer = make_scripted_chat_model(
        log, {"a": "fine", "b": "poison", "c": OSError("down")}
    )
    translator = make_uppercase_translator(log, ["en", "it"])
    assert rows(
        summarize_and_translate(
            df, "id", "text", summarizer, translator, DEFAULT_PARAMS
        )
    ) == [
        (0, "ok", "fine", "FINE", None, None),
        (1, "failed", None, None, "translator", "ValueError: cannot translate that"),
        (2, "failed", None, None, "summarizer", "OSError: down"),
        (3, "no_text", None, None, None, None),
    ]


def test_chain_translation_matches_summary_in_same_row(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lexicon = LexiconTranslator(spark.read.parquet(f"{data_dir}/lexicon.parquet"))
    emails_df = current_emails(spark.read.parquet(f"{data_dir}/emails.parquet"))
    result_df = model_chain_job(spark, data_dir).withColumnRenamed("summary", "text")
    result_df = translate(result_df, lexicon, DEFAULT_LANGUAGES, "again")
    for row in result_df.join(emails_df, "id", "full").collect():
        sentences = [
            part
            for part in re.split("[.?!]", row.content or "")
            if re.search("[A-Za-z]", part)
        ]
        assert row.status == (
            "ok" if sentences else "no_text" if row.content is None else "failed"
        )
        assert row.text in (sentences or [None]) and row.translation == row.again
