"""Tests for model inference on DataFrames. All messages and email addresses are synthetic."""

import datetime
import hashlib
import json
import random
import re
import threading
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from modelframe.functions.formats import ResponseFormat
from modelframe.functions.text import tokens
from modelframe.jobs.extraction import BILLING_FORMAT, BILLING_TYPES
from modelframe.jobs.listing import all_jobs
from modelframe.models.backend import Backend, PermanentError
from modelframe.models.chat import ClientChatModel
from modelframe.models.chunks import split_into_chunks, join_chunks, split_tokens
from modelframe.models.sql import register_models
from modelframe.models.standins import EchoModel, PatternExtractor, load_token_counter
from modelframe.operators.extraction import (
    ADDRESS_FORMAT,
    extract,
    extract_resumably,
    extract_to_store,
    typed_fields,
)
from modelframe.operators.inference import ask, complete_chats
from modelframe.operators.raw_requests import parse_requests
from modelframe.sources.tables import MESSAGES_TYPE
from tests.fakes import (
    make_failing_chat_model,
    make_length_embedder,
    make_scripted_chat_model,
)
from tests.support import evaluate_expression, get_executed_plan, rows


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


def test_failures_are_retried_and_isolated_per_row(spark, log):
    script = {
        "flaky": [TimeoutError("slow"), "second time"],
        "down": TimeoutError("slow"),
        "refused": PermanentError("no"),
        "garbled": {"choices": "not a list"},
    }
    df = texts(spark, "fine", "flaky", "down", "refused", "garbled", None)
    result_df = ask(df, "text", make_scripted_chat_model(log, script, default="hello"))
    assert rows(
        result_df.select("id", "status", "attempts", "reply", F.isnotnull("error"))
    ) == [
        (0, "ok", 1, "hello", False),
        (1, "ok", 2, "second time", False),
        (2, "failed", 3, None, True),
        (3, "failed", 1, None, True),
        (4, "failed", 3, None, True),
        (5, "skipped", 0, None, False),
    ]
    assert len(log.entries()) == 10


def test_backend_fails_fast_with_raise_errors():
    attempts = []

    def fail(batch, attempt):
        attempts.append((len(batch), attempt))
        raise OSError("gone")

    with pytest.raises(RuntimeError, match="gone"):
        Backend(dict, backoff_seconds=0).run(fail, range(1000), 10, raise_errors=True)
    assert attempts == [(10, 1), (1, 1), (1, 2), (1, 3)]


def test_incomplete_batch_response_does_not_misalign_results():
    def skip_twos(batch, _attempt):
        return [item * 10 for item in batch if item != 2]

    outcomes = Backend(dict, backoff_seconds=0).run(
        skip_twos, [1, 2, 3], 3, raise_errors=False
    )
    assert [outcome.value for outcome in outcomes] == [10, None, 30]


def test_calls_run_concurrently_and_preserve_order():
    barrier = threading.Barrier(4, timeout=10)

    def wait_at_barrier(batch, _attempt):
        barrier.wait()
        return batch

    outcomes = Backend(dict, concurrency=4).run(
        wait_at_barrier, range(12), 1, raise_errors=True
    )
    assert [outcome.value for outcome in outcomes] == list(range(12))


def test_model_is_loaded_once_per_process():
    backend = Backend(object)
    assert backend.load() is backend.load() is not Backend(object).load()


def test_extract_sends_prompt_and_format_once_per_text_and_validates_replies(
    spark, log
):
    model = make_scripted_chat_model(
        log, {"Find: a": '{"email":"a@b.c"}', "Find: b": '{"email":5}'}
    )
    df = texts(spark, "a", "a", "b", None)
    extracted_df = extract(df, "text", ADDRESS_FORMAT.to_json(), model, "Find: ")
    assert rows(extracted_df, "id", "verdict", "json") == [
        (0, "valid", '{"email":"a@b.c"}'),
        (1, "valid", '{"email":"a@b.c"}'),
        (2, "wrong_type", None),
        (3, "no_reply", None),
    ]
    sent_schemas = [
        call["options"]["response_format"]["schema"] for call in log.entries()
    ]
    assert sent_schemas == [ADDRESS_FORMAT.schema] * 2


def test_extract_rejects_column_name_collisions(spark):
    df = texts(spark, "a").withColumn("status", F.lit("mine"))
    with pytest.raises(ValueError, match="rename the columns"):
        extract(df, "text", ADDRESS_FORMAT, PatternExtractor())


def test_filtering_on_reply_does_not_repeat_model_call(spark, log):
    model = make_scripted_chat_model(log, {}, share_replies=False)
    valid_df = extract(texts(spark, "a", "b"), "text", ADDRESS_FORMAT, model).filter(
        "json IS NOT NULL"
    )
    assert len(rows(valid_df, "json")) == len(log.entries()) == 2


def test_pattern_extractor_matches_reference_email_regex(spark):
    rng = random.Random(5)
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    samples = [
        "".join(rng.choices("aab@@..-_ é\n", k=rng.randrange(40))) for _ in range(3000)
    ]
    expected = [re.findall(pattern, sample) for sample in samples] + [
        ["a@b" + ".c" * 20_000]
    ]
    samples.append("x" * 200_000 + "!a@b" + ".c" * 20_000)
    extracted_df = extract(
        texts(spark, *samples), "text", BILLING_FORMAT, PatternExtractor()
    )
    result_df = extracted_df.select(
        "id", *typed_fields("value", {"addresses": "array<string>"})
    )
    assert rows(result_df) == list(enumerate(expected))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_typed_fields_are_null_for_missing_or_invalid_values(spark):
    df = texts(
        spark,
        "TKT-12 TKT-0001239 EUR 999999999.995 Due 2024-02-29",
        "EUR 1234567890.00 EUR 0.00 Due 2023-02-29 Due 2024-01-01",
        "tkt-123456 Due 0000-01-01",
        None,
    )
    extracted_df = extract(df, "text", BILLING_FORMAT, PatternExtractor())
    assert rows(extracted_df.select("id", *typed_fields("value", BILLING_TYPES))) == [
        (0, [], 123, Decimal("999999999.99"), datetime.date(2024, 2, 29)),
        (1, [], None, Decimal("0.00"), None),
        (2, [], None, None, None),
        (3, None, None, None, None),
    ]


def test_resume_calls_model_only_for_new_and_failed_texts(spark, log, tmp_path):
    def run_extraction(script, *values):
        model = make_scripted_chat_model(log, script)
        path = tmp_path / "answers"
        df = texts(spark, *values)
        df = extract_resumably(
            df, "text", ADDRESS_FORMAT, model, path, "", raise_errors=False
        )
        return [run_number for _, run_number in rows(df, "id", "answered_in")]

    assert run_extraction({"b": PermanentError("later")}, "a", "a", "b") == [1, 1, None]
    for _ in range(2):
        assert run_extraction({}, "a", "b", "A", None) == [1, 2, 2, None]
    assert sorted(call["messages"][0]["content"] for call in log.entries()) == [
        "A",
        "a",
        "b",
        "b",
    ]
    with pytest.raises(ValueError, match="another instruction"):
        extract_resumably(
            texts(spark), "text", BILLING_FORMAT, EchoModel(), tmp_path / "answers"
        )


def test_max_tokens_truncates_only_replies_over_limit(spark):
    chats = [
        [("user", " a\tb ")],
        [("system", "s"), None, ("user", "a b c")],
        [("user", "")],
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(chats)), f"id int, messages {MESSAGES_TYPE}"
    )
    completed_df = complete_chats(df, EchoModel(), max_tokens=2)
    assert rows(completed_df.drop("messages", "attempts", "error")) == [
        (0, "a b", "stop", 2, 2),
        (1, "a b", "length", 4, 2),
        (2, "", "stop", 0, 0),
        (3, None, "error", 0, None),
    ]


def test_raw_request_fields_are_forwarded_except_custom_inputs(spark, log):
    messages = [{"role": "system", "content": "s"}, {"role": "user", "content": "u"}]
    extra_fields = {"stop": ["\n"], "temperature": 0.5, "seed": None}
    request = json.dumps(
        {
            "messages": messages,
            "custom_inputs": {"user_email": "private"},
            **extra_fields,
        }
    )
    parsed_df = parse_requests(spark.createDataFrame([(request,)], "request string"))
    complete_chats(parsed_df, make_scripted_chat_model(log, {}), max_tokens=9).collect()
    (call,) = log.entries()
    assert (call["messages"], call["other_values"]) == (messages, extra_fields)
    assert call["options"]["max_tokens"] == 9 and "private" not in json.dumps(call)


def test_sql_functions_call_registered_models_and_raise_on_errors(spark, log):
    register_models(
        spark,
        talker=make_scripted_chat_model(log, {}, "hello"),
        measurer=make_length_embedder(log),
    )
    result_df = spark.sql("SELECT talker('a'), talker(string(null)), measurer('abc')")
    assert rows(result_df) == [("hello", None, [3.0, 1.0])]
    with pytest.raises(AnalysisException):
        spark.sql("SELECT nobody('a')")
    with pytest.raises(PythonException, match="malformed response format"):
        spark.sql("SELECT talker('a', response_format => '{}')").collect()
    with pytest.raises(PythonException, match="breaks the format"):
        spark.sql(
            "SELECT talker('a', response_format => ?)", [ADDRESS_FORMAT.to_json()]
        ).collect()


@pytest.mark.parametrize(
    "name",
    [
        "email_extraction_job",
        "extract_typed_fields",
        "extraction_resume",
        "model_call_in_sql",
        "classify_stock_model",
    ],
)
def test_batch_job_raises_on_outage_instead_of_returning_null(
    spark, data_root, side_by_side
):
    def check(name):
        job = all_jobs()[name]
        model = make_failing_chat_model(OSError("outage"))
        with pytest.raises(Exception, match="outage"):
            job(spark, f"{data_root}/sf0.001", model=model).collect()

    side_by_side(check)


def test_chained_inference_calls_nondeterministic_model_once_per_row(spark, log):
    def reply_randomly(request):
        log.add(request.question)
        return str(random.random())

    first_stage_df = ask(
        texts(spark, *"aabcd"),
        "text",
        ClientChatModel(Backend(lambda: reply_randomly), False),
    )
    echo_model = ClientChatModel(Backend(lambda: lambda request: request.question))
    actual = rows(
        ask(first_stage_df.selectExpr("reply AS said"), "said", echo_model),
        "said",
        "reply",
        "status",
    )
    assert sorted(log.entries()) == list("aabcd")
    assert actual == [(first_reply, first_reply, "ok") for first_reply, _, _ in actual]


def test_custom_extraction_stores_typed_fields_and_rejected_rows(spark, log, tmp_path):
    schema = {
        "properties": {
            "sizes": {"type": ["array", "null"], "items": {"$ref": "#/$defs/size"}}
        },
        "$defs": {"size": {"type": "integer", "minimum": 0}},
    }
    script = {
        "Sizes: a": '{"sizes":[1,2]}',
        "Sizes: b": '{"sizes":["1"]}',
        "Sizes: c": OSError("down"),
    }
    model = make_scripted_chat_model(log, script)
    args = ResponseFormat("sizes", schema), model, "Sizes: ", tmp_path / "out"
    with pytest.warns(UserWarning, match="minimum"):
        store = extract_to_store(
            texts(spark, "a", "b", "c", None), ["id"], "text", *args
        )
    assert rows(store.read("results")) == [
        (0, "ok", [1, 2]),
        (1, "mismatch", None),
        (2, "failed", None),
        (3, "no_text", None),
    ]
    assert rows(store.read("rejects"), "id", "reason") == [
        (1, "wrong_type"),
        (2, "OSError: down"),
    ]
    assert store.properties["unchecked_keywords"] == ["minimum"]
    assert log.entries()[0]["options"]["response_format"]["schema"] == schema


def test_embedding_failure_raises_or_returns_null(spark, log):
    inputs = [("a",), ("poison",), (None,), ("abc",), ("a",)]
    lenient_embedding = make_length_embedder(log, raise_errors=False)("t")
    assert evaluate_expression(spark, lenient_embedding, "t string", inputs) == [
        [1, 1],
        None,
        None,
        [3, 1],
        [1, 1],
    ]
    with pytest.raises(PythonException, match="cannot embed"):
        evaluate_expression(spark, make_length_embedder(log)("t"), "t string", inputs)


@given(st.lists(st.text("aB1 .é\N{COMBINING ACUTE ACCENT}Σ🙂_"), min_size=1))
def test_hashing_embedder_counts_tokens_by_hash_bucket(samples):
    expected = np.zeros((len(samples), 64))
    for row, sample in enumerate(samples):
        for token in split_tokens(sample):
            expected[
                row, int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 64
            ] += 1
    assert np.array_equal(load_token_counter(64, unit_length=False)(samples), expected)


@given(st.lists(st.text()), st.integers(0, 2))
def test_split_and_join_chunks_round_trip(samples, slice_start):
    chunks, offsets = split_into_chunks(
        pa.array(samples, pa.large_string())[slice_start:], "abc0"
    )
    assert (
        join_chunks(chunks.dictionary_decode(), offsets).to_pylist()
        == samples[slice_start:]
    )


def test_tokenizers_match_on_all_non_uppercase_characters(spark):
    characters = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    sample = " ".join(
        f"a{char}" for char in characters if not regex.match(r"\p{Lu}", char)
    )
    assert evaluate_expression(spark, tokens("t"), "t string", [(sample,)]) == [
        split_tokens(sample)
    ]
