"""Tests for text, array, vector and score expressions. All texts and messages are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelframe.functions import arrays, messages, scores, text, vectors
from modelframe.models.chunks import split_tokens
from modelframe.sources.tables import MESSAGES_TYPE
from tests.support import evaluate_expression

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "?!",
    "Plain WORDS, snake_case and 42nd",
    "cafe\N{COMBINING ACUTE ACCENT} café\N{NO-BREAK SPACE}ǅ İstanbul ΟΔΟΣ ΑΣ.Α",
    "会議資料🙂x² Ⅷ ½",
    "a\x0bb\x0cc\x00d",
]


def test_spark_and_python_tokenizers_match(spark):
    actual = evaluate_expression(
        spark, text.tokens("t"), "t string", [(t,) for t in EDGE_CASE_TEXTS]
    )
    assert actual == [split_tokens(t) for t in EDGE_CASE_TEXTS]
    assert actual[3] == ["plain", "words", "snake", "case", "and", "42nd"]


def test_is_blank_treats_only_space_tab_cr_lf_as_whitespace(spark):
    inputs = [(None,), ("",), (" \t\r\n",), ("\N{NO-BREAK SPACE}",), ("\x0b",)]
    assert (
        evaluate_expression(spark, text.is_blank("t"), "t string", inputs)
        == [True] * 3 + [False] * 2
    )


def test_ascii_lower_preserves_non_ascii_characters(spark):
    kelvin = "\N{KELVIN SIGN}"
    assert evaluate_expression(
        spark, text.ascii_lower("t"), "t string", [(f"KÉ{kelvin}",)]
    ) == [f"kÉ{kelvin}"]


@pytest.mark.parametrize("max_words", [1, 3, 5000])
def test_pieces_preserves_text_and_respects_max_words(spark, max_words):
    texts = ["  a b\tc \n d  ", "one", "w " * 12_001]
    actual = evaluate_expression(
        spark, text.pieces("t", max_words), "t string", [(t,) for t in texts]
    )
    for original, chunks in zip(texts, actual, strict=True):
        assert "".join(chunks) == original
        assert len(chunks) == math.ceil(len(original.split()) / max_words)
        assert max(len(chunk.split()) for chunk in chunks) <= max_words


def test_digest_distinguishes_null_empty_and_swapped_values(spark):
    inputs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)]
    digests = evaluate_expression(
        spark, F.hex(text.digest("x", "y")), "x string, y string", inputs
    )
    assert len(set(digests)) == len(inputs)


def test_multiset_intersection_size_matches_counter(spark):
    rng = random.Random(1)
    pairs = [
        tuple(rng.choices("abcé", k=rng.randrange(12)) for _ in range(2))
        for _ in range(200)
    ]
    pairs += [(None, ["a"]), (["a"], None), (["x"] * 20_000, ["x"] * 15_000 + ["y"])]
    schema = "a array<string>, b array<string>"
    actual = evaluate_expression(
        spark, arrays.multiset_intersection_size("a", "b"), schema, pairs
    )
    assert actual == [(Counter(a) & Counter(b)).total() for a, b in pairs]


def test_last_message_content_returns_last_user_message_even_if_null(spark):
    chats = [
        ([("user", "first"), None, ("user", "second"), ("assistant", "reply")],),
        ([("user", "first"), ("user", None)],),
        ([("User", "wrong case"), (None, "no role")],),
        ([],),
        (None,),
    ]
    actual = evaluate_expression(
        spark, messages.last_message_content("m"), f"m {MESSAGES_TYPE}", chats
    )
    assert actual == ["second", None, None, None, None]


def test_vector_validation_error_precedence(spark):
    cases = {
        (1.0, 2.0): None,
        (0.0, -0.0): None,
        None: "null_vector",
        (): "wrong_length",
        (None, math.nan, 1.0): "wrong_length",
        (math.inf, None): "null_element",
        (None, None): "null_element",
        (1.0, None): "null_element",
        (math.nan, 1.0): "not_finite",
        (1.0, -math.inf): "not_finite",
        (math.inf, 1.0): "not_finite",
    }
    actual = evaluate_expression(
        spark,
        vectors.vector_validation_error("v", 2),
        "v array<float>",
        [(v,) for v in cases],
    )
    assert actual == list(cases.values())


def test_norm_does_not_overflow_single_precision(spark):
    inputs = [([3.0, 0.0, -4.0],), ([0.0],), (None,), ([2.0**100],)]
    assert evaluate_expression(spark, vectors.norm("v"), "v array<float>", inputs) == [
        5,
        0,
        None,
        2.0**100,
    ]


def test_answer_scores(spark):
    metrics = (
        scores.exact_match,
        scores.token_recall,
        scores.token_f1,
        scores.edit_similarity,
    )
    scores_col = F.struct(
        *(metric(text.tokens("a"), text.tokens("e")) for metric in metrics)
    )
    inputs = [
        ("56 KT!", "56 kt"),
        ("kt kt kt", "5 kt"),
        ("é", "e"),
        (None, "5"),
        ("", "5"),
    ]
    assert evaluate_expression(spark, scores_col, "a string, e string", inputs) == [
        (True, 1.0, 1.0, 1.0),
        (False, 0.5, 0.4, 0.375),
        (False, 0.0, 0.0, 0.0),
        (False, 0.0, 0.0, 0.0),
        (False, 0.0, 0.0, 0.0),
    ]


def test_wilson_interval_contains_rate_and_approximates_normal_interval(spark):
    inputs = [
        (successes / n, n)
        for n in (1, 60, 1000, 10**6)
        for successes in (0, 30, n - 30, n)
    ]
    inputs = [(rate, n) for rate, n in inputs if 0 <= rate <= 1]
    interval = F.struct(*scores.wilson_interval(F.col("p"), F.col("n")))
    *actual, empty_sample_interval = evaluate_expression(
        spark, interval, "p double, n long", [*inputs, (None, 0)]
    )
    assert empty_sample_interval == (None, None)
    for (rate, n), (low, high) in zip(inputs, actual, strict=True):
        assert 0 <= low <= rate <= high <= 1 and low < high
        if 0 < rate < 1:
            std_error = math.sqrt(rate * (1 - rate) / n)
            assert low == pytest.approx(rate - 1.96 * std_error, abs=0.5 * std_error)
            assert high == pytest.approx(rate + 1.96 * std_error, abs=0.5 * std_error)
