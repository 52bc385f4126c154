import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from modelframe.llm import jobs
from modelframe.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import prose, make_texts_df, with_conflicting_columns
from tests.support import rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's 2024, WE'LL see 'em",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ ß ſ µ ª ½ e\u0301 \u0301x",
    "no\u00a0break\u2003space\x1c\x85\u200b\u00ad",
    "漢字かな😀👩\u200d👩\u200d👧\0",
    "a" * 1001 + " " + "!" * 777 + "ha" * 300,
    "".join(map(chr, range(0x250))),
    " ".join(f"{chr(codepoint)} a{chr(codepoint)}b" for codepoint in range(0x250)),
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[TokenCounter, Tokenizer]:
    config_json = get_tokenizer_path(name).read_text()
    return TokenCounter(json.loads(config_json)), Tokenizer.from_str(config_json)


def expected(tokenizer: Tokenizer, texts: list) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_text_counts_match_reference_tokenizer(name):
    counter, tokenizer = both(name)
    assert counter.count(pa.array(EDGE_CASE_TEXTS)).tolist() == expected(
        tokenizer, EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("ab' .stÉ1\n", max_size=60), min_size=1, max_size=6)
)
def test_arbitrary_text_counts_match_reference_tokenizer(name, texts):
    counter, tokenizer = both(name)
    assert counter.count(pa.array(texts)).tolist() == expected(tokenizer, texts)


def test_bpe_merge_that_creates_higher_priority_pair_is_applied_incrementally():
    config = json.loads(get_tokenizer_path(TOKENIZER_FILES[1]).read_text())
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "aba", "abab"]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": [["ab", "a"], ["a", "b"], ["ab", "ab"]],
    }
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = ["abab", "ababab ab"]
    assert TokenCounter(config).count(pa.array(texts)).tolist() == expected(
        tokenizer, texts
    )


def test_rejects_unsupported_tokenizers():
    config = json.loads(get_tokenizer_path(TOKENIZER_FILES[1]).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(config | {"pre_tokenizer": {"type": "Whitespace"}})


def test_counts_tokens_in_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "two words"),
        (3, "same"),
        (3, "same"),
        (4, prose(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, edge_cases)).selectExpr(
        "*", "'mine' AS n_tokens"
    )
    counts_df = count_tokens(docs_df, str(get_tokenizer_path(TOKENIZER_FILES[0])))
    texts, counts = zip(*rows(counts_df, "text", "n_tokens"), strict=True)
    assert counts_df.columns == docs_df.columns and len(counts) == len(edge_cases)
    assert list(counts) == expected(both(TOKENIZER_FILES[0])[1], texts)
    assert (
        count_tokens(
            docs_df.limit(0), str(get_tokenizer_path(TOKENIZER_FILES[0]))
        ).collect()
        == []
    )


def test_job_counts_match_reference_tokenizer(spark, data_root):
    docs = rows(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    counts = expected(both(TOKENIZER_FILES[0])[1], [text for _, text in docs])
    assert rows(jobs.token_counts(spark, f"{data_root}/sf0.01")) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(docs, counts, strict=True)
    ]
