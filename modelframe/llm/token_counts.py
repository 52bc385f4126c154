"""Vectorized byte-pair encoding (BPE) token counting.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges
the lowest-ranked pair within every pre-token. The remaining symbols are the final tokens.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from modelframe.llm.ragged import changes, sizes_to_offsets, segment_ids, segment_sums
from modelframe.llm.texts import as_strings, with_text_results
from modelframe.plans.sizing import repartition_if_small

_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 8 << 20

# Normalizer and pre-tokenizer config of tokenizers that lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin text, which is stable across Unicode versions and unchanged by NFC.
_LATIN = re.compile("[!-~¡-ſ]*")


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a byte-level BPE ``tokenizer.json``.

    Counts match the ``tokenizers`` library without truncation, padding or added special tokens.
    A special token that appears literally in a text counts as one token. Null and empty texts
    have 0 tokens. ``tokenizer_path`` can be any path that Spark can read.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.read.text(tokenizer_path, wholetext=True).first()[0]
    counter = spark.sparkContext.broadcast(TokenCounter(json.loads(tokenizer_json)))
    return with_text_results(
        repartition_if_small(docs),
        text,
        lambda texts: [counter.value.count(texts)],
        "n_tokens long",
        _BATCH_BYTES,
    )


class TokenCounter:
    """Counts tokens by pre-tokenizing texts and running BPE once per distinct pre-token."""

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in added_tokens for option in options):
            raise ValueError(f"added tokens with any of {options} are not supported")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._merges = BpeMerges(config["model"])
        self._by_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(special_tokens))
        )
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizers are supported")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._splitter = json.dumps(config | {"model": empty_model, "added_tokens": []})

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = as_strings(texts)
        offsets = np.arange(len(texts) + 1)
        if self._by_words:
            words = pc.ascii_split_whitespace(segments)
            segments = words.flatten()
            offsets = words.offsets.to_numpy()
        return segment_sums(_map_distinct(segments, self._count_units), offsets)

    def _count_units(self, segments: pa.Array) -> np.ndarray:
        pre_tokens = [self._pre_tokens(segment) for segment in segments.to_pylist()]
        flattened = pa.array(chain.from_iterable(pre_tokens), pa.binary())
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        return segment_sums(
            _map_distinct(flattened, self._merges.count), sizes_to_offsets(sizes)
        )

    def _pre_tokens(self, text: str) -> list[str | bytes]:
        """Pre-tokenize a text, emitting a one-byte placeholder for each special token."""
        if self._special.search(text):
            parts = self._special.split(text)
            return [
                *chain.from_iterable(map(self._pre_tokens, parts)),
                *[b"!"] * (len(parts) - 1),
            ]
        if self._by_words and _LATIN.fullmatch(text):
            lowercased = text.lower()
            return (
                [lowercased]
                if lowercased.isalpha()
                else self._word_pattern.findall(lowercased)
            )
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text) if text else []
        return [
            pre_token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for pre_token, _ in pre_tokens
        ]

    @cached_property
    def _word_pattern(self) -> regex.Pattern:
        return regex.compile(_WORD_PATTERN)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitter)


class BpeMerges:
    """The ranked merge rules of a BPE model, stored as arrays."""

    def __init__(self, model: dict):
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in options):
            raise ValueError(f"only BPE models without any of {options} are supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ids = [
            [vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs
        ]
        left, right, self._merged = np.array(token_ids, np.int64).reshape(-1, 3).T
        self._inner = np.array([vocabulary[chr(code)] for code in _CHAR_TO_BYTE])
        self._final = np.array(
            [vocabulary[chr(code) + suffix] for code in _CHAR_TO_BYTE]
        )
        self._pairs = pd.Index(left << 32 | right)
        ranks = np.arange(len(pairs))
        producer_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(producer_rank, self._merged, ranks)
        # If a merge can create a higher-priority pair, it must be applied one occurrence at a time.
        self._ordered = bool(
            (np.maximum(producer_rank[left], producer_rank[right]) < ranks).all()
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each non-empty byte string after applying all merges."""
        sizes = pc.binary_length(pre_tokens).to_numpy()
        data = np.frombuffer(b"".join(pre_tokens.to_pylist()), np.uint8)
        symbols = self._inner[data]
        row_ids = segment_ids(sizes)
        last_idx = sizes_to_offsets(sizes)[1:] - 1
        symbols[last_idx] = self._final[data[last_idx]]
        ranks = self._ranks(symbols, row_ids, np.arange(len(symbols)))
        counts = np.zeros(len(sizes), np.int64)
        while len(symbols):
            starts = np.flatnonzero(changes(row_ids))
            sizes = np.diff(starts, append=len(row_ids))
            counts[row_ids[starts]] = sizes
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            merge_idx = self._without_conflicts(
                np.flatnonzero((ranks == min_ranks) & is_active), row_ids
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            symbols = symbols[is_active]
            row_ids = row_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, row_ids, stale_idx)
        return counts

    def _without_conflicts(
        self, indices: np.ndarray, row_ids: np.ndarray
    ) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaa``, by keeping every other one from the left."""
        if not self._ordered:
            return indices[changes(row_ids[indices])]
        run_starts = np.maximum.accumulate(
            np.where(changes(indices - np.arange(len(indices))), indices, 0)
        )
        return indices[(indices - run_starts) % 2 == 0]

    def _ranks(
        self, symbols: np.ndarray, row_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs that start at the given indices."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[left_idx] << 32 | symbols[right_idx])
        is_mergeable = (
            (ranks >= 0)
            & (right_idx > left_idx)
            & (row_ids[right_idx] == row_ids[left_idx])
        )
        return np.where(is_mergeable, ranks, _NO_MERGE).astype(np.int32)


def _map_distinct(
    values: pa.Array, count_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    encoded = pc.dictionary_encode(values)
    return count_fn(encoded.dictionary)[encoded.indices.to_numpy()]


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes are unchanged; others use U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    fallback_codes = iter(range(0x100, 0x200))
    return {
        byte if byte in printable else next(fallback_codes): byte
        for byte in range(0x100)
    }


_CHAR_TO_BYTE = _byte_alphabet()
