"""Worker-side text utilities for tokenizing strings and splitting Arrow batches into chunks."""

import string
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from modelframe.functions.text import LETTER_OR_NUMBER

_TOKEN = regex.compile(f"{LETTER_OR_NUMBER}+")
_ASCII_SEPARATORS = {code: " " for code in range(128) if not chr(code).isalnum()}


def split_tokens(text: str) -> list[str]:
    """Tokenize text in a Python worker, matching the output of ``functions.text.tokens``."""
    text = text.lower()
    return (
        text.translate(_ASCII_SEPARATORS).split()
        if text.isascii()
        else _TOKEN.findall(text)
    )


def token_hasher(hash_fn: Callable[[bytes], int]) -> Callable:
    """Return a function that maps texts to the row index and feature index of every token."""

    @lru_cache(maxsize=1 << 19)
    def hash_chunk(chunk: str) -> list[int]:
        return [hash_fn(token.encode()) for token in split_tokens(chunk)]

    def hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        lowercased = pa.array([text.lower() for text in texts], pa.large_string())
        chunks, chunk_offsets = split_into_chunks(
            lowercased, string.ascii_lowercase + string.digits
        )
        dictionary_hashes = map(
            hash_chunk, chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = pa.array(list(dictionary_hashes), pa.list_(pa.int32())).take(
            chunks.indices
        )
        token_counts = np.diff(hashes.offsets.to_numpy()[chunk_offsets])
        return (
            np.repeat(np.arange(len(texts)), token_counts),
            hashes.flatten().to_numpy(),
        )

    return hash_tokens


def split_into_chunks(
    texts: pa.Array, word_characters: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into alternating runs of word and non-word characters.

    Word characters are the ASCII ``word_characters`` plus all non-ASCII characters, so a chunk
    with non-ASCII characters may contain several words.

    Returns the chunks of all texts in order, and an offsets array holding the index of each
    text's first chunk followed by the total chunk count. The chunks are dictionary-encoded, so
    Python only needs to process each distinct chunk once.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    is_word_byte = np.arange(256) >= 128
    is_word_byte[list(word_characters.encode())] = True

    word_mask = is_word_byte[
        np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    ]
    is_boundary = np.zeros(len(word_mask) + 1, dtype=bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def join_chunks(chunks: pa.Array, chunk_offsets: np.ndarray) -> pa.Array:
    """Concatenate chunks back into texts, reversing ``split_into_chunks``."""
    chunks = chunks.cast(pa.large_string())
    _, offsets, data = chunks.buffers()
    boundaries = np.frombuffer(offsets, np.int64)[chunks.offset + chunk_offsets]
    texts = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(boundaries), data
    )
    return texts.cast(pa.string())
