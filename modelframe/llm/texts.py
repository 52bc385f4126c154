"""Flat byte buffers for text batches, word tokenization, and Arrow UDF helpers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelframe.llm.ragged import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
)
from modelframe.llm.rows import unique_column_name
from modelframe.plans.workspace import prepare_workers

# Process this many bytes of text at a time to bound Python worker memory.
BATCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def utf8(column: str | Column) -> Column:
    """Cast a text column to binary, treating null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``limit`` bytes of ``text``, or a single row."""
    for batch in batches:
        for chunk in slices_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[chunk]


def with_text_results(
    df: DataFrame,
    text_column: str,
    compute_fn: Callable[[pa.Array], list],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to arrays of UTF-8 encoded text.

    Only the text column is sent to Python, and only once, however the results are used downstream.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    field_names = result_type.names

    @F.arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute_fn(texts[chunk]), field_names)
                for chunk in chunks
            ]
        )

    result_column = unique_column_name(df, "_result")
    return (
        df.withColumn(
            result_column, text_results.asNondeterministic()(utf8(text_column))
        )
        .withColumns({name: F.col(result_column)[name] for name in field_names})
        .drop(result_column)
    )


def as_strings(texts: pa.Array) -> pa.Array:
    """Decode bytes to Arrow strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class Texts:
    """A space-separated, space-padded buffer in which text ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, margin: int = 8) -> "Texts":
        sizes = pc.binary_length(texts).to_numpy()
        padding = b" " * margin
        data = b" ".join([padding, *texts.cast(pa.binary()).to_pylist(), padding])
        starts = sizes_to_offsets(sizes + 1)[:-1] + margin + 1
        return cls(np.frombuffer(data, np.uint8), starts, starts + sizes)

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def ascii_lower(self) -> "Texts":
        is_upper = (self.data - ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * 32, self.starts, self.ends)


@dataclass(frozen=True)
class Words:
    """Byte ranges of all words. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Texts) -> "Words":
        """Tokenize on ASCII whitespace."""
        return cls._runs(
            texts, (texts.data != ord(" ")) & ((texts.data - ord("\t")) > 4)
        )

    @classmethod
    def without_punctuation(cls, raw_texts: pa.Array) -> "Words":
        """Lowercase and tokenize on whitespace and ASCII, Latin-1, general and CJK punctuation."""
        texts = Texts.of(pc.utf8_lower(as_strings(raw_texts)))
        data = texts.data
        is_word_byte = (
            ((data - ord("a")) < 26) | ((data - ord("0")) < 10) | (data >= 0x80)
        )
        latin1_punct = np.flatnonzero(data == 0xC2)
        three_byte_punct = np.flatnonzero((data | 1) == 0xE3)
        three_byte_punct = three_byte_punct[data[three_byte_punct + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [
                    latin1_punct,
                    latin1_punct + 1,
                    three_byte_punct,
                    three_byte_punct + 1,
                    three_byte_punct + 2,
                ]
            )
        ] = False
        return cls._runs(texts, is_word_byte)

    @classmethod
    def _runs(cls, texts: Texts, is_word_byte: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.append(np.searchsorted(starts, texts.starts), len(starts))
        return cls(texts, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = self.texts.octets()
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        num_extra_blocks = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, num_extra_blocks)
        byte_offsets = concat_ranges(1, num_extra_blocks) * 8
        extra_blocks = (
            blocks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_ids] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(extra_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(num_extra_blocks),
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64
