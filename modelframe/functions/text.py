"""Text tokenization, comparison and hashing. No Unicode normalization is applied."""

import string
import sys
from functools import cache

import numpy as np
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName

WHITE_SPACE = " \t\r\n"

# Letters and numbers are defined by the Unicode tables of the ``regex`` package.
LETTER = r"[\p{L}]"
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"

_WORD = r"[^ \t\r\n]++"
_OPTIONAL_WHITE_SPACE = r"[ \t\r\n]*+"


@cache
def runs_of(characters: str) -> str:
    """Build a Spark regex that matches runs of a character class exactly as Python does.

    The JVM's Unicode tables are older, so the missing code points are listed explicitly.
    """
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    java_pattern = SparkSession.active()._jvm.java.util.regex.Pattern.compile(
        f"{characters}+"
    )
    missing_chars = java_pattern.matcher(
        "".join(regex.findall(f"{characters}+", all_chars))
    ).replaceAll("")
    if not missing_chars:
        return f"{characters}+"
    code_points = np.array(list(map(ord, missing_chars)))
    runs = [
        code_points,
        *np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1),
    ]
    bounding_range, *subranges = (
        rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs
    )
    # The bounding range rejects common whitespace and punctuation without testing every subrange.
    return f"[{characters}[{bounding_range}&&[{''.join(subranges)}]]]+"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokens(text: ColumnOrName) -> Column:
    """Lowercase the text and extract its alphanumeric tokens, in order."""
    return matches(F.lower(text), runs_of(LETTER_OR_NUMBER))


def token_set(text: ColumnOrName) -> Column:
    return F.array_distinct(tokens(text))


def has_tokens(text: ColumnOrName) -> Column:
    return F.coalesce(
        F.regexp_like(text, F.lit(runs_of(LETTER_OR_NUMBER))), F.lit(False)
    )


def letter_runs(text: ColumnOrName) -> Column:
    """Extract letter sequences and lowercase each one. These are the units a lexicon translates."""
    return F.transform(matches(text, runs_of(LETTER)), lambda run: F.lower(run))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into words, the unit used for length limits."""
    return matches(text, _WORD)


def pieces(text: ColumnOrName, max_words: int) -> Column:
    """Split text at word boundaries into chunks of ``max_words`` words; the last may be shorter.

    Chunks preserve whitespace and concatenate to the original. Text with no words yields no chunks.
    """
    if max_words < 1:
        raise ValueError("a piece must be able to hold a word")
    return matches(
        text,
        rf"\G{_OPTIONAL_WHITE_SPACE}(?:{_WORD}{_OPTIONAL_WHITE_SPACE}){{1,{max_words}}}+",
    )


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return F.coalesce(strip(text) == "", F.lit(True))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so that Unicode homoglyphs cannot match a different address."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(*columns: ColumnOrName) -> Column:
    """Hash the exact values of ``columns`` into a 32-byte key, to avoid shuffling long texts."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
