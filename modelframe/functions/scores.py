"""Evaluation metrics comparing an answer with the expected answer. Both are token arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions.arrays import (
    ColumnOrName,
    to_column,
    multiset_intersection_size,
    size_or_zero,
)


def exact_match(answer: ColumnOrName, expected: ColumnOrName) -> Column:
    return F.coalesce(to_column(answer) == to_column(expected), F.lit(False))


def token_recall(answer: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return the fraction of expected tokens found in the answer, or null if none are expected."""
    return F.try_divide(
        multiset_intersection_size(answer, expected), size_or_zero(expected)
    )


def token_f1(answer: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return the harmonic mean of token precision and recall, or null if no tokens are expected."""
    total_tokens = size_or_zero(answer) + size_or_zero(expected)
    return F.when(
        size_or_zero(expected) > 0,
        2 * multiset_intersection_size(answer, expected) / total_tokens,
    )


def edit_similarity(answer: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return 1 minus the normalized edit distance of space-joined tokens, or 0 for no answer."""
    left = F.array_join(answer, " ")
    right = F.array_join(expected, " ")
    max_length = F.greatest(F.length(left), F.length(right))
    return F.coalesce(
        1 - F.try_divide(F.levenshtein(left, right), max_length), F.lit(0.0)
    )


def wilson_interval(
    rate: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Compute the Wilson score interval, which is robust to small samples and rates near 0 or 1."""
    z2_over_n = F.try_divide(F.lit(z * z), trials)
    center = (rate + z2_over_n / 2) / (1 + z2_over_n)
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4) / (
        1 + z2_over_n
    )
    low = F.least(F.greatest(center - margin, F.lit(0.0)), rate)
    high = F.greatest(F.least(center + margin, F.lit(1.0)), rate)
    return F.when(trials > 0, low), F.when(trials > 0, high)
