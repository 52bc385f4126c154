"""Multinomial naive Bayes with weights stored in a DataFrame, so vocabulary size is unbounded."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.text import tokens
from modelframe.plans.joins import LookupTable
from modelframe.plans.workspace import materialize

# Log scores within this tolerance are tied, so summation order cannot change the prediction.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes classifier with add-one smoothing of both priors and token probabilities.

    ``counts`` has one row per token with its ``occurrences`` in each of ``classes``.
    """

    classes: Sequence[str]
    class_rows: Sequence[int]
    class_tokens: Sequence[int]
    vocabulary_size: int
    counts: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, classes: Sequence[str]) -> "NaiveBayes":
        """Count the tokens of ``question`` by ``label``, in one pass and one shuffle."""
        classes = sorted(classes)
        # Append a null sentinel token to each example to get the row count per class.
        token = F.explode(
            F.array_append(tokens("question"), F.lit(None).cast("string"))
        )
        class_counts = F.array(
            *(F.count_if(F.col("label") == label) for label in classes)
        )
        counts_df = materialize(
            train_df.select("label", token.alias("token"))
            .groupBy("token")
            .agg(class_counts.alias("occurrences"))
        )
        sums = F.array(*(F.sum(F.get("occurrences", i)) for i in range(len(classes))))
        totals = {False: (0, [0] * len(classes)), True: (0, [0] * len(classes))}
        for row in (
            counts_df.groupBy(F.isnotnull("token")).agg(F.count("*"), sums).collect()
        ):
            totals[row[0]] = row[1:]
        (_, class_rows), (vocabulary_size, class_tokens) = totals[False], totals[True]
        token_counts_df = counts_df.filter(F.isnotnull("token"))
        return cls(classes, class_rows, class_tokens, vocabulary_size, token_counts_df)

    def weights(self) -> DataFrame:
        """Return label, token, occurrences, log_weight and log_prior for each class and token."""
        class_structs = [
            F.struct(
                F.lit(label).alias("label"),
                F.col("token"),
                F.get("occurrences", i).alias("occurrences"),
                self._log_weight(i).alias("log_weight"),
                F.lit(self._log_prior(i)).alias("log_prior"),
            )
            for i, label in enumerate(self.classes)
        ]
        return self.counts.select(F.inline(F.array(*class_structs)))

    def predict(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``key_cols`` with the ``predicted`` class and its ``probability``.

        ``key_cols`` must uniquely identify a row. Out-of-vocabulary tokens in ``question`` are
        ignored, and a null question yields a null prediction and probability.
        """
        tokens_df = df.select(
            *key_cols,
            F.isnotnull("question").alias("_asked"),
            F.explode_outer(tokens("question")).alias("token"),
        )
        scores = [
            F.coalesce(F.sum(self._log_weight(i)), F.lit(0.0)) + self._log_prior(i)
            for i in range(len(self.classes))
        ]
        scored_df = (
            LookupTable(self.counts, "token")
            .attach(tokens_df)
            .groupBy(*key_cols, "_asked")
            .agg(F.when(F.col("_asked"), F.array(*scores)).alias("_scores"))
            .withColumn(
                "_gaps", F.transform("_scores", lambda s: s - F.array_max("_scores"))
            )
        )
        argmax = (
            F.array_position(
                F.transform("_gaps", lambda gap: gap >= -_TIE_TOLERANCE), True
            )
            - 1
        )
        argmax = argmax.cast("int")
        normalizer = F.aggregate("_gaps", F.lit(0.0), lambda acc, gap: acc + F.exp(gap))
        return scored_df.select(
            *key_cols,
            F.get(F.lit(list(self.classes)), argmax).alias("predicted"),
            (F.exp(F.get("_gaps", argmax)) / normalizer).alias("probability"),
        )

    def _log_weight(self, i: int) -> Column:
        smoothed_total = self.class_tokens[i] + self.vocabulary_size
        return F.log(F.try_divide(F.get("occurrences", i) + 1, F.lit(smoothed_total)))

    def _log_prior(self, i: int) -> float:
        return math.log(
            (self.class_rows[i] + 1) / (sum(self.class_rows) + len(self.classes))
        )
