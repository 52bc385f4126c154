"""A linear text classifier over hashed tokens, exposed through the chat model interface."""

import json
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName
from modelframe.functions.text import (
    LETTER_OR_NUMBER,
    runs_of,
    to_sql_literal,
    token_set,
)
from modelframe.models.chat import ChatOptions, ExpressionChatModel
from modelframe.plans.workspace import ship_package

# Feature hashing keeps the weight matrix a fixed size. Use more features for larger vocabularies.
FEATURE_COUNT = 1 << 18


def features(text: ColumnOrName, feature_count: int) -> Column:
    """Return feature indices below ``feature_count``: 0 (bias) plus one per distinct token."""
    hashed = F.transform(
        token_set(text),
        lambda token: (F.crc32(token) % (feature_count - 1) + 1).cast("int"),
    )
    return F.coalesce(F.array_prepend(hashed, 0), F.array(F.lit(0)))


class FeatureBatch:
    """A batch of ``features`` stored as a sparse matrix with L2-normalised rows."""

    def __init__(self, feature_indices: pa.ListArray):
        lengths = feature_indices.value_lengths().to_numpy()
        self.columns = feature_indices.flatten().to_numpy()
        self.rows = np.repeat(np.arange(len(feature_indices)), lengths)
        self.scale = 1 / np.sqrt(lengths)[:, None]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            sparse_product(self.rows, self.columns, weights, len(self.scale))
            * self.scale
        )

    def transposed_times(self, dense: np.ndarray, row_count: int) -> np.ndarray:
        return sparse_product(self.columns, self.rows, dense * self.scale, row_count)


def sparse_product(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, row_count: int
) -> np.ndarray:
    """Compute ``S @ dense``, where sparse S has ``row_count`` rows and ones at the given indices."""
    return np.stack(
        [np.bincount(rows, column[columns], row_count) for column in dense.T], axis=1
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class TokenModel(ExpressionChatModel):
    """A chat model that selects from a fixed set of replies using the question's ``features``."""

    feature_count: int
    replies: Sequence[str]

    @abstractmethod
    def scores(self, batch: FeatureBatch) -> np.ndarray:
        """Return a score matrix with one row per question and one column per reply."""

    def reply(self, question: Column, options: ChatOptions) -> Column:
        predict_udf = self._chooser(SparkSession.active())
        return F.when(
            F.isnotnull(question), predict_udf(features(question, self.feature_count))
        )

    def as_sql(self, spark: SparkSession, udf_name: str, question: str) -> str:
        """Register the prediction UDF as ``udf_name`` and return a SQL expression for the reply."""
        spark.udf.register(udf_name, self._chooser(spark))
        pattern = to_sql_literal(runs_of(LETTER_OR_NUMBER))
        lowercased = f"lower(coalesce({question}, ''))"
        tokens = f"array_distinct(regexp_extract_all({lowercased}, {pattern}, 0))"
        hashed = f"transform({tokens}, token -> int(crc32(token) % {self.feature_count - 1} + 1))"
        return f"if({question} IS NULL, NULL, {udf_name}(array_prepend({hashed}, 0)))"

    def _chooser(self, spark: SparkSession) -> Callable[..., Column]:
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("string")
        def predict_reply(feature_indices: pa.Array) -> pa.Array:
            best_indices = broadcast_model.value.scores(
                FeatureBatch(feature_indices)
            ).argmax(axis=1)
            return pa.array(broadcast_model.value.replies).take(best_indices)

        return predict_reply.asNondeterministic()


@dataclass(frozen=True, eq=False)
class SoftmaxClassifier(TokenModel):
    """Returns the most probable class as a JSON string.

    ``weights`` has shape (features, classes).
    """

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, classes: Sequence[str], feature_count: int = FEATURE_COUNT
    ) -> "SoftmaxClassifier":
        """Create a zero-initialised model that assigns equal probability to every class."""
        return cls(sorted(classes), np.zeros((feature_count, len(classes)), np.float32))

    @property
    def feature_count(self) -> int:
        return len(self.weights)

    @property
    def replies(self) -> list[str]:
        return [json.dumps(label) for label in self.classes]

    def scores(self, batch: FeatureBatch) -> np.ndarray:
        return batch.times(self.weights)
