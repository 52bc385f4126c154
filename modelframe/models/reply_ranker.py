"""A small trainable chat model for trying out fine-tuning without a pretrained model."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.messages import last_message_content
from modelframe.models.latent import FEATURE_COUNT, fit_token_vectors, load_projection
from modelframe.models.softmax import FeatureBatch, TokenModel, features, log_softmax


@dataclass(frozen=True, eq=False)
class ReplyRanker(TokenModel):
    """Selects the candidate in ``replies`` whose embedding is most similar to the question's.

    ``weights`` has one row per feature, followed by one row per reply.
    """

    replies: Sequence[str]
    weights: np.ndarray

    @classmethod
    def pretrain(
        cls,
        corpus: DataFrame,
        text_col: str,
        replies: Sequence[str],
        feature_count: int = FEATURE_COUNT,
    ) -> "ReplyRanker":
        """Fit token vectors on unlabelled text and initialise each reply vector from its tokens."""
        token_vectors = fit_token_vectors(corpus, text_col, feature_count=feature_count)
        token_vectors /= max(np.linalg.norm(token_vectors, axis=1).max(), 1e-12)
        reply_vectors = load_projection(token_vectors)(replies).astype(np.float32)
        return cls(list(replies), np.vstack([token_vectors, reply_vectors]))

    @property
    def feature_count(self) -> int:
        return len(self.weights) - len(self.replies)

    def scores(self, batch: FeatureBatch) -> np.ndarray:
        return batch.times(self.weights) @ self.weights[self.feature_count :].T

    def encode(self, messages: Column) -> list[Column]:
        position = F.array_position(
            F.lit(list(self.replies)), last_message_content(messages, "assistant")
        )
        error = F.raise_error(
            F.lit("a conversation ends with a reply that the model lacks")
        )
        return [
            features(last_message_content(messages), self.feature_count),
            F.when(position > 0, position - 1).otherwise(error),
        ]

    def add_gradient(self, gradient: np.ndarray, batch: pa.RecordBatch) -> float:
        inputs = FeatureBatch(batch[0])
        targets = np.eye(len(self.replies))[batch[1].to_numpy()]
        input_vectors = inputs.times(self.weights)
        reply_vectors = self.weights[self.feature_count :]
        log_probs = log_softmax(input_vectors @ reply_vectors.T)
        logit_grads = np.exp(log_probs) - targets
        gradient += inputs.transposed_times(logit_grads @ reply_vectors, len(gradient))
        gradient[self.feature_count :] += logit_grads.T @ input_vectors
        return -float((log_probs * targets).sum())
