"""Distributed fine-tuning of a chat model on conversations.

Conversations are assigned to batches by a hash of their key. For each batch, tasks sum the gradient
over their partitions, and the total is applied as one Adagrad step (Duchi et al., 2011). The
weights therefore depend only on the data, not on the cluster, and failed tasks are safe to retry.
"""

import dataclasses
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.messages import last_message_content, reply_text
from modelframe.models.chat import ChatModel, ChatOptions
from modelframe.plans.matrices import aggregate_matrix
from modelframe.plans.workspace import materialize

# Added to each weight row's accumulated squared gradients to limit the step size for rare tokens.
_DAMPING = 0.1


class TunableChatModel(ChatModel, Protocol):
    """A chat model dataclass whose ``weights`` field is the matrix of all trainable parameters."""

    weights: np.ndarray

    def encode(self, messages: Column) -> list[Column]:
        """Encode a conversation as inputs to ``add_gradient``. Computed once for all epochs."""

    def add_gradient(self, accumulator: np.ndarray, batch: pa.RecordBatch) -> float:
        """Add the gradient of the loss on the last messages to ``accumulator``; return the loss."""


class Epoch(NamedTuple):
    model: TunableChatModel
    conversations: int
    mean_loss: float | None


def fine_tune(
    model: TunableChatModel,
    chats: DataFrame,
    key: str,
    epochs: int,
    *,
    steps_per_epoch: int = 4,
    learning_rate: float = 0.3,
    max_bytes: int = 256 << 20,
) -> Iterator[Epoch]:
    """Train on the ``messages`` of valid conversations, yielding the state after each epoch.

    The weights are broadcast to every task, so they must not exceed ``max_bytes``. For a large
    model, tune an adapter.
    """
    if model.weights.nbytes > max_bytes:
        raise ValueError(f"the weights exceed max_bytes, which is {max_bytes}")
    step_col = F.pmod(F.xxhash64(key), F.lit(steps_per_epoch)).alias("_step")
    inputs = [
        column.alias(f"_{i}")
        for i, column in enumerate(model.encode(F.col("messages")))
    ]
    encoded = materialize(chats.select(*inputs, step_col))
    grad_sq_sum = np.zeros((len(model.weights), 1))
    for _ in range(epochs):
        epoch_loss = epoch_rows = 0
        for step in range(steps_per_epoch):
            batch = encoded.filter(F.col("_step") == step)
            gradient, batch_loss, batch_rows = _gradient(model, batch)
            grad_sq_sum += np.square(gradient).mean(axis=1, keepdims=True)
            weights = model.weights - learning_rate * gradient / np.sqrt(
                grad_sq_sum + _DAMPING
            )
            model = dataclasses.replace(
                model, weights=weights.astype(model.weights.dtype)
            )
            epoch_loss = epoch_loss + batch_loss
            epoch_rows = epoch_rows + batch_rows
        yield Epoch(model, epoch_rows, epoch_loss / epoch_rows if epoch_rows else None)


def reply_accuracy(model: ChatModel, chats: DataFrame) -> float | None:
    """Return the exact-match accuracy of predicting each conversation's last message."""
    requests = chats.select(
        F.slice("messages", 1, F.array_size("messages") - 1).alias("messages"),
        last_message_content("messages", "assistant").alias("expected"),
    )
    is_correct = reply_text("response").eqNullSafe(F.col("expected")).cast("int")
    return (
        model.complete(requests, ChatOptions()).agg(F.avg(is_correct)).collect()[0][0]
    )


def _gradient(
    model: TunableChatModel, encoded: DataFrame
) -> tuple[np.ndarray, float, int]:
    """Return the summed gradient, summed loss and row count for a batch."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    height, width = model.weights.shape

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc[height, 0] += broadcast_model.value.add_gradient(acc[:height], batch)
        acc[height + 1, 0] += len(batch)

    totals = aggregate_matrix(encoded, accumulate_batch, (height + 2, width))
    broadcast_model.unpersist()
    return totals[:height], float(totals[height, 0]), int(totals[height + 1, 0])
