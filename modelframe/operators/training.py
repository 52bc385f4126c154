"""Resumable, epoch-by-epoch training of a text classifier.

In each epoch, every task sums the gradient over its own rows; the examples are never shuffled or
collected. The update is scaled per feature by the curvature, and its step size and momentum are
chosen by grid search in the same pass that computes the losses. As a result, there is no learning
rate to tune, the training loss cannot increase, and partitioning does not affect the result.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.models.softmax import (
    FeatureBatch,
    SoftmaxClassifier,
    features,
    log_softmax,
)
from modelframe.plans.matrices import add_rows, aggregate_matrix
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize
from modelframe.sources.store import Store
from modelframe.sources.tables import create_local_dataframe

_EVENT_SCHEMA = """epoch int, train_rows bigint, heldout_rows bigint, examples_seen bigint,
    train_loss double, heldout_loss double, heldout_accuracy double"""

# Added to each feature's curvature to prevent large updates for rare features.
_DAMPING = 0.3

# Candidate (step size, momentum) pairs evaluated in each epoch. The first is a no-op.
_STEPS = [(0.0, 0.0), *((4.0**-power, 0.0) for power in range(3, 9))] + [
    (2 ** (power / 2), momentum)
    for power in range(-10, 3)
    for momentum in (0.0, 0.3, 0.6)
]


@dataclass(frozen=True)
class Event:
    """Metrics for one epoch. Losses are mean negative log-likelihoods, None for an empty split."""

    epoch: int
    train_rows: int
    heldout_rows: int
    examples_seen: int
    train_loss: float | None
    heldout_loss: float | None
    heldout_accuracy: float | None


class TuningRun:
    """A training run on ``examples`` (question, label, split), checkpointed after every epoch.

    If ``path`` already contains a run, it is resumed. A new run starts from ``base_model``, or
    from uniform class probabilities by default. Held-out examples are used only for evaluation.
    """

    def __init__(
        self,
        examples: DataFrame,
        classes: Sequence[str],
        path: str,
        base_model: SoftmaxClassifier | None = None,
    ):
        self.classes = sorted(classes)
        self._store = Store(examples.sparkSession, path)
        base_model = base_model or SoftmaxClassifier.untrained(classes)
        if (
            self._store.properties.setdefault("classes", list(base_model.classes))
            != self.classes
        ):
            raise ValueError(
                f"the run was started with {self._store.properties['classes']}"
            )
        self.history = [
            Event(**event) for event in self._store.properties.get("history", [])
        ]
        self._weights = (self.model() if self.history else base_model).weights
        self._rows = materialize(
            repartition_if_small(
                examples.filter(F.col("label").isin(*self.classes))
            ).select(
                features("question", len(self._weights)).alias("features"),
                (F.array_position(F.lit(self.classes), F.col("label")) - 1).alias(
                    "truth"
                ),
                (F.col("split") == "heldout").alias("held_out"),
            )
        )
        if self.history:
            self._last_step = self._weights - self.model(max(self.epoch - 1, 0)).weights
        else:
            self._last_step = np.zeros_like(self._weights)
            self._step(self._last_step, _STEPS[:1])

    @property
    def epoch(self) -> int:
        return len(self.history) - 1

    def train_until(self, epoch: int) -> None:
        while self.epoch < epoch:
            self._step(self._direction(), _STEPS)

    def train_while_improving(
        self, max_epochs: int, min_improvement: float = 0.01
    ) -> None:
        """Train, stopping early if the relative held-out loss drop is below ``min_improvement``."""
        self.train_until(1)
        while self.epoch < max_epochs:
            previous_loss, current_loss = (
                event.heldout_loss for event in self.history[-2:]
            )
            if current_loss is None or current_loss > previous_loss * (
                1 - min_improvement
            ):
                break
            self.train_until(self.epoch + 1)

    def best_epoch(self) -> int:
        """Return the earliest trained epoch with the lowest held-out loss."""
        return min(self.history[1:], key=lambda event: event.heldout_loss or 0).epoch

    def model(self, epoch: int | None = None) -> SoftmaxClassifier:
        """Load the model saved after ``epoch``, defaulting to the latest."""
        weights = self._store.array(f"weights_{self.epoch if epoch is None else epoch}")
        return SoftmaxClassifier(self.classes, weights)

    def events(self) -> DataFrame:
        """Return the stored ``Event`` table, which other readers can monitor during training."""
        return self._store.read("events")

    def _direction(self) -> np.ndarray:
        broadcast_weights = self._rows.sparkSession.sparkContext.broadcast(
            self._weights
        )

        def accumulate_gradient(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            matrix = FeatureBatch(batch["features"])
            probs = np.exp(log_softmax(matrix.times(broadcast_weights.value)))
            curvature = (probs * (1 - probs)).mean(axis=1, keepdims=True)
            residuals = np.eye(probs.shape[1])[batch["truth"].to_numpy()] - probs
            per_row = np.hstack([residuals * matrix.scale, curvature * matrix.scale**2])
            add_rows(acc, matrix.columns, per_row[matrix.rows])

        shape = (len(self._weights), len(self.classes) + 1)
        totals = aggregate_matrix(
            self._rows.filter(~F.col("held_out")), accumulate_gradient, shape
        )
        broadcast_weights.unpersist()
        return (totals[:, :-1] / (totals[:, -1:] + _DAMPING)).astype(np.float32)

    def _step(
        self, direction: np.ndarray, candidates: Sequence[tuple[float, float]]
    ) -> None:
        """Apply the candidate step with the lowest training loss and commit the epoch."""
        matrices = (self._weights, direction, self._last_step)
        broadcast_matrices = self._rows.sparkSession.sparkContext.broadcast(matrices)

        def accumulate_metrics(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            matrix = FeatureBatch(batch["features"])
            labels = batch["truth"].to_numpy()
            is_heldout = batch["held_out"].to_numpy(zero_copy_only=False)
            logits, direction_logits, momentum_logits = map(
                matrix.times, broadcast_matrices.value
            )
            for i, (step_size, momentum) in enumerate(candidates):
                log_probs = log_softmax(
                    logits + step_size * direction_logits + momentum * momentum_logits
                )
                loss = -log_probs[np.arange(len(labels)), labels]
                is_correct = log_probs.argmax(axis=1) == labels
                row_metrics = (
                    ~is_heldout,
                    is_heldout,
                    loss[~is_heldout],
                    loss[is_heldout],
                    is_correct[is_heldout],
                )
                acc[i] += [values.sum() for values in row_metrics]

        metrics = aggregate_matrix(self._rows, accumulate_metrics, (len(candidates), 5))
        broadcast_matrices.unpersist()
        best_index = metrics[:, 2].argmin()
        step_size, momentum = candidates[best_index]
        weights = self._weights + step_size * direction + momentum * self._last_step
        self._weights, self._last_step = weights, weights - self._weights
        self._commit(*metrics[best_index].tolist())

    def _commit(
        self,
        num_train: float,
        num_heldout: float,
        train_loss_sum: float,
        heldout_loss_sum: float,
        num_correct: float,
    ) -> None:
        epoch = self.epoch + 1
        event = Event(
            epoch=epoch,
            train_rows=int(num_train),
            heldout_rows=int(num_heldout),
            examples_seen=epoch * int(num_train),
            train_loss=train_loss_sum / num_train if num_train else None,
            heldout_loss=heldout_loss_sum / num_heldout if num_heldout else None,
            heldout_accuracy=num_correct / num_heldout if num_heldout else None,
        )
        self.history.append(event)
        self._store.properties["history"] = [
            asdict(past_event) for past_event in self.history
        ]
        self._store.put_array(f"weights_{epoch}", self._weights)
        self._store.append(
            "events",
            create_local_dataframe(self._store.spark, [asdict(event)], _EVENT_SCHEMA),
        )
        self._store.commit()
