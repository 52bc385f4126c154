"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node's state indicates whether all, some or none of the text in its subtree is boilerplate.
Node features determine the unary potentials, and pairwise potentials link each node to its parent.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelframe.llm.adam import minimize

BOILERPLATE, MIXED, CONTENT = STATES = range(3)
FEATURE_COUNT = 1 << 16
NO_FEATURE = FEATURE_COUNT - 1


class Forest(NamedTuple):
    """A batch of trees. ``levels`` groups nodes by depth, from depth 1, for vectorized processing.

    ``edge`` selects which of the two pairwise potential tables links a node to its parent, and
    ``features`` has one column of feature indices per node.
    """

    parent: np.ndarray
    levels: list[np.ndarray]
    edge: np.ndarray
    features: np.ndarray


class TreeModel(NamedTuple):
    """Log potentials, indexed by (feature, state) and (edge type, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        steps: int,
        decay: float = 4e-6,
    ) -> "TreeModel":
        """Maximise the likelihood of the labelled states, cycling through the batches.

        Features that occur in few batches, such as a page-specific class name, get zero weight.
        """
        model = cls(
            np.zeros((FEATURE_COUNT, len(STATES))),
            np.zeros((2, len(STATES), len(STATES))),
        )

        batch_counts = np.zeros(FEATURE_COUNT)
        for forest, _ in batches:
            batch_counts[np.setdiff1d(forest.features, NO_FEATURE)] += 1

        def compute_gradients(step: int) -> list[np.ndarray]:
            node_grad, edge_grad = model.gradients(*batches[step % len(batches)])
            node_grad[batch_counts < min(len(batches), 3)] = 0
            return [
                node_grad + decay * model.node_weights,
                edge_grad + decay * model.edge_weights,
            ]

        minimize(model, compute_gradients, steps, rate=0.1)
        return model

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities: marginal, and conditional on the parent state."""
        belief = sum(
            self.node_weights.take(feature_ids, axis=0)
            for feature_ids in forest.features
        )
        conditional = np.zeros((len(belief), len(STATES), len(STATES)))
        potentials = np.exp(self.edge_weights)
        for level in reversed(forest.levels):
            joint = potentials[forest.edge[level]] * _softmax(belief[level])[:, None]
            message = joint.sum(axis=2)
            conditional[level] = joint / message[:, :, None]
            np.add.at(belief, forest.parent[level], np.log(message))
        # After the upward pass, each root's belief covers its whole tree. A downward message is the
        # parent's marginal divided by the child's message; ``conditional`` includes that division.
        marginal = _softmax(belief)
        for level in forest.levels:
            parent_marginal = marginal[forest.parent[level]]
            marginal[level] = np.einsum(
                "np,npc->nc", parent_marginal, conditional[level]
            )
        return marginal, conditional

    def gradients(
        self, forest: Forest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-node negative log-likelihood gradient: expected minus observed counts."""
        marginal, conditional = self.marginals(forest)
        pairwise = marginal[forest.parent][:, :, None] * conditional
        children = np.flatnonzero(forest.parent != np.arange(len(states)))
        pairwise[children, states[forest.parent[children]], states[children]] -= 1
        marginal[np.arange(len(states)), states] -= 1
        features = forest.features.ravel()
        repeats = len(forest.features)
        node_grad = [
            np.bincount(features, np.tile(errors, repeats), FEATURE_COUNT)
            for errors in marginal.T
        ]
        edge_grad = [
            pairwise[forest.edge == edge_type].sum(axis=0)
            for edge_type in range(len(self.edge_weights))
        ]
        return np.stack(node_grad, axis=1) / len(states), np.stack(edge_grad) / len(
            states
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
