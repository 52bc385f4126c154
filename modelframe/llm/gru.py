"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

The input is a matrix with one window of bytes per column, padded with ``PADDING``. Hidden states
are indexed by position, direction, unit and window. The backward direction reads the windows in
reverse, so both directions run in a single loop.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256


class Network(NamedTuple):
    """GRU parameters. Gate weights are stacked in the order reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            embedding=init_weights(256, hidden_size) / 4,
            from_input=init_weights(2, 3 * hidden_size, hidden_size + 1),
            from_state=init_weights(2, 3 * hidden_size, hidden_size),
            output=init_weights(2, n_classes, hidden_size),
            output_bias=np.zeros((n_classes, 1), np.float32),
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by position, class and window, with zeros at padding."""
        return self._probabilities(self._states(self._inputs(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        inputs, gate_cache = self._inputs(windows), []
        states = self._states(inputs, gate_cache)
        valid_mask = windows != PADDING
        d_logits = self._probabilities(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_logits_stacked = _stack_bidirectional(d_logits)
        d_outputs = self.output.mT @ d_logits_stacked
        d_input_proj = []
        d_state_proj = []
        d_recurrent = 0
        for position, (reset, update, candidate, candidate_state_proj) in reversed(
            list(enumerate(gate_cache))
        ):
            d_state = d_outputs[position] + d_recurrent
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_update = d_state * (states[position] - candidate) * update * (1 - update)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_recurrent = d_state * update + self.from_state.mT @ d_state_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_state_proj = np.stack(d_state_proj[::-1])
        d_inputs = self.from_input.mT @ d_input_proj
        byte_ids = _stack_bidirectional(windows).ravel()
        embedding_dims = range(self.embedding.shape[1])
        d_embedding = [
            np.bincount(byte_ids, d_inputs[:, :, dim].ravel(), 257)
            for dim in embedding_dims
        ]
        return Network(
            embedding=np.stack(d_embedding, axis=1)[:PADDING],
            from_input=(d_input_proj @ inputs).sum(axis=0),
            from_state=(d_state_proj @ states[:-1].mT).sum(axis=0),
            output=(d_logits_stacked @ states[1:].mT).sum(axis=0),
            output_bias=d_logits.sum(axis=(0, 2))[:, None],
        )

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        """Look up each byte's embedding and append a constant 1 for the gate bias.

        Padding maps to all zeros, which keeps the backward state at zero until the text begins.
        """
        table = np.zeros(
            (PADDING + 1, self.embedding.shape[1] + 1), self.embedding.dtype
        )
        table[:PADDING, :-1], table[:PADDING, -1] = self.embedding, 1
        return table.take(_stack_bidirectional(windows), axis=0)

    def _states(self, inputs: np.ndarray, gate_cache: list | None = None) -> np.ndarray:
        """Return the initial and per-byte hidden states, saving gates to ``gate_cache`` if given."""
        hidden_size = self.from_state.shape[2]
        states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype
        )
        for position, step_input in enumerate(inputs):
            input_proj = self.from_input @ step_input.mT
            state_proj = self.from_state @ states[position]
            gates = _sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = reset * state_proj[:, 2 * hidden_size :]
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(states[position], candidate, out=states[position + 1])
            state *= update
            state += candidate
            if gate_cache is not None:
                gate_cache.append(
                    (reset, update, candidate, state_proj[:, 2 * hidden_size :])
                )
        return states

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        scores = self.output[0] @ states[1:, 0] + self.output[1] @ states[:0:-1, 1]
        scores += self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
