"""A GRU language model (Cho et al., 2014) with a class-factored softmax, implemented in NumPy.

A token's probability is P(class) * P(token | class). Classes are contiguous ranges of token ids,
so the cost of a prediction is about twice the square root of the vocabulary size.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from typeshift.llm.arrays import counts_to_offsets, places
from typeshift.llm.optimizer import Adam

# End-of-sequence token. As an input with a zero hidden state, it also starts the next sequence.
END = 0

# Gradients are truncated after this many tokens. The hidden state carries over between windows.
BPTT_STEPS = 16
# A stream is split into parallel subsequences (lanes) for batching. Short streams use fewer lanes.
MIN_LANES, MAX_LANES, MIN_UPDATES = 32, 1_024, 64
SCORING_BATCH_TOKENS = 1 << 15


@dataclass(frozen=True)
class Gru:
    """GRU weights. Gate order is reset, update, candidate; the last output column is the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    class_outputs: np.ndarray
    token_outputs: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, class_size: int, n_hidden: int) -> Self:
        """Initialize a model with small random weights and output biases from unigram counts."""
        n_classes = -(-len(counts) // class_size)
        rng = np.random.default_rng(0)
        padded_counts = np.full(n_classes * class_size, 1e-9)
        padded_counts[: len(counts)] = counts
        padded_counts = padded_counts.reshape(n_classes, class_size)

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        model = cls(
            init_weights(0.1, 3, len(counts), n_hidden),
            init_weights(0.5 / n_hidden**0.5, 3, n_hidden, n_hidden),
            init_weights(0.1, n_classes, n_hidden + 1),
            init_weights(0.1, n_classes, class_size, n_hidden + 1),
        )
        # Vary the update gate bias so that units start with both short and long memory timescales.
        model.inputs[1] += np.linspace(2, -3, n_hidden)
        model.class_outputs[:, -1] = np.log(
            padded_counts.sum(axis=1) / padded_counts.sum()
        )
        model.token_outputs[:, :, -1] = np.log(
            padded_counts / padded_counts.sum(axis=1, keepdims=True)
        )
        return model

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.class_outputs, self.token_outputs]

    def learn(self, stream: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Run one pass of truncated BPTT over every token in a stream of concatenated texts."""
        n_lanes = np.clip(
            len(stream) // (BPTT_STEPS * MIN_UPDATES), MIN_LANES, MAX_LANES
        )
        n_steps = -(-len(stream) // n_lanes)
        input_ids, targets = (
            np.resize(np.roll(stream, shift), (n_lanes, n_steps)).T for shift in (1, 0)
        )
        state = self._zero_state(n_lanes)
        for window in np.array_split(np.arange(n_steps), -(-n_steps // BPTT_STEPS)):
            _, gradients, state = self.gradients(
                input_ids[window], targets[window], state
            )
            optimizer.step(gradients, learning_rate)

    def log_likelihoods(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text in ``stream``, given their ``lengths``.

        Texts are batched longest first, and each keeps its hidden state across windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[order]
        input_ids = np.roll(stream, 1)
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        window_starts = np.unique(
            np.cumsum(n_active) // SCORING_BATCH_TOKENS, return_index=True
        )[1]
        state = self._zero_state(len(lengths))
        totals = np.zeros(len(lengths))
        for window_start, window_stop in pairwise([*window_starts, len(n_active)]):
            batch_sizes = n_active[window_start:window_stop]
            lanes = places(batch_sizes)
            positions = starts[lanes] + np.repeat(
                np.arange(window_start, window_stop), batch_sizes
            )
            gates = self.inputs.take(input_ids[positions], axis=1)
            states = []
            for start, stop in pairwise(counts_to_offsets(batch_sizes).tolist()):
                state, _ = self._advance(gates[:, start:stop], state[: stop - start])
                states.append(state)
            log_probs, _ = self._predict(np.concatenate(states), stream[positions])
            totals[order] += np.bincount(lanes, log_probs, len(lengths))
        return totals

    def gradients(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, list[np.ndarray], np.ndarray]:
        """Return the mean loss, gradients and final state for a window of (step, lane) tokens."""
        n_steps, n_hidden = len(targets), state.shape[1]
        gates = self.inputs.take(input_ids, axis=1)
        prev_states, next_states, candidate_projs = np.empty_like(gates)
        for step in range(n_steps):
            prev_states[step] = state
            prev_states[step, input_ids[step] == END] = 0
            state, candidate_projs[step] = self._advance(
                gates[:, step], prev_states[step]
            )
            next_states[step] = state
        grad_outputs = [
            np.zeros_like(self.class_outputs),
            np.zeros_like(self.token_outputs),
        ]
        log_probs, grad_states = self._predict(
            next_states.reshape(-1, n_hidden), targets.ravel(), grad_outputs
        )

        grad_recurrent, grad_state = np.zeros_like(self.recurrent), np.zeros_like(state)
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        for step, grad_next in reversed(
            list(enumerate(grad_states.reshape(next_states.shape)))
        ):
            (reset, update, candidate), prev_state = gates[:, step], prev_states[step]
            grad_next += grad_state
            grad_gated = grad_next * update
            grad_candidate = grad_gated * (1 - candidate * candidate)
            grad_proj = grad_candidate * reset
            # Overwrite the gate activations in place with the gradients of their inputs.
            gates[0, step] = grad_proj * candidate_projs[step] * (1 - reset)
            gates[1, step] = grad_gated * (candidate - prev_state) * (1 - update)
            gates[2, step] = grad_proj
            grad_recurrent += prev_state.T @ gates[:, step]
            grad_state = (
                grad_next - grad_gated + (gates[:, step] @ recurrent_t).sum(axis=0)
            )
            grad_state[input_ids[step] == END] = 0
            gates[2, step] = grad_candidate

        flat_idx = (
            input_ids.reshape(-1, 1).astype(np.intp) * n_hidden + np.arange(n_hidden)
        ).ravel()
        grad_inputs = np.zeros_like(self.inputs)
        for grad_embedding, grad_gate in zip(grad_inputs, gates):
            np.add.at(grad_embedding.ravel(), flat_idx, grad_gate.ravel())
        gradients = [
            grad / targets.size for grad in (grad_inputs, grad_recurrent, *grad_outputs)
        ]
        return -log_probs.mean(), gradients, state

    def _zero_state(self, n_lanes: int) -> np.ndarray:
        return np.zeros((n_lanes, self.recurrent.shape[1]), self.recurrent.dtype)

    def _advance(
        self, gates: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and pre-reset candidate projection. Activate ``gates`` in place."""
        hidden_proj = state @ self.recurrent
        sigmoid_gates = gates[:2]
        candidate = gates[2]
        # Compute the sigmoid via tanh, which is fast and cannot overflow.
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += sigmoid_gates[0] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        return state + sigmoid_gates[1] * (candidate - state), hidden_proj[2]

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: list[np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target token given its hidden state.

        If ``gradients`` is provided, accumulate the gradients of both output layers into it and
        also return the gradient with respect to the states.
        """
        n_classes, class_size, n_features = self.token_outputs.shape
        order = np.argsort((targets // class_size).astype(np.uint16), kind="stable")
        class_ids, within_class_ids = np.divmod(
            targets[order].astype(np.intp), class_size
        )
        features = np.ones((len(states), n_features), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        log_probs = np.zeros(len(states), states.dtype)
        grad_states = np.zeros_like(states)
        bounds = np.searchsorted(class_ids, np.arange(n_classes + 1)).tolist()
        for class_id in np.flatnonzero(np.diff(bounds)).tolist():
            rows = slice(bounds[class_id], bounds[class_id + 1])
            class_features = features[rows]
            token_idx = (within_class_ids[rows], np.arange(rows.stop - rows.start))
            layers = (self.class_outputs, class_id), (
                self.token_outputs[class_id],
                token_idx,
            )
            for layer, (weights, target_idx) in enumerate(layers):
                logits = weights @ class_features.T
                logits -= logits.max(axis=0)
                log_probs[rows] += logits[target_idx]
                sum_exp = np.exp(logits, out=logits).sum(axis=0)
                log_probs[rows] -= np.log(sum_exp)
                if gradients:
                    logits *= 1 / sum_exp
                    logits[target_idx] -= 1
                    (gradients[1][class_id] if layer else gradients[0])[:] += (
                        logits @ class_features
                    )
                    grad_states[rows] += logits.T @ weights[:, :-1]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            grad_states.take(inverse_order, axis=0) if gradients else None
        )
