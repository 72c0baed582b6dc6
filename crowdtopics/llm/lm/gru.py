"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Probabilities factor as P(class) * P(symbol | class), so a prediction costs about twice the square root of
the vocabulary size. Documents are packed into parallel sequences (lanes), as ``(time, lane)`` arrays of
symbols. ``END_SYMBOL`` terminates a document and resets the hidden state, so documents stay independent.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from crowdtopics.llm.adam import Weights
from crowdtopics.llm.arrays import lengths_to_offsets, concat_ranges

END_SYMBOL = 0
_MAX_LANES = 512
_SCORED_TOGETHER = 32_768
# Small inputs use fewer lanes so that they still produce about this many gradient updates.
_TARGET_UPDATES = 150


@dataclass
class Gru:
    """GRU weights and softmax class offsets. Each class is a contiguous range of symbols."""

    weights: Weights
    class_offsets: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, width: int, n_classes: int, seed: int
    ) -> Gru:
        """Initialize an untrained network that predicts the smoothed unigram distribution.

        Classes are balanced by the sum of square-root counts, which keeps classes of frequent symbols small.
        """
        counts = counts + 1.0
        cumulative_mass = np.cumulative_sum(np.sqrt(counts), include_initial=True)
        offsets = np.unique(
            np.searchsorted(
                cumulative_mass, np.linspace(0, cumulative_mass[-1], n_classes + 1)
            )
        )
        class_counts = np.add.reduceat(counts, offsets[:-1])
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), width)),
            "input": rng.normal(0, width**-0.5, (3, width, width)),
            "recurrent": rng.normal(0, 0.5 * width**-0.5, (3, width, width)),
            # Spread the update gate biases so that initial timescales range from one word to a few dozen.
            "gate_bias": np.stack(
                [np.linspace(0.5, -2, width), np.zeros(width), np.zeros(width)]
            )[:, None],
            "class": np.zeros((len(class_counts), width)),
            "class_bias": np.log(class_counts / counts.sum()),
            "symbol": np.zeros((len(counts), width)),
            "symbol_bias": np.log(counts / np.repeat(class_counts, np.diff(offsets))),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            offsets,
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, carrying the hidden state across windows."""
        doc_lanes, doc_starts, (n_steps, n_lanes) = _assign_lanes(lengths)
        flat_indices = concat_ranges(doc_starts, lengths) * n_lanes + np.repeat(
            doc_lanes, lengths
        )
        packed = np.full((n_steps + 1, n_lanes), END_SYMBOL, symbols.dtype)
        packed[1:].ravel()[flat_indices] = symbols

        log_probs = np.empty((n_steps, n_lanes), np.float32)
        state = self.blank_state(n_lanes)
        window = _SCORED_TOGETHER // n_lanes
        for start in range(0, n_steps, window):
            chunk = packed[start : start + window + 1]
            states = self._advance(chunk[:-1], state)
            log_probs[start : start + window], _ = self._predict(states, chunk[1:])
            state = states[-1]
        return np.add.reduceat(
            log_probs.ravel()[flat_indices],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )

    def window_gradients(self, symbols: np.ndarray, window: int) -> Iterator[Weights]:
        """Yield gradients for each window of concatenated documents, using truncated backpropagation through time.

        The hidden state carries across windows, but gradients do not. The caller updates the weights between
        windows. The last lane is padded by wrapping around to the first symbols.
        """
        n_lanes = min(len(symbols) // (window * _TARGET_UPDATES) + 1, _MAX_LANES)
        targets = np.resize(symbols, (n_lanes, -(-len(symbols) // n_lanes))).T
        inputs = np.resize(np.roll(symbols, 1), targets.T.shape).T
        state = self.blank_state(n_lanes)
        for t in range(0, len(targets), window):
            _, gradients, state = self.loss_and_gradients(
                inputs[t : t + window], targets[t : t + window], state
            )
            yield gradients

    def blank_state(self, n_lanes: int) -> np.ndarray:
        """Return the all-zero hidden state used at the start of a document."""
        return np.zeros(
            (n_lanes, self.weights["class"].shape[1]), self.weights["class"].dtype
        )

    def loss_and_gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return the mean negative log-likelihood, its gradients and the final hidden state for one window."""
        weights, cache = self.weights, []
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        states = self._advance(inputs, state, cache)
        log_probs, d_states = self._predict(states, targets, gradients)

        d_input_proj = np.empty((3, *states.shape), states.dtype)
        d_prev_state = 0
        recurrent_transposed = np.ascontiguousarray(weights["recurrent"].mT)
        for step, (prev_state, update, reset, gated_hidden, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_states[step] + d_prev_state
            d_hidden_proj = d_input_proj[:, step]
            d_candidate = d_state * update
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_prev_state = d_state - d_candidate
            np.multiply(
                2 * d_prev_state, states[step] - prev_state, out=d_hidden_proj[0]
            )
            np.multiply(d_candidate_preact, reset, out=d_hidden_proj[2])
            np.multiply(
                2 * gated_hidden,
                d_candidate_preact - d_hidden_proj[2],
                out=d_hidden_proj[1],
            )
            gradients["recurrent"] += prev_state.T @ d_hidden_proj
            for gate_contribution in d_hidden_proj @ recurrent_transposed:
                d_prev_state += gate_contribution
            d_prev_state[inputs[step] == END_SYMBOL] = 0
            # Reuse this view for the input projection's gradient: the candidate's input bypasses the reset gate.
            d_hidden_proj[2] = d_candidate_preact

        # Aggregate by symbol first, so that the matrix multiplications run once per symbol instead of per token.
        inputs = inputs.ravel().astype(np.min_scalar_type(len(weights["embedding"])))
        order = np.argsort(inputs, kind="stable")
        symbol_counts = np.bincount(inputs)
        unique_symbols = np.flatnonzero(symbol_counts)
        group_starts = lengths_to_offsets(symbol_counts)[unique_symbols]
        d_by_gate = d_input_proj.reshape(3, len(inputs), -1)
        d_proj_table = np.stack(
            [
                np.add.reduceat(d_gate.take(order, axis=0), group_starts)
                for d_gate in d_by_gate
            ]
        )
        gradients["input"] += weights["embedding"][unique_symbols].T @ d_proj_table
        gradients["gate_bias"] += d_proj_table.sum(axis=1, keepdims=True)
        gradients["embedding"][unique_symbols] = (
            d_proj_table @ weights["input"].mT
        ).sum(axis=0)
        return (
            -log_probs.mean(),
            {name: gradient / len(inputs) for name, gradient in gradients.items()},
            states[-1],
        )

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state after each input.

        Gates use ``(1 + tanh x) / 2``, which equals ``sigmoid(2x)``.
        """
        weights = self.weights
        proj_table = weights["embedding"] @ weights["input"] + weights["gate_bias"]
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for symbols, is_doc_start, next_state in zip(
            inputs, inputs == END_SYMBOL, states
        ):
            prev_state = state.copy()
            prev_state[is_doc_start] = 0
            input_proj = proj_table.take(symbols, axis=1)
            hidden_proj = prev_state @ weights["recurrent"]
            # Compute the gates and candidate in place in input_proj to reduce memory traffic.
            gates, (update, reset, candidate) = input_proj[:2], input_proj
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            gated_hidden = reset * hidden_proj[2]
            candidate += gated_hidden
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, prev_state, out=next_state)
            state *= update
            state += prev_state
            if cache is not None:
                cache.append((prev_state, update, reset, gated_hidden, candidate))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, when training, the state gradients of their negative sum."""
        class_sizes = np.diff(self.class_offsets)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        ).take(targets.ravel())
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order).astype(np.intp)
        symbols = targets.ravel().take(order)
        rows = states.reshape(len(order), -1).take(order, axis=0)

        log_probs, d_rows = self._choose("class", slice(None), rows, classes, gradients)
        bounds = np.searchsorted(classes, np.arange(len(class_sizes) + 1)).tolist()
        for (start, end), (low, high) in zip(
            pairwise(bounds), pairwise(self.class_offsets.tolist())
        ):
            labels = symbols[start:end] - low
            cond_log_probs, d_class_rows = self._choose(
                "symbol", slice(low, high), rows[start:end], labels, gradients
            )
            log_probs[start:end] += cond_log_probs
            if gradients is not None:
                d_rows[start:end] += d_class_rows

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = (
            None
            if gradients is None
            else d_rows.take(inverse_order, axis=0).reshape(states.shape)
        )
        return log_probs.take(inverse_order).reshape(targets.shape), d_states

    def _choose(
        self,
        layer: str,
        output_slice: slice,
        rows: np.ndarray,
        chosen: np.ndarray | int,
        gradients: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each row's log-softmax at its ``chosen`` index and, when training, the gradients for ``rows``."""
        layer_weights = self.weights[layer][output_slice]
        target_indices = chosen * len(rows) + np.arange(len(rows))
        logits = layer_weights @ rows.T
        logits += self.weights[f"{layer}_bias"][output_slice, None]
        logits -= logits.max(axis=0)
        log_probs = logits.take(target_indices)
        probs = np.exp(logits, out=logits)
        normalizer = probs.sum(axis=0)
        log_probs -= np.log(normalizer)
        if gradients is None:
            return log_probs, None
        probs *= 1 / normalizer
        probs.ravel()[target_indices] -= 1
        gradients[layer][output_slice] += probs @ rows
        gradients[f"{layer}_bias"][output_slice] += probs.sum(axis=1)
        return log_probs, probs.T @ layer_weights


def _assign_lanes(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Return each document's lane and start step, and the packed shape. Packing longest first balances the lanes."""
    n_lanes = min(lengths.sum() // lengths.max(), _MAX_LANES)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    doc_lanes = np.empty(len(lengths), np.int64)
    doc_starts = np.empty(len(lengths), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        doc_starts[doc_index], doc_lanes[doc_index] = lane_end, shortest_lane = (
            lane_heap[0]
        )
        heapq.heapreplace(
            lane_heap, (lane_end + int(lengths[doc_index]), shortest_lane)
        )
    return doc_lanes, doc_starts, (max(lane_heap)[0], n_lanes)
