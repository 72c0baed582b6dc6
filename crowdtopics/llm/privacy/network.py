"""A character-level bidirectional LSTM with a linear-chain CRF on top (Lample et al., 2016).

Text windows are batched as a ``(time, window)`` array of symbols, and all other batched arrays also use
the last axis for windows. Tag 0 is outside any span and tag ``k + 1`` is inside a ``KINDS[k]`` span. Since
inference may cover much of a corpus, the network is small and uses the softsign activation,
``x / (1 + |x|)``, at a fifth of the cost of tanh.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from crowdtopics.llm.adam import Weights
from crowdtopics.llm.privacy.patterns import KINDS

OUTSIDE_TAG = 0
N_TAGS = len(KINDS) + 1
# ASCII characters map to their own codes; all others share one. Padding resets the state and is tagged outside.
_NON_ASCII, PADDING = 128, 129
_FORBIDDEN_SCORE = -1e4


def encode_chars(text: str) -> np.ndarray:
    """Encode text as one symbol per code point."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _NON_ASCII
    ).astype(np.uint8)


@dataclass
class Tagger:
    """A BiLSTM-CRF sequence tagger.

    For each direction, ``gates`` projects the character embedding, previous hidden state and a bias term to the
    input, forget and output gates and the cell candidate. ``transitions[a, b]`` scores tag ``b`` after tag ``a``.
    """

    weights: Weights

    @classmethod
    def untrained(cls, embedding_dim: int, width: int, seed: int) -> Tagger:
        """Initialize random weights, giving similar embeddings to characters in the same Unicode category."""
        rng = np.random.default_rng(seed)
        categories = [unicodedata.category(chr(code)) for code in range(_NON_ASCII)] + [
            "Ll",
            "Cc",
        ]
        _, category_ids = np.unique(categories, return_inverse=True)
        noise_std = np.where(np.isin(categories, ["Ll", "Lu", "Nd"]), 0.1, 0.8)
        gates = rng.normal(
            0,
            (embedding_dim + width) ** -0.5,
            (2, 4 * width, embedding_dim + width + 1),
        )
        gates[:, width : 2 * width, -1] = np.linspace(0, 4, width)
        weights = {
            "embedding": rng.normal(
                rng.normal(size=(embedding_dim, len(categories)))[:, category_ids],
                noise_std,
            ),
            "gates": gates,
            "emission": rng.normal(0, width**-0.5, (2, N_TAGS, width + 1)),
            "transitions": 2 * np.eye(N_TAGS) - 2,
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the emission score of each tag at each character, with shape ``(time, tag, window)``."""
        embedding, gates, emission = (
            self.weights[name] for name in ("embedding", "gates", "emission")
        )
        (n_steps, n_windows), embedding_dim, width = (
            symbols.shape,
            len(embedding),
            gates.shape[1] // 4,
        )
        is_text = symbols != PADDING
        mask = np.stack([is_text, is_text[::-1]], axis=1)[:, :, None].astype(
            gates.dtype
        )
        scores = np.zeros((n_steps, N_TAGS, n_windows), gates.dtype)
        scores[:, 1:] = _FORBIDDEN_SCORE * (1 - mask[:, 0])

        inputs = np.zeros((2, gates.shape[2], n_windows), gates.dtype)
        cell = 0
        inputs[:, -1] = 1
        for step in range(n_steps):
            for direction, position in enumerate((step, ~step)):
                embedding.take(
                    symbols[position],
                    axis=1,
                    out=inputs[direction, :embedding_dim],
                    mode="wrap",
                )
            acts = _softsign(gates @ inputs)
            gate_acts = 0.5 * acts[:, : 3 * width]
            gate_acts += 0.5
            i_gate = gate_acts[:, :width]
            f_gate = gate_acts[:, width : 2 * width]
            o_gate = gate_acts[:, 2 * width :]
            prev_cell = cell
            cell = i_gate * acts[:, 3 * width :]
            cell += f_gate * prev_cell
            cell *= mask[step]
            cell_act = _softsign(cell)
            if cache is not None:
                cache.append(
                    (
                        inputs.copy(),
                        acts,
                        i_gate,
                        f_gate,
                        o_gate,
                        prev_cell,
                        cell_act,
                        mask[step],
                    )
                )
            np.multiply(o_gate, cell_act, out=inputs[:, embedding_dim:-1])
            forward_scores, backward_scores = emission @ inputs[:, embedding_dim:]
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window, using Viterbi decoding."""
        transitions = self.weights["transitions"]
        path_scores = emissions.copy()
        for step in range(1, len(path_scores)):
            path_scores[step] += (
                path_scores[step - 1][:, None] + transitions[:, :, None]
            ).max(axis=0)
        # In most windows the best path is OUTSIDE_TAG at every step, so backtracking can be skipped.
        to_outside_scores = path_scores[:-1] + transitions[:, OUTSIDE_TAG, None]
        stays_outside = (
            to_outside_scores[:, OUTSIDE_TAG] == to_outside_scores.max(axis=1)
        ).all(axis=0)
        backtrack_indices = np.flatnonzero(
            ~stays_outside | (path_scores[-1].argmax(axis=0) != OUTSIDE_TAG)
        )

        tags = np.full((len(path_scores), path_scores.shape[2]), OUTSIDE_TAG, np.uint8)
        transition_scores = 0
        for step, scores in reversed(
            list(enumerate(path_scores[:, :, backtrack_indices]))
        ):
            tags[step, backtrack_indices] = step_tags = (
                scores + transition_scores
            ).argmax(axis=0)
            transition_scores = transitions[:, step_tags]
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the negative log-likelihood of the true tags, averaged over windows, and its gradients."""
        cache: list = []
        loss, d_scores, d_transitions = _crf_loss(
            self.emissions(symbols, cache), self.weights["transitions"], tags
        )
        gates = self.weights["gates"]
        emission = self.weights["emission"]
        embedding_dim, n_symbols = self.weights["embedding"].shape
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_gates = np.zeros_like(gates)
        d_emission = np.zeros_like(emission)
        d_emission[:, :, -1] = d_scores.sum(axis=(0, 3))
        d_embedded = np.zeros((embedding_dim, *symbols.shape), gates.dtype)

        d_hidden, d_cell = 0, 0
        for step, (
            inputs,
            acts,
            i_gate,
            f_gate,
            o_gate,
            prev_cell,
            cell_act,
            mask,
        ) in reversed(list(enumerate(cache))):
            d_emission[:, :, :-1] += d_scores[step] @ (o_gate * cell_act).mT
            d_hidden = d_hidden + emission[:, :, :-1].mT @ d_scores[step]
            d_cell = (
                d_cell + d_hidden * o_gate * _softsign_derivative(cell_act)
            ) * mask
            candidate = acts[:, -i_gate.shape[1] :]
            half_d_cell = 0.5 * d_cell
            d_acts = np.concatenate(
                [
                    half_d_cell * candidate,
                    half_d_cell * prev_cell,
                    0.5 * d_hidden * cell_act,
                    d_cell * i_gate,
                ],
                1,
            )
            d_preacts = d_acts * _softsign_derivative(acts)
            d_gates += d_preacts @ inputs.mT
            d_inputs = gates.mT @ d_preacts
            d_embedded[:, step] += d_inputs[0, :embedding_dim]
            d_embedded[:, ~step] += d_inputs[1, :embedding_dim]
            d_hidden = d_inputs[:, embedding_dim:-1]
            d_cell = d_cell * f_gate

        d_embedding = np.array(
            [np.bincount(symbols.ravel(), row.ravel(), n_symbols) for row in d_embedded]
        )
        gradients = {
            "embedding": d_embedding,
            "gates": d_gates,
            "emission": d_emission,
            "transitions": d_transitions,
        }
        return loss / symbols.shape[1], {
            name: gradient / symbols.shape[1] for name, gradient in gradients.items()
        }


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the summed CRF loss and its gradients (expected minus observed counts) by scaled forward-backward."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emit = np.exp(emissions, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    alpha = exp_emit.copy()
    beta = np.ones_like(exp_emit)
    scales = np.empty((len(exp_emit), 1, exp_emit.shape[2]))
    for step in range(len(exp_emit)):
        if step:
            alpha[step] *= exp_trans.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    exp_emit /= scales
    for step in range(len(exp_emit) - 1, 0, -1):
        beta[step - 1] = exp_trans @ (exp_emit[step] * beta[step])

    one_hot_tags = (tags[:, None] == np.arange(N_TAGS)[:, None]).astype(np.float64)
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_trans * (alpha[:-1] @ (exp_emit * beta)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (emissions * one_hot_tags).sum()
        - (transitions * observed_transitions).sum()
    )
    d_emissions = alpha * beta - one_hot_tags
    d_transitions = expected_transitions - observed_transitions
    return (
        loss,
        d_emissions.astype(emissions.dtype),
        d_transitions.astype(emissions.dtype),
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2
