"""Test the language model against reference calculations and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from crowdtopics.llm import queries
from crowdtopics.llm.lm import gru
from crowdtopics.llm.lm.gru import END_SYMBOL, Gru
from crowdtopics.llm.lm.model import (
    LanguageModel,
    ModelSettings,
    TrainingPhase,
    score_documents,
    train_language_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, extract_words
from tests.llm.gradients import assert_gradients_match_finite_differences

SMALL_MODEL_SETTINGS = ModelSettings(
    n_words=20, n_listed=60, n_classes=6, width=6, phases=(TrainingPhase(1, 0.02),)
)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    untrained = Gru.from_counts(np.array([50, 40, 9, 5, 3, 1, 1, 0]), 3, 4, seed=1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in untrained.weights.items()
    }
    return Gru(weights, untrained.class_offsets)


def reference_log_likelihood(network, symbols):
    weights, offsets, state, total = (
        network.weights,
        network.class_offsets,
        np.zeros(3),
        0.0,
    )
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = (
            weights["embedding"][previous] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        update_gate, reset_gate = 1 / (
            1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
        )
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(offsets, symbol, side="right") - 1
        class_scores, symbol_scores = (
            np.exp(weights[name] @ state + weights[f"{name}_bias"])
            for name in ("class", "symbol")
        )
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / symbol_scores[slice(*offsets[class_id:][:2])].sum()
        )
    return total


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(8, size=(7, 3))
    state = rng.uniform(-1, 1, (3, 3))
    assert_gradients_match_finite_differences(
        network.weights,
        lambda: network.loss_and_gradients(symbols[:-1], symbols[1:], state),
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_TOGETHER", 12)
    rng = random.Random(3)
    sequences = [
        [*rng.choices(range(1, 8), k=length), END_SYMBOL]
        for length in (0, 40, 3, 17, 0, 25, 30, 9)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences],
        rel=1e-5,
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[::2], []], ids=["odd", "none"])
def test_counts_and_base_score_match_brute_force(spark, no_broadcast, training):
    counts = Counter(
        token for _, text in training for token in [*extract_words(text), None]
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*extract_words(text), None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )

    model = train_language_model(documents(spark, training), SMALL_MODEL_SETTINGS)
    actual = collect_sorted_rows(
        score_documents(documents(spark, EDGE_CASE_ROWS), model)
    )
    expected.sort(key=lambda row: (row[0] is not None, row))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    assert all(-math.inf < row[5] < 0 for row in actual)
    assert collect_sorted_rows(score_documents(documents(spark, []), model)) == []


def test_scores_are_independent_of_n_listed(spark):
    documents_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)], n_parts=1
    )
    partial_list_scores, full_list_scores = (
        collect_sorted_rows(
            score_documents(documents_df, train_language_model(documents_df, settings)),
            "doc_id",
            "score",
        )
        for settings in (
            ModelSettings(
                n_words=20, n_listed=n_listed, phases=SMALL_MODEL_SETTINGS.phases
            )
            for n_listed in (20, 9999)
        )
    )
    assert partial_list_scores == [pytest.approx(row) for row in full_list_scores]


def test_model_learns_word_order_and_round_trips_through_save_and_load(spark, tmp_path):
    def make_cyclic_text(start, step=1):
        return " ".join(f"w{(start + step * i) % 12}" for i in range(48))

    model = train_language_model(
        documents(spark, [(doc_id, make_cyclic_text(doc_id)) for doc_id in range(400)])
    )
    model.save(str(tmp_path))
    documents_df = documents(
        spark, [(1, make_cyclic_text(5)), (2, make_cyclic_text(5, step=-1))]
    )
    scored_df = score_documents(documents_df, model)
    assert collect_sorted_rows(
        score_documents(documents_df, LanguageModel.load(spark, str(tmp_path)))
    ) == collect_sorted_rows(scored_df)
    (_, base_score, forward_score), (_, reversed_base_score, reversed_score) = (
        collect_sorted_rows(scored_df, "doc_id", "base_score", "score")
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and reversed_score < base_score < 3 * forward_score
    )


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, data_dir):
    held_out = collect_sorted_rows(
        queries.document_likelihoods(spark, data_dir).where("held_out"),
        "base_score",
        "score",
    )
    assert len(held_out) > 100 and sum(
        score > base_score for base_score, score in held_out
    ) > 0.95 * len(held_out)
