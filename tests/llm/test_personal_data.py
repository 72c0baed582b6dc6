"""Tests for PII patterns, tagging and redaction. All addresses, numbers and keys are synthetic."""

import cProfile
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdtopics.llm import queries
from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.privacy.detection import (
    TrainingSettings,
    find_personal_data,
    mask_spans,
    redact_personal_data,
    train_tagger,
)
from crowdtopics.llm.privacy.examples import (
    extract_non_pii_words,
    generate_example,
    generate_synthetic_examples,
)
from crowdtopics.llm.privacy.network import N_TAGS, PADDING, Tagger, encode_chars
from crowdtopics.llm.privacy.patterns import (
    TRIGGER_PATTERN,
    KINDS,
    Span,
    base_spans,
    is_plausible,
    passes_luhn,
)
from crowdtopics.llm.privacy.windows import (
    WINDOW,
    CandidateSpan,
    _predict_candidates,
    split_into_windows,
    reconcile,
    tag_texts,
)
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.llm.gradients import assert_gradients_match_finite_differences

SAMPLE_KEY = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
SAMPLE_VALUES = [
    *(
        "a@b.c",
        "é @ ü.ñ",
        "bob [at] example [dot] com",
        "bob{AT}example(DOT)com",
        "1.2.3.4",
        "::a",
        "fe::",
        "a::b%z",
    ),
    *(
        "a:b:c:d:e:f:ab:cd",
        "a:b:c:d:e:f:1.2.3.4",
        "4111 1111.1111-1111",
        "+1 (2) 3/4-5.6   789",
        "123456789",
        SAMPLE_KEY,
    ),
    *("1" + "a" * 19, "a" * 19 + "1", "sk-" + "=_+/" * 30 + "7" + "x" * 90),
]
LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def extract_digits(value):
    return re.sub(r"\D", "", value)


BASELINE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        generate_synthetic_examples(
            documents(
                spark,
                [*EDGE_CASE_ROWS, *((n, generate_text(n)) for n in range(20, 400))],
            )
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [*"a_@..+- (é0", "@b.c", "1.", "256", "0007.", "4111111111111111", "+1234"]
        )
    )
)
def test_base_spans_match_baseline_patterns(fragments):
    text = "".join(fragments)
    assert base_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_patterns_run_only_on_texts_with_a_digit_or_an_at_sign():
    non_pii_texts = ["", generate_text(1), "٣.٤.٥.٦ ２３ где 😀"]
    with cProfile.Profile() as profile:
        assert not any(map(base_spans, non_pii_texts))
    assert not any("Pattern" in str(call.code) for call in profile.getstats())
    assert all(
        base_spans(".".join(digit * 4)) == [("ip", 0, 7)] for digit in "0123456789"
    )
    assert base_spans("a@b.c") == [("email", 0, 5)]


def test_luhn_checksum_and_long_character_runs():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert (
        base_spans("a" * 300_000 + " @ " + "9" * 300_000 + ".1.1.1 +1" + "(" * 300_000)
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    small_tagger = Tagger(
        {
            name: values.astype(float)
            for name, values in Tagger.untrained(2, 2, seed=1).weights.items()
        }
    )
    symbols = rng.integers(40, 70, (6, 3))
    tags = rng.integers(N_TAGS, size=(6, 3))
    symbols[4:, 0], tags[4:, 0] = PADDING, 0
    assert_gradients_match_finite_differences(
        small_tagger.weights, lambda: small_tagger.loss_and_gradients(symbols, tags)
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(4, N_TAGS, 20))
    transitions = rng.normal(size=(N_TAGS, N_TAGS))
    emissions[:, 0] += np.linspace(0, 6, 20)
    paths = np.array(list(product(range(N_TAGS), repeat=4)))
    scores = (
        emissions[np.arange(4), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (
        Tagger({"transitions": transitions}).best_tags(emissions).T
        == paths[scores.argmax(axis=0)]
    ).all()


def test_tagger_recall_and_precision_on_held_out_examples(tagger):
    examples = [
        generate_example(extract_non_pii_words(generate_text(seed)), Random(seed))
        for seed in range(1000, 2000)
    ]
    predictions = tag_texts(tagger, [text for text, _ in examples])
    n_exact_matches = sum(
        len(set(predicted) & set(expected))
        for predicted, (_, expected) in zip(predictions, examples)
    )
    assert n_exact_matches > 0.88 * sum(
        len(spans) for _, spans in examples
    ) and n_exact_matches > 0.93 * sum(map(len, predictions))


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        f'{generate_text(1)[:offset]} token = "{SAMPLE_KEY}" {generate_text(2)}'
        for offset in range(60, 200)
    ]
    predictions = tag_texts(tagger, texts, window=160, overlap=48)
    assert predictions == [
        [Span("secret", text.index(SAMPLE_KEY), text.index(SAMPLE_KEY) + 40)]
        for text in texts
    ]


@given(
    st.sampled_from(SAMPLE_VALUES) | st.ip_addresses().map(str),
    st.integers(0, 40),
    st.text("aT1@:. -[)é", max_size=2),
)
def test_every_plausible_value_matches_trigger_pattern(value, position, insertion):
    text = (value[:position] + insertion + value[position:])[:50]
    for substring in {
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    }:
        assert TRIGGER_PATTERN.search(substring) or not any(
            is_plausible(kind, substring) for kind in KINDS
        )


def test_inference_runs_only_on_windows_near_a_trigger(tagger, monkeypatch):
    batch_sizes = []
    original_emissions = tagger.emissions
    monkeypatch.setattr(
        tagger,
        "emissions",
        lambda symbols: batch_sizes.append(symbols.shape[1])
        or original_emissions(symbols),
    )
    non_pii_text = f"{generate_text(1, 2000)} on 2020-01-02, at 12:30:45 (see [3]) for $1,999.50 {generate_text(2, 2000)}"
    pii_text = f'{non_pii_text} token = "{SAMPLE_KEY}" {non_pii_text}'
    key_span = Span(
        "secret", pii_text.index(SAMPLE_KEY), pii_text.index(SAMPLE_KEY) + 40
    )
    assert tag_texts(tagger, [non_pii_text, "", pii_text, pii_text]) == [
        [],
        [],
        [key_span],
        [key_span],
    ]
    assert len(non_pii_text) > 10 * WINDOW and sum(batch_sizes) <= 4


@pytest.mark.parametrize("eagerness", [0, 4, 8, 16])
@pytest.mark.parametrize(("window", "overlap"), [(7, 0), (24, 5), (160, 48)])
def test_spans_match_exhaustive_window_tagging(tagger, eagerness, window, overlap):
    # A tagger biased towards PII tags also marks ordinary words, so its spans extend far from any trigger.
    biased_tagger = Tagger(
        {name: values.copy() for name, values in tagger.weights.items()}
    )
    biased_tagger.weights["emission"][0, 1:, -1] += eagerness
    rng = Random(1)
    fragments = [
        *SAMPLE_VALUES,
        *"  \n.-(😀",
        "x" * 200,
        "-" * 200,
        *(generate_text(seed, 40) for seed in range(12)),
    ]
    texts = [
        rng.choice(["", " "]).join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(400)
    ]
    candidates = [[] for _ in texts]
    for text_index, candidate in _predict_candidates(
        biased_tagger,
        encode_chars("".join(texts)),
        split_into_windows(texts, window, overlap),
    ):
        candidates[text_index].append(candidate)
    expected = list(map(reconcile, texts, candidates))
    assert (
        any(expected) and tag_texts(biased_tagger, texts, window, overlap) == expected
    )


def test_reconciles_conflicting_window_predictions():
    text = f"{SAMPLE_KEY} 1234 a@b.org c@d.org"
    candidates = [
        (1, 20, "phone", 9.0),
        (15, 38, "secret", 2.0),
        (41, 45, "card", 5.0),
        (46, 61, "email", 1.0),
    ]
    assert reconcile(text, [CandidateSpan(*candidate) for candidate in candidates]) == [
        *(("secret", 0, 40), ("email", 46, 53), ("email", 54, 61))
    ]


def test_overlapping_spans_are_masked_with_one_placeholder():
    text = "call +4222222222222 now"
    assert [span.kind for span in base_spans(text)] == ["card", "phone"]
    assert mask_spans(text, base_spans(text)) == "call [PHONE] now"


def test_redaction_changes_only_personal_data(spark, tagger):
    pii_text = f'😀 mail ann@example.org or bob [at] example [dot] com of token = "{SAMPLE_KEY}" in 1999 is 4111111111111112'
    masked_text = (
        '😀 mail [EMAIL] or [EMAIL] of token = "[SECRET]" in 1999 is 4111111111111112'
    )
    long_text = f"{generate_text(1, 20_000)} 10.0.0.1"
    documents_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, pii_text), (30, long_text)]
    )
    redacted_df = redact_personal_data(documents_df, tagger)
    assert redacted_df.columns == documents_df.columns
    expected = [
        *EDGE_CASE_ROWS,
        (None, masked_text),
        (30, long_text.replace("10.0.0.1", "[IP]")),
    ]
    assert sort_rows(collect_sorted_rows(redacted_df, "doc_id", "text")) == sort_rows(
        expected
    )
    span_counts = collect_sorted_rows(
        find_personal_data(documents_df, tagger).selectExpr(
            "size(base_spans) AS base", "size(spans) AS all"
        )
    )
    assert Counter(span_counts) == {(0, 0): len(EDGE_CASE_ROWS), (1, 1): 1, (1, 3): 1}
    assert collect_sorted_rows(redact_personal_data(documents(spark, []), tagger)) == []


def test_training_handles_long_malformed_and_empty_input(spark):
    spans = [
        {"kind": "ip", "start": 90, "end": 99},
        None,
        {"kind": "name", "start": 0, "end": 2},
        {"kind": "ip"},
    ]
    labelled_df = make_dataframe(
        spark,
        LABELLED_SCHEMA,
        [(None, None), ("", []), (generate_text(1), None), (generate_text(2), spans)],
    )
    trained_tagger = train_tagger(labelled_df, TrainingSettings(n_steps=2))
    assert all(np.isfinite(values).all() for values in trained_tagger.weights.values())
    assert tag_texts(
        train_tagger(make_dataframe(spark, LABELLED_SCHEMA, [])), [SAMPLE_KEY, ""]
    ) == [[], []]


def test_detects_keys_in_sample_data_without_flagging_clean_documents(spark, data_dir):
    detections_df = queries.personal_data(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    n_keys = 0
    for text, serialized_spans, *counts in collect_sorted_rows(
        detections_df, "text", "spans", "n_email", "n_ip", "n_card", "n_phone"
    ):
        key_spans = [
            ("secret", *match.span()) for match in re.finditer("[0-9A-Fa-f]{40}", text)
        ]
        assert {
            ":".join(map(str, span)) for span in base_spans(text) + key_spans
        } <= set(serialized_spans.split(","))
        assert sum(counts) == len(base_spans(text)) and (
            not serialized_spans or base_spans(text) or key_spans
        )
        n_keys += len(key_spans)
    assert n_keys > 5
