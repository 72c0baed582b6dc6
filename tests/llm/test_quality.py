"""Test quality metrics against brute force, the label model against known accuracies, and verdicts against labels."""

import random
import re
from collections import Counter

import pytest

from crowdtopics.llm import queries
from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.quality.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from crowdtopics.llm.quality.measures import with_metrics
from crowdtopics.llm.quality.rules import assess_quality, drop_low_quality
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "ab",
        "😀",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    half_repeated = " ".join([*map(str, range(30)), *["x"] * 30])
    rows = [
        *EDGE_CASE_ROWS,
        (11, half_repeated),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(20, 200)),
    ]
    verdicts_df = assess_quality(documents(spark, rows)).verdicts
    expected = [
        (doc_id, *brute_force_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert sort_rows(
        collect_sorted_rows(verdicts_df, "doc_id", *BASE_COLUMNS)
    ) == sort_rows(expected)
    assert verdicts_df.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    with_metrics(
        read_corpus_table(spark, data_dir, "documents").select("text")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 2
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.9]
    pattern_counts = Counter()
    for true_label in rng.choices([GOOD, BAD], [0.7, 0.3], k=50_000):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.7 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.015
    )


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    # Deliberately low-quality texts.
    low_quality_texts = [
        generate_text(1).replace(" ", "$$$ "),
        generate_text(2).upper().replace(" ", "!! "),
        " | ".join(map(hex, range(80))),
    ]
    duplicate_line_text = "\nOh.\n".join(
        generate_text(seed, 30).replace("\n", " ") for seed in range(8)
    )
    docs_df = documents(
        spark,
        [
            *enumerate([*low_quality_texts, duplicate_line_text]),
            *((seed, generate_text(seed)) for seed in range(10, 40)),
        ],
    )
    flagged_df = assess_quality(docs_df).verdicts.where("array_contains(votes, -1)")
    verdicts = collect_sorted_rows(flagged_df, "doc_id", "base_failed", "kept")
    assert verdicts == [
        (0, False, False),
        (1, False, False),
        (2, False, False),
        (3, False, True),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_drop_low_quality_preserves_clean_rows(spark, rows):
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        row for row in rows if not brute_force_quality_metrics(row[1] or "")[-1]
    ]
    assert sort_rows(collect_sorted_rows(filtered_df, "doc_id", "text")) == sort_rows(
        expected
    )


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    )
