"""Tests for topic models against reference implementations, Spark ML and labeled synthetic documents."""

import math
import pickle
import subprocess
import sys
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.sql import functions as F

from crowdtopics.operators.terms import TextRules, remove_stop_words, vocabulary
from crowdtopics.operators.topics import drift, variational
from crowdtopics.operators.topics.grouped import fit_per_group
from crowdtopics.operators.topics.model import (
    TopicModel,
    build_count_vectors,
    fit_model,
    build_online_lda,
)
from crowdtopics.operators.topics.variational import (
    Corpus,
    LdaSettings,
    compute_affinities,
    exp_digamma,
    infer,
)
from crowdtopics.sources.schemas import STOP_WORDS
from tests import brute_force
from tests.builders import make_dataframe, generate_topic_documents
from tests.helpers import collect_sorted_rows

DOCUMENTS_SCHEMA = "id bigint, subject string, tokens array<string>"
TERMS = [f"{subject}word{i}" for subject in "abcx" for i in range(20)]


def documents(spark, docs):
    return make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    )


def compute_topic_purity(model, held_out_df):
    """Return the fraction of documents whose subject is the most common one for their dominant topic."""
    topic_subject_counts = Counter(
        collect_sorted_rows(model.with_mixtures(held_out_df), "topic", "subject")
    )
    max_count_by_topic = {
        topic: n for (topic, _), n in reversed(topic_subject_counts.most_common())
    }
    return sum(max_count_by_topic.values()) / topic_subject_counts.total()


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        documents(spark, generate_topic_documents(1, 600)), "id", TERMS, LdaSettings()
    )


def test_exp_digamma():
    values = [0.01, 0.1, 0.5, 1, 2.5, 40, 1e6]
    expected = [math.exp(brute_force.digamma(value)) for value in values]
    assert exp_digamma(np.array(values)) == pytest.approx(expected, rel=1e-5)


def test_mixtures_match_reference_inference(spark, model):
    docs = [
        *generate_topic_documents(2, 8),
        ("a", ["aword1"]),
        ("a", TERMS[:20] * 300 + ["bword1"]),
    ]
    for doc_id, mixture in collect_sorted_rows(
        model.with_mixtures(documents(spark, docs)), "id", "mixture"
    ):
        term_counts = Counter(map(TERMS.index, docs[doc_id][1]))
        assert mixture == pytest.approx(
            brute_force.infer_topic_mixture(term_counts, model.weights.tolist()),
            abs=0.02,
        )


def test_mixtures_match_spark_ml(spark):
    docs_df = documents(spark, generate_topic_documents(3, 200))
    vectors_df = build_count_vectors(docs_df, TERMS)
    spark_ml_model = build_online_lda(LdaSettings(n_topics=3, learning_offset=1.0)).fit(
        vectors_df
    )
    expected = [
        row.topicDistribution.toArray()
        for row in spark_ml_model.transform(vectors_df).orderBy("id").collect()
    ]
    actual_df = TopicModel(
        TERMS, spark_ml_model.topicsMatrix().toArray(), 200
    ).with_mixtures(docs_df)
    assert np.array(
        [mixture for _, mixture in collect_sorted_rows(actual_df, "id", "mixture")]
    ) == pytest.approx(np.array(expected), abs=0.02)


def test_inference_stays_finite_with_hundreds_of_topics():
    weights = np.full((50, 400), 1 / 400)
    weights[np.arange(49), np.arange(49)] = 1e9
    mixtures = infer(
        Corpus(np.array([2, 0, 1]), np.array([3, 7, 49]), np.array([5, 1, 2])),
        compute_affinities(weights),
    )
    assert np.isfinite(mixtures).all()
    assert mixtures[0].argmax() == 3


def test_inference_converges_or_raises_at_iteration_limit(monkeypatch):
    corpus = Corpus(np.array([2]), np.array([0, 1]), np.array([6000, 4000]))
    affinity = np.array([[51, 49], [49, 51]])
    (mixture,) = infer(corpus, affinity / 100)
    assert mixture[0] / mixture.sum() > 0.99
    monkeypatch.setattr(variational, "_SWEEPS_BEFORE_GIVING_UP", 100)
    with pytest.raises(ArithmeticError, match="did not settle in 100 sweeps"):
        infer(corpus, affinity / 100)


def test_scoring_plan_has_no_python_udfs(spark, model, capsys):
    model.with_mixtures(
        documents(spark, generate_topic_documents(2, 8)).repartition(2)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "UDF" in plan and "Python" not in plan and "Arrow" not in plan


def test_seeded_model_is_independent_of_default_parallelism(spark, monkeypatch):
    docs_df = documents(spark, generate_topic_documents(1, 4500))
    fitted_weights = []
    for n_cores in (4, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        fitted_weights.append(
            fit_model(docs_df, "id", TERMS, LdaSettings(n_iterations=4)).weights
        )
    assert fitted_weights[0] == pytest.approx(fitted_weights[1])


def test_model_has_high_purity_on_held_out_documents(spark, model):
    assert (
        compute_topic_purity(model, documents(spark, generate_topic_documents(4, 300)))
        > 0.95
    )


def test_model_depends_on_seed_but_not_partitioning(spark, model):
    repartitioned_df = documents(spark, generate_topic_documents(1, 600)).repartition(5)
    assert fit_model(
        repartitioned_df, "id", TERMS, LdaSettings()
    ).weights == pytest.approx(model.weights)
    assert fit_model(
        repartitioned_df, "id", TERMS, LdaSettings(seed=2)
    ).weights != pytest.approx(model.weights)


def test_document_without_known_terms_has_no_mixture(spark, model):
    scored_df = model.with_mixtures(documents(spark, [("a", []), ("a", ["unknown"])]))
    assert (
        collect_sorted_rows(scored_df, "n_terms", "mixture", "topic")
        == [(0, None, None)] * 2
    )


def test_model_round_trips_through_dataframe(spark, model):
    loaded_model = TopicModel.from_frame(model.to_frame(spark).repartition(3))
    assert (loaded_model.terms, loaded_model.n_documents) == (TERMS, 600)
    assert (loaded_model.weights == model.weights).all()


def test_incremental_training_counts_each_token_once_and_applies_half_life_decay(
    spark, model
):
    docs = generate_topic_documents(5, 200)
    new_docs_df = documents(spark, [*docs, ("a", ["unknown"])])
    term_counts = Counter(token for _, tokens in docs for token in tokens)
    updated_model = model.trained_further(new_docs_df)
    assert updated_model.n_documents == 800
    assert (updated_model.weights - model.weights).sum(axis=1) == pytest.approx(
        [term_counts[term] for term in TERMS]
    )
    decayed_model = model.trained_further(new_docs_df.repartition(3), half_life=200)
    assert updated_model.weights - decayed_model.weights == pytest.approx(
        (model.weights - 0.1) / 2, abs=1e-3
    )


def test_incremental_training_improves_undertrained_model(spark):
    initial_model = fit_model(
        documents(spark, generate_topic_documents(6, 3)),
        "id",
        TERMS,
        LdaSettings(n_iterations=1),
    )
    updated_model = initial_model
    for seed in range(7, 11):
        updated_model = updated_model.trained_further(
            documents(spark, generate_topic_documents(seed, 150))
        )
    held_out_df = documents(spark, generate_topic_documents(11, 300))
    assert compute_topic_purity(updated_model, held_out_df) > max(
        0.95, compute_topic_purity(initial_model, held_out_df)
    )


def fit_groups(spark, groups, n_partitions=1, **options):
    rows = [(group, tokens) for group, docs in groups.items() for _, tokens in docs]
    docs = make_dataframe(
        spark,
        "id bigint, team int, tokens array<string>",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    docs = docs.repartition(n_partitions)
    vocabularies_df = vocabulary(
        docs,
        make_dataframe(spark, STOP_WORDS, []),
        TextRules("global", 70, 1),
        ["team"],
    )
    return {
        row.team: row
        for row in fit_per_group(
            docs, vocabularies_df, "team", "id", **options
        ).collect()
    }


def test_each_group_learns_its_own_subjects(spark):
    groups = {
        1: generate_topic_documents(1, 300, "ab"),
        2: generate_topic_documents(2, 300, "cd"),
        3: [("e", ["only"])],
        4: [("f", [])],
    }
    models = fit_groups(spark, groups, settings=LdaSettings(n_topics=2))
    assert {group: row.vocabulary_size for group, row in models.items()} == {
        1: 60,
        2: 60,
        3: 1,
    }
    for group, subjects in {1: ["a", "b"], 2: ["c", "d"], 3: ["o", "o"]}.items():
        topics = models[group].topics
        assert (
            sorted("".join({term[0] for term in topic.terms}) for topic in topics)
            == subjects
        )
        assert all(
            topic.weights == sorted(topic.weights, reverse=True) for topic in topics
        )
        assert sum(topic.share for topic in topics) == pytest.approx(1)


def test_group_split_across_tasks_matches_single_task_model(spark):
    groups = {
        1: generate_topic_documents(1, 300),
        2: generate_topic_documents(2, 150),
        3: generate_topic_documents(3, 5),
    }
    settings = LdaSettings(n_iterations=7)
    single_task_models = fit_groups(spark, groups, settings=settings)
    multi_task_models = fit_groups(
        spark, groups, n_partitions=5, settings=settings, block_tokens=2000
    )
    for group in groups:
        for actual, expected in zip(
            multi_task_models[group].topics,
            single_task_models[group].topics,
            strict=True,
        ):
            assert actual.terms == expected.terms
            assert actual.weights == pytest.approx(expected.weights, rel=1e-6)


def test_split_group_handles_blocks_without_vocabulary_terms(spark):
    groups = {1: [("a", TERMS[:70] * 2), *(("a", [f"rare{i}"]) for i in range(40))]}
    models = fit_groups(
        spark, groups, settings=LdaSettings(n_iterations=2), block_tokens=100
    )
    assert {term for topic in models[1].topics for term in topic.terms} <= set(
        TERMS[:70]
    )
    assert sum(topic.share for topic in models[1].topics) == pytest.approx(1)


def test_serialized_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['crowdtopics'] = None; print(pickle.load(sys.stdin.buffer)(1))"
    payload = cloudpickle.dumps(LdaSettings().step_size, pickle.HIGHEST_PROTOCOL)
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, cwd=tmp_path
    )
    assert float(result.stdout) == pytest.approx(1025**-0.51)


def test_removes_stop_words_without_broadcast(spark, no_broadcast):
    docs_df = documents(
        spark, [("a", ["stop", "keep", "stop", "keep"]), ("b", ["free"]), ("c", [])]
    )
    cleaned_df = remove_stop_words(
        docs_df, make_dataframe(spark, "term string", [("stop",), ("unused",)]), "id"
    )
    assert collect_sorted_rows(cleaned_df, "id", "terms") == [
        (0, ["keep", "keep"]),
        (1, ["free"]),
        (2, []),
    ]


def test_drift_classifies_topic_transitions(spark):
    topics_by_day = {
        date(2024, 3, 4): ["abcd", "efgh", "ijkl", "mnop", "mnqr"],
        date(2024, 3, 6): ["abcd", "ef", "gh", "wxyz", "mnop"],
    }
    rows = [
        (day, topic, list(terms), [0.1] * len(terms), 0.2)
        for day, topics in topics_by_day.items()
        for topic, terms in enumerate(topics)
    ]
    topics = make_dataframe(
        spark,
        "day date, topic int, terms array<string>, weights array<double>, share double",
        rows,
    )
    matched_df = drift.match_across_days(topics).withColumn(
        "similarity", F.round("similarity", 2)
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            matched_df, "day", "topic", "origin", "previous_topic", "similarity", "fate"
        )
    ] == [
        ("initial", None, None, "continues"),
        ("initial", None, None, "splits"),
        ("initial", None, None, "fades"),
        ("initial", None, None, "continues"),
        ("initial", None, None, "merges"),
        ("persisted", 0, 1.0, None),
        ("split", 1, 0.71, None),
        ("split", 1, 0.71, None),
        ("appeared", None, None, None),
        ("persisted", 3, 1.0, None),
    ]


def test_drift_distinguishes_topics_differing_only_in_long_tail_terms(spark):
    top_terms = [f"common{i}" for i in range(50)]
    rows = [
        (
            date(2024, 3, day),
            0,
            [*top_terms, *(f"day{day}term{i}" for i in range(150))],
            [0.005] * 200,
            1.0,
        )
        for day in (4, 5)
    ]
    topics = make_dataframe(
        spark,
        "day date, topic int, terms array<string>, weights array<double>, share double",
        rows,
    )
    assert collect_sorted_rows(drift.match_across_days(topics), "origin") == [
        ("appeared",),
        ("initial",),
    ]
    assert collect_sorted_rows(drift.match_across_days(topics, 0.2), "similarity") == [
        (None,),
        (pytest.approx(0.25),),
    ]
