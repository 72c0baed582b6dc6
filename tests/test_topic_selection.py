"""Tests that topic models fitted and scored together match Spark ML and share passes over the data."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from crowdtopics.operators.topics.evaluation import select_topic_count
from crowdtopics.operators.topics.model import (
    build_count_vectors,
    fit_model,
    partition_for_training,
    build_online_lda,
)
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.session import session_settings
from tests.builders import make_dataframe, generate_topic_documents
from tests.helpers import collect_sorted_rows

TERMS = [f"{subject}word{i}" for subject in "abcx" for i in range(20)]


def documents(spark, n_documents):
    rows = [
        (doc_id, tokens)
        for doc_id, (_, tokens) in enumerate(generate_topic_documents(1, n_documents))
    ]
    return make_dataframe(spark, "id bigint, tokens array<string>", rows)


def test_perplexities_match_spark_ml(spark):
    docs_df = documents(spark, 400)
    is_held_out = F.col("id") % 2 == 0
    settings = LdaSettings(n_iterations=3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        selection_df = select_topic_count(
            docs_df, "id", TERMS, is_held_out, settings, (2, 7)
        )
    actual = collect_sorted_rows(selection_df, "n_topics", "log_perplexity")
    vectors_df = build_count_vectors(docs_df, TERMS)
    train_df, held_out_df = (
        partition_for_training(vectors_df.where(condition), "id", 200)
        for condition in (~is_held_out, is_held_out)
    )
    spark_ml_models = {
        n_topics: build_online_lda(replace(settings, n_topics=n_topics)).fit(train_df)
        for n_topics in (2, 7)
    }
    assert actual == [
        (n_topics, pytest.approx(model.logPerplexity(held_out_df), rel=1e-7))
        for n_topics, model in spark_ml_models.items()
    ]


def test_empty_batches_are_skipped_as_in_spark_ml(spark):
    docs_df = documents(spark, 1)
    settings = LdaSettings(n_iterations=8, batch_fraction=0.3)
    expected = (
        build_online_lda(settings)
        .fit(partition_for_training(build_count_vectors(docs_df, TERMS), "id", 1))
        .topicsMatrix()
    )
    assert fit_model(docs_df, "id", TERMS, settings).weights == pytest.approx(
        expected.toArray()
    )


def test_candidate_models_share_training_passes(spark):
    sc = spark.sparkContext
    docs_df = documents(spark, 40)
    settings = LdaSettings(n_iterations=12)

    def count_jobs(*candidates):
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"selection among {candidates}"
        )
        try:
            select_topic_count(
                docs_df, "id", TERMS, F.col("id") % 5 == 0, settings, candidates
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(2, 3) - count_jobs(2) < settings.n_iterations
