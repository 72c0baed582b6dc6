"""Queries that run a streaming job over a saved log and return its output table."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.jobs import enrichment, topics
from crowdtopics.jobs.chain import Pipeline
from crowdtopics.operators.topics.model import TopicModel
from crowdtopics.plans import inputs
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.schemas import STORED_POSTS
from crowdtopics.sources.scratch import scratch_path
from crowdtopics.sources.stores import initialize_store, last_id
from crowdtopics.sources.streams import ReplaySource
from crowdtopics.sources.tables import Table, publish
from crowdtopics.streaming import activity, graph, ingest, profiles
from crowdtopics.streaming.topics import score_posts, train_on_posts


def stream_to_community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingest the stream, attach followers, collect profiles and fit community topics."""
    pipeline = Pipeline(spark, data_dir, scratch_path(spark, "chain"))
    pipeline.run()
    return pipeline.communities()


def enrich_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich a copy of the post store concurrently with ingestion, then again after ingestion ends.

    Enrichment starts after the first batch, and the second is written while it runs.
    Appended posts are returned with a null ``doc_id``.
    """
    store_path = scratch_path(spark, "posts")
    post_store = initialize_store(
        Table(spark, store_path, STORED_POSTS), dataset_path(data_dir, "stored_posts")
    )
    last_existing_id = last_id(post_store, "doc_id")
    is_existing = F.col("doc_id") <= last_existing_id
    futures: list[Future] = []

    def enrich() -> None:
        enrichment.enrich_posts(
            spark, store_path, dataset_path(data_dir, "follower_lists")
        )

    def after_batch(progress: ingest.IngestProgress) -> None:
        if futures:
            futures[0].result()
        else:
            futures.append(executor.submit(enrich))

    with ThreadPoolExecutor(1) as executor:
        ingest.collect_posts(
            inputs.replay_posts_in_arrival_order(spark, data_dir),
            store_path,
            report=after_batch,
            last_doc_id=last_existing_id,
        )
        futures.append(executor.submit(enrich))
    for future in futures:
        future.result()
    return (
        Table(spark, store_path, STORED_POSTS)
        .read()
        .withColumn("doc_id", F.when(is_existing, F.col("doc_id")))
    )


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream so that redelivered posts are stored only once."""
    source = inputs.replay_posts_in_arrival_order(spark, data_dir)
    return ingest.store_deduplicated_posts(source, scratch_path(spark, "posts"))


def stream_attach_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming posts with their author's follower list, leaving only authors without one pending."""
    source = inputs.create_backlog_source(spark, data_dir, "raw_posts")
    follower_lists = load(spark, data_dir, "follower_lists")
    stored_posts = ingest.store_with_followers(
        source, follower_lists, scratch_path(spark, "posts")
    )
    return stored_posts.select("post_id", "userid", "followers")


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest public post to maintain one current profile per user."""
    source = inputs.create_backlog_source(spark, data_dir, "raw_posts")
    stored_profiles = load(spark, data_dir, "profiles")
    current_profiles = profiles.upsert_profiles(
        source, stored_profiles, scratch_path(spark, "profiles")
    )
    return current_profiles.select("userid", "post_id", "status", "hashtags")


def stream_lookup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each new author for a profile lookup on their first post that passes the ingest filters."""
    source = inputs.replay_posts_in_arrival_order(spark, data_dir)
    return profiles.queue_new_authors(
        source, load(spark, data_dir, "profiles"), scratch_path(spark, "queue")
    )


def stream_hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per hashtag and event-time hour, dropping posts more than two hours late."""
    return activity.count_hashtags(
        inputs.replay_posts_in_arrival_order(spark, data_dir),
        scratch_path(spark, "trends"),
    )


def stream_community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per hour for each known community."""
    source = inputs.create_backlog_source(spark, data_dir, "raw_posts")
    return activity.count_community_posts(
        source, inputs.members(spark, data_dir), scratch_path(spark, "activity")
    )


def stream_follower_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the edge table as follower lists arrive. A newer list replaces the user's existing edges."""
    return graph.maintain_edges(
        inputs.create_backlog_source(spark, data_dir, "follower_lists"),
        scratch_path(spark, "edges"),
    )


def stream_community_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update community labels as follower lists arrive, allowing communities to merge and split."""
    source = ReplaySource(load(spark, data_dir, "follower_lists"), "fetched_at")
    return graph.maintain_communities(source, scratch_path(spark, "communities"))


def stream_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming posts with the saved global topic model."""
    _, model_path = _save_global_model(spark, data_dir)
    return score_posts(
        inputs.create_backlog_source(spark, data_dir, "raw_posts"),
        model_path,
        scratch_path(spark, "scored"),
    )


def stream_topic_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global model incrementally on incoming posts and return its top terms after the last batch.

    Each term has its final ``weight``, plus its ``initial_rank`` and ``initial_weight`` in the same topic
    before streaming began. ``n_posts`` is the number of streamed posts used for training.
    """
    initial_model, model_path = _save_global_model(spark, data_dir)
    updated_model = train_on_posts(
        inputs.replay_posts_in_arrival_order(spark, data_dir),
        model_path,
        scratch_path(spark, "model"),
    )
    initial_terms = initial_model.top_terms(spark, len(initial_model.terms)).toDF(
        "topic", "initial_rank", "term", "initial_weight"
    )
    n_posts = (
        F.lit(updated_model.n_documents - initial_model.n_documents)
        .cast("bigint")
        .alias("n_posts")
    )
    comparison = updated_model.top_terms(spark).join(initial_terms, ["topic", "term"])
    return comparison.select(
        "topic", "rank", "term", "weight", "initial_rank", "initial_weight", n_posts
    )


def _save_global_model(spark: SparkSession, data_dir: str) -> tuple[TopicModel, str]:
    corpus = topics.build_status_corpus(load(spark, data_dir, "profiles"))
    model = topics.fit_topics(corpus, load(spark, data_dir, "stop_words"))
    path = scratch_path(spark, "model")
    publish(model.to_frame(spark), path)
    return model, path
