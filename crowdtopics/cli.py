"""Detect communities in a follower network and model each community's topics."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdtopics.jobs import communities, enrichment, loading, topics
from crowdtopics.jobs.chain import STAGES, Pipeline
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.terms import (
    COMMUNITY_TEXT_RULES,
    GLOBAL_TEXT_RULES,
    TextRules,
)
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.plans.catalog import get_named_queries
from crowdtopics.session import build_session
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import read_message_folder, read_table
from crowdtopics.sources.scratch import scratch_scope
from crowdtopics.sources.stop_words import read_stop_words
from crowdtopics.sources.stores import initialize_store
from crowdtopics.sources.streams import LIVE_INTERVAL, FolderSource
from crowdtopics.sources.tables import ConcurrentWriteError, Table, publish
from crowdtopics.streaming import activity, graph, ingest, profiles
from crowdtopics.streaming.topics import score_posts, train_on_posts

Handler = Callable[[SparkSession, Namespace], Any]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {"help": "folder where the stream's files arrive"},
    "log": {"help": "saved log, as Parquet"},
    "posts": {"help": "post store"},
    "profiles": {"help": "profile store"},
    "follower_lists": {"help": "logged answers of the follower service"},
    "user_lookups": {"help": "logged answers of the user service"},
    "members": {"help": "table of (userid, community)"},
    "corpus": {"help": "texts to learn from; see --kind"},
    "model": {"help": "saved topic model"},
    "table": {"help": "table that a job wrote"},
    "target": {"help": "where to write"},
    "quarantine": {"help": "where to write the lines that are not posts"},
    "data_dir": {"help": "dataset folder with one <name>.parquet per input"},
    "name": {
        "help": "query to run; see the command 'queries'",
        "choices": get_named_queries(),
        "metavar": "name",
    },
    "--interval": {
        "help": "time between batches (default: %(default)s)",
        "default": LIVE_INTERVAL,
    },
    "--format": {
        "help": "of the files (default: %(default)s)",
        "choices": ("parquet", "json"),
        "default": "parquet",
    },
    "--once": {
        "help": "process the files that are there, then end",
        "action": "store_true",
    },
    "--limit": {
        "help": "posts to collect; 0 for no end",
        "type": int,
        "default": ingest.POST_LIMIT,
    },
    "--initial": {"help": "Parquet table to start the store from, if it is new"},
    "--days": {
        "help": "load only these UTC dates",
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
    },
    "--threshold": {
        "help": "least similarity of a strong link",
        "type": float,
        "default": DEFAULT_THRESHOLD,
    },
    "--lists": {
        "help": "one row per community instead of one per member",
        "action": "store_true",
    },
    "--rows": {
        "help": "one row per member and per term, for communities of any size",
        "action": "store_true",
    },
    "--lines": {
        "help": "the files are plain text with one JSON document per line",
        "action": "store_true",
    },
    "--stop-words": {
        "help": "table of (list_name, word); default: built-in English lists"
    },
    "--stop-word-file": {"help": "text file with one base stop word per line"},
    "--keep-leading-block": {
        "help": "also use the text before the first blank line",
        "action": "store_true",
    },
    "--topics": {
        "help": "topics per model",
        "type": int,
        "default": LdaSettings.n_topics,
    },
    "--seed": {
        "help": "seed of the topic models",
        "type": int,
        "default": LdaSettings.seed,
    },
    "--kind": {
        "help": "a profile store, a message table, or a folder of <board>/<file> (default: %(default)s)",
        "choices": ("profiles", "messages", "files"),
        "default": "profiles",
    },
    "--mixtures": {
        "help": "also publish every document's topic shares",
        "action": "store_true",
    },
    "--stages": {
        "help": "run only these stages",
        "choices": STAGES,
        "nargs": "+",
        "default": tuple(STAGES),
    },
    "--half-life": {
        "help": "posts after which older ones count half",
        "type": float,
        "default": float("inf"),
    },
    "--output": {"help": "publish the result here instead of showing its first rows"},
}
_STREAM = ("--format", "--interval", "--once")
_MODEL = ("--keep-leading-block", "--topics", "--seed")
_TOPICS = ("--stop-words", "--stop-word-file", *_MODEL)
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its JSON report or the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crowdtopics").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        with scratch_scope(spark):
            result = _COMMANDS[args.command][0](spark, args)
            if isinstance(result, DataFrame):
                result.show(truncate=60)
            else:
                print(json.dumps(result))
    except (schemas.SchemaError, ConcurrentWriteError, FileNotFoundError) as error:
        raise SystemExit(f"crowdtopics: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crowdtopics", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _source(
    spark: SparkSession, args: Namespace, schema: StructType = schemas.RAW_POSTS
) -> FolderSource:
    source = FolderSource(
        spark,
        args.source,
        schema,
        None if args.once else args.interval,
        file_format=args.format,
    )
    source.check_schema()
    return source


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_stop_words(spark, args.stop_words, args.stop_word_file)


def _build_model_options(args: Namespace, rules: TextRules) -> dict[str, Any]:
    return {
        "rules": replace(rules, drop_leading_block=not args.keep_leading_block),
        "settings": LdaSettings(n_topics=args.topics, seed=args.seed),
    }


@_register_command(
    "chain", "data_dir", "target", "--stages", "--threshold", "--rows", *_MODEL
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> dict:
    """Ingest, attach followers, collect profiles, then find communities and their topics."""
    options = _build_model_options(args, COMMUNITY_TEXT_RULES)
    return Pipeline(
        spark, args.data_dir, args.target, args.threshold, as_rows=args.rows, **options
    ).run(args.stages)


@_register_command("ingest", "source", "posts", "--limit", "--initial", *_STREAM)
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest English posts with hashtags from a stream into the post store, up to a limit."""
    source = _source(spark, args)
    initialize_store(Table(spark, args.posts, schemas.STORED_POSTS), args.initial)
    return ingest.collect_posts(source, args.posts, args.limit or None)


@_register_command("archive", "source", "target", *_STREAM)
def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive English posts with hashtags from a stream until stopped."""
    return ingest.archive_posts(_source(spark, args), args.target)


@_register_command("ingest-feed", "source", "target", "quarantine", "--lines", *_STREAM)
def _ingest_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a stream of JSON lines and quarantine invalid records."""
    if args.lines:
        args.format = "text"
    source = _source(
        spark, args, schemas.WIRE_LINES if args.lines else schemas.FEED_LINES
    )
    return ingest.ingest_feed(source, args.target, args.quarantine)


@_register_command("backfill", "log", "target", "--days")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill posts from a saved delivery log, partitioned by day."""
    return loading.backfill_posts(spark, args.log, args.target, args.days)


@_register_command("enrich", "posts", "follower_lists", "--initial")
def _enrich(spark: SparkSession, args: Namespace) -> dict:
    """Clean the post store and fill in missing follower lists."""
    return enrichment.enrich_posts(spark, args.posts, args.follower_lists, args.initial)


@_register_command("collect-profiles", "posts", "profiles", "user_lookups", "--initial")
def _collect_profiles(spark: SparkSession, args: Namespace) -> dict:
    """Add missing profiles for authors and followers."""
    return enrichment.collect_profiles(
        spark, args.posts, args.profiles, args.user_lookups, args.initial
    )


@_register_command("refresh-profiles", "profiles", "user_lookups", "--initial")
def _refresh_profiles(spark: SparkSession, args: Namespace) -> dict:
    """Merge lookups into the profile store, leaving one row per public user."""
    return enrichment.refresh_profiles(
        spark, args.profiles, args.user_lookups, args.initial
    )


@_register_command("purge-protected", "posts", "profiles", "user_lookups")
def _purge_protected(spark: SparkSession, args: Namespace) -> dict:
    """Purge users whose accounts are now protected from both stores."""
    return enrichment.purge_protected(
        spark, args.posts, args.profiles, args.user_lookups
    )


@_register_command("audit", "posts", "profiles")
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count incomplete, malformed and unusable rows in both stores."""
    return enrichment.audit_stores(spark, args.posts, args.profiles)


@_register_command("convert-posts", "posts", "target")
def _convert_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the post store with typed array columns."""
    return loading.convert_posts(spark, args.posts, args.target)


@_register_command("export-profiles", "profiles", "target")
def _export_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the profile store as JSON lines."""
    return loading.export_profiles(spark, args.profiles, args.target)


@_register_command("edges", "posts", "target")
def _edges(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the follower-to-author edges."""
    return communities.publish_edges(spark, args.posts, args.target)


@_register_command("communities", "posts", "target", "--threshold", "--lists")
def _publish_communities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the communities of the follower graph."""
    job = communities.publish_communities if args.lists else communities.publish_members
    return job(spark, args.posts, args.target, args.threshold)


@_register_command(
    "community-topics", "posts", "profiles", "target", "--threshold", "--rows", *_TOPICS
)
def _publish_community_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each community with its members and topics."""
    options = _build_model_options(args, COMMUNITY_TEXT_RULES) | {"as_rows": args.rows}
    return communities.publish_community_topics(
        spark,
        args.posts,
        args.profiles,
        _load_stop_words(spark, args),
        args.target,
        args.threshold,
        **options,
    )


@_register_command("topics", "corpus", "target", "--kind", "--mixtures", *_TOPICS)
def _publish_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one topic model to all statuses or messages and publish it."""
    if args.kind == "profiles":
        texts = topics.build_status_corpus(
            read_table(spark, args.corpus, schemas.PROFILES)
        )
    elif args.kind == "messages":
        texts = topics.messages(read_table(spark, args.corpus, schemas.FORUM_MESSAGES))
    else:
        texts = topics.messages(read_message_folder(spark, args.corpus))
    stop_words = _load_stop_words(spark, args)
    options = _build_model_options(args, GLOBAL_TEXT_RULES)
    if args.mixtures:
        return topics.publish_mixtures(texts, stop_words, args.target, **options)
    return topics.publish_topics(
        spark, topics.fit_topics(texts, stop_words, **options), args.target
    )


@_register_command("dedup-posts", "source", "target", *_STREAM)
def _dedup_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate and store streamed posts."""
    return ingest.store_deduplicated_posts(_source(spark, args), args.target)


@_register_command("attach-followers", "source", "follower_lists", "target", *_STREAM)
def _attach_followers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store streamed posts with their author's known followers."""
    follower_lists = read_table(spark, args.follower_lists, schemas.FOLLOWER_LISTS)
    return ingest.store_with_followers(
        _source(spark, args), follower_lists, args.target
    )


@_register_command("upsert-profiles", "source", "profiles", "target", *_STREAM)
def _upsert_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert one profile per user from the post stream."""
    stored_profiles = read_table(spark, args.profiles, schemas.PROFILES)
    return profiles.upsert_profiles(_source(spark, args), stored_profiles, args.target)


@_register_command("queue-authors", "source", "profiles", "target", *_STREAM)
def _queue_authors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue newly seen authors for a profile lookup."""
    stored_profiles = read_table(spark, args.profiles, schemas.PROFILES)
    return profiles.queue_new_authors(
        _source(spark, args), stored_profiles, args.target
    )


@_register_command("hashtag-trends", "source", "target", *_STREAM)
def _stream_hashtag_trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count streamed posts and authors per hashtag and hour."""
    return activity.count_hashtags(_source(spark, args), args.target)


@_register_command("community-activity", "source", "members", "target", *_STREAM)
def _stream_community_activity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count streamed posts and authors per community and hour."""
    members = graph.read_members(spark, args.members)
    return activity.count_community_posts(_source(spark, args), members, args.target)


@_register_command("maintain-edges", "source", "target", *_STREAM)
def _maintain_edges(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update an edge table from a stream of follower lists."""
    return graph.maintain_edges(
        _source(spark, args, schemas.FOLLOWER_LISTS), args.target
    )


@_register_command("maintain-communities", "source", "target", "--threshold", *_STREAM)
def _maintain_communities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update community labels from a stream of follower lists."""
    return graph.maintain_communities(
        _source(spark, args, schemas.FOLLOWER_LISTS), args.target, args.threshold
    )


@_register_command("score-posts", "source", "model", "target", *_STREAM)
def _score_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score streamed posts with a saved topic model."""
    return score_posts(_source(spark, args), args.model, args.target)


@_register_command("train-model", "source", "model", "target", "--half-life", *_STREAM)
def _train_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally train a saved topic model on streamed posts."""
    return train_on_posts(
        _source(spark, args), args.model, args.target, args.half_life
    ).top_terms(spark)


@_register_command("query", "name", "data_dir", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a dataset directory."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    return publish(result, args.output) if args.output else result


@_register_command("folders", "table")
def _list_table_folders(spark: SparkSession, args: Namespace) -> dict:
    """List a table's current data folders and those superseded by later writes."""
    table = Table(spark, args.table)
    current_parts = table.current_parts()
    replaced_parts = list(table.parts.values())[: len(table.parts) - len(current_parts)]
    return {
        "current": list(map(table.folder, current_parts)),
        "replaced": list(map(table.folder, replaced_parts)),
    }
