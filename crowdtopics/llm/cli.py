"""Prepare text for language-model training. Tables are read and written as Parquet, and TARGET must not exist."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crowdtopics.llm.archives.conversion import convert_arc_folder
from crowdtopics.llm.chat.conversations import format_conversations, thread_messages
from crowdtopics.llm.decontamination import drop_contaminated
from crowdtopics.llm.dedup.groups import drop_near_duplicates
from crowdtopics.llm.dedup.shingles import SimilaritySettings
from crowdtopics.llm.lm.model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from crowdtopics.llm.privacy.detection import redact_personal_data, train_tagger
from crowdtopics.llm.privacy.examples import generate_synthetic_examples
from crowdtopics.llm.privacy.network import Tagger
from crowdtopics.llm.quality.rules import drop_low_quality
from crowdtopics.llm.saving import load_arrays, save_arrays
from crowdtopics.llm.tokens.encoding import END_ID
from crowdtopics.llm.tokens.packing import MAX_LENGTH, pack_documents
from crowdtopics.llm.tokens.store import write_token_store
from crowdtopics.llm.webpages.extraction import extract_main_text, fit_block_classifier
from crowdtopics.session import build_session
from crowdtopics.sources import files
from crowdtopics.sources.scratch import scratch_path, scratch_scope


def _convert_arc(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of ARC files to WARC."""
    convert_arc_folder(spark, args.source, args.target)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the main text of pages (page_id, url, html)."""
    pages = spark.read.parquet(args.source)
    extract_main_text(pages, fit_block_classifier(pages)).write.parquet(args.target)


def _build_chats(spark: SparkSession, args: Namespace) -> None:
    """Thread messages (message_id, sent_at, role, text) into conversations based on quoted text."""
    format_conversations(
        thread_messages(spark.read.parquet(args.source))
    ).write.parquet(args.target)


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Filter out low-quality documents (doc_id, text)."""
    drop_low_quality(
        spark.read.parquet(args.source), threshold=args.min_probability
    ).write.parquet(args.target)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    similarity = SimilaritySettings(min_percent=args.min_percent)
    drop_near_duplicates(spark.read.parquet(args.source), similarity).write.parquet(
        args.target
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    drop_contaminated(
        spark.read.parquet(args.source), spark.read.parquet(args.benchmark)
    ).write.parquet(args.target)


def _redact(spark: SparkSession, args: Namespace) -> None:
    """Mask the personal data in documents."""
    documents = spark.read.parquet(args.source)
    model_path = args.model or scratch_path(spark, "tagger")
    if not files.exists(spark, model_path):
        labelled = (
            spark.read.parquet(args.labelled)
            if args.labelled
            else generate_synthetic_examples(documents)
        )
        save_arrays(spark, train_tagger(labelled).weights, model_path)
    redact_personal_data(
        documents, Tagger(load_arrays(spark, model_path))
    ).write.parquet(args.target)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score each document by its probability under a recurrent language model."""
    model_path = args.model or scratch_path(spark, "language-model")
    if not files.exists(spark, model_path):
        train_language_model(spark.read.parquet(args.train_on or args.source)).save(
            model_path
        )
    score_documents(
        spark.read.parquet(args.source), LanguageModel.load(spark, model_path)
    ).write.parquet(args.target)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Split documents into training sequences, partitioned by length."""
    sequences = pack_documents(
        spark.read.parquet(args.source), args.tokenizer, args.end_id, args.max_length
    )
    sequences.write.partitionBy("length").parquet(args.target)


def _write_token_store(spark: SparkSession, args: Namespace) -> None:
    """Write documents to a seekable token store."""
    write_token_store(
        spark.read.parquet(args.source), args.target, args.tokenizer, args.end_id
    )


_OPTIONS = {
    "--min-probability": {
        "help": "of being good (default: %(default)s)",
        "type": float,
        "default": 0.5,
    },
    "--min-percent": {
        "help": "of similarity (default: %(default)s)",
        "type": int,
        "default": SimilaritySettings.min_percent,
    },
    "--benchmark": {"help": "table of (item_id, text)", "required": True},
    "--labelled": {
        "help": "table of (text, spans) to train on; default: made-up values among the corpus's words"
    },
    "--train-on": {"help": "documents to learn from; default: SOURCE"},
    "--model": {
        "help": "saved model to use; if there is none yet, it is trained and saved there"
    },
    "--tokenizer": {
        "help": "JSON file of the tokenizers library; default: one in $TOKENIZER_DIR"
    },
    "--end-id": {
        "help": "id that closes a document (default: %(default)s)",
        "type": int,
        "default": END_ID,
    },
    "--max-length": {
        "help": "a power of two (default: %(default)s)",
        "type": int,
        "default": MAX_LENGTH,
    },
}
_COMMANDS = {
    "convert-arc": (_convert_arc,),
    "extract": (_extract,),
    "chats": (_build_chats,),
    "filter": (_filter, "--min-probability"),
    "deduplicate": (_deduplicate, "--min-percent"),
    "decontaminate": (_decontaminate, "--benchmark"),
    "redact": (_redact, "--labelled", "--model"),
    "score": (_score, "--train-on", "--model"),
    "pack": (_pack, "--tokenizer", "--end-id", "--max-length"),
    "store": (_write_token_store, "--tokenizer", "--end-id"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m crowdtopics.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("source", metavar="SOURCE")
        subparser.add_argument("target", metavar="TARGET")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    with scratch_scope(spark):
        args.handler(spark, args)
