"""Stop-word sources for the topic modeling jobs."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.sources.readers import read_table
from crowdtopics.sources.schemas import STOP_WORDS

BASE_LIST = "base"

_log = logging.getLogger(__name__)

# Per-job stop words that are frequent in English posts and message headers but carry no topic information.
_COMMON_NOISE = """
    article check click come date didn does entry follow free going http https just know like line link look
    make meet need newsgroup open post read really retweet said share soon tell thanks think tweet twitter
    udel wait want watch writes
""".split()
NOISE_WORDS = {
    "community": [*_COMMON_NOISE, "ctto"],
    "global": [*_COMMON_NOISE, "today", "turn"],
}


def read_stop_words(
    spark: SparkSession, table: str | None = None, base_file: str | None = None
) -> DataFrame:
    """Return ``(list_name, word)`` rows from a stop-word table, defaulting to the built-in ``NOISE_WORDS``.

    ``base_file``, a text file with one word per line, extends the base list. If neither argument is given,
    the base list is Spark's default English stop words.
    """
    if not table and not base_file:
        _log.warning(
            "no stop words were given; using Spark's short English list, which lets many common words through"
        )
    if table:
        stop_words_df = read_table(spark, table, STOP_WORDS)
    else:
        word_lists = NOISE_WORDS | {
            BASE_LIST: (
                [] if base_file else StopWordsRemover.loadDefaultStopWords("english")
            )
        }
        rows = [
            {"list_name": name, "word": word}
            for name, words in word_lists.items()
            for word in words
        ]
        stop_words_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    if base_file:
        stop_words_df = stop_words_df.union(
            spark.read.text(base_file).select(F.lit(BASE_LIST), "value")
        )
    return stop_words_df
