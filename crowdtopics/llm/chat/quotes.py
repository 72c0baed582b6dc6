"""Separate quoted from unquoted text, and link each reply to its parent message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.llm.chat.writers import find_best_parents
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage, stage_with_metrics

_QUOTE_PREFIX = r"[ \t]*+>[ \t>]*+"
# Matches the usual endings, in four languages, of an attribution line before a quote: "On Monday, Ann wrote:".
_ATTRIBUTION = r"(?:wrote|writes|schrieb|écrit|escribió) ?:\z"
_SENTENCE_END = r"[.!?。]\s++"
# Votes are fixed-point integers, so that their sum does not depend on aggregation order.
_VOTE_FRACTION_BITS = 31


def with_lines(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``lines`` array, normalising line endings and dropping quote attribution lines.

    Regex cost grows with line length, so lines are prefiltered by their first and last characters.
    """
    text = F.col("text")
    lines = F.col("lines")
    non_blank_indices = F.col("filled")

    def is_attribution(index: Column, position: Column) -> Column:
        line = F.get(lines, index)
        next_line = F.get(lines, F.get(non_blank_indices, position + 1))
        return line.endswith(":") & _is_quoted(next_line) & line.rlike(_ATTRIBUTION)

    normalised_text = F.when(
        text.contains("\r"), F.regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)
    line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    content_indices = F.array_except(
        line_indices, F.filter(non_blank_indices, is_attribution)
    )
    return (
        messages.withColumn("lines", F.split(normalised_text, "\n"))
        .withColumn(
            "filled",
            F.filter(
                line_indices, lambda index: _strip_indent(F.get(lines, index)) != ""
            ),
        )
        .withColumn(
            "lines", F.transform(content_indices, lambda index: F.get(lines, index))
        )
        .drop("text", "filled")
    )


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, dropping the extra blank lines left by removing quotes."""
    unquoted = F.array_join(F.filter(lines, lambda line: ~_is_quoted(line)), "\n")
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def split_passages(messages: DataFrame) -> DataFrame:
    """Explode ``lines`` into one ``(level, passage, length)`` row per sentence; level 0 is unquoted text.

    Consecutive lines at the same quote level are joined before sentence splitting, and ``passage`` hashes a
    sentence's lowercased letters and digits. A quote therefore still matches if it is rewrapped or omits sentences.
    """
    lines = F.col("lines")
    levels = F.col("levels")
    starts = F.col("starts")

    def get_quote_level(line: Column) -> Column:
        return F.length(
            F.translate(F.regexp_extract(line, f"^{_QUOTE_PREFIX}", 0), " \t", "")
        )

    def build_block(start: Column, block_index: Column) -> Column:
        n_lines = F.coalesce(F.get(starts, block_index + 1), F.size(lines)) - start
        body = F.array_join(F.slice(lines, start + 1, n_lines), " ")
        return F.struct(F.get(levels, start).alias("level"), body.alias("body"))

    def is_block_start(index: Column) -> Column:
        return ~F.get(levels, index).eqNullSafe(F.get(levels, index - 1))

    passthrough_columns = [name for name in messages.columns if name != "lines"]
    blocks = (
        messages.withColumn("levels", F.transform(lines, get_quote_level))
        .withColumn(
            "starts", F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_block_start)
        )
        .select(*passthrough_columns, F.inline(F.transform(starts, build_block)))
    )
    sentences = blocks.select(
        *passthrough_columns,
        "level",
        F.explode(F.split("body", _SENTENCE_END)).alias("sentence"),
    )
    alphanumeric = F.regexp_replace(
        F.replace(F.lower("sentence"), F.lit(" ")), r"[^\p{L}\p{N}]", ""
    )
    # Wrap the sentence in an array so that it is normalised once, rather than again for the filter.
    normalised = sentences.select(
        *passthrough_columns,
        "level",
        F.explode(F.array_remove(F.array(alphanumeric), "")).alias("plain"),
    )
    return normalised.select(
        *passthrough_columns,
        "level",
        F.xxhash64("plain").alias("passage"),
        F.length("plain").alias("length"),
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return ``(message_id, sent_at, parent_id)`` for each message whose ``lines`` quote an earlier message.

    Each quoted passage votes for the earlier messages that contain it unquoted, weighted by its length divided by
    its unquoted occurrences. Most replies have an unambiguous parent at the shallowest matching quote level. The
    rest are scored against all candidates by ``find_best_parents``, which uses nested quotes to disambiguate
    candidates with the same text. If the parent is missing, the message it quoted is used instead.
    """
    passages = stage(
        split_passages(messages.select("message_id", "sent_at", "lines")), "passages"
    )
    sort_key = F.struct("sent_at", "message_id")
    unquoted_by_passage = passages.where("level = 0").groupBy("passage")
    originals = stage(
        unquoted_by_passage.agg(
            F.min(sort_key).alias("original"), F.count("*").alias("n_written")
        ),
        "originals",
    )

    def with_votes(quotes: DataFrame) -> DataFrame:
        weight = F.expr(
            f"shiftleft(bigint(length), {_VOTE_FRACTION_BITS}) div n_written"
        )
        vote = F.when(F.col("original") < sort_key, weight).otherwise(0)
        return lookup(quotes, originals, ["passage"], "left").withColumn("vote", vote)

    quotes = passages.where("level > 0")
    parents = _select_unambiguous_parents(with_votes(quotes), passages)
    links, metrics = stage_with_metrics(
        parents, "clear-winners", n_open=F.count_if(F.col("parent_id").isNull())
    )
    if not metrics["n_open"]:
        return links
    unresolved_ids = links.where("parent_id IS NULL").select("message_id")
    unresolved_quotes = stage(
        lookup(quotes, stage(unresolved_ids, "open-ids"), ["message_id"], "left_semi"),
        "open-quotes",
    )
    return links.where("parent_id IS NOT NULL").unionByName(
        find_best_parents(with_votes(unresolved_quotes), passages)
    )


def _select_unambiguous_parents(quotes: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``(message_id, sent_at, parent_id)`` for each reply with votes; ``parent_id`` is null if ambiguous.

    Candidates are the earliest source of each passage. The top candidate is unambiguous if its votes exceed the
    total for all passages not exclusive to it, and it quotes either nothing or all of the reply's next quote level.
    """
    vote = F.col("vote")
    by_original = (
        quotes.where(vote > 0)
        .repartition("message_id")
        .groupBy("message_id", "sent_at", "level", "original")
    )
    votes = by_original.agg(
        F.sum(vote).alias("support"),
        F.sum(F.when(F.col("n_written") == 1, vote).otherwise(0)).alias("alone"),
        F.collect_list("passage").alias("passages"),
    )
    by_level = votes.groupBy("message_id", "sent_at", "level").agg(
        F.max(F.struct("support", "original", "alone")).alias("leader"),
        F.sum("support").alias("total"),
        F.flatten(F.collect_list("passages")).alias("passages"),
    )
    level_window = Window.partitionBy("message_id").orderBy("level")
    nested_passages = F.when(
        F.lead("level").over(level_window) == F.col("level") + 1,
        F.lead("passages").over(level_window),
    )
    ranked = by_level.withColumns(
        {"nested": nested_passages, "place": F.row_number().over(level_window)}
    )
    parent_id = F.expr(
        "IF(leader.support > total - leader.alone, leader.original.message_id, NULL) AS parent_id"
    )
    top_candidates = stage(
        ranked.where("place = 1").select("message_id", "sent_at", parent_id, "nested"),
        "leaders",
    )

    by_parent = passages.where("level = 1").groupBy(
        F.col("message_id").alias("parent_id")
    )
    parent_quotes = by_parent.agg(F.collect_set("passage").alias("quoted"))
    has_mismatch = F.size(F.array_except("nested", "quoted")) > 0
    joined = lookup(
        top_candidates.where("parent_id IS NOT NULL"),
        parent_quotes,
        ["parent_id"],
        "left",
    )
    validated = joined.withColumn(
        "parent_id", F.when(has_mismatch, None).otherwise(F.col("parent_id"))
    ).drop("quoted")
    return validated.unionByName(top_candidates.where("parent_id IS NULL")).select(
        "message_id", "sent_at", "parent_id"
    )


def _strip_indent(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t"))


def _is_quoted(line: Column) -> Column:
    return _strip_indent(line).startswith(">")
