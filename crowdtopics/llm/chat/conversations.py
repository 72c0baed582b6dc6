"""Thread linked messages in reply order and format them as chat conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.chat.quotes import link_replies, extract_unquoted_text, with_lines
from crowdtopics.llm.corpus import sanitize_text
from crowdtopics.operators.skew import get_latest_per_key, lookup
from crowdtopics.sources.scratch import IterationState, stage, stage_result

MAX_TURNS = 64
# ChatML template for a single turn.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread ``(message_id, sent_at, role, text)`` rows by the text they quote, and strip the quotes.

    Returns ``(thread_id, conversation_id, turn, message_id, parent_id, role, text)``. Replies form trees:
    ``thread_id`` is the root message's id and ``turn`` is the zero-based depth. A conversation is a single
    reply chain, identified by its first message. The earliest reply to a message continues its
    conversation and every other reply starts a new one, so each message belongs to exactly one.

    Only an earlier message can be a parent; null timestamps sort first, and ties are broken by id. Null or
    empty text becomes an empty turn, a null role becomes ``unknown``, and text is never truncated. Rows are
    deduplicated by id, keeping the latest, and rows with a null id are dropped because nothing can reference
    them. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role")
    valid_messages = messages.where("message_id IS NOT NULL").select(
        "message_id", "sent_at", role, sanitize_text()
    )
    deduplicated = with_lines(_deduplicate_by_id(valid_messages))
    ancestry = stage_result(
        messages.sparkSession,
        "replies",
        lambda: _resolve_ancestors(link_replies(deduplicated)),
    )
    unquoted = deduplicated.withColumn("text", extract_unquoted_text(F.col("lines")))
    return unquoted.join(ancestry, "message_id", "left").select(
        F.coalesce("ancestor", "message_id").alias("thread_id"),
        F.coalesce("branch", "ancestor", "message_id").alias("conversation_id"),
        F.coalesce("distance", F.lit(0)).alias("turn"),
        "message_id",
        "parent_id",
        "role",
        "text",
    )


def format_conversations(
    threaded: DataFrame, max_turns: int = MAX_TURNS, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Format chats as ``(thread_id, conversation_id, first_turn, replies_to, n_turns, message_ids, text)`` rows.

    Conversations are split at every multiple of ``max_turns``, which bounds row size without dropping
    turns. ``replies_to`` is the parent of a row's first turn, if any. Turn markers within a role or text
    are escaped with a space, so that a message cannot inject extra turns.
    """
    escaped_columns = (
        F.replace(name, F.lit("<|"), F.lit("< |")) for name in ("role", "text")
    )
    turn = F.struct(
        "turn",
        "message_id",
        "parent_id",
        F.format_string(template, *escaped_columns).alias("text"),
    )
    chunks = threaded.groupBy(
        "thread_id", "conversation_id", F.floor(F.col("turn") / max_turns)
    )
    turns = F.col("turns")
    return chunks.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "thread_id",
        "conversation_id",
        turns[0]["turn"].alias("first_turn"),
        turns[0]["parent_id"].alias("replies_to"),
        F.size(turns).cast("bigint").alias("n_turns"),
        turns["message_id"].alias("message_ids"),
        F.array_join(turns["text"], "").alias("text"),
    )


def _deduplicate_by_id(messages: DataFrame) -> DataFrame:
    """Keep the latest row per id. Duplicate ids are usually rare, in which case only their text is shuffled."""
    duplicate_ids = stage(
        messages.groupBy("message_id").count().where("count > 1").select("message_id"),
        "repeated-ids",
    )
    duplicate_rows, unique_rows = (
        lookup(messages, duplicate_ids, ["message_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return unique_rows.unionByName(
        get_latest_per_key(duplicate_rows, ["message_id"], ["sent_at", "role", "text"])
    )


def _resolve_ancestors(links: DataFrame) -> DataFrame:
    """Find each reply's root ``ancestor``, its ``distance`` from the root, and the nearest ``branch`` start.

    Uses pointer jumping: each iteration replaces a reply's ancestor with that ancestor's own, so a chain of n
    replies takes log n iterations and no thread is ever collected. Parents precede their replies, so there are no cycles.
    """
    links = stage(links, "links")
    first_replies = links.groupBy("parent_id").agg(
        F.min(F.struct("sent_at", "message_id"))["message_id"].alias("first")
    )
    replies = lookup(
        links, stage(first_replies, "first-replies"), ["parent_id"]
    ).select(
        "message_id",
        "parent_id",
        F.col("parent_id").alias("ancestor"),
        F.lit(1).cast("bigint").alias("distance"),
        F.when(F.col("message_id") != F.col("first"), F.col("message_id")).alias(
            "branch"
        ),
        F.lit(False).alias("at_root"),
    )
    state = IterationState("ancestors")
    while True:
        replies, metrics = state.advance(
            replies, n_climbing=F.count_if(~F.col("at_root"))
        )
        if not metrics["n_climbing"]:
            return replies
        ancestors = replies.select(
            F.col("message_id").alias("ancestor"), F.struct("*").alias("above")
        )
        updated_replies = lookup(
            replies.where("NOT at_root"), ancestors, ["ancestor"], "left"
        ).select(
            "message_id",
            "parent_id",
            F.coalesce("above.ancestor", "ancestor"),
            F.col("distance") + F.coalesce("above.distance", F.lit(0)),
            F.coalesce("branch", "above.branch"),
            F.coalesce("above.at_root", F.lit(True)),
        )
        replies = replies.where("at_root").union(updated_replies)
