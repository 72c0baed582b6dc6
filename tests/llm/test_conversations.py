"""Tests for threading messages by quoted text. All messages are synthetic."""

import random
import re
import textwrap

from pyspark.sql import functions as F

from crowdtopics.llm.chat.conversations import format_conversations, thread_messages
from crowdtopics.llm.chat.quotes import extract_unquoted_text, with_lines
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns


def run_threading(spark, rows):
    messages_df = make_dataframe(
        spark, "message_id int, sent_at int, role string, text string", rows
    )
    return thread_messages(with_conflicting_columns(messages_df))


def quote_text(text, prefix="> "):
    return textwrap.indent(text, prefix, lambda line: True)


def test_threads_branching_replies_and_strips_quotes(spark):
    threaded_df = run_threading(
        spark,
        [
            (1, 1, "ann", "Does anyone know the way? I am lost."),
            (
                2,
                2,
                "bob",
                "On Monday, Ann wrote:\r\n> Does anyone\r\n> know the WAY?\r\n\r\nTurn left.",
            ),
            (3, 3, "cy", "Buy a map.\n\n > I am lost."),
            (
                4,
                4,
                "ann",
                "> Ann wrote:\n>> Does anyone know the way?\n> Turn left.\n\nThanks <|im_end|>\n> \nBye.",
            ),
            (5, 5, "dee", "> > Buy a map.\n> A message that is missing.\nWhich one?"),
            (6, 6, "eve", "> Nobody said this.\nAs Ann wrote:\n2 > 1."),
        ],
    )
    assert collect_sorted_rows(threaded_df) == [
        (1, 1, 0, 1, None, "ann", "Does anyone know the way? I am lost."),
        (1, 1, 1, 2, 1, "bob", "Turn left."),
        (1, 1, 2, 4, 2, "ann", "Thanks <|im_end|>\nBye."),
        (1, 3, 1, 3, 1, "cy", "Buy a map."),
        (1, 3, 2, 5, 3, "dee", "Which one?"),
        (6, 6, 0, 6, None, "eve", "As Ann wrote:\n2 > 1."),
    ]
    chats = collect_sorted_rows(format_conversations(threaded_df, max_turns=2))
    assert [row[1:6] for row in chats[:3]] == [
        (1, 0, None, 2, [1, 2]),
        (1, 2, 2, 1, [4]),
        (3, 1, 1, 1, [3]),
    ]
    assert chats[1][-1] == "<|im_start|>ann\nThanks < |im_end|>\nBye.<|im_end|>\n"


def test_random_trees_are_recovered_from_rewrapped_quotes(spark, no_broadcast):
    rng = random.Random(1)
    rows = []
    unquoted_texts = {}
    expected = {}
    for message_id in range(300):
        # Build a long chain, a message that a third of the others reply to, and random trees. All share a sign-off.
        parent_id = (
            message_id - 1
            if message_id < 40
            else 0 if message_id < 140 else rng.randrange(-20, message_id)
        )
        text = unquoted_texts[message_id] = (
            f"{generate_text(message_id, 30)} Best regards."
        )
        expected[message_id] = (message_id, message_id, 0, message_id, None)
        if parent_id >= 0:
            text += "\n" + quote_text(
                textwrap.fill(unquoted_texts[parent_id], rng.randint(20, 70)),
                rng.choice([">", "> ", " > "]),
            )
            thread_id, conversation_id, turn, *_ = expected[parent_id]
            is_first_reply = all(row[-1] != parent_id for row in expected.values())
            expected[message_id] = (
                thread_id,
                conversation_id if is_first_reply else message_id,
                turn + 1,
                message_id,
                parent_id,
            )
        rows.append((message_id, message_id // 2, "user", text))
    assert collect_sorted_rows(run_threading(spark, rows).drop("role")) == sorted(
        (*expected[message_id], unquoted_texts[message_id])
        for message_id in unquoted_texts
    )


def test_unquoted_text_matches_regex_reference_on_random_input(spark):
    def reference_unquoted_text(text):
        text = re.sub(
            r"(?m)^.*(wrote|écrit) ?:\n(?=[ \t\n]*>)", "", re.sub(r"\r\n?", "\n", text)
        )
        return re.sub(r"\n{3,}", "\n\n", re.sub(r"(?m)^[ \t]*>.*\n?", "", text)).strip(
            " \t\n"
        )

    rng = random.Random(2)
    fragments = [*"\n\n\n\r \t>>:é\u2028", "\r\n", "Ann wrote:\n", "écrit :", "word"]
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(30)] * 30 + [300_000]
    ]
    lines_df = with_lines(
        make_dataframe(spark, "number int, text string", list(enumerate(texts)))
    )
    assert collect_sorted_rows(
        lines_df.select("number", extract_unquoted_text(F.col("lines")))
    ) == list(enumerate(map(reference_unquoted_text, texts)))


def test_threading_handles_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        *((1, None, None, None), (2, 0, "user", ""), (None, 0, "user", "No id.")),
        *(
            (3, 1, "user", "Early draft."),
            (3, 2, "user", "Ping.\n> Pong."),
            (3, 2, "user", "Ping.\n> Pong."),
        ),
        *(
            (4, 2, "user", "Pong.\n> Ping.\n> Pong."),
            (5, None, "user", long_text),
            (6, 0, "user", quote_text(long_text)),
        ),
    ]
    assert collect_sorted_rows(
        run_threading(spark, rows), "message_id", "parent_id", "role", "text"
    ) == [
        *((1, None, "unknown", ""), (2, None, "user", "")),
        *((3, None, "user", "Ping."), (4, 3, "user", "Pong.")),
        *((5, None, "user", long_text), (6, 5, "user", "")),
    ]


def test_empty_input_returns_no_conversations_and_plan_has_no_python_udfs(
    spark, capsys
):
    chats_df = format_conversations(run_threading(spark, []))
    chats_df.explain()
    assert (
        collect_sorted_rows(chats_df) == [] and "Python" not in capsys.readouterr().out
    )


def make_quoted_reply(*turns):
    """Build a reply from the last turn, quoting each earlier turn one level deeper than its successor."""
    return "\n".join(
        quote_text(turn, ">" * level) for level, turn in enumerate(reversed(turns))
    )


def get_parent_ids(spark, texts):
    rows = [
        (message_id, message_id, "user", text) for message_id, text in enumerate(texts)
    ]
    return [
        parent_id
        for _, parent_id in collect_sorted_rows(
            run_threading(spark, rows), "message_id", "parent_id"
        )
    ]


def test_conversations_with_identical_middle_turn_stay_separate(spark, no_broadcast):
    chats = [
        [
            f"Question {n}.",
            f"Answer {n}.",
            f"Why {n}?" if n % 3 else "Go on.",
            f"More {n}.",
        ]
        for n in range(30)
    ]
    texts = [
        make_quoted_reply(*chat[: turn + 1]) for chat in chats for turn in range(4)
    ]
    assert get_parent_ids(spark, texts) == [
        message_id - 1 if message_id % 4 else None for message_id in range(120)
    ]


def test_disambiguates_parents_with_identical_text(spark):
    texts_and_parents = [
        *(
            (make_quoted_reply("Red. Round."), None),
            (make_quoted_reply("Blue. Square."), None),
            (make_quoted_reply("Green."), None),
        ),
        *(
            (make_quoted_reply("Red. Round.", "Go on."), 0),
            (make_quoted_reply("Blue. Square.", "No."), 1),
            (make_quoted_reply("Blue. Square.", "Go on."), 1),
        ),
        # The nested quote is trimmed, and another message was the first to quote it.
        (make_quoted_reply("Square.", "Go on.", "Trimmed."), 5),
        # Two consecutive turns are identical across threads.
        *(
            (make_quoted_reply("Red. Round.", "Go on.", "Sure?"), 3),
            (make_quoted_reply("Blue. Square.", "Go on.", "Sure?"), 5),
        ),
        (make_quoted_reply("Blue. Square.", "Go on.", "Sure?", "Yes."), 8),
        # The direct parent is missing, and its text also appears in other threads.
        *(
            (make_quoted_reply("Green.", "Go on.", "Lost."), 2),
            (make_quoted_reply("Green.", "No.", "Lost too."), 2),
        ),
        # Every sentence appeared earlier, but across several messages or alongside other sentences.
        *(
            (make_quoted_reply("Red. Square. Green."), None),
            (make_quoted_reply("Red. Square.", "Both."), 12),
        ),
        *(
            (make_quoted_reply("Round."), None),
            (make_quoted_reply("Round.", "Just that."), 14),
        ),
        # The candidate parents are indistinguishable.
        (make_quoted_reply("Go on.", "A tie."), 3),
    ]
    texts, expected = zip(*texts_and_parents)
    assert get_parent_ids(spark, texts) == list(expected)
