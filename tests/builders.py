"""Builders for small test inputs. All users, posts and texts are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdtopics.sources import schemas
from crowdtopics.sources.readers import dataset_path
from crowdtopics.sources.streams import FolderSource

START = datetime(2024, 3, 4, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def raw_post(
    post_id: int,
    received: float = 0,
    created: float | None = None,
    userid: int = 1,
    tags: Sequence[str | None] = ("Tag",),
    **fields: Any,
) -> dict[str, Any]:
    """Build a raw post that passes the ingest rules by default. ``fields`` overrides post or author fields."""
    author = {
        "screen_name": "someone",
        "followers_count": 9,
        "friends_count": 2,
        "is_protected": False,
    }
    return {
        "post_id": post_id,
        "received_at": timestamp_at(received),
        "created_at": timestamp_at(received if created is None else created),
        "userid": userid,
        "text": f"post {post_id} #Tag",
        "lang": "en",
        "author": {name: fields.pop(name, value) for name, value in author.items()},
        "hashtag_entities": [{"text": tag} for tag in tags],
        "mention_entities": [],
        **fields,
    }


def make_follower_list(
    fetch_id: int,
    userid: int,
    followers: Sequence[int | None] | None,
    fetched: float | None = None,
) -> dict:
    fetched_at = timestamp_at(fetch_id if fetched is None else fetched)
    return {
        "fetch_id": fetch_id,
        "userid": userid,
        "fetched_at": fetched_at,
        "followers": followers,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a dataset to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            dataset_path(str(folder), name),
        )
    return str(folder)


class StreamInputFolder:
    """A stream's input folder. Each ``deliver`` call writes one file, which is read as one micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = schemas.RAW_POSTS
    ) -> None:
        self.spark = spark
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.n_files = 0

    def deliver(self, *rows: dict | tuple) -> None:
        self.n_files += 1
        temp_path = self.folder / f".{self.n_files}"
        pq.write_table(make_arrow_table(self.schema, rows), temp_path)
        os.utime(temp_path, (timestamp_at(self.n_files).timestamp(),) * 2)
        temp_path.rename(self.folder / f"{self.n_files}.parquet")

    def source(self, interval: str | None = None) -> FolderSource:
        return FolderSource(
            self.spark, str(self.folder), self.schema, interval, max_batch_bytes=1
        )


def generate_topic_documents(
    seed: int, n_documents: int, topics: str = "abc", n_words: int = 20
) -> list[tuple[str, list[str]]]:
    """Generate ``(topic, tokens)`` pairs. Most tokens start with their topic's letter; the rest are shared."""
    rng = random.Random(seed)

    def sample_word(topic: str) -> str:
        return f"{topic if rng.random() < 0.9 else 'x'}word{rng.randrange(n_words)}"

    document_topics = rng.choices(topics, k=n_documents)
    return [
        (topic, [sample_word(topic) for _ in range(rng.randint(5, 40))])
        for topic in document_topics
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all input tables with nulls, malformed values, duplicates, ties, extreme ids and future-dated posts."""
    rng = random.Random(seed)
    users = [-(2**63), -7, 0, 2**53 + 1, 2**63 - 1, *range(1, 41)]
    rng.shuffle(users)
    words = [f"word{i}" for i in range(12)] + [
        "ABOUT",
        "noise",
        "étés",
        "abc",
        "snake_case",
        "2024",
    ]
    tags = ["Tag", "tag", "ÉTÉ", "été", "ete", "", "тег", "a\tb", "🙂", "￮"]
    malformed_ids = [
        "",
        "null",
        "1.5e9",
        "77,78",
        "9" * 20,
        "+3",
        "007",
        "-0",
        "4\n",
        "\t5",
        "٣",
        "--1",
        "1.0",
    ]

    def maybe_null(value: Any, null_probability: float = 0.1) -> Any:
        return None if rng.random() < null_probability else value

    def sample_up_to(values: Sequence, max_size: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_size))

    def make_text() -> str:
        separators = [" ", " ", " #", "\n\n", "\n\n\n", "\r\n\r\n", "\n", " ", '"\\']
        return "".join(
            rng.choice(separators) + word for word in sample_up_to(words, 14)
        ) + rng.choice(separators)

    def sample_neighbours(user: int) -> list[int]:
        start = users.index(user) // 7 * 7
        return sample_up_to(users[start : start + 7], 8) + (
            sample_up_to(users, 2) if rng.random() < 0.3 else []
        )

    def make_id_string(user: int) -> str:
        return " ".join(
            [
                *map(str, sample_neighbours(user)),
                *(sample_up_to(malformed_ids, 2) if rng.random() < 0.3 else []),
            ]
        )

    def make_entities(key: str, values: Sequence) -> list | None:
        return maybe_null(
            [maybe_null({key: maybe_null(value)}) for value in sample_up_to(values, 3)]
        )

    def with_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), k=len(rows) + len(rows) // 8
        )

    def make_delivery(post_id: int, received: float) -> dict:
        delay = rng.choice([0, 1, 2 * HOUR, 2 * HOUR + 1, 40 * HOUR, -90 * DAY])
        author = {
            "screen_name": maybe_null("someone"),
            "followers_count": maybe_null(rng.choice([-1, 3, 4, 4, 50, 50])),
            "is_protected": maybe_null(rng.random() < 0.1),
        }
        return raw_post(post_id, received, int(received) - delay, rng.choice(users)) | {
            "text": maybe_null(make_text()),
            "lang": maybe_null(rng.choice(["en"] * 10 + ["EN", "en "])),
            "author": maybe_null(author),
            "hashtag_entities": make_entities("text", tags),
            "mention_entities": make_entities("id", users),
        }

    def make_feed_line() -> str | None:
        def maybe_corrupt(value: Any) -> Any:
            return (
                value
                if rng.random() < 0.9
                else rng.choice([None, "7", 7.5, 2**70, [1], {}, True])
            )

        user = {
            "id": rng.choice(users),
            "screenName": "someone",
            "followersCount": 9,
            "isProtected": False,
        }
        post = {
            "id": rng.choice(users),
            "text": make_text(),
            "lang": "en",
            "user": {key: maybe_corrupt(value) for key, value in user.items()}
            | {"friendsCount": rng.choice([1, 2**31])},
            "hashtagEntities": [
                maybe_corrupt({"text": maybe_corrupt(tag)})
                for tag in sample_up_to(tags, 3)
            ],
            "userMentionEntities": [
                maybe_corrupt({"id": maybe_corrupt(user)})
                for user in sample_up_to(users, 3)
            ],
        }
        line = json.dumps({key: maybe_corrupt(value) for key, value in post.items()})
        invalid_lines = [
            None,
            " \t",
            line[:-1],
            line + "x",
            f"[{line}]",
            "12",
            '{"delete":null}',
            '{"Limit":1}',
        ]
        return line if rng.random() < 0.75 else rng.choice(invalid_lines)

    def make_stored_post(doc_id: int, user: int) -> tuple:
        counts = (maybe_null(rng.choice([0, 5, 5, 5])), maybe_null(3))
        hashtags = maybe_null(" ".join(sample_up_to(tags, 4)))
        name = maybe_null(f"name{doc_id}", 0.3)
        return (
            doc_id,
            maybe_null(make_text()),
            user,
            name,
            *counts,
            hashtags,
            None,
            maybe_null(make_id_string(user)),
            maybe_null(make_id_string(user), 0.3),
        )

    times = [
        day * DAY + second
        for day in (0, 1, 4)
        for second in (0, 0.5, 1, HOUR, DAY - 0.000001)
    ]
    delivery_keys = {(rng.randint(-5, 200), rng.choice(times)) for _ in range(450)}
    return {
        "raw_posts": with_duplicates(
            [make_delivery(*key) for key in sorted(delivery_keys)]
        ),
        "feed_lines": [(i, timestamp_at(i), make_feed_line()) for i in range(150)],
        "stored_posts": [make_stored_post(i - 9, rng.choice(users)) for i in range(90)],
        "follower_lists": with_duplicates(
            [
                make_follower_list(
                    i,
                    user,
                    maybe_null(
                        [maybe_null(follower) for follower in sample_neighbours(user)]
                    ),
                    rng.choice(times),
                )
                for i, user in enumerate(rng.choices(users, k=90))
            ]
        ),
        "user_lookups": with_duplicates(
            [
                (
                    i,
                    user,
                    timestamp_at(rng.choice(times)),
                    maybe_null(429, 0.85),
                    maybe_null(rng.random() < 0.2),
                )
                + (maybe_null(make_text(), 0.2), make_entities("text", tags))
                for i, user in enumerate(rng.choices(users, k=90))
            ]
        ),
        "profiles": [
            (
                i - 9,
                rng.choice(users[:28]),
                maybe_null(make_text()),
                maybe_null(" ".join(sample_up_to(tags, 4))),
            )
            for i in range(70)
        ],
        "forum_messages": [
            (i, rng.choice("abc"), maybe_null(make_text())) for i in range(50)
        ],
        "stop_words": [
            *(
                ("base", word)
                for word in ["About\r", " about\t", "\r", "abc\r", "it's\r", "ÉTÉS\r"]
            ),
            ("community", "word1"),
            ("global", "Noise"),
            ("Global", "word2"),
        ],
    }
