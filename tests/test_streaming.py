"""Tests for streaming jobs across micro-batches, failures and restarts."""

import random
import threading
from pathlib import Path

import pytest

from crowdtopics.operators.graph.clustering import find_structural_communities
from crowdtopics.operators.topics.model import fit_model
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.plans import ingest_sql, inputs, live_sql
from crowdtopics.plans.ingest import ingest_restart_after_stop
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import load
from crowdtopics.sources.stores import last_id
from crowdtopics.sources.tables import publish
from crowdtopics.streaming import activity, graph, ingest, profiles
from crowdtopics.streaming.topics import score_posts, train_on_posts
from tests import brute_force
from tests.builders import (
    DAY,
    HOUR,
    StreamInputFolder,
    make_follower_list,
    make_dataframe,
    generate_edge_case_tables,
    generate_topic_documents,
    raw_post,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the batch commit."""
    commit_dirs = list(Path(target).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def archive(spark, source, data_dir, target):
    return ingest.archive_posts(source, target).drop("post_id", "received_at")


def collect(spark, source, data_dir, target):
    stored_df = ingest.collect_posts(source, target)
    assert (
        stored_df.select("doc_id").distinct().count()
        == stored_df.where("followers IS NULL").count()
        == stored_df.count()
    )
    return stored_df.drop("doc_id", "followers")


def feed(spark, source, data_dir, target):
    return ingest.ingest_feed(source, f"{target}/posts", f"{target}/quarantine")


def quarantine(spark, source, data_dir, target):
    feed(spark, source, data_dir, target)
    return ingest.read_quarantine(spark, f"{target}/quarantine")


def first_deliveries(spark, source, data_dir, target):
    return ingest.store_deduplicated_posts(source, target)


def attach(spark, source, data_dir, target):
    stored_df = ingest.store_with_followers(
        source, load(spark, data_dir, "follower_lists"), target
    )
    return stored_df.select("post_id", "userid", "followers")


def upsert(spark, source, data_dir, target):
    profiles_df = profiles.upsert_profiles(
        source, load(spark, data_dir, "profiles"), target
    )
    return profiles_df.select("userid", "post_id", "status", "hashtags")


def queue(spark, source, data_dir, target):
    return profiles.queue_new_authors(source, load(spark, data_dir, "profiles"), target)


def trends(spark, source, data_dir, target):
    return activity.count_hashtags(source, target)


def community_activity(spark, source, data_dir, target):
    return activity.count_community_posts(
        source,
        find_structural_communities(inputs.load_follower_graph(spark, data_dir)),
        target,
    )


def edges(spark, source, data_dir, target):
    return graph.maintain_edges(source, target)


def communities(spark, source, data_dir, target):
    return graph.maintain_communities(source, target)


# Maps each job to (input table, whether input must be in arrival order, SQL for the expected output).
JOBS = {
    archive: ("raw_posts", False, ingest_sql.ARCHIVED_POSTS),
    collect: ("raw_posts", False, ingest_sql.ARCHIVED_POSTS),
    feed: ("feed_lines", False, ingest_sql.FEED_POSTS),
    quarantine: ("feed_lines", False, ingest_sql.REJECTED_LINES),
    first_deliveries: ("raw_posts", True, live_sql.FIRST_DELIVERIES),
    attach: ("raw_posts", False, live_sql.POSTS_WITH_FOLLOWERS),
    upsert: ("raw_posts", False, live_sql.LIVE_PROFILES),
    queue: ("raw_posts", True, live_sql.QUEUED_AUTHORS),
    trends: ("raw_posts", False, live_sql.HASHTAG_TRENDS),
    community_activity: ("raw_posts", False, live_sql.COMMUNITY_ACTIVITY),
    edges: ("follower_lists", False, live_sql.CURRENT_EDGES),
    communities: ("follower_lists", False, live_sql.CURRENT_COMMUNITIES),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, odd_dir, job):
    table, requires_ordering, sql = JOBS[job]
    rows = generate_edge_case_tables(seed=1)[table]
    if requires_ordering:
        rows.sort(key=lambda row: (row["received_at"], row["post_id"]))
    stream_input = StreamInputFolder(spark, tmp_path, schemas.DATASET_SCHEMAS[table])
    target = str(tmp_path / "target")
    batch_size = len(rows) // 3
    stream_input.deliver(*rows[:batch_size])
    stream_input.deliver(*rows[batch_size : 2 * batch_size])
    job(spark, stream_input.source(), odd_dir, target)
    delete_last_commit(target)
    stream_input.deliver(*rows[2 * batch_size :])
    assert_matches_sql(job(spark, stream_input.source(), odd_dir, target), sql, odd_dir)


@pytest.mark.parametrize(("given", "n_reads"), [(None, 1), (70, 0)])
def test_doc_ids_increase_without_rescanning_store_per_batch(
    spark, tmp_path, monkeypatch, given, n_reads
):
    stream_input = StreamInputFolder(spark, tmp_path)
    store_path = str(tmp_path / "posts")
    last_id_calls = []
    existing_rows = [
        {"doc_id": doc_id, "text": "Post 0"} for doc_id in (None, -5, 70, 70)
    ]
    publish(make_dataframe(spark, schemas.STORED_POSTS, existing_rows), store_path)
    monkeypatch.setattr(
        ingest, "last_id", lambda *args: last_id_calls.append(args) or last_id(*args)
    )
    for batch in (
        [],
        [raw_post(1), raw_post(1)],
        [raw_post(2, lang="de")],
        [raw_post(3)],
        [raw_post(4)],
    ):
        stream_input.deliver(*batch)
    ingest.collect_posts(stream_input.source(), store_path, last_doc_id=given)
    assert len(last_id_calls) == n_reads

    delete_last_commit(store_path)
    stream_input.deliver(raw_post(5))
    stored_rows = collect_sorted_rows(
        ingest.collect_posts(stream_input.source(), store_path), "doc_id", "text"
    )
    assert [text[5] for _, text in stored_rows] == list("000011345")
    assert len({doc_id for doc_id, _ in stored_rows}) == len(stored_rows) - 1


def test_collection_stops_at_end_of_second_when_limit_is_reached(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path)
    store_path = str(tmp_path / "posts")
    reports = []
    stream_input.deliver(raw_post(1, 0), raw_post(2, 0.9), raw_post(3, 0.9, lang="de"))
    assert (
        ingest.collect_posts(
            stream_input.source(), store_path, limit=5, report=reports.append
        ).count()
        == 2
    )

    stream_input.deliver(
        raw_post(4, 1),
        *(raw_post(5, 2 + tenths / 10) for tenths in range(3)),
        raw_post(6, 3),
    )
    stream_input.deliver(raw_post(7, 4))
    for _ in range(2):
        stored_df = ingest.collect_posts(
            stream_input.source(), store_path, limit=5, report=reports.append
        )
        assert [
            text[5] for _, text in collect_sorted_rows(stored_df, "doc_id", "text")
        ] == list("124555")
    assert reports == [(2, 2), (1, 3), (3, 6)]


@pytest.mark.parametrize("restarts", [False, True])
def test_final_second_is_fully_stored_when_split_across_files(
    spark, tmp_path, restarts
):
    stream_input = StreamInputFolder(spark, tmp_path)
    store_path = str(tmp_path / "posts")
    stream_input.deliver(raw_post(1, 0.1), raw_post(2, 0.2))
    if restarts:
        assert (
            ingest.collect_posts(stream_input.source(), store_path, limit=2).count()
            == 2
        )
        delete_last_commit(store_path)
    stream_input.deliver(raw_post(3, 0.3), raw_post(4, 0.4), raw_post(5, 1, lang="de"))
    stream_input.deliver(raw_post(6, 0.5), raw_post(7, 2))
    for _ in range(2):
        stored_df = ingest.collect_posts(stream_input.source(), store_path, limit=2)
        assert [
            text[5] for _, text in collect_sorted_rows(stored_df, "doc_id", "text")
        ] == list("1234")


def test_live_collection_waits_for_posts_and_stops_at_limit(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path)
    stream_input.deliver(raw_post(1, 0))

    def schedule_next_post(progress):
        threading.Timer(
            0.3, stream_input.deliver, [raw_post(2, progress.collected)]
        ).start()

    stored_df = ingest.collect_posts(
        stream_input.source("100 milliseconds"),
        str(tmp_path / "posts"),
        3,
        report=schedule_next_post,
    )
    assert stored_df.count() == 3
    assert not spark.streams.active


def test_archive_preserves_running_total_across_restarts(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path)
    reports = []
    for post_ids in ([1, 2], [3]):
        stream_input.deliver(*map(raw_post, post_ids))
        ingest.archive_posts(
            stream_input.source(), str(tmp_path / "archive"), report=reports.append
        )
    assert reports == [(2, 2), (1, 3)]


@pytest.mark.parametrize(
    "job", [archive, first_deliveries], ids=lambda job: job.__name__
)
def test_batches_append_to_day_partition_without_reading_earlier_partitions(
    spark, tmp_path, odd_dir, job
):
    stream_input = StreamInputFolder(spark, tmp_path)
    target = tmp_path / "target"
    stream_input.deliver(raw_post(1, DAY))
    job(spark, stream_input.source(), odd_dir, str(target))
    # Simulate thousands of earlier batches with invalid Parquet files, so reading any of them fails.
    (target / "day=2024-03-04").mkdir()
    for i in range(3000):
        (target / "day=2024-03-04" / f"part-{i}.parquet").write_text("not Parquet")
    for i in (2, 3, 4):
        stream_input.deliver(raw_post(i, DAY + i))
    job(spark, stream_input.source(), odd_dir, str(target))
    assert sorted(path.name for path in target.glob("[!_.]*")) == [
        "day=2024-03-04",
        "day=2024-03-05",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(target / "day=2024-03-05")), "post_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_replay_completes_partially_written_batch(spark, tmp_path, odd_dir):
    stream_input = StreamInputFolder(spark, tmp_path)
    target = tmp_path / "target"
    stream_input.deliver(raw_post(1, 0))
    stream_input.deliver(raw_post(1, 0), raw_post(2, DAY), raw_post(2, DAY))
    attach(spark, stream_input.source(), odd_dir, str(target))
    delete_last_commit(target)
    for path in target.glob("day=2024-03-05/*.parquet"):
        path.unlink()
    assert collect_sorted_rows(
        attach(spark, stream_input.source(), odd_dir, str(target)), "post_id"
    ) == [(1,), (1,), (2,), (2,)]


def test_partially_written_counts_are_recovered_and_readable_as_plain_parquet(
    spark, tmp_path
):
    stream_input = StreamInputFolder(spark, tmp_path)
    target = tmp_path / "trends"
    stream_input.deliver(raw_post(1, 0, tags=["a", "b"]))
    activity.count_hashtags(stream_input.source(), str(target))
    delete_last_commit(target)
    partition_dir = str(target / "counts/batch_group=0")
    partial_counts = spark.read.parquet(partition_dir).where("hashtag = 'a'").toArrow()
    spark.createDataFrame(partial_counts).write.mode("overwrite").parquet(partition_dir)
    stream_input.deliver(raw_post(2, 0, tags=["a"]))
    assert collect_sorted_rows(
        activity.count_hashtags(stream_input.source(), str(target)),
        "hashtag",
        "n_posts",
    ) == [("a", 2), ("b", 1)]
    stored_df = spark.read.parquet(str(target / "counts"))
    assert collect_sorted_rows(stored_df, "batch_id", "hashtag", "n_posts") == [
        (0, "a", 1),
        (0, "b", 1),
        (1, "a", 1),
    ]


def test_ingest_restart_triggers_injected_failure(spark, odd_dir, caplog):
    caplog.set_level("INFO", "crowdtopics")
    n_stored = sum(
        copies
        for (copies,) in collect_sorted_rows(
            ingest_restart_after_stop(spark, odd_dir), "copies"
        )
    )
    assert any("planned failure" in message for message in caplog.messages)
    assert caplog.messages[-1].endswith(f" {n_stored} in all")


def test_trends_include_file_arriving_days_out_of_order(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path)
    for post_id, received_at in enumerate([0, 3 * DAY, 4 * DAY]):
        stream_input.deliver(raw_post(post_id, received_at, tags=["a"]))
    stream_input.deliver(raw_post(0, 0, tags=["a"]), raw_post(9, 1, tags=["a", "b"]))
    counts_df = activity.count_hashtags(stream_input.source(), str(tmp_path / "trends"))
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("a", 1, 1),
        ("a", 1, 1),
    ]


def test_batch_of_late_posts_reads_only_matching_hour_partition(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path)
    target = tmp_path / "activity"
    members_df = make_dataframe(spark, schemas.MEMBERS, [(1, 7)])
    stream_input.deliver(*(raw_post(hour, hour * HOUR) for hour in range(3)))
    activity.count_community_posts(stream_input.source(), members_df, str(target))
    _, *later_partitions = sorted(target.glob("sightings/hour=*"))
    for partition_dir in later_partitions:
        (partition_dir / "made-up.parquet").write_text("not Parquet")
    stream_input.deliver(raw_post(0, DAY, created=0), raw_post(5, DAY, created=1))
    counts_df = activity.count_community_posts(
        stream_input.source(), members_df, str(target)
    )
    assert [row[2:] for row in collect_sorted_rows(counts_df)] == [
        (2, 1),
        (1, 1),
        (1, 1),
    ] and len(later_partitions) == 2


def test_trends_report_late_posts_and_tolerate_future_timestamps(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", activity.__name__)
    stream_input = StreamInputFolder(spark, tmp_path)
    target = str(tmp_path / "trends")
    stream_input.deliver(
        raw_post(1, 0, tags=["A", "a"]),
        raw_post(2, 0, created=400 * DAY, tags=["future"]),
    )
    stream_input.deliver(raw_post(3, HOUR, created=0, tags=["a"]))
    stream_input.deliver(
        raw_post(1, 2 * HOUR, created=0, tags=["a"]),
        raw_post(4, 2 * HOUR + 1, created=0, tags=["a"]),
    )
    stream_input.deliver(raw_post(5, 2 * HOUR, created=1, userid=2, tags=["a"]))
    counts_df = activity.count_hashtags(stream_input.source(), target)
    assert collect_sorted_rows(counts_df, "hashtag", "n_posts", "n_authors") == [
        ("a", 3, 2),
        ("future", 1, 1),
    ]
    assert activity.count_late_posts(spark, target) == 1
    assert [
        message[0] for message in caplog.messages if "this batch" in message
    ] == list("0010")


def test_incremental_community_updates_match_full_recompute(spark, tmp_path):
    rng, follower_lists = random.Random(6), {}
    for follower, author in brute_force.generate_social_graph(seed=6):
        follower_lists.setdefault(author, []).append(follower)
    stream_input = StreamInputFolder(spark, tmp_path, schemas.FOLLOWER_LISTS)
    target = str(tmp_path / "communities")
    stream_input.deliver(
        *(make_follower_list(0, *entry) for entry in follower_lists.items())
    )
    graph.maintain_communities(stream_input.source(), target)

    snapshots = []
    for version in (1, 2):
        emptied_author, merged_author, other_author, unchanged_author = rng.sample(
            sorted(follower_lists.keys() - {7}), 4
        )
        updates = {
            emptied_author: [],
            merged_author: [other_author, *follower_lists[other_author]],
            -version: [merged_author, other_author],
            7: follower_lists[7][::2],
        }
        follower_lists |= updates
        ignored_updates = [
            make_follower_list(-version, unchanged_author, [other_author]),
            make_follower_list(10 + version, unchanged_author, None),
        ]
        stream_input.deliver(
            *(make_follower_list(version, *entry) for entry in updates.items()),
            *ignored_updates,
        )
        follow_edges = [
            (follower_id, author)
            for author, follower_ids in follower_lists.items()
            for follower_id in follower_ids
            if follower_id != author
        ]
        snapshots.append(
            collect_sorted_rows(
                graph.maintain_communities(stream_input.source(), target)
            )
        )
        assert snapshots[-1] == brute_force.communities(follow_edges)
    assert snapshots[0] != snapshots[1]


def test_follower_list_update_writes_only_affected_rows(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path, schemas.FOLLOWER_LISTS)
    target = str(tmp_path / "communities")
    stream_input.deliver(
        *(
            make_follower_list(0, author, [author + 1, author + 2])
            for author in range(10, 500, 10)
        )
    )
    stream_input.deliver(make_follower_list(1, 10, [11, 13]))
    graph.maintain_communities(stream_input.source(), target)
    changelog_dfs = [
        spark.read.parquet(f"{target}/{name}")
        for name in ("lists", "edges", "strong_links", "members")
    ]
    assert [df.where("batch_id = 1").count() for df in changelog_dfs] == [1, 2, 2, 2]
    assert collect_sorted_rows(graph.read_members(spark, f"{target}/members"))[:4] == [
        (10, 10),
        (11, 10),
        (13, 10),
        (20, 20),
    ]


@pytest.fixture
def saved_model(spark, tmp_path):
    rows = [
        (doc_id, tokens)
        for doc_id, (_, tokens) in enumerate(generate_topic_documents(1, 60))
    ]
    terms = sorted({token for _, tokens in rows for token in tokens})
    model = fit_model(
        make_dataframe(spark, "id bigint, tokens array<string>", rows),
        "id",
        terms,
        LdaSettings(n_iterations=3),
    )
    publish(model.to_frame(spark), str(tmp_path / "model"))
    return model


def test_scoring_uses_original_model_after_saved_model_is_overwritten(
    spark, tmp_path, saved_model
):
    stream_input = StreamInputFolder(spark, tmp_path)
    model_path = str(tmp_path / "model")
    target = str(tmp_path / "scored")
    stream_input.deliver(raw_post(1, text="#aword1 aword2 AWORD1"))
    score_posts(stream_input.source(), model_path, target)
    delete_last_commit(target)
    publish(saved_model.to_frame(spark).limit(1), model_path)
    stream_input.deliver(raw_post(2, text="#aword1 aword2 AWORD1"))
    first, second = collect_sorted_rows(
        score_posts(stream_input.source(), model_path, target)
    )
    assert first[1:] == second[1:] and first[2] == 3


def test_training_resumed_after_crash_matches_uninterrupted_training(
    spark, tmp_path, saved_model
):
    stream_input = StreamInputFolder(spark, tmp_path)
    model_path = str(tmp_path / "model")
    for seed in (2, 3):
        stream_input.deliver(
            *(
                raw_post(1, text=f"#{' '.join(tokens)}")
                for _, tokens in generate_topic_documents(seed, 20)
            )
        )
        resumed_model = train_on_posts(
            stream_input.source(), model_path, str(tmp_path / "resumed")
        )
        delete_last_commit(tmp_path / "resumed")
    uninterrupted_model = train_on_posts(
        stream_input.source(), model_path, str(tmp_path / "unbroken")
    )
    assert resumed_model.n_documents == uninterrupted_model.n_documents == 100
    assert resumed_model.weights == pytest.approx(uninterrupted_model.weights)
