"""Tests for batch job metrics and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crowdtopics.jobs import enrichment, loading
from crowdtopics.jobs.chain import Pipeline
from crowdtopics.operators.posts import clean_posts
from crowdtopics.session import session_settings
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.tables import Table
from tests.builders import (
    DAY,
    timestamp_at,
    make_follower_list,
    raw_post,
    write_dataset,
)
from tests.helpers import on_every_dataset, collect_sorted_rows


def make_post(doc_id, userid, followers=None, **fields):
    return {"doc_id": doc_id, "userid": userid, "followers": followers, **fields}


def make_user_lookup(lookup_id, userid, status="Hello", **fields):
    defaults = {
        "lookup_id": lookup_id,
        "userid": userid,
        "fetched_at": timestamp_at(lookup_id),
        "is_protected": False,
    }
    return defaults | {
        "status": status,
        "hashtag_entities": [{"text": "Tag"}, None],
        **fields,
    }


def write_input_tables(tmp_path, **tables):
    data_dir = write_dataset(tmp_path / "data", **tables)
    return [dataset_path(data_dir, name) for name in tables]


def test_enrichment_attaches_first_follower_page_and_is_idempotent(spark, tmp_path):
    seed_path, followers_path = write_input_tables(
        tmp_path,
        stored_posts=[
            *(
                make_post(1, 1),
                make_post(2, 1),
                make_post(3, 2, "9"),
                make_post(4, 3),
                make_post(5, 4, hashtags=" "),
            ),
            *(make_post(6, 1, followers_count=0), make_post(7, 1, hashtags="")),
        ],
        follower_lists=[
            *(
                make_follower_list(1, 1, [8]),
                make_follower_list(2, 1, [None, *range(6000)]),
                make_follower_list(3, 1, None),
            ),
            *(make_follower_list(4, 2, [7]), make_follower_list(5, 4, [])),
        ],
    )
    store_path = str(tmp_path / "posts")
    first_page = " ".join(map(str, range(5000)))
    for n_deleted, n_filled in [(2, 3), (0, 0)]:
        counts = enrichment.enrich_posts(spark, store_path, followers_path, seed_path)
        assert counts == {
            "deleted": n_deleted,
            "filled": n_filled,
            "pending": 1,
            "total": 5,
        }
        stored_rows = collect_sorted_rows(
            Table(spark, store_path).read(), "doc_id", "followers"
        )
        assert stored_rows == [
            (1, first_page),
            (2, first_page),
            (3, "9"),
            (4, None),
            (5, ""),
        ]
    assert len(Table(spark, store_path).parts) == 1


@pytest.mark.parametrize(
    ("posts", "expected", "n_writes"),
    [
        ([], (0, 0, 0, 0), 0),
        (
            [
                make_post(1, 1, ""),
                make_post(2, 2),
                make_post(2, 2),
                make_post(None, None),
            ],
            (0, 0, 3, 4),
            0,
        ),
        ([make_post(1, 1), make_post(1, 1), make_post(2, None)], (0, 2, 1, 3), 1),
        (
            [make_post(1, 1, "9", hashtags=""), make_post(2, None, followers_count=0)],
            (2, 0, 0, 0),
            1,
        ),
        (
            [
                make_post(1, 1, hashtags=""),
                make_post(1, 1),
                make_post(2, 2),
                make_post(3, 1, "9"),
            ],
            (1, 1, 1, 3),
            1,
        ),
    ],
    ids=["empty", "unchanged", "filled", "deleted", "both"],
)
def test_enrichment_counts_reflect_current_snapshot(
    spark, tmp_path, no_broadcast, posts, expected, n_writes
):
    follower_lists = [
        make_follower_list(1, 1, [8]),
        make_follower_list(1, 1, [8]),
        make_follower_list(2, 2, None),
        make_follower_list(3, None, [7]),
    ]
    seed_path, followers_path = write_input_tables(
        tmp_path, stored_posts=posts, follower_lists=follower_lists
    )
    table = Table(spark, str(tmp_path / "posts"))
    posts_df = spark.read.parquet(seed_path)
    table.replace(posts_df)
    table.replace(posts_df.where("doc_id <=> 1"))
    table.append(posts_df.where("NOT doc_id <=> 1"))
    counts = enrichment.enrich_posts(spark, table.path, followers_path)
    assert counts == dict(zip(("deleted", "filled", "pending", "total"), expected))
    assert len(Table(spark, table.path).parts) == 3 + n_writes


def test_enrichment_detects_invalid_posts_without_full_scan(
    spark, tmp_path, monkeypatch
):
    seed_path, followers_path = write_input_tables(
        tmp_path,
        stored_posts=[make_post(n, 1, hashtags="") for n in range(60)],
        follower_lists=[],
    )
    store_path = str(tmp_path / "posts")
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    Table(spark, store_path).replace(spark.read.parquet(seed_path).repartition(20))

    def get_job_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    def clean_posts_spy(posts_df):
        stage_ids = {
            stage_id
            for job_id in get_job_ids() - setup_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        task_counts.extend(
            tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids
        )
        return clean_posts(posts_df)

    setup_job_ids = get_job_ids()
    monkeypatch.setattr(enrichment, "clean_posts", clean_posts_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            enrichment.enrich_posts(spark, store_path, followers_path)["deleted"] == 60
        )
    # Two tasks validate the schemas, and one finds a post to delete.
    assert sum(task_counts) == 3


def test_purge_removes_only_protected_users(spark, tmp_path):
    *seed_paths, lookups_path = write_input_tables(
        tmp_path,
        stored_posts=[
            make_post(1, 7, "1"),
            make_post(2, 1, "7  +007 77 7.0 2 7", mentionids="7"),
            make_post(3, 2, mentionids="3"),
        ],
        profiles=[(1, 7, "gone", ""), (2, 2, "stays", "")],
        user_lookups=[
            *(
                make_user_lookup(1, 7, is_protected=True),
                make_user_lookup(2, 7, error_code=429),
            ),
            *(
                make_user_lookup(3, 2, is_protected=True),
                make_user_lookup(4, 2),
                make_user_lookup(5, 3, is_protected=None),
            ),
        ],
    )
    posts_path, profiles_path = store_paths = [
        str(tmp_path / name) for name in ("posts", "profiles")
    ]
    for store_path, seed_path in zip(store_paths, seed_paths):
        Table(spark, store_path).replace(spark.read.parquet(seed_path))
    for n_edited in (1, 0):
        counts = enrichment.purge_protected(
            spark, posts_path, profiles_path, lookups_path
        )
        assert counts == {"protected": 1, "edited": n_edited, "posts": 2, "profiles": 1}
        assert collect_sorted_rows(
            Table(spark, posts_path).read(), "followers", "mentionids"
        ) == [(None, "3"), (" 77 7.0 2", "")]
        assert collect_sorted_rows(Table(spark, profiles_path).read(), "status") == [
            ("stays",)
        ]


def test_collect_profiles_is_idempotent(spark, tmp_path):
    posts_path, lookups_path, seed_path = write_input_tables(
        tmp_path,
        stored_posts=[make_post(1, 1, "2 3 x 4"), make_post(2, 5, "6 1")],
        user_lookups=[
            *(
                make_user_lookup(1, 1),
                make_user_lookup(1, 1),
                make_user_lookup(2, 2),
                make_user_lookup(3, 3),
                make_user_lookup(4, 3, error_code=429),
            ),
            *(
                make_user_lookup(5, 4, is_protected=None),
                make_user_lookup(6, 5, status=None),
            ),
        ],
        profiles=[(40, 2, None, None)],
    )
    store_path = str(tmp_path / "profiles")
    skipped_counts = {"no_answer": 1, "failed": 1, "protected": 1, "no_status": 1}
    for n_inserted in (1, 0):
        counts = enrichment.collect_profiles(
            spark, posts_path, store_path, lookups_path, seed_path
        )
        assert counts == {
            "candidates": 4 + n_inserted,
            "known": 2 - n_inserted,
            "stored": n_inserted,
            **skipped_counts,
        }
        existing_row, inserted_row = collect_sorted_rows(
            Table(spark, store_path).read()
        )
        assert (existing_row, inserted_row[1:]) == (
            (40, 2, None, None),
            (1, "hello", "Tag"),
        )


def test_refresh_profiles_is_idempotent(spark, tmp_path):
    seed_path, lookups_path = write_input_tables(
        tmp_path,
        profiles=[
            (1, 1, "older", ""),
            (2, 1, "old", ""),
            (3, 2, "old", ""),
            (4, 3, "old", ""),
        ],
        user_lookups=[
            make_user_lookup(1, 2),
            make_user_lookup(2, 2, error_code=429),
            make_user_lookup(3, 3, is_protected=True),
            make_user_lookup(4, 4),
        ],
    )
    store_path = str(tmp_path / "profiles")
    for n_changed in (1, 0):
        counts = enrichment.refresh_profiles(spark, store_path, lookups_path, seed_path)
        assert counts == {
            "inserted": n_changed,
            "updated": 2 - n_changed,
            "deleted": n_changed,
            "kept": 1,
        }
        assert collect_sorted_rows(
            Table(spark, store_path).read(), "userid", "status"
        ) == [(1, "old"), (2, "hello"), (4, "hello")]


def test_uninitialized_store_requires_seed_data(spark, tmp_path, odd_dir):
    with pytest.raises(FileNotFoundError, match="not a store yet"):
        enrichment.refresh_profiles(
            spark, str(tmp_path), dataset_path(odd_dir, "user_lookups")
        )


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    output_path = str(tmp_path / "posts")
    (raw_posts_path,) = write_input_tables(
        tmp_path,
        raw_posts=[raw_post(1, DAY - 0.001), raw_post(2, DAY), raw_post(3, 2 * DAY)],
    )
    loading.backfill_posts(spark, raw_posts_path, output_path)
    (raw_posts_path,) = write_input_tables(
        tmp_path,
        raw_posts=[raw_post(post_id, post_id * DAY / 4) for post_id in (3, 4, 5, 8)],
    )
    backfilled_df = loading.backfill_posts(
        spark, raw_posts_path, output_path, [date(2024, 3, 5)]
    )
    assert [
        (received_date.day, text[5])
        for received_date, text in collect_sorted_rows(
            backfilled_df, "received_date", "text"
        )
    ] == [
        (4, "1"),
        (5, "4"),
        (5, "5"),
        (6, "3"),
    ]


@pytest.mark.parametrize("days", [[date(2024, 3, 5)], []], ids=["named", "logged"])
def test_backfill_clears_partition_when_all_rows_are_filtered_out(
    spark, tmp_path, days
):
    output_path = str(tmp_path / "posts")
    loading.backfill_posts(
        spark,
        *write_input_tables(tmp_path, raw_posts=[raw_post(1, 0), raw_post(2, DAY)]),
        output_path
    )
    loading.backfill_posts(
        spark,
        *write_input_tables(tmp_path, raw_posts=[raw_post(2, DAY, lang="de")]),
        output_path,
        days
    )
    assert collect_sorted_rows(
        loading.read_backfill(spark, output_path), "received_date"
    ) == [(date(2024, 3, 4),)]


@on_every_dataset
def test_profile_export_round_trip_is_lossless(spark, tmp_path, any_dir):
    output_path = str(tmp_path / Path(any_dir).name)
    for _ in range(2):
        exported_df = loading.export_profiles(
            spark, dataset_path(any_dir, "profiles"), output_path
        )
    assert collect_sorted_rows(exported_df.drop("document")) == collect_sorted_rows(
        load(spark, any_dir, "profiles")
    )
    assert not exported_df.where(r"document RLIKE '[\r\n]'").count()


def test_pipeline_is_idempotent_across_partial_and_full_runs(spark, tmp_path, odd_dir):
    pipeline = Pipeline(spark, odd_dir, str(tmp_path))
    partial_run = pipeline.run(["ingest", "followers"])
    full_run = pipeline.run()
    communities = collect_sorted_rows(pipeline.communities())
    rerun = pipeline.run()
    assert partial_run["ingest"]["appended"] > 0 == full_run["ingest"]["appended"]
    assert full_run["profiles"]["stored"] > 0 == rerun["profiles"]["stored"]
    assert partial_run["followers"]["total"] == rerun["followers"]["total"]
    assert collect_sorted_rows(pipeline.communities()) == communities
    assert rerun["topics"] == {"communities": len(communities)}


def test_pipeline_validates_all_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data")
    lookups_path = dataset_path(data_dir, "user_lookups")
    pq.write_table(pq.read_table(lookups_path).drop_columns("status"), lookups_path)
    with pytest.raises(schemas.SchemaError, match="user_lookups.*status"):
        Pipeline(spark, data_dir, str(tmp_path / "work")).run()
    assert not (tmp_path / "work").exists()
