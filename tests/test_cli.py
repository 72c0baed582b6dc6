"""End-to-end tests for every CLI command."""

import json
from pathlib import Path

import pytest

from crowdtopics.cli import main
from crowdtopics.jobs.topics import load_model
from crowdtopics.plans import communities_sql, graph_sql, ingest_sql
from crowdtopics.plans.catalog import get_named_queries
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.schemas import DATASET_SCHEMAS
from crowdtopics.sources.tables import Table
from tests.builders import generate_topic_documents
from tests.helpers import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Run a command and return stdout; ``{name}`` expands to an input table path and ``{out}`` to a temp directory."""
    paths = {name: dataset_path(odd_dir, name) for name in DATASET_SCHEMAS} | {
        "data": odd_dir,
        "out": tmp_path,
    }

    def run_command(line):
        main([arg.format(**paths) for arg in line.split()], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def test_every_query_is_listed_with_a_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert list(descriptions) == list(get_named_queries()) and all(
        descriptions.values()
    )


def test_query_writes_result_table(run, written, odd_dir):
    run("query user_degrees {data} --output {out}/degrees")
    assert_matches_sql(written("degrees"), graph_sql.USER_DEGREES, odd_dir)


def test_standalone_jobs_match_chain_output(run, written):
    report = json.loads(run("chain {data} {out}/chain"))
    run("ingest {raw_posts} {out}/posts --initial {stored_posts} --limit 0 --once")
    assert json.loads(run("enrich {out}/posts {follower_lists}")) == report["followers"]
    profiles_output = run(
        "collect-profiles {out}/posts {out}/profiles {user_lookups} --initial {profiles}"
    )
    assert json.loads(profiles_output) == report["profiles"]
    run(
        "community-topics {out}/posts {out}/profiles {out}/communities --stop-words {stop_words}"
    )
    assert collect_sorted_rows(
        written("communities").drop("terms")
    ) == collect_sorted_rows(written("chain/communities").drop("terms"))


def test_rerun_replaces_the_community_table(spark, run, odd_dir):
    run("communities {stored_posts} {out}/communities --threshold 0.9")
    run("communities {stored_posts} {out}/communities --lists")
    folders = json.loads(run("folders {out}/communities"))
    assert len(folders["replaced"]) == 1
    assert_matches_sql(
        spark.read.parquet(*folders["current"]), communities_sql.MEMBER_LISTS, odd_dir
    )


def test_community_topics_can_write_a_row_per_member_and_term(run, written):
    report = json.loads(run("chain {data} {out}/chain --stages topics --rows"))
    run(
        "community-topics {stored_posts} {profiles} {out}/single --stop-words {stop_words} --rows"
    )
    for name, n_rows in report["topics"].items():
        chain_rows, standalone_rows = (
            collect_sorted_rows(written(f"{job}/{name}"))
            for job in ("chain/communities", "single")
        )
        assert [row[:4] for row in chain_rows] == [
            row[:4] for row in standalone_rows
        ] and len(standalone_rows) == n_rows > 0


def test_ingest_feed_reads_text_lines_and_quarantines_invalid_records(
    spark, run, tmp_path
):
    # A synthetic post, a blank line and a malformed line.
    post = {
        "id": 1,
        "text": "#tag",
        "lang": "en",
        "user": {"id": 2, "followersCount": 9, "isProtected": False},
    }
    (tmp_path / "wire").mkdir()
    for name in ("first", "second"):
        (tmp_path / "wire" / name).write_text(f"{json.dumps(post)}\r\n\n{{oops\n")
        run("ingest-feed {out}/wire {out}/posts {out}/quarantine --lines --once")
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "posts")), "post_id", "userid"
        )
        == [(1, 2)] * 2
    )
    rejected = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason", "payload"
    )
    assert rejected == [("blank", "")] * 2 + [("malformed", "{oops")] * 2


def test_archive_reads_json_files(spark, run, tmp_path, odd_dir):
    load(spark, odd_dir, "raw_posts").write.json(str(tmp_path / "inbox"))
    run("archive {out}/inbox {out}/archive --format json --once")
    archived_df = spark.read.parquet(str(tmp_path / "archive"))
    assert_matches_sql(
        archived_df.drop("post_id", "received_at", "day"),
        ingest_sql.ARCHIVED_POSTS,
        odd_dir,
    )


def test_topics_skips_message_file_headers_by_default(
    spark, run, written, tmp_path: Path
):
    for index, (subject, tokens) in enumerate(generate_topic_documents(1, 30)):
        (tmp_path / "files" / subject).mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / subject / str(index)).write_text(
            f"Subject: word3\n\n{' '.join(tokens)}"
        )
    for option, has_header in [("", False), ("--keep-leading-block --mixtures", True)]:
        run("topics {out}/files {out}/topics --kind files --topics 3 " + option)
        assert (
            ("word3",) in collect_sorted_rows(written("topics/model"), "term")
        ) == has_header
        assert written("topics/topics").count() == 15
    assert written("topics/mixtures").count() == 30

    run("score-posts {raw_posts} {out}/topics/model {out}/scored --once")
    run("train-model {raw_posts} {out}/topics/model {out}/trained --once")
    n_scored = (
        spark.read.parquet(str(tmp_path / "scored/posts")).where("n_terms > 0").count()
    )
    assert (
        load_model(spark, str(tmp_path / "trained")).n_documents == 30 + n_scored > 30
    )


def test_community_activity_reads_published_communities(run):
    run("communities {stored_posts} {out}/members")
    assert "n_authors" in run(
        "community-activity {raw_posts} {out}/members {out}/activity --once"
    )


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("ingest-feed {feed_lines} {out}/posts {out}/quarantine --once", "line_id"),
        ("backfill {raw_posts} {out}/posts --days 2024-03-05", "received_date"),
        ("audit {stored_posts} {profiles}", "check_name"),
        ("convert-posts {stored_posts} {out}", "n_junk"),
        ("export-profiles {profiles} {out}", "document"),
        ("edges {stored_posts} {out}", "weight"),
        ("dedup-posts {raw_posts} {out} --once", "created_at"),
        ("attach-followers {raw_posts} {follower_lists} {out} --once", "followers"),
        ("upsert-profiles {raw_posts} {profiles} {out} --once", "status"),
        ("queue-authors {raw_posts} {profiles} {out} --once", "first_seen"),
        ("hashtag-trends {raw_posts} {out} --once", "hashtag"),
        ("maintain-edges {follower_lists} {out} --once", "fetched_at"),
        ("maintain-communities {follower_lists} {out} --once", "community"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_prints_output_table_rows(run, line, column):
    _, header, _, first_row, *_ = run(line).splitlines()
    assert f"{column}|" in header and first_row.startswith("|")


def test_refresh_profiles_reports_upsert_counts(run, written):
    counts = json.loads(
        run("refresh-profiles {out}/profiles {user_lookups} --initial {profiles}")
    )
    assert (
        counts["inserted"] + counts["updated"] + counts["kept"]
        == written("profiles").count()
    )


@pytest.mark.parametrize(
    "line", ["audit {profiles} {profiles}", "archive {profiles} {out} --once"]
)
def test_schema_mismatch_exits_with_error_message(run, line):
    with pytest.raises(SystemExit, match=r"column text \(string\) is missing"):
        run(line)
