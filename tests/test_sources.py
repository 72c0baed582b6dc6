"""Tests for tables, scratch storage and readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crowdtopics.operators.terms import build_stop_list
from crowdtopics.sources import files, schemas
from crowdtopics.sources.readers import read_message_folder, read_table
from crowdtopics.sources.scratch import (
    IterationState,
    scratch_path,
    scratch_scope,
    stage,
)
from crowdtopics.sources.stop_words import read_stop_words
from crowdtopics.sources.streams import FolderSource
from crowdtopics.sources.tables import ConcurrentWriteError, Table, publish
from crowdtopics.streaming.changes import ChangeLog
from tests.builders import StreamInputFolder, make_dataframe, raw_post
from tests.helpers import collect_sorted_rows


def ids(df):
    return [value for (value,) in collect_sorted_rows(df, "id")]


def test_table_reads_latest_replace_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")), "shift")
    table.append(spark.range(1), "with_underscore.1")

    reopened = Table(spark, str(tmp_path), "id bigint")
    assert ids(reopened.read()) == [0, 10, 11]
    assert ids(reopened.read_before("shift")) == [0, 1]
    assert reopened.append(spark.range(99), "with_underscore.1").n_rows == 1
    assert ids(reopened.read()) == [0, 10, 11]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    failing_df = spark.range(100).withColumn(
        "id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        publish(failing_df, str(tmp_path))
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]
    assert not any((tmp_path / "_pending").iterdir())
    assert ids(publish(spark.range(1), str(tmp_path))) == [0]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1), "earlier-run")
    table = Table(spark, str(tmp_path))
    for batch_id in range(4):
        table.replace(spark.range(batch_id), f"label.{batch_id}")
    reopened = Table(spark, str(tmp_path))
    assert (
        list(reopened.parts)
        == list(table.parts)
        == ["earlier-run", "label.2", "label.3"]
    )
    assert (ids(reopened.read_before("label.3")), ids(reopened.read())) == (
        [0, 1],
        [0, 1, 2],
    )


def test_replace_preserves_concurrent_appends(spark, tmp_path):
    appender = Table(spark, str(tmp_path))
    appender.append(spark.range(1))
    rewriter = Table(spark, str(tmp_path))
    shifted_df = rewriter.read().select((F.col("id") + 10).alias("id"))
    appender.append(spark.range(5, 6))
    rewriter.replace(shifted_df)
    appender.append(spark.range(6, 7))
    assert ids(Table(spark, str(tmp_path)).read()) == [5, 6, 10]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_concurrent_writes_with_same_mode_conflict(spark, tmp_path, write):
    first_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(0))
    write(Table(spark, str(tmp_path)), spark.range(5, 6))
    with pytest.raises(ConcurrentWriteError):
        write(first_writer, spark.range(1))
    assert ids(Table(spark, str(tmp_path)).read()) == [5]


def test_change_log_compaction_preserves_batch_history(spark, tmp_path):
    def open_change_log():
        return ChangeLog(spark, str(tmp_path), "id bigint")

    change_log = open_change_log()
    for batch_id in range(11):
        change_log.append(spark.range(1, 2, numPartitions=1), batch_id)
    assert len(list(tmp_path.iterdir())) == 1
    open_change_log().append(spark.range(1, 2), 3)
    assert (
        ids(open_change_log().read()) == [1] * 11
        and ids(open_change_log().read_before(3)) == [1] * 3
    )


def test_change_log_rejects_versioned_table_directory(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="numbered writes"):
        ChangeLog(spark, str(tmp_path), "id bigint")


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    outer_df = stage(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_file = stage(outer_df, "inner").inputFiles()[0]
        assert files.exists(spark, inner_file)
    assert not files.exists(spark, inner_file)
    assert ids(outer_df) == [0, 1, 2]


def test_iteration_state_retains_only_last_successful_iteration(spark):
    state = IterationState("example")
    first_df, _ = state.advance(spark.range(3), total=F.sum("id"))
    first_file = first_df.inputFiles()[0]
    with pytest.raises(PySparkException):
        state.advance(first_df.select((F.col("id") / 0).alias("id")), total=F.sum("id"))
    second_df, metrics = state.advance(
        first_df.select((F.col("id") + 1).alias("id")), total=F.sum("id")
    )
    assert ids(second_df) == [1, 2, 3] and metrics == {"total": 6}
    assert not files.exists(spark, first_file)


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "example")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "example")


def test_read_table_reports_all_schema_mismatches(spark, tmp_path):
    posts_df = make_dataframe(spark, schemas.RAW_POSTS, [raw_post(1)])
    invalid_df = posts_df.drop("lang").withColumn(
        "author", F.col("author").withField("followers_count", F.lit("many"))
    )
    invalid_df.write.parquet(str(tmp_path / "posts"))
    with pytest.raises(
        schemas.SchemaError,
        match=r"lang \(string\) is missing.*author.followers_count is string",
    ):
        read_table(spark, str(tmp_path / "posts"), schemas.RAW_POSTS)


def test_folder_source_validates_schema_once_files_exist(spark, tmp_path):
    stream_input = StreamInputFolder(spark, tmp_path, schemas.PROFILES)
    source = FolderSource(spark, str(stream_input.folder), schemas.RAW_POSTS)
    source.check_schema()
    stream_input.deliver((1, 1, "status", ""))
    with pytest.raises(schemas.SchemaError, match="post_id"):
        source.check_schema()


def test_stop_word_file_is_normalized_and_merged_with_job_specific_words(
    spark, tmp_path
):
    (tmp_path / "words").write_bytes(b"Above\r\n\r\n \tacross \r\nabove\r\n")
    stop_words_df = read_stop_words(spark, base_file=str(tmp_path / "words"))
    list_names = ("base", "community", "global")
    base_terms, community_terms, global_terms = (
        {row.term for row in build_stop_list(stop_words_df, name).collect()}
        for name in list_names
    )
    assert base_terms == {"above", "across"}
    assert (len(community_terms - base_terms), len(global_terms - base_terms)) == (
        42,
        43,
    )
    assert (community_terms - global_terms, global_terms - community_terms) == (
        {"ctto"},
        {"today", "turn"},
    )
    assert ("because",) in collect_sorted_rows(build_stop_list(read_stop_words(spark)))


def test_read_message_folder_returns_one_row_per_file(spark, tmp_path: Path):
    for name, content in {
        "cars/17": b"From: a\r\n\nb\n",
        "cars/18.txt": b"caf\xe9",
        "boats/named": b"x",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    rows = collect_sorted_rows(
        read_message_folder(spark, str(tmp_path)), "board", "content", "message_id"
    )
    assert rows[0][:2] == ("boats", "x")
    assert rows[1:] == [("cars", "From: a\r\n\nb\n", 17), ("cars", "caf�", 18)]
