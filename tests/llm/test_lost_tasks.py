"""Test that file-writing tasks produce correct results when retried after a partial write."""

import pytest
from pyspark import TaskContext

from crowdtopics.llm import task_files
from crowdtopics.llm.archives.conversion import convert_arc_folder
from crowdtopics.llm.archives.warc import read_warc
from crowdtopics.llm.tokens.store import read_token_store, write_token_store
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, reference_token_ids


@pytest.fixture(autouse=True)
def first_attempts_leave_half_a_file(monkeypatch):
    original_create = task_files.create

    def create_and_fail_once(uri):
        if TaskContext.get().attemptNumber() > 0:
            return original_create(uri)
        with original_create(uri) as sink:
            sink.write(b"half")
        raise OSError("made-up loss of an executor")

    monkeypatch.setattr(task_files, "create", create_and_fail_once)


def test_token_store_recovers_from_task_failure(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, generate_text(1)), (2, None)]), str(tmp_path)
    )
    assert len(list(tmp_path.glob("shards/*.zst"))) == 2
    assert collect_sorted_rows(
        read_token_store(spark, str(tmp_path)), "doc_id", "start"
    ) == [(1, 0), (2, len(reference_token_ids(generate_text(1))))]


def test_archive_conversion_recovers_from_task_failure(spark, tmp_path):
    # A synthetic capture.
    (tmp_path / "old.arc").write_text(
        "http://a/ 192.0.2.1 19961104142103 text/plain 4\npage\n"
    )
    conversion = convert_arc_folder(spark, str(tmp_path), str(tmp_path / "new"))
    assert len(list(tmp_path.glob("new/warc/*.gz"))) == 2
    assert collect_sorted_rows(read_warc(conversion.files), "url", "payload") == [
        ("http://a/", b"page")
    ]
