"""Run each CLI command against one synthetic table that has the input columns of all commands."""

import pytest
from pyspark.sql import functions as F

from crowdtopics.llm.cli import main
from tests.builders import make_dataframe
from tests.llm.corpora import generate_text, tokenizer_path


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("input") / "table")
    df = make_dataframe(
        spark,
        "doc_id bigint, text string",
        [(1, generate_text(1)), (2, generate_text(1)), (3, None)],
    )
    numeric_columns = dict.fromkeys(
        ["item_id", "page_id", "message_id", "sent_at"], F.col("doc_id")
    )
    null_spans = F.lit(None).cast("array<struct<kind: string, start: int, end: int>>")
    content_columns = {
        "url": F.lit("url"),
        "role": F.lit("user"),
        "html": F.col("text"),
        "spans": null_spans,
    }
    df.withColumns(numeric_columns | content_columns).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("line", "output", "n_rows"),
    [
        ("convert-arc", "files", 0),
        ("extract", "", 3),
        ("chats", "", 3),
        ("filter --min-probability 0.9", "", 2),
        ("deduplicate --min-percent 90", "", 2),
        ("decontaminate --benchmark {table}", "", 1),
        ("redact --labelled {table}", "", 3),
        ("score", "", 3),
        ("pack --max-length 128 --end-id 0", "length=128", 2),
        ("store --tokenizer {tokenizer}", "index", 1),
    ],
)
def test_command_writes_output_table(spark, tmp_path, table, line, output, n_rows):
    command, *options = line.format(
        table=table, tokenizer=tokenizer_path("byte_bpe_50k.json")
    ).split()
    main([command, table, str(tmp_path / "target"), *options], spark)
    assert spark.read.parquet(str(tmp_path / "target" / output)).count() == n_rows
