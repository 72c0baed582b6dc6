"""End-to-end pipeline tests on a synthetic corpus with one dirty document per cleaning stage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdtopics.llm.tokens.encoding import ID_TYPE
from crowdtopics.sources.readers import dataset_path
from crowdtopics.sources.scratch import stage
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_token_ids,
)

CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id) for doc_id in range(100, 120)}
DIRTY_DOCUMENTS = {
    1: generate_text(1).replace(" ", "$$$ "),
    200: CLEAN_DOCUMENTS[100].replace(".", "!", 1),
    3: f"{generate_text(3)} {generate_text(999, 12)}",
    4: f"{generate_text(4)} Write to ann@example.org today.",
}


def write_corpus_dataset(spark, corpus_dir, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", F.length("text"))
    benchmark_df = make_dataframe(
        spark, "item_id bigint, text string", [(1, generate_text(999, 12))]
    )
    for name, df in {"documents": docs_df, "benchmark": benchmark_df}.items():
        df.write.parquet(dataset_path(str(corpus_dir), name))
    return str(corpus_dir)


def test_pipeline_drops_or_redacts_dirty_documents_and_packs_all_remaining_tokens(
    spark, tmp_path
):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus_dataset(
            spark, tmp_path, (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items()
        ),
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += np.frombuffer(ids, ID_TYPE).tolist()
    expected_docs = CLEAN_DOCUMENTS | {
        4: DIRTY_DOCUMENTS[4].replace("ann@example.org", "[EMAIL]")
    }
    assert ids_by_doc == {
        doc_id: reference_token_ids(text) for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(
    ("name", "n_left"),
    [
        ("quality_rules", 7),
        ("near_duplicates", 13),
        ("decontamination", 15),
        ("personal_data", 15),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, n_left):
    corpus_dir = write_corpus_dataset(
        spark, tmp_path, [*EDGE_CASE_ROWS, (30, DIRTY_DOCUMENTS[4])]
    )
    docs_df = spark.read.parquet(dataset_path(corpus_dir, "documents"))
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir), name
    )
    assert result_df.dtypes == docs_df.dtypes and result_df.count() == n_left
    assert result_df.where("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_dataset(spark, tmp_path, [])
    ).isEmpty()
