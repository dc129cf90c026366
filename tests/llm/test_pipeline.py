"""Test the corpus pipeline on a synthetic corpus with one test case per stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfpulse.llm.tokenizing import TOKEN_DTYPE
from shelfpulse.sinks.scratch import materialize_to_parquet
from shelfpulse.sources.dataset import table_path
from tests.comparison import rows
from tests.llm.samples import make_documents, generate_text, with_edge_case_rows
from tests.llm.test_tokens import reference_token_ids

EMAIL_ADDRESS = "someone@example.org"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80 + doc_id) for doc_id in range(30)} | {
    30: None,
    31: "",
}
LOW_QUALITY_DOCS = {doc_id: "$$$ " * doc_id for doc_id in range(40, 60)}
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: f"{CLEAN_DOCS[2]} more"}
CONTAMINATED_DOCS = {80: f"{generate_text(80, 60)} {generate_text(99, 20)}"}
PII_DOCS = {90: f"{generate_text(90, 90)} {EMAIL_ADDRESS}"}


@pytest.fixture
def data_dir(tmp_path):
    empty_ids = pa.array([], pa.int64())
    tables = {
        "labels": {
            "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
            "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
        },
        "benchmark": {"item_id": [1], "text": [generate_text(99, 20)]},
        "documents": {"doc_id": empty_ids, "text": empty_ids.cast(pa.string())},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(str(tmp_path), name))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    docs_df = make_documents(
        spark,
        with_edge_case_rows(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
        ),
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    input_dtypes, stage_outputs = docs_df.dtypes, []
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        stage_outputs.append(dict(rows(docs_df.select("doc_id", "text"))))
        assert docs_df.dtypes == input_dtypes and docs_df.count() == len(
            stage_outputs[-1]
        )

    retained_docs = CLEAN_DOCS | PII_DOCS
    assert stage_outputs[:3] == [
        retained_docs | DUPLICATE_DOCS | CONTAMINATED_DOCS,
        retained_docs | CONTAMINATED_DOCS,
        retained_docs,
    ]
    assert (
        stage_outputs[3] | PII_DOCS == stage_outputs[2]
        and EMAIL_ADDRESS not in stage_outputs[3][90]
    )
    packed_rows = rows(pack(spark, docs_df, data_dir).select("doc_id", "ids"))
    expected = reference_token_ids(
        corpus_pipeline.VOCABULARY, stage_outputs[3], corpus_pipeline.END_ID
    )
    assert {
        doc_id: np.frombuffer(ids, TOKEN_DTYPE).tolist() for doc_id, ids in packed_rows
    } == expected


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
