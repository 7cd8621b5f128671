"""End-to-end pipeline tests with one injected case per stage. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assaylake.session import materialize, create_small_dataframe
from tests.llm.brute_force import whole_text_tokenizer
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, tuples

PASSAGE = generate_text(30, 50)
CLEAN_ROWS = [(doc_id, generate_text(40, doc_id)) for doc_id in range(100, 130)]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(40, doc_id)} idiot") for doc_id in range(130, 150)
]
INJECTED_ROWS = [
    (200, f"{generate_text(40, 100)} again"),
    (201, f"{generate_text(99, 51)} {PASSAGE}"),
    (202, "a@b.example"),
]


@pytest.fixture
def data_folder(spark, corpus, tmp_path):
    def write_tables(rows: list[tuple]) -> str:
        labels = [(doc_id, int(doc_id >= 130)) for doc_id in range(105, 145)]
        tables = {
            "documents": corpus(rows).withColumn(
                "n_chars", F.length("text").cast("bigint")
            ),
            "labels": create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
            "benchmark": create_small_dataframe(
                spark, [(1, PASSAGE)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_cleans_expected_rows_and_preserves_schema(spark, data_folder):
    rows = [*EDGE_CASE_ROWS, *CLEAN_ROWS, *TOXIC_ROWS, *INJECTED_ROWS]
    data_dir = data_folder(rows)
    dropped_by_stage = {
        "toxicity": TOXIC_ROWS,
        "near_duplicates": [(5, "ONE"), (6, generate_text(80, 6)), INJECTED_ROWS[0]],
        "decontamination": [INJECTED_ROWS[1]],
        "personal_data": [INJECTED_ROWS[2]],
    }
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        rows += [(202, "[EMAIL]")] if name == "personal_data" else []
        assert docs_df.dtypes == input_df.dtypes
        expected_docs = [
            (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
        ]
        assert_rows(docs_df.select("doc_id", "text", "n_chars"), expected_docs)
    encode = whole_text_tokenizer().encode_ordinary
    expected_tokens = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert_rows(
        tokenize(spark, docs_df, data_dir).select("doc_id", "token_ids"),
        expected_tokens,
    )


def test_empty_corpus_returns_no_rows(spark, data_folder):
    assert tuples(corpus_pipeline.run(spark, data_folder([]))) == []
