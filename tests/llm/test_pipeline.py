"""End-to-end pipeline tests, using a corpus with one test case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tableferry.scratch import stage
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import assert_same_rows, create_df

LONG_TEXT = make_edge_case_rows()[-1][1]
# The credential is synthetic test data.
LEAKY, MASKED = (
    f"{generate_text(5, 80)} {suffix}"
    for suffix in ("api_key: made-up-123456", "[REDACTED]")
)
ROWS = [
    *[(1, generate_text(1, 80))] * 2,
    (2, generate_text(1, 83)),
    (3, f"{generate_text(3, 40)} {generate_text(99, 20)}"),
    (4, LONG_TEXT),
    (5, LEAKY),
    (6, None),
    (7, ""),
    (8, "404 ..."),
    (None, generate_text(9, 80)),
]


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list[tuple]) -> str:
        lang = F.when(F.col("doc_id") != 5, "aa")
        docs_df = create_documents_df_with_ids(spark, rows).withColumns(
            {"lang": lang, "n_chars": F.length("text").cast("bigint")}
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_df(
            spark, "item_id bigint, text string", [(1, generate_text(99, 20))]
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    data_dir = write_corpus(ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, None],
        [1, 3, 4, 5, None],
        [1, 4, 5, None],
        [1, 4, 5, None],
    ]
    for (_, transform), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df.select("doc_id", "score", "row"),
            [(doc_id, "extra", "extra") for doc_id in expected_ids],
        )
    expected_texts = (generate_text(1, 80), LONG_TEXT, MASKED, generate_text(9, 80))
    assert_same_rows(
        docs_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir),
    )


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()
