"""Tests for the k-nearest-neighbours (k-NN) quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableferry.llm.quality import embed, score_quality, train_quality_model
from tableferry.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import create_df, get_sample_path

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 60).split()
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 60))[
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 60) for seed in range(30)] + [
        generate_low_quality_text(seed) for seed in range(30)
    ]
    return train_quality_model(
        create_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, [(n, int(n < 30)) for n in range(60)]),
    )


def test_scores_match_weighted_knn_reference(spark, model):
    texts = [
        generate_text(50, 40),
        generate_low_quality_text(51),
        generate_low_quality_text(52),
        generate_low_quality_text(53),
        generate_text(54, 30) + generate_low_quality_text(54)[:150],
    ]
    expected = []
    for similarities in embed(pa.array(texts), model) @ model.vectors.T:
        nearest_indices = np.argsort(-similarities)[:15]
        expected.append(
            np.average(
                model.labels[nearest_indices], weights=similarities[nearest_indices]
            )
        )
    scores = [
        row.score
        for row in score_quality(create_documents_df(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(expected)
    assert scores[0] > 0.9 and max(scores[1:4]) < 0.3


def test_scores_edge_case_rows(spark, model):
    scores = [
        row.score
        for row in score_quality(
            create_documents_df_with_ids(spark, make_edge_case_rows()), model
        )
        .select("score")
        .collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == 0.5 and scores[3] == pytest.approx(scores[4])


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs_df = create_documents_df_with_ids(
        spark,
        [
            (1, "same text"),
            (2, "same text"),
            (2, "same text"),
            (3, "same text"),
            (4, None),
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (99, 1)],
    )
    tied_model = train_quality_model(docs_df, labels_df)
    assert tied_model.labels.tolist() == [1, 0.5, 0]
    assert score_quality(
        docs_df, tied_model, neighbours=1
    ).first().score == pytest.approx(0.5)
    assert len(train_quality_model(docs_df, labels_df, max_examples=2).labels) == 2


def test_handles_empty_input(spark, model):
    untrained_model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_quality(create_documents_df(spark, ["text"]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark):
    data_dir = get_sample_path("sf0.01")
    predictions_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    accuracy_by_label = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert accuracy_by_label[1] > 0.95 and accuracy_by_label[0] > 0.8
