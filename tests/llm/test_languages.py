"""Tests for compression-based language identification."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm import languages
from tableferry.llm.languages import identify_languages, train_dictionaries
from tableferry.llm.queries import language_predictions, read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import create_df, get_sample_path

OTHER_LANGUAGE_SYLLABLES = "zu pex qui vor ät schy ngo hap jé cly"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("aa", generate_text(n, 60)) for n in range(100, 140)] + [
        ("bb", generate_text(n, 60, OTHER_LANGUAGE_SYLLABLES)) for n in range(40)
    ]
    return create_df(
        spark,
        "lang string, text string",
        [*rows, (None, "text"), ("cc", None), ("cc", "123")],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def collect_language_predictions(docs_df, dictionaries) -> list[tuple[str, bool]]:
    rows = (
        identify_languages(docs_df, dictionaries)
        .select("lang_pred", "rejected", "score")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [row[:2] for row in rows]


def test_dictionaries_are_bounded_and_invariant_to_row_order_and_duplicates(
    labelled, dictionaries, monkeypatch
):
    assert sorted(dictionaries) == ["aa", "bb"]
    assert train_dictionaries(labelled.union(labelled).repartition(5)) == dictionaries
    assert (
        len(train_dictionaries(labelled, excerpts=3, excerpt_chars=20)["aa"]) <= 3 * 21
    )
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(RequestError):
        train_dictionaries(labelled)


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(
    spark, dictionaries
):
    texts = [
        generate_text(1, 2000) + " " + generate_text(1, 5000, OTHER_LANGUAGE_SYLLABLES),
        generate_text(2, 40).upper().replace(" ", "!! "),
    ]
    assert collect_language_predictions(
        create_documents_df(spark, texts), dictionaries
    ) == [("bb", False), ("aa", False)]


def test_dictionaries_are_ordered_by_descending_language_frequency(
    labelled, dictionaries
):
    assert list(dictionaries) == ["aa", "bb"]
    assert list(train_dictionaries(labelled.union(labelled.filter("lang = 'bb'")))) == [
        "bb",
        "aa",
    ]


def test_identifies_short_and_repetitive_texts(spark, dictionaries):
    phrases = [
        generate_text(seed, 3, OTHER_LANGUAGE_SYLLABLES) for seed in range(200, 210)
    ]
    texts = [*phrases, *(f"{phrase} " * 300 for phrase in phrases)]
    assert collect_language_predictions(
        create_documents_df(spark, texts), dictionaries
    ) == [("bb", False)] * len(texts)


def test_handles_edge_case_rows_and_unknown_scripts(spark, dictionaries):
    undetermined, known = ("und", True), ("aa", False)
    expected = [
        *[undetermined] * 3,
        *[known] * 4,
        undetermined,
        ("aa", True),
        known,
        undetermined,
    ]
    assert (
        collect_language_predictions(
            create_documents_df_with_ids(
                spark, [*make_edge_case_rows(), (1, "12 + 3 = ²")]
            ),
            dictionaries,
        )
        == expected
    )


def test_handles_ties_and_empty_input(spark, labelled, dictionaries):
    docs_df = create_documents_df(spark, [generate_text(1, 50)])
    assert collect_language_predictions(
        docs_df, {**dictionaries, "zz": dictionaries["aa"]}
    ) == [("aa", True)]
    assert collect_language_predictions(
        docs_df, {"zz": dictionaries["aa"], **dictionaries}
    ) == [("zz", True)]
    assert collect_language_predictions(
        docs_df, train_dictionaries(labelled.limit(0))
    ) == [("und", True)]
    assert collect_language_predictions(docs_df.limit(0), dictionaries) == []


def test_held_out_accuracy(spark):
    data_dir = get_sample_path("sf0.01")
    predictions_df = (
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir), "doc_id")
    )
    metrics = (
        F.avg(flag.cast("int"))
        for flag in (F.col("lang") == F.col("lang_pred"), F.col("rejected"))
    )
    accuracy, rejection_rate = predictions_df.select(*metrics).first()
    assert accuracy > 0.96 and rejection_rate < 0.03
