"""Tests for license detection."""

from __future__ import annotations

import re

import pytest

from tableferry.errors import RequestError
from tableferry.llm import licenses
from tableferry.llm.license_notices import TEMPLATE_COLUMNS, common_notices
from tableferry.llm.licenses import Banding, find_licenses, list_licenses
from tableferry.llm.queries import license_findings, read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    get_sample_path,
)


@pytest.mark.parametrize(
    "banding", [Banding(), Banding(0.6, 0.01, 2), Banding(1, 1e-6)]
)
def test_band_count_is_minimal_for_max_false_negative_rate(banding):
    band_miss_prob = 1 - banding.least_similarity(4) ** banding.rows
    assert (
        band_miss_prob ** banding.bands(4)
        <= banding.max_miss
        < band_miss_prob ** (banding.bands(4) - 1)
    )


def test_distinguishes_similar_notices_at_any_offset(spark):
    notices = common_notices(spark).collect()
    texts = [
        f"{generate_text(n, n % 41)}\n# {notice.text.upper()}\n{generate_text(n, n % 3)}"
        for n, notice in enumerate(notices)
    ]
    matches_df = find_licenses(
        create_documents_df(spark, texts), common_notices(spark)
    ).drop("text_hash")
    assert_same_rows(
        matches_df,
        [(n, notice.license, 1.0, n % 41) for n, notice in enumerate(notices)],
    )


@pytest.mark.parametrize("rows", [1, 2])
def test_containment_is_exact_and_ignores_scattered_fragments(spark, rows):
    words = [f"w{i}" for i in range(52)]
    # Synthetic, deliberately corrupted copies. Each replaced word changes three of the 50 shingles.
    corrupted_copies = [
        [
            "x" if n % 5 == 4 and n < 5 * num_edits else word
            for n, word in enumerate(words)
        ]
        for num_edits in range(6)
    ]
    texts = [
        f"{generate_text(n, 25 * n)} {' '.join(copy)}"
        for n, copy in enumerate(corrupted_copies)
    ]
    texts.append(
        f"{' '.join(words[:28])} {generate_text(9, 300)} {' '.join(words[26:])}"
    )
    templates_df = create_df(spark, TEMPLATE_COLUMNS, [("T", None, " ".join(words))])
    matches_df = find_licenses(
        create_documents_df(spark, texts), templates_df, Banding(rows=rows)
    )
    assert_same_rows(
        matches_df.select("doc_id", "containment"),
        [(n, (50 - 3 * n) / 50) for n in range(4)],
    )


def test_handles_edge_case_rows_and_templates(spark):
    rows = make_edge_case_rows(
        "Licensed under CC BY 4.0, or else: released under CC BY-SA 3.0."
    )
    edge_case_templates_df = create_df(
        spark,
        TEMPLATE_COLUMNS,
        [(None, None, generate_text(1, 9)), ("A", "A", None), ("B", "B", "a b")],
    )
    templates_df = (
        common_notices(spark).union(common_notices(spark)).union(edge_case_templates_df)
    )
    expected = [
        *((doc_id, [], 0.0) for doc_id, _ in rows[:-1]),
        (rows[-1][0], ["CC-BY-4.0", "CC-BY-SA-3.0"], 1.0),
    ]
    assert_same_rows(
        list_licenses(create_documents_df_with_ids(spark, rows), templates_df), expected
    )


def test_handles_empty_input_and_rejects_too_many_templates(spark, monkeypatch):
    assert list_licenses(
        create_documents_df(spark, []), common_notices(spark)
    ).isEmpty()
    assert find_licenses(
        create_documents_df(spark, ["All rights reserved."]),
        common_notices(spark).limit(0),
    ).isEmpty()
    monkeypatch.setattr(licenses, "MAX_TEMPLATES", 3)
    with pytest.raises(RequestError):
        find_licenses(create_documents_df(spark, []), common_notices(spark))


def test_query_finds_all_notices_without_python_udfs_or_cross_joins(spark):
    data_dir = get_sample_path("sf0.01")
    findings_df = license_findings(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(findings_df)
    )
    expected_df = read_corpus_table(spark, data_dir).where(
        "text rlike 'Licensed under|License|rights reserved'"
    )
    assert_same_rows(
        findings_df.where("n_licenses > 0").select("doc_id"),
        expected_df.select("doc_id"),
    )
