"""Tests for PII detection and redaction. All addresses and numbers are synthetic test data."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.crf import Crf
from tableferry.llm.pii import find_pii, pii_in, redact_pii, train_pii_tagger
from tableferry.llm.pii_examples import EXAMPLE_COLUMNS, generate_synthetic_examples
from tableferry.llm.queries import personal_data_findings, read_corpus_table
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import assert_same_rows, create_df, get_sample_path


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_synthetic_examples(spark))


def find_pii_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def compute_luhn_sum(value: str) -> int:
        return sum(
            sum(map(int, str(digit << i % 2)))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and compute_luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    crf = Crf(None, rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(lengths.sum(), 3))
    best_tags = []
    marginals = np.zeros_like(emissions)
    transitions = np.zeros((3, 3))
    for token_indices in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        weights = {
            path: np.exp(
                sum(map(crf.transitions.item, pairwise((0, *path))))
                + emissions[token_indices, path].sum()
            )
            for path in product(range(3), repeat=len(token_indices))
        }
        best_tags += max(weights, key=weights.get)
        for path, weight in weights.items():
            marginals[token_indices, path] += weight / sum(weights.values())
            for transition in pairwise((0, *path)):
                transitions[transition] += weight / sum(weights.values())
    assert crf.decode(emissions, lengths).tolist() == best_tags
    assert crf.marginals(emissions, lengths) == (
        pytest.approx(marginals),
        pytest.approx(transitions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ (\né1",
                "x@y.z",
                "4111 1111 1111 1111",
                "1.2.",
                "00255",
                "256",
                "+49 30 555",
            ]
        )
    )
)
def test_preserves_all_valid_pattern_matches(tagger, parts):
    text = "".join(parts)
    (spans,) = pii_in(pa.array([text]), tagger)
    assert [
        span[:3] for span in spans if span.found_by == "pattern"
    ] == find_pii_matches(text)


def test_held_out_exact_match_accuracy(spark, tagger):
    rows = generate_synthetic_examples(spark, rows=500, seed=1).collect()
    predictions = pii_in(pa.array([row.text for row in rows]), tagger)
    is_correct = [
        {span[:3] for span in spans} == set(map(tuple, row.spans))
        for row, spans in zip(rows, predictions, strict=True)
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize(
    ("text", "values"),
    [
        (
            "é\nRing (415) 555-0134 or 415-555-0188, by 2024-03-01.",
            ["(415) 555-0134", "415-555-0188"],
        ),
        ("Ask jane [at] example [dot] org today", ["jane [at] example [dot] org"]),
        ("It cost $1,234.50 in 1999, see section 3.2.1 (p. 33-45) of example.com", []),
        ("odd### words,$$$ with.%%% debris&&&", []),
    ],
)
def test_tagger_detects_pii_missed_by_patterns_without_false_positives(
    tagger, text, values
):
    assert [
        text[span.start : span.end] for span in pii_in(pa.array([text]), tagger)[0]
    ] == values


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    long_prefix = "a" * 200_000 + " " + "1" * 200_000 + " and"
    docs_df = create_documents_df_with_ids(
        spark, make_edge_case_rows(f"{long_prefix} jo@example.org.")
    )
    kinds = [
        [span.kind for span in row.pii]
        for row in find_pii(docs_df, tagger).select("pii").collect()
    ]
    assert kinds == [[]] * (len(make_edge_case_rows()) - 1) + [["email"]]
    assert_same_rows(
        redact_pii(docs_df, tagger, "#"),
        create_documents_df_with_ids(spark, make_edge_case_rows(f"{long_prefix} #.")),
    )
    assert find_pii(create_documents_df_with_ids(spark, []), tagger).isEmpty()


def test_training_supports_custom_entity_types_and_empty_input(spark):
    def make_example(seed: int) -> tuple:
        prefix, name, suffix = generate_text(seed, 3).title().split()
        return f"{prefix} Dr {name} {suffix}", [
            ("name", len(prefix) + 4, len(prefix) + 4 + len(name))
        ]

    edge_case_rows = [
        (None, None),
        ("", []),
        ("a b", [None, (None, 0, 1), ("name", None, 1)]),
    ]
    name_tagger = train_pii_tagger(
        create_df(
            spark, EXAMPLE_COLUMNS, [*map(make_example, range(40)), *edge_case_rows]
        )
    )
    untrained_tagger = train_pii_tagger(create_df(spark, EXAMPLE_COLUMNS, []))
    texts = pa.array(["Ask Dr Quill Today 1.2.3.4"])
    assert pii_in(texts, name_tagger) == [
        [("ip", 19, 26, "pattern"), ("name", 7, 12, "tagger")]
    ]
    assert pii_in(texts, untrained_tagger) == [[("ip", 19, 26, "pattern")]]


def test_query_hashes_pattern_matches_and_does_not_flag_clean_documents(spark):
    data_dir = get_sample_path("sf0.01")
    for row in (
        personal_data_findings(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    ):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pii_matches(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", row.text)
