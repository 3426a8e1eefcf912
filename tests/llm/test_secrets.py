"""Tests for secret detection and redaction. All credentials are synthetic test data."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import secrets
from tableferry.llm.layers import Layer
from tableferry.llm.queries import read_corpus_table, secret_findings
from tableferry.llm.secrets import find_secrets, redact_secrets, find_secrets_in_text
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    create_documents_df_with_ids,
)
from tests.support import assert_same_rows, get_sample_path

SECRET = "password=made-up-42"


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODINGS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    **{
        module.__name__: lambda text, module=module: encode_base64(
            module.compress(text.encode())
        )
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}


def find_plaintext_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "API_key",
                "ſecret",
                "=",
                ": ",
                '"',
                " ",
                "AKIA",
                "X" * 8,
                "0a" * 6,
                "é",
            ]
        )
    )
)
def test_plaintext_secrets_are_leftmost_valid_matches(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_secrets_in_text(text) if span.found_by == "pattern"
    ] == find_plaintext_secrets(text)


@settings(deadline=None)
@given(st.lists(st.sampled_from(sorted(ENCODINGS)), min_size=1, max_size=3))
def test_secrets_in_nested_encodings_map_to_source_span(encoding_names):
    encoded = SECRET
    for name in encoding_names:
        encoded = ENCODINGS[name](encoded)
    text = f"caf%C3%A9 &amp; \U0001f4e6 ({encoded}) end"
    assert {
        text[span.start : span.end]
        for span in find_secrets_in_text(text)
        if span.kind == "assign"
    } == {encoded}


@pytest.mark.parametrize(
    ("before", "hidden", "found_by"),
    [
        ("?q=a%20b&", "token%253Dmade-up", "url>url"),
        ("", "pass\N{ZERO WIDTH SPACE}word\N{FULLWIDTH EQUALS SIGN}made-up", "unicode"),
        ('{\\"', 'secret\\": \\"made-up', "unicode"),
        ("", "\\u{74}oken=made-up", "unicode"),
        *(
            ("run ", encode_base64(SECRET.encode(encoding)), "base64>utf16")
            for encoding in ("utf-16", "utf-16-le", "utf-16-be")
        ),
        ("see.", "org/x/" + ENCODINGS["gzip"](SECRET), "base64>gzip"),
        (
            "mail:\n",
            base64.encodebytes(b"." * 50 + b" " + SECRET.encode()).decode().strip(),
            "base64",
        ),
    ],
)
def test_detects_obfuscated_secrets(spark, before, hidden, found_by):
    (span,) = (
        find_secrets(create_documents_df(spark, [before + hidden]))[["secrets"]]
        .first()
        .secrets
    )
    assert tuple(span) == ("assign", len(before), len(before + hidden), found_by)


def test_reports_each_encoded_and_plaintext_occurrence_once():
    encoded = ENCODINGS["base64"](SECRET)
    assert [
        span.found_by
        for span in find_secrets_in_text(f"%20 {SECRET} {encoded} {encoded}")
    ] == ["pattern", "base64", "base64"]


def test_decoding_has_no_depth_limit_and_terminates_on_cycles(monkeypatch):
    encoded = SECRET.encode()
    for _ in range(40):
        encoded = zstandard.compress(base64.b64encode(encoded))
    assert "assign" in [
        span.kind for span in find_secrets_in_text(encode_base64(encoded))
    ]

    monkeypatch.setattr(
        secrets,
        "inner_layers",
        lambda text, _: [Layer("mirror", text[::-1], lambda *span: span)],
    )
    assert [span.found_by for span in find_secrets_in_text(SECRET[::-1])] == ["mirror"]


def test_reports_decompression_bomb_as_oversized():
    payload = encode_base64(gzip.compress(b" " * 20_000_000))
    assert find_secrets_in_text(f"a {payload}", max_unpacked_bytes=1000) == [
        ("oversized", 2, 2 + len(payload), "base64>gzip")
    ]


def test_decodes_multiline_base64_in_json_string():
    lines = (
        base64.encodebytes(b"." * 50 + b" " + SECRET.encode())
        .decode()
        .strip()
        .replace("\n", "\\n")
    )
    assert find_secrets_in_text(lines) == [("assign", 0, len(lines), "unicode>base64")]


def test_reports_overlapping_streams_as_oversized_instead_of_rescanning():
    # Each gzip header sets the FNAME flag, but the file name is never null-terminated.
    headers = encode_base64(b"\x1f\x8b\x08\x08abcdef" * 3000)
    assert find_secrets_in_text(headers) == [
        ("oversized", 0, len(headers), "base64>gzip")
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    docs_df = create_documents_df_with_ids(
        spark, make_edge_case_rows(f"token={'0f' * 16} {ENCODINGS['zlib'](SECRET)}.")
    )
    kinds = [
        [span.kind for span in row.secrets]
        for row in find_secrets(docs_df).select("secrets").collect()
    ]
    assert kinds == [[]] * (len(make_edge_case_rows()) - 1) + [
        ["assign", "hex", "assign"]
    ]
    assert_same_rows(
        redact_secrets(docs_df, "#"),
        create_documents_df_with_ids(spark, make_edge_case_rows("# #.")),
    )
    assert find_secrets(create_documents_df_with_ids(spark, [])).isEmpty()


def test_query_counts_and_hashes_plaintext_secret_spans(spark):
    data_dir, expected = get_sample_path("sf0.01"), []
    for doc in read_corpus_table(spark, data_dir).collect():
        spans = find_plaintext_secrets(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(secret_findings(spark, data_dir), expected)
