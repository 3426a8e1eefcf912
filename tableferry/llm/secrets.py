"""Detect credentials, including those inside nested URL, Unicode, base64 and compressed encodings.

Each text is decoded breadth-first: a layer is scanned, then the results of one more decoding step are queued, until
no new layers remain. Findings are mapped back through the layers to offsets in the original text. The scan takes a
single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tableferry.llm.layers import ENCODING_HINT, Layer, inner_layers
from tableferry.llm.spans import (
    MASK,
    PATTERN,
    Rule,
    Span,
    prefilter_texts,
    with_spans,
    with_spans_masked,
)

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Match assignments to credential keywords, cloud access key ids and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        re.compile(
            rf"""({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    Rule("hex", re.compile("[0-9a-f]{24,}")),
)

# Kind reported for an encoded payload that could not be scanned because it exceeds the decoded size limit.
OVERSIZED = "oversized"
KINDS = (*(rule.kind for rule in RULES), OVERSIZED)

MAX_UNPACKED_BYTES = 32 << 20

# Unescaping copies the whole layer, so the size budget also includes this multiple of the text's length.
_MAX_COPIES = 64

# Access keys and hexadecimal keys consist of base64 characters, so ENCODING_HINT already matches them.
_PREFILTER_PATTERN = f"(?i:{_KEYWORDS})|{ENCODING_HINT}"


def find_secrets(
    docs: DataFrame, max_unpacked_bytes: int = MAX_UNPACKED_BYTES
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(kind, start, end, found_by)`` sorted by start, then kind.

    ``found_by`` is ``pattern`` for a plaintext secret. Otherwise it lists the encodings, outermost first, such as
    ``url>base64>gzip``. A secret inside base64 or compressed data gets the span of the entire payload. Null and empty
    texts yield an empty array, and duplicate rows are scanned independently.

    Nesting depth is unlimited. To guard against decompression bombs, a payload is reported as ``oversized`` if it
    would push the total size of a text's layers above ``max_unpacked_bytes`` plus 64 times the text's length.
    Payloads crafted from overlapping streams are also reported as ``oversized``.
    """
    return with_spans(
        docs, "secrets", partial(_scan_block, max_unpacked_bytes=max_unpacked_bytes)
    )


def redact_secrets(
    docs: DataFrame, mask: str = MASK, max_unpacked_bytes: int = MAX_UNPACKED_BYTES
) -> DataFrame:
    """Replace everything :func:`find_secrets` detects with ``mask``. No rows are dropped and nulls are preserved."""
    return with_spans_masked(
        docs, partial(_scan_block, max_unpacked_bytes=max_unpacked_bytes), mask
    )


def find_secrets_in_text(
    text: str, max_unpacked_bytes: int = MAX_UNPACKED_BYTES
) -> list[Span]:
    """Return the secret spans in ``text``. A secret found in several layers is attributed to the outermost one."""
    findings: dict[tuple[str, int, int], str] = {}
    size_budget = max_unpacked_bytes + _MAX_COPIES * len(text)
    seen = {_dedup_key(text, ())}
    worklist: deque[tuple[str, tuple[Layer, ...]]] = deque([(text, ())])

    def record_finding(
        kind: str, start: int, end: int, path: tuple[Layer, ...]
    ) -> None:
        encodings = ">".join(layer.encoding for layer in path)
        findings.setdefault(
            (kind, *_outermost_span(start, end, path)), encodings or PATTERN
        )

    while worklist:
        content, path = worklist.popleft()
        for rule in RULES:
            for span in rule.find(content):
                record_finding(span.kind, span.start, span.end, path)
        for layer in inner_layers(content, size_budget):
            inner_path = (*path, layer._replace(text=None))
            if layer.text is None or len(layer.text) > size_budget:
                record_finding(OVERSIZED, 0, len(layer.text or ""), inner_path)
            elif (
                layer.text
                and (layer_key := _dedup_key(layer.text, inner_path)) not in seen
            ):
                seen.add(layer_key)
                size_budget -= len(layer.text)
                worklist.append((layer.text, inner_path))
    spans = (Span(*span_key, found_by) for span_key, found_by in findings.items())
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _scan_block(texts: pa.Array, max_unpacked_bytes: int) -> list[list[Span]]:
    spans = {
        row: find_secrets_in_text(text, max_unpacked_bytes)
        for row, text in prefilter_texts(texts, _PREFILTER_PATTERN)
    }
    return [spans.get(row, []) for row in range(len(texts))]


def _outermost_span(start: int, end: int, path: tuple[Layer, ...]) -> tuple[int, int]:
    for layer in reversed(path):
        start, end = layer.outward(start, end)
    return start, end


def _dedup_key(content: str, path: tuple[Layer, ...]) -> tuple[bytes, tuple[int, int]]:
    """Key a layer by content hash and source span to deduplicate reordered decodings and self-containing streams."""
    return xxhash.xxh3_128_digest(
        content.encode("utf-8", "surrogatepass")
    ), _outermost_span(0, len(content), path)
