"""Find and mask text spans using regex rules with match validation."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.texts import BlockFunction, map_texts

MASK = "[REDACTED]"

# The ``found_by`` value for a direct regex match on the original text.
PATTERN = "pattern"

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "found_by": pa.string(),
        }
    )
)


class Span(NamedTuple):
    """A finding's kind, character offsets and detection method."""

    kind: str
    start: int
    end: int
    found_by: str = PATTERN


class Rule(NamedTuple):
    """A regex and a validator that each match must pass."""

    kind: str
    pattern: re.Pattern[str]
    is_valid: Callable[[re.Match[str]], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation. Rejected matches are not rescanned."""
        return (
            Span(self.kind, *match.span())
            for match in self.pattern.finditer(text)
            if self.is_valid(match)
        )


SpanFinder = Callable[[pa.Array], list[list[Span]]]


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each row matching the RE2 ``pattern``. This is much faster than a full scan."""
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist(), strict=True)


def with_spans(docs: DataFrame, output_col: str, find_spans: SpanFinder) -> DataFrame:
    """Add ``output_col`` with the spans found in each text."""

    def make_block_fn() -> BlockFunction:
        return lambda texts: pa.array(find_spans(texts), SPANS_TYPE)

    return docs.withColumn(output_col, map_texts(make_block_fn, SPANS_TYPE))


def with_spans_masked(docs: DataFrame, find_spans: SpanFinder, mask: str) -> DataFrame:
    """Replace every detected span with ``mask``. Texts with no findings, including nulls, are left unchanged."""

    def mask_block(texts: pa.Array) -> pa.Array:
        rows = zip(texts, find_spans(texts), strict=True)
        return pa.array(
            [
                mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(lambda: mask_block, pa.string()), "text")
    )


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span in ``text`` with ``mask``, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
