"""Helpers for building small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score rejected lang_pred secrets pii fingerprint key row result digest node size count word start length "
    "text_hash has_words words license matches"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tel ra sun fo di wen lu"
) -> str:
    """Generate a text of random words with two to four syllables each."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows(suffix: str = "") -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, duplicate and Unicode rows, plus a text longer than a block ending in ``suffix``."""
    return [
        (100, None),
        (101, ""),
        (102, " \t\r\n"),
        (103, generate_text(1, 30)),
        (103, generate_text(1, 30)),
        (103, generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (None, None),
        (-(2**63), "\U0001f4e6 \x00 İSTANBUL Straße ΟΔΟΣ 北京"),
        (2**63 - 1, (generate_text(4, 3000) + "\n") * 90 + suffix),
    ]
