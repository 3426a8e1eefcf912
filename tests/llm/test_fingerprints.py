"""Test Order MinHash against its theoretical collision probability."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm.fingerprints import OrderMinHash, with_fingerprints
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import create_df

FIRST = generate_text(1, 15)
SECOND = generate_text(2, 15)


def collision_probability(texts: tuple[str, str], k: int) -> float:
    """Return the fraction of all pairs of occurrence-indexed k-mers that appear in both texts in the same order."""

    def get_kmer_positions(text: str) -> dict[tuple[str, int], int]:
        padded = "\0" * (k - 1) + text + "\0" * (k - 1)
        counts = Counter()
        positions = {}
        for pos in range(len(padded) - k + 1):
            kmer = padded[pos : pos + k]
            positions[kmer, counts[kmer]] = pos
            counts[kmer] += 1
        return positions

    left, right = map(get_kmer_positions, texts)
    num_concordant = sum(
        (left[a] < left[b]) == (right[a] < right[b])
        for a, b in combinations(left.keys() & right.keys(), 2)
    )
    return num_concordant / len(list(combinations(left.keys() | right.keys(), 2)))


def test_similarity_estimates_collision_probability(spark):
    pairs = [
        (FIRST + SECOND, FIRST + SECOND),
        (FIRST + SECOND, FIRST + "x" + SECOND),
        (FIRST + SECOND, SECOND + FIRST),
        (FIRST, FIRST * 3),
        (FIRST, SECOND),
        ("a" * 40, "a" * 80),
        ("", "a"),
    ]
    minhash = OrderMinHash(slots=2048)
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    estimates = [
        row[0]
        for row in create_df(spark, "one string, other string", pairs)
        .select(similarity)
        .collect()
    ]
    assert estimates == pytest.approx(
        [collision_probability(pair, minhash.k) for pair in pairs], abs=0.04
    )
    assert estimates[0] == 1


def test_fingerprints_are_unique_per_text_and_do_not_truncate_long_texts(spark):
    rows = [*make_edge_case_rows(), make_edge_case_rows(generate_text(5, 40_000))[-1]]
    fingerprints = [
        row[0]
        for row in with_fingerprints(create_documents_df_with_ids(spark, rows))
        .select("fingerprint")
        .collect()
    ]
    texts = [text or "" for _, text in rows]
    assert (
        len(set(zip(texts, fingerprints, strict=True)))
        == len(set(texts))
        == len(set(fingerprints))
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}


def test_multi_column_fingerprints_match_single_column_fingerprints(spark):
    rows = [(FIRST, SECOND), (SECOND, SECOND), (None, FIRST), ("", None)]
    pairs_df = create_df(spark, "one string, other string", rows).coalesce(1)
    minhash = OrderMinHash()
    expected_col = F.array(minhash.fingerprint("one"), minhash.fingerprint("other"))
    results = pairs_df.select(
        minhash.fingerprints("one", "other"), expected_col
    ).collect()
    assert all(actual == expected for actual, expected in results)
    assert [left == right for (left, right), _ in results] == [False, True, False, True]


def test_handles_empty_and_null_inputs_and_rejects_invalid_parameters(spark):
    assert with_fingerprints(create_documents_df_with_ids(spark, [])).isEmpty()
    assert (
        spark.range(1)
        .select(OrderMinHash().likeness(F.lit(None), F.lit("0" * 512)))
        .first()[0]
        is None
    )
    with pytest.raises(RequestError):
        OrderMinHash(k=2, picks=2)
