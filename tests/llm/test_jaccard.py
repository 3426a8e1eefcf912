"""Tests for the Jaccard similarity join, validated against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tableferry.errors import RequestError
from tableferry.llm import jaccard
from tableferry.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tableferry.llm.key_totals import KeyCounts
from tableferry.llm.queries import near_duplicate_components
from tableferry.llm.segments import SegmentedSets
from tableferry.llm.shingles import ShingleSets
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import assert_query_matches_sql, assert_same_rows, get_sample_path


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    sets: list[set], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations([i for i, tokens in enumerate(sets) if tokens], 2)
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate distinct near-duplicate texts using small random edits, with sizes near the band boundaries."""
    rng, texts = Random(seed), []
    for length in (3, 8, 12, 20, 36, 68, 130):
        variants = [generate_text(rng.random(), length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    "abc", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(sorted(set(texts)), len(set(texts)))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("hash_bits", [64, 61, 40])
def test_candidate_filter_has_no_false_negatives_with_skewed_segments(
    threshold, hash_bits
):
    rng, sets = Random(hash_bits), []
    for size in (2, 5, 9, 18, 35, 70):
        universe = [rng.getrandbits(hash_bits) for _ in range(size)]
        sets += [
            set(rng.sample(universe, rng.randint(size // 2, size))) for _ in range(25)
        ]
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    segmented = SegmentedSets(
        ShingleSets(tokens, np.array([len(token_set) for token_set in sets])), threshold
    )

    def make_count_lookup(keys: np.ndarray):
        counts = Counter(keys.tolist())
        return lambda query_keys: KeyCounts(
            *(
                np.array([counts[key & ~1 | bit] for key in query_keys.tolist()])
                for bit in (0, 1)
            )
        )

    is_candidate = segmented.may_have_partners(
        make_count_lookup(segmented.subset_keys())
    )
    max_skewed_size = segmented.sets.sizes[segmented.are_crowded()].max(initial=0)
    probe_keys, index_keys = (
        lists.to_pylist()
        for lists in segmented.lists(
            make_count_lookup(segmented.index_keys(max_skewed_size))
        )
    )
    for pair in find_similar_pairs(sets, float(threshold)):
        smaller, larger = sorted(pair, key=lambda i: len(sets[i]))
        assert (
            is_candidate[smaller]
            and is_candidate[larger]
            and set(probe_keys[larger]) & set(index_keys[smaller])
        )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(0.5, 2)])
def test_similar_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "TILE_MEMBERS", 7)
    texts = generate_near_duplicates(1)
    result = similar_pairs(create_documents_df(spark, texts + texts[:1]), similarity)
    expected = find_similar_pairs(
        [shingles(text, similarity.words) for text in texts], similarity.threshold
    )
    assert_same_rows(result.links, [(*pair, score) for pair, score in expected.items()])
    assert_same_rows(
        result.members.filter("doc_id != representative_id"), [(len(texts), 0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_connected_components(spark):
    sets = [shingles(text) for text in generate_near_duplicates(2)]
    group_ids = list(range(len(sets)))
    for pair in find_similar_pairs(sets, 0.75):
        min_id, max_id = sorted(group_ids[doc_id] for doc_id in pair)
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    expected = [
        (doc_id, len(sets[doc_id]), group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, generate_near_duplicates(2))),
        expected,
    )


def test_avoids_all_pairs_verification_for_large_groups_and_boilerplate(
    spark, monkeypatch
):
    original_verify = jaccard._verified
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    words = generate_text(0, 120).split()
    near_duplicates = [
        " ".join([*words[: n % 120], f"own{n}", *words[n % 120 :]]) for n in range(600)
    ]
    boilerplate_texts = [
        f"{generate_text(1, 60)} {generate_text(n, 15)}" for n in range(2, 402)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, near_duplicates + boilerplate_texts)
    )
    assert_same_rows(
        groups_df.drop("n_shingles"), [(n, n if n >= 600 else 0) for n in range(1000)]
    )
    assert sum(candidate_counts) < 20_000


def test_groups_and_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (1, "A b"),
        (2, "a\tB "),
        (3, "É b"),
        (4, "é b"),
        (None, generate_text(2, 30)),
        (104, generate_text(1, 31)),
    ]
    rows = [*make_edge_case_rows(), *extra_rows]
    group_ids = [
        100,
        101,
        102,
        103,
        103,
        103,
        None,
        None,
        -(2**63),
        2**63 - 1,
        1,
        1,
        3,
        4,
        103,
        103,
    ]
    expected = [
        (doc_id, len(shingles(text)), group_id)
        for (doc_id, text), group_id in zip(rows, group_ids, strict=True)
    ]
    assert_same_rows(
        near_duplicate_groups(create_documents_df_with_ids(spark, rows)), expected
    )
    deduplicated_rows = [
        *dict.fromkeys(make_edge_case_rows()),
        extra_rows[0],
        *extra_rows[2:4],
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df_with_ids(spark, rows)),
        create_documents_df_with_ids(spark, deduplicated_rows),
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(RequestError):
        Similarity(threshold=0)


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(
        spark, near_duplicate_components, get_sample_path("sf0.01")
    )
