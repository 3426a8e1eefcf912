"""Test benchmark matching against a reference dynamic-programming implementation of edit distance."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.errors import RequestError
from tableferry.llm import decontamination
from tableferry.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_benchmark_items,
)
from tableferry.llm.edit_distance import end_distances, build_match_masks
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_ITEM = "What is the boiling point of water at sea level, in degrees Celsius?"


def compute_edit_distance_last_row(pattern, text, anchored: bool = False) -> list[int]:
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def corrupt_text(text: str, num_edits: int, rng: Random) -> str:
    """Return a synthetic corrupted copy of ``text`` with random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "c", "c" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 2), min_size=1),
    st.booleans(),
)
def test_bit_parallel_distances_match_reference(pattern, text, anchored):
    for dtype, symbols in (
        (np.uint64, (pattern * 64)[:64]),
        (np.uint64, pattern[:64]),
        (object, pattern * 3),
    ):
        masks = build_match_masks(np.array(symbols), 3, dtype)[text, None]
        assert (
            end_distances(masks, np.array([len(symbols)]), anchored)[:, 0].tolist()
            == compute_edit_distance_last_row(symbols, text, anchored)[1:]
        )


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
@pytest.mark.parametrize("cells", [1 << 19, 1 << 14])
def test_finds_exactly_the_matches_within_max_edit_distance(monkeypatch, rate, cells):
    monkeypatch.setattr(decontamination, "_VERIFY_CELLS", cells)
    rng = Random(7)
    items = ["".join(rng.choices("abc", k=length)) for length in (20, 33, 64, 65, 150)]
    texts = [
        "".join(rng.choices("abc", k=rng.randrange(20)))
        + corrupt_text(item, int(len(item) * rate) + extra_edits, rng)
        for item in items
        for extra_edits in (0, 0, 1, 2, 4)
    ]
    results = (
        ItemMatcher(list(enumerate(items)), rate, 1)
        .match_block(pa.array(texts))
        .to_pylist()
    )
    for text, matches in zip(texts, results, strict=True):
        distances = {
            item_id: min(compute_edit_distance_last_row(item, text))
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= int(len(items[item_id]) * rate)
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected
        for match in matches:
            assert (
                compute_edit_distance_last_row(
                    items[match["item_id"]], text[match["start"] : match["end"]], True
                )[-1]
                == match["edits"]
            )


def test_skips_redundant_verification_for_shared_prompts_and_repeated_matches(
    monkeypatch,
):
    original_verify, calls = ItemMatcher._verify, []
    monkeypatch.setattr(
        ItemMatcher,
        "_verify",
        lambda *args: calls.append(args[1]) or original_verify(*args),
    )
    items = [
        (item_id, f"{BENCHMARK_ITEM} {generate_text(item_id, 15)}")
        for item_id in range(40)
    ]
    misspelt = items[7][1].replace("boiling", "boyling")
    texts = pa.array([f"{BENCHMARK_ITEM} {generate_text(99, 30)}", f"{misspelt} " * 20])
    results = ItemMatcher(items, 0.1, 20).match_block(texts).to_pylist()
    assert results == [
        [],
        [{"item_id": 7, "start": 0, "end": len(misspelt), "edits": 1}],
    ]
    assert calls == [7]


def test_matches_do_not_span_documents():
    assert ItemMatcher([(1, BENCHMARK_ITEM)], 0.1, 20).match_block(
        pa.array([BENCHMARK_ITEM[:35], BENCHMARK_ITEM[35:]])
    ).to_pylist() == [[], []]


@pytest.mark.parametrize("long_items", [[], [(9, BENCHMARK_ITEM)]])
def test_short_items_require_exact_whole_word_match(long_items):
    # The questions and their variants are synthetic test data.
    items = [
        (1, "What is 17 + 25?"),
        (2, "水的沸点是多少？"),
        (3, "cat"),
        (4, "CAT!"),
        (5, "?!"),
        (6, ""),
        *long_items,
    ]
    expected = {
        "what is 17+25": [(1, 0, 13, 0)],
        "What is 17 + 256? Somewhat is 17 + 25. What is 17 + 26?": [],
        "请问水的沸点是多少呢": [(2, 2, 9, 0)],
        "cats scat cat cat": [(3, 10, 13, 0), (4, 10, 13, 0)],
        "What is": [],
        "17 + 25?!": [],
        "": [],
        "Cat": [(3, 0, 3, 0), (4, 0, 3, 0)],
    }
    results = (
        ItemMatcher(items, 0.1, 20).match_block(pa.array(list(expected))).to_pylist()
    )
    assert [
        [tuple(match.values()) for match in matches] for matches in results
    ] == list(expected.values())


@pytest.mark.parametrize("chars_per_pass", [1000, 80])
def test_handles_edge_case_documents_and_items(spark, chars_per_pass):
    noisy_item = (
        "WHAT is the boilling point\nof water -- at sea level in degrees celsius"
    )
    rows = [
        *make_edge_case_rows(BENCHMARK_ITEM),
        *[(1, f"\U0001f4e6 {noisy_item}!")] * 2,
        (None, generate_text(9, 20)),
        (2, BENCHMARK_ITEM[:40] + " yes"),
    ]
    items_df = create_df(
        spark,
        "item_id int, text string",
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, generate_text(9, 12)),
            (8, None),
            (9, "yes"),
        ],
    )
    rows.append((3, BENCHMARK_ITEM[:40] + " eyes"))
    docs_df = create_documents_df_with_ids(spark, rows)
    matches_df = find_benchmark_items(docs_df, items_df, chars_per_pass=chars_per_pass)

    long_id, long_text = make_edge_case_rows(BENCHMARK_ITEM)[-1]
    assert_same_rows(
        matches_df.drop("text_hash"),
        [
            (1, 7, 2, 2 + len(noisy_item), 1),
            (long_id, 7, len(long_text) - len(BENCHMARK_ITEM), len(long_text) - 1, 0),
            (None, None, 0, len(generate_text(9, 12)), 0),
            (2, 9, 41, 44, 0),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, matches_df),
        create_documents_df_with_ids(spark, [*make_edge_case_rows()[:-1], rows[-1]]),
    )


def test_handles_empty_inputs_and_rejects_invalid_error_rate(spark):
    items_df = create_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    assert find_benchmark_items(
        create_documents_df_with_ids(spark, []), items_df
    ).isEmpty()
    assert find_benchmark_items(
        create_documents_df_with_ids(spark, [(1, BENCHMARK_ITEM)]), items_df.limit(0)
    ).isEmpty()
    with pytest.raises(RequestError):
        find_benchmark_items(
            create_documents_df_with_ids(spark, []), items_df, error_rate=1
        )
