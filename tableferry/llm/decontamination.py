"""Detect exact and approximate matches of benchmark items in a corpus.

An item that allows ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, any match contains at least
one unchanged piece, so a single exact search for all pieces has no false negatives. Hits are verified in stages with
Myers' bit-parallel edit distance, as in Navarro and Baeza-Yates, "Very fast and simple approximate string matching"
(1999). None of these stages introduces false negatives either:

1. Check the hit's group of adjacent pieces, which fits one machine word. Some group of ``j`` has fewer than ``j`` edits.
2. Sum the edits of the item's machine-word-sized parts for a lower bound. This rejects items that only share a prompt.
3. Verify the whole item.

Items and texts are normalized by lowercasing and replacing each run of non-alphanumeric characters with one space.
Short items are prone to false positives, so they must match exactly and on word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.frames import union_all
from tableferry.llm.edit_distance import WORD_BITS, end_distances, build_match_masks
from tableferry.llm.texts import (
    FoldedTexts,
    code_points,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    row_key,
    whole_text,
)
from tableferry.scratch import stage

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
CHARS_PER_PASS = 2_000_000

_WORD_CATEGORIES = "LMN"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "edits": pa.int64(),
        }
    )
)

# RE2 pattern for scripts written without spaces, where any character can start or end a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Maximum number of distance matrix cells held in memory at once.
_VERIFY_CELLS = 1 << 19

Item = tuple[int | None, str]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    chars_per_pass: int = CHARS_PER_PASS,
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, start, end, edits)`` for each ``benchmark`` item found in a document.

    An item ``(item_id, text)`` matches if its edit distance to some substring is at most ``error_rate`` times its
    length. The closest match is reported, with ties going to the earliest. Duplicate documents and items do not
    produce duplicate rows. An item shorter than ``min_item_chars`` must match exactly and on word boundaries. Null
    or empty texts never match, nor do items that are null or have no letters or digits.

    The benchmark can be any size: it is broadcast in chunks of ``chars_per_pass`` characters. Each chunk takes one
    pass over the corpus, and only the matches are shuffled.
    """
    if not 0 <= error_rate < 0.5:
        raise RequestError("error_rate must be at least 0 and below 0.5")

    def scan_corpus(items: list[Item]) -> DataFrame:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
        matches = map_texts(
            lambda: ItemMatcher(
                broadcast_items.value, error_rate, min_item_chars
            ).match_block,
            _MATCHES_TYPE,
        )
        scanned = docs.select(row_key().alias("key"), matches.alias("matches"))
        staged_matches = stage(
            scanned.select("key.*", F.inline_outer("matches"))
            .filter(F.col("edits").isNotNull())
            .distinct()
        )
        broadcast_items.destroy()
        return staged_matches

    return union_all(
        map(scan_corpus, _chunk_benchmark_items(benchmark, chars_per_pass))
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` that appear in ``matches`` from :func:`find_benchmark_items`, leaving the rest unchanged."""
    contaminated_keys = matches.select(
        F.struct("doc_id", "text_hash").alias("key")
    ).distinct()
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _chunk_benchmark_items(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[Item]]:
    """Yield the distinct items in one or more chunks of at most ``max_chars``. A longer item gets its own chunk."""
    items: list[Item] = []
    char_count = 0
    for item_id, text in (
        benchmark.select(F.col("item_id").cast("bigint"), whole_text())
        .distinct()
        .toLocalIterator()
    ):
        if items and char_count + len(text) > max_chars:
            yield items
            items, char_count = [], 0
        items.append((item_id, text))
        char_count += len(text) + 1
    yield items


class _TextBlock(NamedTuple):
    """Concatenated symbols of a block of normalized texts, with the start offset of each text."""

    symbols: np.ndarray
    offsets: np.ndarray


class ItemMatcher:
    """Matches benchmark items using an Aho-Corasick automaton over their pieces and lookup tables to verify hits."""

    def __init__(
        self, items: list[Item], error_rate: float, min_item_chars: int
    ) -> None:
        folded = FoldedTexts([text for _, text in items], _WORD_CATEGORIES)
        # Symbol 0 is reserved for characters that appear in no item and for positions outside a text.
        alphabet = np.unique(folded.points)
        self._symbols = len(alphabet) + 1
        self._symbol_of = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, self._symbols)

        self._items: list[tuple[int | None, np.ndarray, int]] = []
        # Each use of a piece is (item index, offset in item, group start, group length, max edits for the group).
        uses_by_piece: dict[str, list[tuple[int, int, int, int, int]]] = {}
        short_items: dict[str, list[int]] = {}
        for (item_id, _), text in zip(
            items, map(str.rstrip, folded.texts()), strict=True
        ):
            if len(text) >= max(min_item_chars, 1):
                max_edits = int(len(text) * error_rate)
                for piece, use in _split_pattern(text, max_edits):
                    uses_by_piece.setdefault(piece, []).append((len(self._items), *use))
                self._items.append(
                    (item_id, self._symbol_of[code_points(text)], max_edits)
                )
            elif text:
                short_items.setdefault(text, []).append(len(self._items))
                self._items.append((item_id, self._symbol_of[code_points(text)], 0))

        self._short_automaton = _build_automaton(short_items)
        self._short_items = list(short_items.values())
        self._short_lengths = np.array([len(text) for text in short_items], np.intp)
        self._automaton = _build_automaton(uses_by_piece)
        self._piece_lengths = np.array([len(piece) for piece in uses_by_piece], np.intp)
        self._use_offsets = lengths_to_offsets(
            [len(uses) for uses in uses_by_piece.values()]
        )
        self._uses = np.array(
            [use for uses in uses_by_piece.values() for use in uses], np.intp
        )
        self._item_offsets = lengths_to_offsets(
            [len(pattern) for _, pattern, _ in self._items]
        )
        self._budgets = np.array(
            [max_edits for _, _, max_edits in self._items], np.intp
        )
        self._patterns = np.concatenate(
            [*(pattern for _, pattern, _ in self._items), np.zeros(WORD_BITS, np.int32)]
        )

    def match_block(self, texts: pa.Array) -> pa.Array:
        """Return the best match of every item found in each text."""
        raw_texts = texts.to_pylist()
        folded = FoldedTexts(raw_texts, _WORD_CATEGORIES)
        block = _TextBlock(
            self._symbol_of.take(folded.points, mode="clip"), folded.offsets
        )
        best_matches = self._short_matches(folded)
        for row, item_index, start, min_edits in self._within_budget(
            self._candidates(folded.joined, block), block
        ):
            current_best = best_matches.get((row, item_index))
            if (
                not current_best
                or (min_edits, start - self._budgets[item_index]) <= current_best
            ):
                match = self._verify(
                    item_index,
                    start,
                    block.symbols,
                    *block.offsets[row : row + 2].tolist(),
                )
                if match:
                    best_matches[row, item_index] = min(match, current_best or match)

        matches: list[list[tuple]] = [[] for _ in raw_texts]
        for (row, item_index), (edits, start, end) in best_matches.items():
            span_end = min(
                folded.original_position(row, end - 1) + 1, len(raw_texts[row])
            )
            matches[row].append(
                (
                    self._items[item_index][0],
                    folded.original_position(row, start),
                    span_end,
                    edits,
                )
            )
        return pa.array(matches, _MATCHES_TYPE)

    def _short_matches(
        self, folded: FoldedTexts
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Return ``(0, start, end)`` for the first whole-word match of each short item, keyed by row and item index."""
        last_positions, pattern_ids = _find_hits(self._short_automaton, folded.joined)
        starts = last_positions + 1 - self._short_lengths[pattern_ids]
        ends = last_positions + 1
        rows = np.searchsorted(folded.offsets, starts, "right") - 1
        is_whole_word = _at_word_boundary(folded.points, starts) & _at_word_boundary(
            folded.points, ends
        )
        valid_hits = np.flatnonzero(is_whole_word & (ends < folded.offsets[rows + 1]))
        _, first_indices = np.unique(
            rows[valid_hits] * len(self._short_items) + pattern_ids[valid_hits],
            return_index=True,
        )
        return {
            (row, item_index): (0, start, end)
            for row, pattern_id, start, end in np.column_stack(
                [rows, pattern_ids, starts, ends]
            )[valid_hits[first_indices]].tolist()
            for item_index in self._short_items[pattern_id]
        }

    def _candidates(self, joined_text: str, block: _TextBlock) -> np.ndarray:
        """Return sorted, distinct ``(row, item index, expected start)`` for hits whose group is within its edit budget."""
        candidate_batches = [np.empty((0, 3), np.intp)]
        last_positions, piece_ids = _find_hits(self._automaton, joined_text)
        counts = np.diff(self._use_offsets)[piece_ids]
        for batch in _batch_slices(counts, max(2 * WORD_BITS, self._symbols)):
            hit_starts = np.repeat(
                last_positions[batch] + 1 - self._piece_lengths[piece_ids[batch]],
                counts[batch],
            )
            uses = self._uses[
                concat_ranges(self._use_offsets[piece_ids[batch]], counts[batch])
            ]
            item_indices, piece_offsets, group_starts, lengths, max_edits = uses.T
            candidates = np.column_stack(
                [
                    np.searchsorted(block.offsets, hit_starts, "right") - 1,
                    item_indices,
                    hit_starts - piece_offsets,
                ]
            )
            candidate_batches.append(
                candidates[
                    self._part_edits(
                        candidates, group_starts, lengths, max_edits, block
                    )
                    <= max_edits
                ]
            )
        return np.unique(np.concatenate(candidate_batches), axis=0)

    def _within_budget(
        self, candidates: np.ndarray, block: _TextBlock
    ) -> Iterator[list[int]]:
        """Yield candidates whose summed per-part edits are within the item's edit budget, with that sum appended."""
        lengths = np.diff(self._item_offsets)[candidates[:, 1]]
        max_edits = self._budgets[candidates[:, 1]]
        part_counts = -(-lengths // WORD_BITS)
        for batch in _batch_slices(
            part_counts, max(WORD_BITS + 2 * max_edits.max(initial=0), self._symbols)
        ):
            parent_indices = batch.start + lengths_to_parent_indices(part_counts[batch])
            part_starts = concat_ranges(0, part_counts[batch]) * WORD_BITS
            part_lengths = np.minimum(lengths[parent_indices] - part_starts, WORD_BITS)
            edits = self._part_edits(
                candidates[parent_indices],
                part_starts,
                part_lengths,
                max_edits[parent_indices],
                block,
            )
            total_edits = np.add.reduceat(
                edits, lengths_to_offsets(part_counts[batch])[:-1]
            )
            yield from np.column_stack([candidates[batch], total_edits])[
                total_edits <= max_edits[batch]
            ].tolist()

    def _part_edits(
        self,
        candidates: np.ndarray,
        part_starts: np.ndarray,
        lengths: np.ndarray,
        max_shift: np.ndarray,
        block: _TextBlock,
    ) -> np.ndarray:
        """Return the minimum edit distance of each candidate's part within ``max_shift`` of its expected position."""
        rows, item_indices, starts = candidates.T
        part_offsets, part_indices = np.unique(
            self._item_offsets[item_indices] + part_starts, return_inverse=True
        )
        # Bits beyond a part's length are also set, but they never affect the lower bits.
        masks = np.zeros(len(part_offsets) * self._symbols, np.uint64)
        table_offsets = np.arange(len(part_offsets)) * self._symbols
        for bit in range(lengths.max()):
            masks[table_offsets + self._patterns[part_offsets + bit]] |= np.uint64(
                1 << bit
            )

        positions = (
            starts
            + part_starts
            - max_shift
            + np.arange((lengths + 2 * max_shift).max())[:, None]
        )
        in_bounds = (positions >= block.offsets[rows]) & (
            positions < block.offsets[rows + 1]
        )
        window = block.symbols.take(positions, mode="clip") * in_bounds
        return end_distances(
            masks.take(table_offsets[part_indices] + window), lengths
        ).min(axis=0)

    def _verify(
        self,
        item_index: int,
        start: int,
        symbols: np.ndarray,
        text_start: int,
        text_end: int,
    ) -> tuple[int, int, int] | None:
        """Return ``(edits, start, end)`` for the item's best match near ``start``, or None if over its edit budget."""
        _, pattern, max_edits = self._items[item_index]
        end = start + len(pattern)
        if (
            text_start <= start
            and end <= text_end
            and np.array_equal(symbols[start:end], pattern)
        ):
            return 0, start, end
        window_start = max(start - max_edits, text_start)
        window = symbols[window_start : min(end + max_edits, text_end)]
        length = np.array([len(pattern)])
        forward = end_distances(
            build_match_masks(pattern, self._symbols, object)[window, None], length
        )
        if forward.min() > max_edits:
            return None
        last_index = int(forward.argmin())
        reverse_masks = build_match_masks(pattern[::-1], self._symbols, object)
        backward = end_distances(
            reverse_masks[window[last_index::-1], None], length, anchored=True
        )
        return (
            int(forward.min()),
            window_start + last_index - int(backward.argmin()),
            window_start + last_index + 1,
        )


def _build_automaton(patterns: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton


def _find_hits(automaton: ahocorasick.Automaton, joined_text: str) -> np.ndarray:
    """Return the position of each hit's last character and the id of the matched pattern."""
    return np.fromiter(
        automaton.iter(joined_text) if len(automaton) else (), np.dtype((np.intp, 2))
    ).T


def _at_word_boundary(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Check for a word boundary just before each position. Position 0 wraps around to the trailing space of ``points``."""
    adjacent_points, inverse_indices = np.unique(
        points[np.stack([places - 1, places])], return_inverse=True
    )
    is_boundary = pc.match_substring_regex(
        pa.array(map(chr, adjacent_points), pa.string()),
        f" |{_UNSPACED_SCRIPT_PATTERN}",
    )
    return is_boundary.to_numpy(zero_copy_only=False)[inverse_indices].any(axis=0)


def _batch_slices(counts: np.ndarray, width: int) -> Iterator[slice]:
    """Return slices of ``counts`` that each cover about ``_VERIFY_CELLS`` matrix cells, at ``width`` cells per count."""
    boundaries = np.searchsorted(
        lengths_to_offsets(counts),
        np.arange(0, counts.sum(), _VERIFY_CELLS // width + 1),
    )
    return (
        slice(start, end)
        for start, end in pairwise(np.unique([*boundaries, len(counts)]))
    )


def _split_pattern(
    text: str, max_edits: int
) -> Iterator[tuple[str, tuple[int, int, int, int]]]:
    """Yield ``max_edits + 1`` pieces, each with its offset and its group's start, length and edit budget."""
    boundaries = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
    pieces_per_group = max(
        1, WORD_BITS // max(end - start for start, end in pairwise(boundaries))
    )
    num_groups = -(-(max_edits + 1) // pieces_per_group)
    for start_piece, end_piece in pairwise(
        (max_edits + 1) * i // num_groups for i in range(num_groups + 1)
    ):
        group = (
            boundaries[start_piece],
            min(boundaries[end_piece] - boundaries[start_piece], WORD_BITS),
            end_piece - start_piece - 1,
        )
        for start, end in pairwise(boundaries[start_piece : end_piece + 1]):
            yield text[start:end], (start, *group)
