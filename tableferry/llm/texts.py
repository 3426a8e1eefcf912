"""Vectorized text processing with NumPy on size-bounded blocks of whole texts, avoiding per-word Python loops."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048
BLANK = ord(" ")

BlockFunction = Callable[[pa.Array], pa.Array]


def whole_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Return a non-null join key of document id and text hash. Including the id avoids skew from duplicate texts."""
    return F.struct(F.col("doc_id"), F.xxhash64(whole_text()).alias("text_hash"))


def iter_text_blocks(texts: pa.Array, scale: int = 1) -> Iterator[pa.Array]:
    """Yield slices of up to ``scale`` times ``BLOCK_ROWS`` and ``BLOCK_BYTES``. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + scale * BLOCK_BYTES, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + scale * BLOCK_ROWS)
        yield texts[start:stop]
        start = stop


def map_texts(
    make_block_fn: Callable[[], BlockFunction],
    dtype: pa.DataType,
    text: Column | str = "text",
    block_scale: int = 1,
) -> Column:
    """Map each text to a value. Each task calls ``make_block_fn`` once and applies the result to every block."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            block_fn = block_fn or make_block_fn()
            for block in iter_text_blocks(batch, block_scale):
                yield block_fn(block).cast(dtype)

    return F.arrow_udf(process_batches, from_arrow_type(dtype))(whole_text(text))


def with_text_fields(
    docs: DataFrame, make_block_fn: Callable[[], BlockFunction], fields: pa.StructType
) -> DataFrame:
    """Add a column for each field of the struct computed by :func:`map_texts`."""
    result = map_texts(make_block_fn, fields)
    return docs.withColumns({field.name: result[field.name] for field in fields})


def build_struct_array(fields: pa.StructType, *columns: object) -> pa.StructArray:
    """Build a struct array from one list or array per field."""
    arrays = [
        pa.array(column, field.type)
        for field, column in zip(fields, columns, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes unsigned 64-bit values evenly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.ones(n_windows, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[shift : shift + n_windows]
    return mix64(hashes)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Words(NamedTuple):
    """Dictionary-encoded words of a block. ``codes`` index ``vocabulary``; text ``i`` has the next ``counts[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each entry of ``codes``. Hashes are stable across blocks."""
        return word_hashes(self.vocabulary)[self.codes]


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


class WordIndex:
    """A precomputed hash index over distinct words that avoids a full scan on each lookup."""

    def __init__(self, words: pa.Array) -> None:
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *map(word_hashes, iter_text_blocks(words))]
        )
        self.words = words
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if it is missing. Hash collisions are resolved by exact comparison."""
        indices = np.full(len(words), -1, np.int32)
        if len(self.words) == 0:
            return indices
        words, hashes = words.cast(self.words.type), word_hashes(words)
        order = np.argsort(hashes)
        slots = np.minimum(
            np.searchsorted(self._hashes, hashes[order]), len(self._hashes) - 1
        )
        indices[order] = np.where(
            self._hashes[slots] == hashes[order], self._order[slots], -1
        )
        hits = np.flatnonzero(indices >= 0)
        collisions = hits[
            pc.not_equal(words.take(hits), self.words.take(indices[hits])).to_numpy(
                zero_copy_only=False
            )
        ]
        if len(collisions):
            indices[collisions] = (
                pc.index_in(words.take(collisions), self.words).fill_null(-1).to_numpy()
            )
        return indices


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    text_indices = lengths_to_parent_indices(parts.value_lengths().to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        text_indices = text_indices[is_non_empty]
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


class FoldedTexts:
    """A block of texts normalized to lowercase with one space after each word, plus a mapping to original offsets.

    A word is a run of characters whose Unicode category starts with one of the letters in ``categories``.
    Text ``i`` is ``points[offsets[i]:offsets[i + 1]]``, or the same slice of ``joined``.
    """

    def __init__(self, texts: list[str], categories: str) -> None:
        points = code_points(" ".join(texts) + " ").astype(np.intp)
        distinct_points = np.flatnonzero(np.bincount(points))
        fold_table = np.full(distinct_points[-1] + 1, BLANK, "<u4")
        for char in map(chr, distinct_points):
            if unicodedata.category(char)[0] in categories:
                fold_table[ord(char)] = ord(char.lower()[0])
        folded = fold_table.take(points)
        keep_mask = folded != BLANK
        keep_mask[1:] |= keep_mask[:-1].copy()

        self._origins = np.flatnonzero(keep_mask)
        self._starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.points = folded.take(self._origins)
        self.offsets = np.searchsorted(self._origins, self._starts)
        self.joined = self.points.tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        """Return the normalized texts as separate strings."""
        return [
            self.joined[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        ]

    def original_position(self, row: int, position: int) -> int:
        """Map ``position`` in ``points`` back to its character offset in the original text at index ``row``."""
        return int(self._origins[position] - self._starts[row])
