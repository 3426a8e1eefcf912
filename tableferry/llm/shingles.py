"""Build word shingle sets, as hashes for indexing and as word tuples for exact verification."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.texts import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
    window_hashes,
)


class ShingleSets(NamedTuple):
    """Flattened shingle sets for a block: set ``i`` is the next ``sizes[i]`` values of ``tokens``, sorted ascending."""

    tokens: np.ndarray
    sizes: np.ndarray

    def parity_bitmaps(self, n_words: np.ndarray) -> pa.Array:
        """Return a bitmap of ``n_words[i]`` 64-bit words for each set, in which every token toggles one bit.

        Shared tokens toggle the same bits, so the Hamming distance between equal-length bitmaps is a lower bound on
        the size of the sets' symmetric difference. See Sandes, Teodoro and Melo, "Bitmap filter" (2020).
        """
        offsets = lengths_to_offsets(n_words)
        set_indices = lengths_to_parent_indices(self.sizes)
        bits = (self.tokens >> 1).astype(np.int64) % (64 * n_words)[set_indices]
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(bitmaps, offsets[set_indices] + (bits >> 6), 1 << (bits & 63))
        return pa.ListArray.from_arrays(offsets, bitmaps)


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text yields one shingle unless it has no words."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def hashed_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return the :func:`exact_shingles` of each text in a block as 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still produces one full-width shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[
        np.arange(len(words.codes)) + width * lengths_to_parent_indices(words.counts)
    ] = words.hashes()
    hashes = window_hashes(padded, width)

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    ranges = zip(starts[:-1].tolist(), counts.tolist(), strict=True)
    tokens = np.concatenate(
        [
            hashes[:0],
            *(np.sort(hashes[start : start + count]) for start, count in ranges),
        ]
    )
    text_indices = lengths_to_parent_indices(counts)
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (text_indices[1:] != text_indices[:-1])
    return ShingleSets(
        tokens[is_first], np.bincount(text_indices[is_first], minlength=len(counts))
    )
