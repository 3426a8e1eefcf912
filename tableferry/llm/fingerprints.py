"""Order MinHash fingerprints, a locality-sensitive hash for edit distance.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is tagged with its
occurrence number. Each fingerprint slot selects the few smallest tagged k-mers under its own permutation and hashes
them in text order. Unlike plain MinHash, this distinguishes a text from one in which the same passages are repeated
or reordered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm.texts import (
    code_points,
    lengths_to_offsets,
    mix64,
    iter_text_blocks,
    whole_text,
    window_hashes,
)

SLOT_DIGITS = 8

# Maximum number of permuted values held in memory at once, regardless of text length.
_TILE_CELLS = 1 << 18

# Sentinel outside the Unicode range. Padding both ends puts every character in k k-mers and gives empty texts k-mers too.
_PADDING = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashes, each over ``picks`` k-mers of ``k`` characters."""

    k: int = 8
    picks: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if not (1 <= self.picks < self.k and self.slots >= 1):
            raise RequestError(
                "a fingerprint needs at least one slot, and from 1 to k - 1 picks"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's deterministic fingerprint as a hex string. Null is treated as the empty string."""
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array column with the :meth:`fingerprint` of each text column.

        Texts are deduplicated across rows and columns, so each is hashed only once per batch.
        """

        def fingerprint_batch(batch: pa.Array) -> pa.Array:
            encoded = batch.flatten().dictionary_encode()
            blocks = (
                self._fingerprint_block(block.to_pylist())
                for block in iter_text_blocks(encoded.dictionary)
            )
            hex_digests = pa.array(
                [hex_digest for block in blocks for hex_digest in block], pa.string()
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(batch.value_lengths().to_numpy()),
                hex_digests.take(encoded.indices),
            )

        return F.arrow_udf(fingerprint_batch, "array<string>")(
            F.array(*map(whole_text, texts))
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots in two fingerprints, from 0 to 1, or null if either is null."""
        slots = (
            F.regexp_extract_all(hex_digest, F.lit(f".{{{SLOT_DIGITS}}}"), 0)
            for hex_digest in (left, right)
        )
        return (
            F.size(F.array_remove(F.zip_with(*slots, lambda x, y: x == y), False))
            / self.slots
        )

    def _fingerprint_block(self, texts: list[str]) -> list[str]:
        multipliers = (
            mix64(np.arange(1, self.slots + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        selected_hashes = np.stack(
            [self._ordered_picks(text, multipliers) for text in texts]
        )
        slot_hashes = (
            window_hashes(selected_hashes.ravel(), self.picks)[:: self.picks]
            .astype(">u4")
            .reshape(len(texts), -1)
        )
        return [row.tobytes().hex() for row in slot_hashes]

    def _ordered_picks(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        """Return the hashes of each slot's smallest occurrence-tagged k-mers, in text order."""
        padding = np.full(self.k - 1, _PADDING, np.uint64)
        kmers = window_hashes(
            np.concatenate([padding, code_points(text), padding]), self.k
        )
        hashes, positions = _hash_kmer_occurrences(kmers)

        selected_indices = np.empty((self.slots, self.picks), np.intp)
        slots_per_tile = max(1, _TILE_CELLS // len(kmers))
        for start in range(0, self.slots, slots_per_tile):
            # Multiplying by an odd number permutes the 32-bit values.
            permuted = multipliers[start : start + slots_per_tile, None] * hashes
            rows = np.arange(len(permuted))
            for rank in range(self.picks):
                selected_indices[start : start + slots_per_tile, rank] = min_indices = (
                    permuted.argmin(axis=1)
                )
                permuted[rows, min_indices] = 0xFFFFFFFF
        return (
            np.sort(
                positions[selected_indices].astype(np.uint64) << 32
                | hashes[selected_indices],
                axis=1,
            )
            & 0xFFFFFFFF
        )


def with_fingerprints(docs: DataFrame, hasher: OrderMinHash | None = None) -> DataFrame:
    """Add a ``fingerprint`` column computed over each full text, in a single pass without a shuffle."""
    return docs.withColumn(
        "fingerprint", (hasher or OrderMinHash()).fingerprint("text")
    )


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each (k-mer, occurrence number) pair, along with the k-mer's position."""
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers << 32 | index)
    kmer_hashes = sorted_keys >> 32
    run_starts = index.copy()
    run_starts[1:] *= kmer_hashes[1:] != kmer_hashes[:-1]
    occurrences = index - np.maximum.accumulate(run_starts)
    return mix64(kmer_hashes << 32 | occurrences).astype(np.uint32), sorted_keys.astype(
        np.uint32
    )
