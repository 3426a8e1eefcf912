"""The partition filter from Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015), applied to one block of sets.

Two similar sets differ in at most ``d`` tokens. The token universe is hash-partitioned into segments, which splits
each set into one *subset* per segment. A probing set allocates ``d + 1`` units across its segments, at most two per
segment. By the pigeonhole principle, any similar set has a segment with fewer differing tokens than allocated
units: the two subsets are either equal or, with two units, differ by a single token deletion.

Sets are bucketed into bands by the bit length of their size, and the band determines the number of segments. Each
set is indexed in its own band and probes every band that could contain a similar set of equal or smaller size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tableferry.llm.key_totals import FLAG, Lookup
from tableferry.llm.shingles import ShingleSets
from tableferry.llm.texts import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

# Use 1.5 times the minimum number of segments plus this many, to give the allocation more segments to choose from.
_EXTRA_SEGMENTS = 8

# Any given segment is empty for many sets in a band, so probe an empty subset's posting list only as a last resort.
_FALLBACK_COST = 1 << 50


def _get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


class SegmentedSets:
    """The subsets and one-deletion neighbourhoods of a block of sets. An *entry* is a (set, band) pair."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self.sets = sets
        numer = threshold.numerator
        denom = threshold.denominator
        own_band = _get_size_bands(sets.sizes)
        lowest_band = _get_size_bands(-(-sets.sizes * numer // denom))
        bands_per_set = (own_band - lowest_band + 1) * (sets.sizes > 0)
        self._set_of_entry = lengths_to_parent_indices(bands_per_set)
        bands = concat_ranges(lowest_band, bands_per_set)
        sizes = sets.sizes[self._set_of_entry]
        band_max_sizes = (1 << bands) - 1

        self._is_indexed = bands == own_band[self._set_of_entry]
        # Maximum symmetric difference from a similar set in the band: of equal or smaller size, then of any size.
        self._distance = (
            (sizes + np.minimum(sizes, band_max_sizes))
            * (denom - numer)
            // (denom + numer)
        )
        self._any_distance = np.where(
            self._is_indexed, sizes * (denom - numer) // numer, self._distance
        )

        self._segments = (
            3 * band_max_sizes * (denom - numer) // (2 * numer) + _EXTRA_SEGMENTS
        )
        self._entry_of_subset = lengths_to_parent_indices(self._segments)
        self._tokens = sets.tokens[
            concat_ranges(lengths_to_offsets(sets.sizes)[self._set_of_entry], sizes)
        ]
        # Each segment is a hash range, so a subset's tokens are contiguous.
        segment_of_token = (self._tokens >> 32).astype(
            np.int64
        ) * self._segments.repeat(sizes) >> 32
        self._subset_of_token = (
            lengths_to_offsets(self._segments)[:-1].repeat(sizes) + segment_of_token
        )
        self._subset_sizes = np.bincount(
            self._subset_of_token, minlength=len(self._entry_of_subset)
        )

        # Subset hashes are additive, so a token can be deleted by subtracting its hash.
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._tokens))
        segment_ids = bands[self._entry_of_subset] << 48 | concat_ranges(
            0, self._segments
        )
        self._sums = np.diff(
            prefix_sums[lengths_to_offsets(self._subset_sizes)]
        ) + mix64(segment_ids.astype(np.uint64))

    def subset_keys(self) -> np.ndarray:
        """Return the keys of the non-empty subsets."""
        return self._sums[self._subset_sizes > 0] & ~FLAG

    def may_have_partners(self, lookup: Lookup) -> np.ndarray:
        """Return a mask of the sets that, in some band, have too few unique subsets to rule out a match."""
        is_unique = lookup(self.subset_keys()).plain <= 1
        entries = self._entry_of_subset[self._subset_sizes > 0][is_unique]
        return self._any_entry(
            np.bincount(entries, minlength=len(self._distance)) <= self._any_distance
        )

    def are_crowded(self) -> np.ndarray:
        """Return a mask of the sets whose tokens hash to so few segments that they must probe an empty subset."""
        capacity = np.bincount(
            self._entry_of_subset,
            np.minimum(self._subset_sizes, 2),
            len(self._distance),
        )
        return self._any_entry(capacity <= self._distance)

    def index_keys(self, max_crowded_size: int) -> np.ndarray:
        """Return all subset keys, their flagged deletion keys and the tokens themselves.

        Include empty subsets for sets up to ``max_crowded_size``, the largest :meth:`are_crowded` set in the corpus.
        """
        include_empty = (self.sets.sizes <= max_crowded_size)[
            self._set_of_entry[self._entry_of_subset]
        ]
        subsets = self._sums[include_empty | (self._subset_sizes > 0)]
        deletions = self._deletion_keys()[
            (include_empty | (self._subset_sizes > 1))[self._subset_of_token]
        ]
        return np.concatenate(
            [subsets & ~FLAG, deletions | FLAG, self.sets.tokens & ~FLAG]
        )

    def shared_tokens(self, lookup: Lookup) -> np.ndarray:
        """Count each set's tokens that also occur in another set. This is an upper bound on any pairwise overlap."""
        is_shared = lookup(self.sets.tokens).plain > 1
        return np.bincount(
            lengths_to_parent_indices(self.sets.sizes)[is_shared],
            minlength=len(self.sets.sizes),
        )

    def lists(self, lookup: Lookup) -> tuple[pa.Array, pa.Array]:
        """Return the keys of the posting lists that each set probes, and of those it is indexed in.

        Subsets are indexed under their key and deletions under their flagged key. Posting lists that would produce
        no candidate pair for the set are skipped.
        """
        keys = self._sums & ~FLAG
        deletion_keys = self._deletion_keys()
        n_equal, n_longer = lookup(keys)
        n_shorter = lookup(deletion_keys).plain
        first_cost = np.maximum(n_equal - 1, 0) + _FALLBACK_COST * (
            self._subset_sizes < 1
        )
        n_neighbours = n_longer + np.bincount(
            self._subset_of_token, n_shorter, len(keys)
        ).astype(np.int64)
        units = self._allocate(
            first_cost, n_neighbours + _FALLBACK_COST * (self._subset_sizes < 2)
        )

        def collect_keys(
            plain: np.ndarray,
            flagged: np.ndarray,
            deletions: np.ndarray,
            flag: np.uint64,
        ) -> pa.Array:
            deleted = deletions[self._subset_of_token] & (n_shorter > 0)
            subsets = np.concatenate(
                [
                    np.flatnonzero(plain),
                    np.flatnonzero(flagged),
                    self._subset_of_token[deleted],
                ]
            )
            selected = np.concatenate(
                [keys[plain], keys[flagged] | FLAG, deletion_keys[deleted] | flag]
            )
            set_indices = self._set_of_entry[self._entry_of_subset[subsets]]
            offsets = lengths_to_offsets(
                np.bincount(set_indices, minlength=len(self.sets.sizes))
            )
            return pa.ListArray.from_arrays(
                offsets, selected[np.argsort(set_indices, kind="stable")].view(np.int64)
            )

        is_indexed = self._is_indexed[self._entry_of_subset]
        probe_keys = collect_keys(
            (units > 0) & (n_equal > 1),
            (units > 1) & (n_longer > 0),
            units > 1,
            np.uint64(0),
        )
        index_keys = collect_keys(
            is_indexed & (n_equal + n_longer > 1),
            np.zeros_like(is_indexed),
            is_indexed,
            FLAG,
        )
        return probe_keys, index_keys

    def _deletion_keys(self) -> np.ndarray:
        return (self._sums[self._subset_of_token] - self._tokens) & ~FLAG

    def _any_entry(self, entry_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._set_of_entry[entry_mask], minlength=len(self.sets.sizes))
            > 0
        )

    def _allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Return the units allocated to each subset, picking each entry's cheapest units by posting list length.

        A subset's second unit requires its first. If the second is cheaper, both are assigned their mean cost, and
        the stable sort keeps them in order.
        """
        total_cost = first_cost + second_cost
        costs = np.column_stack(
            [
                np.minimum(2 * first_cost, total_cost),
                np.maximum(2 * second_cost, total_cost),
            ]
        ).ravel()
        entries = self._entry_of_subset.repeat(2)
        cost_order = np.lexsort((costs, entries))
        selected_units = cost_order[
            concat_ranges(0, 2 * self._segments) <= self._distance[entries]
        ]
        return np.bincount(selected_units // 2, minlength=len(first_cost))
