"""Myers' bit-parallel edit distance, vectorized over pattern/text pairs.

Based on Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming" (1999).
Each column of the distance matrix is encoded as bit vectors with one bit per pattern character. ``uint64`` masks
limit patterns to 64 characters; Python integers in ``object`` arrays support any length.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


def build_match_masks(
    pattern: np.ndarray, alphabet_size: int, dtype: type
) -> np.ndarray:
    """Return one bitmask per alphabet symbol, marking the positions where it occurs in ``pattern``."""
    masks = [0] * alphabet_size
    for position, symbol in enumerate(pattern.tolist()):
        masks[symbol] |= 1 << position
    return np.array(masks, dtype)


def end_distances(
    masks: np.ndarray, lengths: np.ndarray, anchored: bool = False
) -> np.ndarray:
    """Return a matrix where ``[j, i]`` is pattern ``i``'s minimum edit distance to a substring of text ``i`` ending at ``j``.

    ``masks[j, i]`` is the pattern's match mask for text character ``j``, and ``lengths[i]`` is the pattern's length.
    The end position is inclusive. If ``anchored``, the substring must be a prefix of the text.
    """
    high_bit = 1 << (lengths - 1).astype(masks.dtype)
    full_mask = high_bit | (high_bit - 1)
    vertical_pos = full_mask.copy()
    vertical_neg = np.zeros_like(high_bit)
    distance = lengths.astype(np.int32)
    distances = np.empty(masks.shape, np.int32)
    for column, match_mask in enumerate(masks):
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos & high_bit) != 0
        distance -= (horizontal_neg & high_bit) != 0
        distances[column] = distance
        horizontal_pos = horizontal_pos << 1 | int(anchored)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return distances
