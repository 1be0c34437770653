"""Bitmap filter that prunes set-similarity candidates with no false negatives (Sandes, Teodoro and Melo, 2020).

Each set element toggles one bit. Shared elements toggle the same bits in both bitmaps, so the Hamming distance is a
lower bound on the size of the symmetric difference. XOR-folding preserves this bound, so bitmaps can be reduced to a
common width.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from epipanel.llm.words import lengths_to_offsets, owners

# With power-of-two widths, this allocates four to eight bits per element, compared with 64 in the set itself.
MEMBERS_PER_WORD = 16


def build_bitmaps(
    elements: np.ndarray, set_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one bitmap per set and return the concatenated 64-bit words and the offsets of each bitmap."""
    widths = np.int64(1) << np.frexp(np.diff(set_offsets) // MEMBERS_PER_WORD)[1]
    bitmap_offsets = lengths_to_offsets(widths)
    set_indices = owners(set_offsets)
    word_indices = (
        bitmap_offsets[set_indices]
        + (elements >> np.uint64(6)).view(np.int64) % widths[set_indices]
    )
    words = np.zeros(bitmap_offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (elements & np.uint64(63)))
    return words, bitmap_offsets


def find_link_candidates(
    bitmaps: tuple[np.ndarray, np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    n_left: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the sets whose Jaccard similarity to a set with a different label may reach ``threshold``.

    The first ``n_left`` sets are compared with the remaining sets, or with each other if there are none.
    """
    (words, offsets), (numerator, denominator) = bitmaps, threshold.as_integer_ratio()
    width = np.diff(offsets).min()
    folded = np.array(
        [
            np.bitwise_xor.reduce(words[start:end].reshape(-1, width))
            for start, end in pairwise(offsets)
        ]
    )
    is_candidate = np.zeros(len(sizes), bool)
    for i in range(n_left):
        others = slice(n_left if n_left < len(sizes) else i + 1, None)
        hamming_dist = np.bitwise_count(folded[others] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (denominator + numerator) * hamming_dist <= (
            denominator - numerator
        ) * (sizes[others] + sizes[i])
        may_match &= labels[others] != labels[i]
        is_candidate[others] |= may_match
        is_candidate[i] |= may_match.any()
    return is_candidate
