"""PartEnum signatures over the letters of words (Arasu, Ganti and Kaushik, 2006).

A word's multiset of letters is encoded as a binary vector with one dimension per (letter, occurrence number) pair. An
insertion or deletion flips one bit and a substitution flips two, so words one edit apart are within Hamming distance
two. The dimensions are randomly *partitioned* into groups, and each group into parts. By the pigeonhole principle, some
group has at most the average number of differing bits, which affect at most that many of its parts. *Enumerating* all
ways to omit that many parts therefore guarantees that such words share a signature: their projection onto the remaining
parts.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.words import GOLDEN_GAMMA, lengths_to_offsets, mix64, owners, ranges

MAX_DISTANCE = 2


class LetterVectors:
    """Sparse binary letter vectors for a batch of non-empty words. Each dimension is identified by a 64-bit hash."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self.bounds = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        self.owners = owners(self.bounds)
        word_letter_keys = self.owners.view(np.uint64) << np.uint64(32) | self.letters
        unique_keys, inverse, counts = np.unique(
            word_letter_keys, return_inverse=True, return_counts=True
        )
        # The set bits of each word, and for each of its letters the bit that deleting it would clear.
        self.dimensions = _hash_dimension(unique_keys.repeat(counts), ranges(1, counts))
        self.cleared = _hash_dimension(unique_keys, counts)[inverse]

    def folded(self) -> np.ndarray:
        """XOR-fold each vector to 64 bits. Folding never increases the Hamming distance."""
        return np.bitwise_xor.reduceat(
            np.uint64(1) << (self.dimensions >> np.uint64(58)), self.bounds[:-1]
        )

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the polynomial hash of each word and of each of its single-letter deletions, in linear time."""
        lengths = np.diff(self.bounds)
        positions = ranges(0, lengths)
        powers = np.cumprod(np.full(lengths.max(), GOLDEN_GAMMA))
        term_arrays = (
            mix64(self.letters) * powers[positions - shift] for shift in (0, 1)
        )
        prefix_sums, shifted_sums = (
            np.cumsum(np.append(np.uint64(0), terms)) for terms in term_arrays
        )
        starts = self.bounds[self.owners]
        ends = self.bounds[self.owners + 1]
        return (
            np.diff(prefix_sums[self.bounds]),
            prefix_sums[:-1]
            - prefix_sums[starts]
            + shifted_sums[ends]
            - shifted_sums[1:],
        )


@dataclass(frozen=True)
class PartEnum:
    """PartEnum scheme with ``groups`` groups of ``parts`` parts. More parts give more, but more selective, signatures."""

    groups: int = 1
    parts: int = 6

    def __post_init__(self):
        if self.parts <= self._left_out:
            raise ValueError("a group needs more parts than it may have differences")

    def signatures(self, vectors: LetterVectors) -> np.ndarray:
        """Hash each word's projection onto each combination of parts."""
        projections = np.zeros(
            (len(vectors.bounds) - 1, self.groups * self.parts), np.uint64
        )
        np.add.at(
            projections,
            (vectors.owners, self._part(vectors.dimensions)),
            mix64(vectors.dimensions),
        )
        return mix64(
            projections @ self._choices.T
            + np.arange(len(self._choices), dtype=np.uint64)
        )

    def deletable(
        self, vectors: LetterVectors, combination_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the letters whose deletion preserves their word's signature for its given combination."""
        return ~self._choices[
            combination_ids[vectors.owners], self._part(vectors.cleared)
        ]

    @property
    def _left_out(self) -> int:
        return math.ceil((MAX_DISTANCE + 1) / self.groups) - 1

    @cached_property
    def _choices(self) -> np.ndarray:
        part_ids = np.arange(self.groups * self.parts)
        subsets_by_group = (
            combinations(group, self.parts - self._left_out)
            for group in part_ids.reshape(self.groups, -1)
        )
        return np.array(
            [
                np.isin(part_ids, subset)
                for subsets in subsets_by_group
                for subset in subsets
            ]
        )

    def _part(self, dimensions: np.ndarray) -> np.ndarray:
        return (dimensions % np.uint64(self.groups * self.parts)).view(np.int64)


def _hash_dimension(letters: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    return mix64(letters << np.uint64(32) | occurrences.astype(np.uint64))
