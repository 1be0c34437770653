"""b-bit MinHash signatures (Li and König, 2010), multi-index hash keys, and exact Jaccard checks on shingle sets."""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, shiftleft, xxhash64

from epipanel.llm.words import (
    lengths_to_offsets,
    mix64,
    owners,
    tokenize_whitespace,
    window_hashes,
)

# A signature keeps 8 bits (one symbol) of each MinHash value, so a chunk of 8 symbols fits in a 64-bit integer.
SYMBOL_BITS, CHUNK_SYMBOLS = 8, 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold. It is much lower for more
    similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0.5 <= self.threshold < 1:
            raise ValueError("the threshold must be at least 0.5 and below 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that floating-point rounding cannot affect a match."""
        return Fraction(str(self.threshold)).limit_denominator(10**9)

    @functools.cached_property
    def chunks(self) -> int:
        """Number of chunks needed for a matching pair to almost certainly have a chunk with at most one mismatch."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(self._chance_of_more_errors(1, CHUNK_SYMBOLS))
        )

    @property
    def radius(self) -> int:
        """Hamming radius within which signatures always share a key, since two mismatches per chunk would exceed it."""
        return 2 * self.chunks - 1

    @functools.cached_property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which texts are compared. Signatures beyond the radius often share a key too."""
        n_symbols = self.chunks * CHUNK_SYMBOLS
        distances = range(self.radius, n_symbols + 1)
        return next(
            dist
            for dist in distances
            if self._chance_of_more_errors(dist, n_symbols) < self.miss_rate / 100
        )

    def _chance_of_more_errors(self, max_errors: int, n_symbols: int) -> float:
        p_error = 1 - self.threshold
        tail = range(max_errors + 1, n_symbols + 1)
        log_coeffs = (math.log(math.comb(n_symbols, n)) for n in tail)
        log_probs = (
            coeff + n * math.log(p_error) + (n_symbols - n) * math.log1p(-p_error)
            for coeff, n in zip(log_coeffs, tail)
        )
        return sum(map(math.exp, log_probs))


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with offsets.

    A non-empty text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = tokenize_whitespace(texts)
    shingle_hashes = window_hashes(words.hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                window_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        list(map(len, shingle_sets))
    )


def signatures(shingles: np.ndarray, offsets: np.ndarray, n_chunks: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_chunks`` 64-bit integers for each set. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = mix64(
        np.arange(1, n_chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    min_hashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(min_hashes).astype(np.uint8).view(np.int64)


def chunk_keys(chunk: Column, number: Column) -> Column:
    """Return one key per possible mismatch position, hashing the masked chunk, its ``number`` and the position."""
    masks = (
        shiftleft(lit((1 << SYMBOL_BITS) - 1).cast("long"), SYMBOL_BITS * pos)
        for pos in range(CHUNK_SYMBOLS)
    )
    return array(
        *(
            xxhash64(chunk.bitwiseOR(mask), number, lit(pos))
            for pos, mask in enumerate(masks)
        )
    )


def find_spanning_edges(
    symbols: np.ndarray,
    shingle_sets: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    n_leaders: int,
    similarity: Similarity,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the similarity graph: the same connectivity, with fewer edges than texts.

    Texts with equal ``labels`` are already known to be connected. Each of the first ``n_leaders`` texts is compared
    with the later texts outside its component. Candidates are filtered by the Hamming distance of their signatures,
    then verified on the full shingle sets.
    """
    sizes = np.diff(shingle_sets[1])
    bitsets = _build_bitsets(*shingle_sets)
    labels = labels.copy()
    threshold, edges = similarity.exact_threshold, []
    for src in range(n_leaders):
        candidates = src + 1 + np.flatnonzero(labels[src + 1 :] != labels[src])
        if not len(candidates):
            continue
        candidates = candidates[
            (symbols[candidates] != symbols[src]).sum(axis=1) <= similarity.max_distance
        ]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[src]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            threshold.denominator * overlap
            >= threshold.numerator * (sizes[src] + sizes[candidates] - overlap)
        ]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [(src, dst) for dst in matches[first_indices].tolist()]
            labels[np.isin(labels, matched_labels)] = labels[src]
    return edges


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, with one bit for each shingle that occurs in more than one set."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    positions = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    width = int((counts > 1).sum()) // 64 + 1
    bitsets = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitsets,
        owners(offsets)[is_shared] * width + positions // 64,
        np.uint64(1) << (positions % 64).astype(np.uint64),
    )
    return bitsets.reshape(-1, width)
