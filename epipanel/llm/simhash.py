"""SimHash fingerprints of word windows (Charikar, 2002) and multi-index hashing for Hamming radius search."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from epipanel.llm.words import lengths_to_offsets, ranges

MAX_WEIGHT = 7
# Weight sums must fit in 16 bits.
MAX_WINDOW = 4096
BLOCKS, BLOCK_BITS = 4, 16
_CANDIDATES_PER_BATCH = 1 << 20


class WindowSums:
    """Prefix sums that give the fingerprint of any window starting at a multiple of ``stride`` in constant time.

    Each word adds its weight to a counter for every bit set in its hash. The 64 counters are packed several to a machine
    word. They overflow into each other, but the difference of two prefix sums is exact.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, stride: int):
        self._stride = stride
        n_strides = len(hashes) // stride
        hashes = hashes[: n_strides * stride]
        weights = weights[: n_strides * stride].astype(np.uint64)
        bit_weights = np.zeros((n_strides, 8), np.uint64)
        for offset in range(stride):
            bits = np.unpackbits(
                np.ascontiguousarray(hashes[offset::stride]).view(np.uint8)
            )
            bit_weights += (
                bits.view(np.uint64).reshape(n_strides, 8)
                * weights[offset::stride, None]
            )
        self._votes = np.zeros((n_strides + 1, 16), np.uint64)
        np.cumsum(
            bit_weights.view(np.uint8).astype(np.uint16).view(np.uint64),
            axis=0,
            out=self._votes[1:],
        )
        self._weights = lengths_to_offsets(weights)[::stride]

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return one fingerprint per stride for windows of ``window_size`` words, a multiple of the stride."""
        n_strides = window_size // self._stride
        bit_weights = (self._votes[n_strides:] - self._votes[:-n_strides]).view(
            np.uint16
        )
        thresholds = (
            (self._weights[n_strides:] - self._weights[:-n_strides]) // 2
        ).astype(np.uint16)
        return np.packbits(bit_weights > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query (Norouzi, Punjani and Fleet, 2012).

    Two such fingerprints differ by at most ``radius // 4`` bits in at least one of their four blocks. Each block is
    therefore indexed under every value within that distance, so a query probes only four buckets.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            bucket_sizes = np.bincount(bucket_keys, minlength=len(block_values))
            self._tables.append(
                (lengths_to_offsets(bucket_sizes), bucket_sizes, entries)
            )

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return the distinct (query index, stored fingerprint index) pairs within the radius, one per row."""
        return np.unique(
            np.concatenate([np.empty((0, 2), np.int64), *self._matches(queries)]),
            axis=0,
        )

    def _matches(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for block, (bucket_starts, bucket_sizes, entries) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            counts = bucket_sizes[block]
            batch_starts = np.flatnonzero(
                np.diff(np.cumsum(counts) // _CANDIDATES_PER_BATCH, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(queries)]):
                query_idx = np.repeat(np.arange(start, end), counts[start:end])
                stored_idx = entries[
                    ranges(bucket_starts[block[start:end]], counts[start:end])
                ]
                hits = np.flatnonzero(
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[stored_idx]
                    )
                    <= self._radius
                )
                yield np.column_stack((query_idx[hits], stored_idx[hits]))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, BLOCKS).T
