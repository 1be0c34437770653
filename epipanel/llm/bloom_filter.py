"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a *level*, its bit length, and the key is inserted once for every level up to that one.
A lookup probes levels in ascending order until the first miss. Most n-grams are rare and need only one insertion.
The error is one-sided: a level can be overestimated but never underestimated.

The filter is range-partitioned by key into shards that are built and probed independently. All bits of a probe fall
in the same 64-bit word, so each probe is a single memory access.
"""

from dataclasses import dataclass

import numpy as np

from epipanel.llm.words import GOLDEN_GAMMA, mix64

BITS_PER_PROBE = 5
MAX_LEVEL = 63
_LEVEL_SALTS = np.arange(MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_GAMMA
# Midpoint of the count range that each level represents.
LEVEL_COUNTS = np.array(
    [0.0, *((2 ** (level - 1) + 2**level - 1) / 2 for level in range(1, MAX_LEVEL + 1))]
)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded filter stored as concatenated 64-bit words. Shard ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shard(cls, words: np.ndarray) -> "LogFrequencyFilter":
        """Create a filter for looking up the keys of a single shard."""
        return cls(words, np.array([0, len(words)]))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if the key is not found."""
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        shard_offsets = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).view(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            slots, masks = _probe_slots_and_masks(
                keys[active_indices], level, shard_sizes[active_indices]
            )
            active_indices = active_indices[
                self.words[shard_offsets[active_indices] + slots] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's words from distinct ``keys``. Its size scales with the entry count to fix the error rate."""
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_probe_slots_and_masks(keys, level, np.uint64(len(words)))
        )
    return words


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard index of each key. The mapping preserves key order."""
    return _scale_to_range(keys, np.uint64(num_shards))


def _probe_slots_and_masks(
    keys: np.ndarray, level: int, size: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + _LEVEL_SALTS[level])
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return _scale_to_range(hashes, size), masks


def _scale_to_range(hashes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * size >> np.uint64(32)).view(np.int64)
