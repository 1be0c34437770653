"""Executor-side decontamination: match one block of benchmark items against a batch of texts.

Each item uses the largest of a fixed set of window sizes that fits in the shortest copy that could pass verification.
All of the item's windows of that size are indexed. A document's windows of each size are looked up in the index, and
every hit within the Hamming radius is verified by comparing the item's shingles with the document's shingles around it.
A verbatim copy has a window at distance 0 and is always found. An edited copy is found unless all of its windows fall
outside the radius.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from epipanel.llm.simhash import MAX_WEIGHT, MAX_WINDOW, HammingIndex, WindowSums
from epipanel.llm.words import (
    Words,
    lengths_to_offsets,
    tokenize_multilingual,
    ranges,
    window_hashes,
)
from epipanel.llm.workers import Columns

# Document windows of at least 2 * STRIDE words start only at multiples of STRIDE.
STRIDE = 4
MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, start_word long, end_word long, similarity double"
_WINDOW_SIZES = sorted(
    {
        1,
        *(
            size << shift
            for size in (2, 3)
            for shift in range(12)
            if size << shift <= MAX_WINDOW
        ),
    }
)
_WORDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MatchRules:
    """A match must cover at least ``threshold`` of the weight of an item's distinct ``shingle_words``-word shingles.

    A shingle that occurs in ``n`` distinct items has weight ``1 / n``, so boilerplate instructions alone do not match.
    An item shorter than ``shingle_words`` is a single shingle and must appear in full. Very short items can appear by
    chance, so matches of fewer than ``min_drop_words`` words are reported but do not cause a document to be dropped.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    min_drop_words: int = 5

    def shingle_size(self, item_words: int) -> int:
        return min(self.shingle_words, max(item_words, 1))

    def window_size(self, item_words: int) -> int:
        overlap = self.shingle_size(item_words) - 1
        min_match_words = math.ceil(self.threshold * (item_words - overlap)) + overlap
        return max(
            size
            for size in _WINDOW_SIZES
            if size + _stride(size) - 1 <= min_match_words
        )


def item_shingles(words: Words, rules: MatchRules) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each item."""
    hashes_by_item = np.split(words.hashes, words.bounds[1:])[:-1]
    return [
        np.unique(window_hashes(hashes, rules.shingle_size(len(hashes))).view(np.int64))
        for hashes in hashes_by_item
    ]


def _stride(size: int) -> int:
    return STRIDE if size >= 2 * STRIDE else 1


def _word_weights(words: Words) -> np.ndarray:
    """Weight words by length, since short words are frequent in any language and would make all fingerprints similar."""
    return np.minimum(words.lengths, MAX_WEIGHT)


@dataclass(frozen=True)
class ItemMatcher:
    """Matches texts against a block of ``items`` with columns ``item_id``, ``text`` and ``shared`` (shingle counts)."""

    items: pa.Table | pa.RecordBatch
    rules: MatchRules

    def signposts(self) -> Iterator[tuple[int, list[int]]]:
        """Yield each item's shingle size and prefix: enough of its top-weighted shingles that any match contains one."""
        for n_words, weights in zip(
            np.diff(self._words.bounds), self._weighted_shingles, strict=True
        ):
            sorted_shingles = sorted(weights, key=weights.get, reverse=True)
            cum_weights = np.cumsum([0, *map(weights.get, sorted_shingles)])
            prefix_length = np.searchsorted(
                cum_weights,
                (1 + 1e-9 - self.rules.threshold) * cum_weights[-1],
                "right",
            )
            yield self.rules.shingle_size(n_words), sorted_shingles[:prefix_length]

    def matches(self, batch: pa.Table | pa.RecordBatch) -> Columns:
        """Return the best match between each row's ``text`` and each item it contains."""
        words = tokenize_multilingual(batch["text"])
        best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
        for row, item, start in sorted(set(self._candidates(words))):
            best_similarity = best_matches.get((row, item), (0.0,))[0]
            if best_similarity < 1:
                match = self._verify(
                    words.hashes[words.bounds[row] : words.bounds[row + 1]], item, start
                )
                if match[0] >= self.rules.threshold and match[0] > best_similarity:
                    best_matches[row, item] = match
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        return {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "item_id": self.items["item_id"].take(items),
            "similarity": [match[0] for match in best_matches.values()],
            "start_word": [match[1] for match in best_matches.values()],
            "end_word": [match[2] for match in best_matches.values()],
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, estimated start word of the item) for each window within the Hamming radius."""
        # Align each text to a multiple of the stride so that its windows do not depend on the preceding texts.
        counts = np.diff(words.bounds)
        bounds = lengths_to_offsets(-(-counts // STRIDE) * STRIDE)
        hashes = np.zeros(bounds[-1], np.uint64)
        weights = np.zeros(bounds[-1], np.uint8)
        positions = ranges(bounds[:-1], counts)
        hashes[positions], weights[positions] = words.hashes, _word_weights(words)

        for chunk_start in range(0, len(hashes), _WORDS_PER_BATCH):
            chunk = slice(
                chunk_start,
                chunk_start + _WORDS_PER_BATCH + max(self._indexes, default=0),
            )
            sums = {
                step: WindowSums(hashes[chunk], weights[chunk], step)
                for step in set(map(_stride, self._indexes))
            }
            for size, (index, items, offsets) in self._indexes.items():
                window_indices, entries = index.within_radius(
                    sums[_stride(size)].fingerprints(size)
                ).T
                starts = chunk_start + window_indices * _stride(size)
                rows = np.searchsorted(bounds, starts, "right") - 1
                candidates = np.column_stack(
                    (rows, items[entries], starts - bounds[rows] - offsets[entries])
                )
                yield from map(
                    tuple, candidates[starts + size <= bounds[rows + 1]].tolist()
                )

    def _verify(
        self, hashes: np.ndarray, item: int, start: int
    ) -> tuple[float, int, int]:
        """Return the fraction of the item's shingle weight found around ``start``, and the matching word span."""
        length = int(self._words.bounds[item + 1] - self._words.bounds[item])
        weights = self._weighted_shingles[item]
        size = self.rules.shingle_size(length)
        margin = length // 4 + STRIDE
        offset = max(start - margin, 0)
        doc_shingles = (
            window_hashes(hashes[offset : start + length + margin], size)
            .view(np.int64)
            .tolist()
        )
        positions = [
            pos for pos, shingle in enumerate(doc_shingles) if shingle in weights
        ]
        if not positions:
            return 0.0, 0, 0
        matched_weight = math.fsum(
            weights[shingle] for shingle in {doc_shingles[pos] for pos in positions}
        )
        return (
            matched_weight / math.fsum(weights.values()),
            offset + positions[0],
            offset + positions[-1] + size,
        )

    @functools.cached_property
    def _words(self) -> Words:
        return tokenize_multilingual(self.items["text"])

    @functools.cached_property
    def _weighted_shingles(self) -> list[dict[int, float]]:
        shared = (
            entry
            for entries in self.items["shared"].to_pylist()
            for entry in entries or ()
        )
        item_counts = {entry["shingle"]: entry["n_items"] for entry in shared}
        shingles_by_item = item_shingles(self._words, self.rules)
        return [
            {shingle: 1 / item_counts.get(shingle, 1) for shingle in shingles.tolist()}
            for shingles in shingles_by_item
        ]

    @functools.cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to its Hamming index, plus each indexed window's item and offset within that item."""
        counts = np.diff(self._words.bounds)
        items_by_size = defaultdict(list)
        for item in np.flatnonzero(counts):
            items_by_size[self.rules.window_size(counts[item])].append(item)
        sums = WindowSums(self._words.hashes, _word_weights(self._words), stride=1)
        indexes = {}
        for size, items in items_by_size.items():
            n_windows = counts[items] - size + 1
            fingerprints = sums.fingerprints(size)[
                ranges(self._words.bounds[items], n_windows)
            ]
            indexes[size] = (
                HammingIndex(fingerprints, self.rules.radius),
                np.repeat(items, n_windows),
                ranges(0, n_windows),
            )
        return indexes
