"""Cache token ids per word to avoid repeated tokenization, since most words in a corpus are repeats."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from epipanel.llm.words import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    read_uint64_prefixes,
    ranges,
)
from epipanel.llm.workers import to_binary_column, column_to_numpy

TOKEN_ID = np.dtype("<u4")
# Flattened token ids, and the offsets of each text's ids.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# A slot takes 32 bytes: a word of up to 23 bytes, its length, and the offset and count of its token ids.
CACHE_SLOTS = 3_000_000
_MAX_WORD_BYTES = 23
_IDS_PER_SLOT = 4


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Texts are split with ``find_safe_split_points``. Lookups in the fixed-size hash table are vectorized and compare
    exact bytes. The cache is two-way set-associative: each bucket holds its two most recently used words.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], EncodedBatch],
        num_slots: int = CACHE_SLOTS,
    ):
        self._encode_words = encode_words
        self._recent, self._older = np.zeros((2, (num_slots + 1) // 2, 4), np.uint64)
        self._capacity = _IDS_PER_SLOT * num_slots
        self._ids = np.zeros(self._capacity, TOKEN_ID)
        self._used = 0

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = column_to_numpy(texts, np.uint8)
        is_split = find_safe_split_points(data)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        if self._used >= self._capacity:
            self._recent[:] = self._older[:] = self._used = 0

        keys = _build_cache_keys(data, word_offsets)
        hashes = (
            (keys[0] * GOLDEN_GAMMA + keys[1]) * GOLDEN_GAMMA + keys[2]
        ) * GOLDEN_GAMMA
        slots = (
            (hashes >> np.uint64(32)) * np.uint64(len(self._recent)) >> np.uint64(32)
        ).view(np.int64)
        entries, recent_misses = _lookup_slots(self._recent, slots, keys)
        entries[recent_misses], older_misses = _lookup_slots(
            self._older, slots[recent_misses], keys[:, recent_misses]
        )
        if len(older_misses):
            entries[recent_misses[older_misses]] = self._learn(
                to_binary_column(data, word_offsets).take(recent_misses[older_misses])
            )
        cacheable = recent_misses[
            word_offsets[recent_misses + 1] - word_offsets[recent_misses]
            <= _MAX_WORD_BYTES
        ]
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._older[target_slots] = self._recent.take(target_slots, axis=0)
        self._recent[target_slots] = np.column_stack(
            (*keys[:, cacheable[first_idx]], entries[cacheable[first_idx]])
        )

        starts = entries.view(np.int64) >> 32
        counts = entries.view(np.int64) & 0xFFFFFFFF
        return (
            self._ids[ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the words and store their token ids. Return each word's entry, packed as ``offset << 32 | count``."""
        dict_encoded = words.dictionary_encode()
        ids, offsets = self._encode_words(
            dict_encoded.dictionary.cast(pa.large_string())
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets))[
            dict_encoded.indices.to_numpy()
        ]


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, end included, where the text can be split without changing its tokens.

    A split is safe before a space adjacent to a visible character, and between a letter and a full stop or comma, where
    one or two bytes suffice to detect this. The usual pre-tokenization patterns of byte-level and word-level BPE never
    merge across these boundaries.
    """
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    starts_visible_char = is_visible_ascii | (
        (data > 0xC2) & (data - np.uint8(0xE1) > 2)
    )
    ends_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    # C3 is the lead byte of the Latin-1 letters, but also of the multiplication and division signs.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    current_byte = data[1:-1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (current_byte == ord(" ")) & (
        is_visible_ascii[:-2] | starts_visible_char[2:]
    )
    is_split[1:-2] |= (
        (current_byte == ord(".")) | (current_byte == ord(","))
    ) & ends_letter[:-2]
    return is_split


def flatten_ids(sequences: Sequence[Sequence[int]]) -> EncodedBatch:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return np.fromiter(chain.from_iterable(sequences), TOKEN_ID, offsets[-1]), offsets


def ids_type(packed: bool) -> str:
    """Return the SQL type of a token id column: an array, or binary (little-endian uint32 values) if ``packed``."""
    return "binary" if packed else "array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow column of type ``ids_type(packed)`` from flattened token ids and their row offsets."""
    if packed:
        return to_binary_column(ids.astype(TOKEN_ID, copy=False), offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))


def _lookup_slots(
    table: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry in each slot, and the indices of the cache misses, where the stored key does not match."""
    *stored_keys, entries = table.take(slots, axis=0).T
    return entries, np.flatnonzero(
        (stored_keys[0] != keys[0])
        | (stored_keys[1] != keys[1])
        | (stored_keys[2] != keys[2])
    )


def _build_cache_keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Pack each word's bytes and length into three uint64 values. Keys of oversized words never match a cached key."""
    padded = np.append(data, np.zeros(7, np.uint8))
    starts = word_offsets[:-1]
    lengths = np.diff(word_offsets)
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = read_uint64_prefixes(padded, starts, lengths)
    for chunk in (1, 2):
        word_idx = np.flatnonzero(lengths > 8 * chunk)
        keys[chunk, word_idx] = read_uint64_prefixes(
            padded, starts[word_idx] + 8 * chunk, lengths[word_idx] - 8 * chunk
        )
    keys[2] = keys[2] << np.uint64(8) | np.minimum(lengths, _MAX_WORD_BYTES + 1).view(
        np.uint64
    )
    return keys
