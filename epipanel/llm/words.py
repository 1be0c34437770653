"""Vectorized tokenization of text batches into arrays of 64-bit word hashes, with no Python loop over words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.workers import column_to_numpy

# A word is a run of anything but ASCII whitespace. This is the equivalent regex, for use in SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if byte in b" \t\n\v\f\r" else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _LOWERCASE_TABLE
)
# Non-ASCII spaces and punctuation: Latin-1, the General Punctuation block, and ideographic marks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Scripts that are written without spaces, and the brackets and full-width punctuation used with them.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_CJK_PUNCTUATION_PATTERN = (
    r"[\x{3008}-\x{301F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF5B}-\x{FF65}]"
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Hash the first ``num_bytes`` bytes (at most seven) of each word."""
        return mix64(
            (self.heads & _LOW_BYTE_MASKS[num_bytes]) | np.uint64(num_bytes << 56)
        )

    def distinct(self) -> "Words":
        """Deduplicate the words within each text, keeping the first occurrence."""
        first_idx = np.sort(
            np.unique(
                self.hashes + owners(self.bounds).view(np.uint64), return_index=True
            )[1]
        )
        return Words(
            self.hashes[first_idx],
            self.lengths[first_idx],
            self.heads[first_idx],
            np.searchsorted(first_idx, self.bounds),
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    return _tokenize(texts, _WHITESPACE_SPLIT_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits, so that comparisons ignore case and punctuation."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _tokenize(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION_PATTERN, " "),
        _PUNCTUATION_SPLIT_TABLE,
    )


def tokenize_multilingual(texts: pa.Array) -> Words:
    """Like ``tokenize_alphanumeric``, but treat each character as a word in scripts written without spaces."""
    without_cjk_punctuation = pc.replace_substring_regex(
        texts, _CJK_PUNCTUATION_PATTERN, " "
    )
    return tokenize_alphanumeric(
        pc.replace_substring_regex(
            without_cjk_punctuation, _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values. The result is indexed by window start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ``shingle_size``-word shingles within each text, and the per-text offsets."""
    counts = np.maximum(np.diff(words.bounds) - shingle_size + 1, 0)
    return window_hashes(words.hashes, shingle_size)[
        ranges(words.bounds[:-1], counts)
    ], lengths_to_offsets(counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` over all ``i``."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``min(length, 8)`` bytes from each start offset as a uint64. ``data`` must end with seven padding bytes."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    space_terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, offsets = column_to_numpy(space_terminated, np.uint8)
    padded = np.frombuffer(
        b"".join((b" ", data.tobytes().translate(translation_table), b" " * 7)),
        np.uint8,
    )
    is_word_byte = padded != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    heads = read_uint64_prefixes(padded[1:], starts, lengths)
    hashes = mix64(heads) + lengths.view(np.uint64) * GOLDEN_GAMMA
    if len(long_word_idx := np.flatnonzero(lengths > 8)):
        num_extra_chunks = (lengths[long_word_idx] - 1) // 8
        chunk_offsets = 8 * ranges(1, num_extra_chunks)
        remaining_bytes = (
            np.repeat(lengths[long_word_idx], num_extra_chunks) - chunk_offsets
        )
        chunks = read_uint64_prefixes(
            padded[1:],
            np.repeat(starts[long_word_idx], num_extra_chunks) + chunk_offsets,
            remaining_bytes,
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(num_extra_chunks)[:-1],
        )
    return Words(mix64(hashes), lengths, heads, np.searchsorted(starts, offsets))
