"""Byte-level BPE encoding by longest matches and backtracking, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding just
their bytes yields the same two tokens. So instead of merging pair by pair, the encoder takes the longest matching
token, falls back to shorter ones while it is incompatible with the previous token, and backtracks from dead ends. No
position is visited twice, so the running time is linear in the length of the text.
"""

import base64
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from epipanel.llm.corpus import select_texts
from epipanel.llm.vocabulary_files import read_vocabulary
from epipanel.llm.word_cache import (
    TOKEN_ID,
    EncodedBatch,
    WordCache,
    flatten_ids,
    ids_column,
    ids_type,
)
from epipanel.llm.words import lengths_to_offsets
from epipanel.llm.workers import (
    BATCH_BYTES,
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batches,
)

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.0. tiktoken classifies them as neither, and this module does the same.
_NEWER_CODE_POINTS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF"
    " 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686"
    " 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2"
    " 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5"
    " 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
# Cache sizes. Together the two caches use tens of MB per worker.
REMEMBERED_PAIRS = 1 << 16
REMEMBERED_WORDS = 1 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary, ordered by rank. A token's rank is also its id."""

    tokens: tuple[bytes, ...]

    def __post_init__(self):
        if len({token for token in self.tokens if len(token) == 1}) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "ByteVocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in read_vocabulary(name, folder).splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(lines))):
            raise ValueError(f"the ranks in {name} do not count up from 0")
        return cls(tuple(tokens_by_rank[rank] for rank in range(len(lines))))

    def encode(self, batch: pa.Array) -> EncodedBatch:
        """Encode a batch of texts into a flat array of token ids and per-text offsets."""
        return self._cache.encode(batch)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes. An out-of-vocabulary id raises an error."""
        data, token_offsets = column_to_numpy(self._token_column.take(ids), np.uint8)
        return to_binary_column(data, token_offsets[offsets])

    @functools.cached_property
    def _cache(self) -> WordCache:
        encode_piece = BacktrackingEncoder(self.tokens).encode

        def encode_words(words: pa.Array) -> EncodedBatch:
            return flatten_ids(
                [
                    [rank for piece in pieces for rank in encode_piece(piece)]
                    for pieces in _pretokenize(words)
                ]
            )

        return WordCache(encode_words, REMEMBERED_WORDS)

    @functools.cached_property
    def _token_column(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    def __reduce__(self):
        return ByteVocabulary, (self.tokens,)


class BacktrackingEncoder:
    """Encodes a single pre-tokenized piece. Bytes are represented as Latin-1 because the automaton needs strings."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self._tokens = [token.decode("latin-1") for token in tokens]
        self._lengths = list(map(len, tokens))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._compatible = functools.lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self._ranks = {token: rank for rank, token in enumerate(self._tokens)}

        # Rank files omit the merges. Recover each as the token's unique split into two compatible earlier tokens.
        reachable = {
            token: rank for token, rank in self._ranks.items() if len(token) == 1
        }
        for rank, token in enumerate(self._tokens):
            splits = (
                (reachable.get(token[:i]), reachable.get(token[i:]))
                for i in range(1, len(token))
            )
            if merge_pair := next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self._stay_apart(*pair)
                ),
                None,
            ):
                self._halves[rank], self._merged[merge_pair], reachable[token] = (
                    merge_pair,
                    rank,
                    rank,
                )

        # The automaton reports matches by end position, longest first. Reversing the text gives them by start position.
        self._mirrored = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in reachable.items():
            self._mirrored.add_word(token[::-1], rank)
        self._mirrored.make_automaton()
        self._next_shorter = [
            next(
                (
                    reachable[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in reachable
                ),
                None,
            )
            for token in self._tokens
        ]

    def encode(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        if data in self._ranks:
            return [self._ranks[data]]
        # Positions count from the end: with ``remaining`` bytes left, the next match is ``longest_match[remaining - 1]``.
        longest_match = dict(reversed(list(self._mirrored.iter(data[::-1]))))
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        ids: list[int] = []
        dead_ends: set[int] = set()
        remaining = len(data)
        token = longest_match.get(remaining - 1)
        while remaining:
            if token is None:
                dead_ends.add(remaining)
                remaining += lengths[ids[-1]]
                token = next_shorter[ids.pop()]
            elif remaining - lengths[token] not in dead_ends and (
                not ids or is_compatible(ids[-1], token)
            ):
                ids.append(token)
                remaining -= lengths[token]
                token = longest_match.get(remaining - 1)
            else:
                token = next_shorter[token]
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges, latest first, and checks that no merge across their boundary would have applied earlier.
        """
        rank_limit = len(self._tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` without a shuffle, returning ``doc_id``, ``n_tokens`` and ``token_ids`` for each input row.

    The ids match standard rank-ordered BPE merging. Special tokens are not supported and are encoded as ordinary text.
    Null or empty text yields no tokens. ``packed`` returns the ids as little-endian uint32 bytes instead of an array.
    ``round_trip`` adds the same ``decoded`` column as ``decode_documents``, without a second Python worker per task.
    Texts are never truncated, duplicate rows and null ``doc_id`` values are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocab_broadcast.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "token_ids": ids_column(ids, offsets, packed),
        }
        return (
            columns | {"decoded": vocab_broadcast.value.decode(ids, offsets)}
            if round_trip
            else columns
        )

    schema = f"doc_id long, n_tokens long, token_ids {ids_type(packed)}" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(select_texts(docs), encode_batch, schema, BATCH_BYTES // 2)


def decode_documents(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``token_ids``, packed or not, into a ``decoded`` column, replacing any existing one.

    Null ``token_ids`` decode to empty bytes. The column is binary because a partial sequence may end mid-character.
    """
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    df = encoded_df.drop("decoded")
    packed = df.schema["token_ids"].dataType == BinaryType()

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        column = batch["token_ids"]
        if packed:
            ids, offsets = column_to_numpy(column, TOKEN_ID)
        else:
            ids = column.flatten().to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(column).fill_null(0).to_numpy()
            )
        return dict(
            zip(batch.schema.names, batch.columns, strict=True),
            decoded=vocab_broadcast.value.decode(ids, offsets),
        )

    return map_batches(
        df, decode_batch, StructType([*df.schema, StructField("decoded", BinaryType())])
    )


def _pretokenize(batch: pa.Array) -> Iterator[list[str]]:
    """Split each text with ``SPLIT_PATTERN``. Excluding newer code points is slow, so it is done only if any occur."""
    newer_char_class = (
        "["
        + regex.sub(
            r" ?(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
        )
        + "]"
    )
    pattern = SPLIT_PATTERN
    if pc.any(pc.match_substring_regex(batch, newer_char_class)).as_py():
        pattern = "(?V1)" + regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{newer_char_class}]", pattern
        )
    return map(regex.compile(pattern).findall, batch.to_pylist())
