"""Store token ids on disk as compressed byte planes, with a chunk index.

The high bytes of token ids vary far less than the low bytes. Interleaving them hides this from a compressor, so each
block of ids is transposed into one plane per byte, and each plane is compressed separately with Zstandard.

A token file directory contains:

``chunks/``
    Uncompressed Parquet used as the container format, so that Spark commits each file once even if tasks run twice.
    Each row is a *chunk* of whole documents in ascending ``doc_id`` order: their ids and lengths, a checksum, and four
    planes per block of ``block_ids`` tokens. Only a chunk's last block may be shorter. Each file is one *shard*.
``index/``
    One row per chunk: its shard and number, its first and last ``doc_id``, and its offset in the global token stream.
``manifest.json``
    The layout and each shard's offset in the stream. It is written last and marks the directory as complete.
"""

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.llm.corpus import select_texts
from epipanel.llm.vocabulary_files import read_vocabulary
from epipanel.llm.word_cache import (
    TOKEN_ID,
    EncodedBatch,
    WordCache,
    flatten_ids,
    ids_column,
    ids_type,
    find_safe_split_points,
)
from epipanel.llm.words import lengths_to_offsets
from epipanel.llm.workers import (
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batch_stream,
)
from epipanel.runtime import create_summary_df
from epipanel.sources.folder import Folder

IDS_PER_BLOCK = 1 << 16
BLOCKS_PER_CHUNK = 4
_WORDS_PER_CALL = 64
_FORMAT = "zstandard-byte-planes-1"
_CHUNK_SCHEMA = (
    "shard int, chunk int, first_doc_id long, last_doc_id long, n_docs int, start_in_shard long, n_ids long,"
    " stored_bytes long, checksum long, doc_ids array<long>, doc_lengths array<long>, planes array<binary>"
)
# Each row holds hundreds of kB, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class Tokenizer(Protocol):
    def encode(self, batch: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids of a batch of texts, and the offsets that delimit each text's ids."""


@dataclass(frozen=True)
class JsonTokenizer:
    """Wrapper around a tokenizer from the ``tokenizers`` library. It adds no special tokens.

    ``by_words`` lets each worker cache token ids per word, which is many times faster. Disable it for a tokenizer
    whose tokens can span ``WordCache`` split points, or that marks the start of a text.
    """

    definition: bytes
    by_words: bool = True

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, by_words: bool = True
    ) -> "JsonTokenizer":
        return cls(read_vocabulary(name, directory), by_words)

    def encode(self, batch: pa.Array) -> EncodedBatch:
        if self.by_words:
            return self._cache.encode(batch)
        encodings = self._library.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        return flatten_ids([encoding.ids for encoding in encodings])

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode words, concatenating them where safe, as the library's per-text overhead equals its per-word cost."""
        data, offsets = column_to_numpy(words, np.uint8)
        group_starts = np.flatnonzero(
            ~find_safe_split_points(data)[offsets[:-1]]
            | (np.arange(len(words)) % _WORDS_PER_CALL == 0)
        )
        strings = to_binary_column(
            data, np.append(offsets[group_starts], len(data))
        ).cast(pa.large_string())
        encodings = self._library.encode_batch(
            strings.to_pylist(), add_special_tokens=False
        )
        ids, string_offsets = flatten_ids([encoding.ids for encoding in encodings])
        spans = chain.from_iterable(encoding.offsets for encoding in encodings)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        token_starts = np.fromiter(map(itemgetter(0), spans), np.int64, len(ids))
        return ids, np.searchsorted(
            token_starts
            + np.repeat(word_starts[group_starts], np.diff(string_offsets)),
            word_starts,
        )

    @functools.cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core, so the library's own threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def __reduce__(self):
        return JsonTokenizer, (self.definition, self.by_words)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
    compression_level: int = 1,
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids in ascending ``doc_id`` order to a new directory ``path``.

    A null or empty text yields only the end id. Null ids sort first, and rows with duplicate ids are all kept, ordered
    by text. Texts are shuffled once, to range-partition by id, then encoded and compressed in the task that writes them.
    They are never truncated. Other columns are ignored, and empty input produces a directory that reads as no rows.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor(compression_level)
        position = {
            "shard": TaskContext.get().partitionId(),
            "chunk": 0,
            "start_in_shard": 0,
        }
        for batch in batches:
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // (block_ids * BLOCKS_PER_CHUNK), prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, batch.num_rows]):
                doc_ids = batch["doc_id"][start:end].to_pylist()
                lengths = np.diff(offsets[start : end + 1])
                token_ids = ids[offsets[start] : offsets[end]]
                chunk = _build_chunk_record(
                    doc_ids,
                    lengths,
                    token_ids,
                    encode_byte_planes(token_ids, block_ids, compressor),
                )
                yield {name: [value] for name, value in (position | chunk).items()}
                position["chunk"] += 1
                position["start_in_shard"] += chunk["n_ids"]

    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    chunks_df = map_batch_stream(sorted_df, encode_shard, _CHUNK_SCHEMA)
    chunks_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/chunks")

    metadata_df = _read_chunks(spark, path).drop("doc_ids", "doc_lengths", "planes")
    shard_sizes = dict(metadata_df.groupBy("shard").sum("n_ids").collect())
    starts = list(
        accumulate(
            (
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ),
            initial=0,
        )
    )
    shard_starts_df = create_summary_df(
        spark, enumerate(starts), "shard int, start long"
    )
    index_df = metadata_df.join(shard_starts_df, "shard").withColumn(
        "start", col("start") + col("start_in_shard")
    )
    index_df.write.parquet(f"{path}/index")
    manifest = {
        "format": _FORMAT,
        "block_ids": block_ids,
        "end_id": end_id,
        "n_ids": starts[-1],
        "shard_starts": starts,
    }
    Folder(spark, path).publish("manifest.json", manifest)


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per chunk. ``start`` is the number of token ids in all preceding chunks."""
    return spark.read.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``doc_ids`` is an inclusive range; only the chunks that overlap it are decompressed. ``packed`` returns the ids as
    little-endian unsigned 32-bit integers instead of an array. A checksum mismatch in a chunk fails the read.
    """
    manifest = Folder(spark, path).read("manifest.json")
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']}")
    shard_starts = spark.sparkContext.broadcast(manifest["shard_starts"])

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        ):
            ids = decode_byte_planes(chunk["planes"])
            offsets = lengths_to_offsets(chunk["doc_lengths"])
            if zlib.crc32(ids) != chunk["checksum"] or len(ids) != offsets[-1]:
                raise ValueError(
                    f"chunk {chunk['chunk']} of shard {chunk['shard']} in {path} is damaged"
                )
            yield {
                "doc_id": chunk["doc_ids"],
                "start": shard_starts.value[chunk["shard"]]
                + chunk["start_in_shard"]
                + offsets[:-1],
                "n_tokens": chunk["doc_lengths"],
                "token_ids": ids_column(ids, offsets, packed),
            }

    chunks_df = _read_chunks(spark, path)
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}"
    if doc_ids is None:
        return map_batch_stream(chunks_df, decode_chunks, schema)
    within_upper_bound = col("first_doc_id").isNull() | (
        col("first_doc_id") <= doc_ids[1]
    )
    overlapping_df = chunks_df.filter(
        within_upper_bound & (col("last_doc_id") >= doc_ids[0])
    )
    return map_batch_stream(overlapping_df, decode_chunks, schema).filter(
        col("doc_id").between(*doc_ids)
    )


def encode_byte_planes(
    ids: np.ndarray, block_ids: int, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Return the compressed byte planes of each block of ``ids``, least significant byte first."""
    id_bytes = (
        ids.astype(TOKEN_ID, copy=False).view(np.uint8).reshape(-1, TOKEN_ID.itemsize)
    )
    blocks = (
        id_bytes[start : start + block_ids] for start in range(0, len(ids), block_ids)
    )
    return [
        compressor.compress(np.ascontiguousarray(plane))
        for block in blocks
        for plane in block.T
    ]


def decode_byte_planes(planes: list[bytes]) -> np.ndarray:
    """Decompress byte planes into token ids. This is the inverse of ``encode_byte_planes``."""
    decompress = zstandard.ZstdDecompressor().decompress
    width = TOKEN_ID.itemsize
    raw_planes = [
        np.frombuffer(b"".join(map(decompress, planes[byte::width])), np.uint8)
        for byte in range(width)
    ]
    return np.stack(raw_planes, axis=1).view(TOKEN_ID).ravel()


def _build_chunk_record(
    doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, planes: list[bytes]
) -> dict:
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_ids": len(ids),
        "stored_bytes": sum(map(len, planes)),
        "checksum": zlib.crc32(ids),
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
        "planes": planes,
    }


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")
