"""Pack many small records into each shuffle row, since per-row overhead would be several times the record size.

Partitioning a batch directly into a million buckets would leave one record per row. Instead, it is partitioned into at
most ``FAN_OUT`` bucket ranges. Each range is then split recursively in the same way, using as many tasks as it has
buckets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from epipanel.llm.words import lengths_to_offsets
from epipanel.llm.workers import Columns, map_groups

PACKED_SCHEMA = "bucket long, records binary"
FAN_OUT = 1024
# Record count from which a separate entropy table for each byte plane saves more space than it costs.
_BLOCK_PER_PLANE_THRESHOLD = 512


@dataclass(frozen=True)
class RecordPartitioner:
    """Hash-partitions fixed-width records into the given number of ``buckets``.

    The integer fields listed in ``gradual`` change little between consecutive records and are delta-encoded.
    """

    record: np.dtype
    buckets: int
    fan_out: int = FAN_OUT
    gradual: tuple[str, ...] = ()

    def packed(self, columns: Columns, hashes: np.ndarray) -> Columns:
        """Pack records into rows for the first shuffle stage, assigning buckets by ``hashes``."""
        records = {name: columns[name] for name in self.record.names}
        return self._rows(
            records | {"within": hashes % np.uint64(self.buckets)},
            first=0,
            span=self._spans[0],
        )

    def delivered(self, packed_df: DataFrame) -> DataFrame:
        """Run the remaining shuffle stages until each packed row holds only the records of its ``bucket``."""
        for span, next_span in pairwise(self._spans):
            salted_df = packed_df.withColumn(
                "lane", pmod(xxhash64("records"), lit(span))
            )
            packed_df = map_groups(
                salted_df,
                ["bucket", "lane"],
                partial(self._dealt_on, next_span),
                PACKED_SCHEMA,
            )
        return packed_df

    def unpacked(self, rows: pa.Table, span: int = 1) -> list[np.ndarray]:
        """Decode packed ``rows`` into one array per record field."""
        layout = self._layout(span)
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(row), np.uint8)
            for row in rows["records"].to_pylist()
        ]
        buffers = [buffer.reshape(layout.itemsize, -1).T.flatten() for buffer in planes]
        for deltas in (
            buffer.view(layout)[name] for name in self.gradual for buffer in buffers
        ):
            deltas[:] = deltas.cumsum(dtype=deltas.dtype)
        records = np.concatenate(buffers).view(layout)
        return [records[name].copy() for name in layout.names]

    @property
    def _spans(self) -> list[int]:
        """Number of buckets covered by one row after each partitioning stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _layout(self, span: int) -> np.dtype:
        """Return the record dtype. If a row covers several buckets, ``within`` holds the target bucket's offset."""
        return (
            np.dtype([*self.record.descr, ("within", "<u4")])
            if span > 1
            else self.record
        )

    def _dealt_on(self, span: int, rows: pa.Table) -> Columns:
        input_span = span * self.fan_out
        columns = dict(
            zip(
                self._layout(input_span).names,
                self.unpacked(rows, input_span),
                strict=True,
            )
        )
        return self._rows(columns, rows["bucket"][0].as_py(), span)

    def _rows(self, columns: Columns, first: int, span: int) -> Columns:
        """Build one row per range of ``span`` buckets from ``first``, split into byte planes for better compression."""
        range_ids, within = np.divmod(columns["within"], span)
        range_ids = range_ids.astype(np.min_scalar_type(self.fan_out))
        columns = {**columns, "within": within}
        order = np.argsort(range_ids, kind="stable")
        counts = np.bincount(range_ids)
        records = np.empty(len(order), self._layout(span))
        for name in records.dtype.names:
            records[name] = np.asarray(columns[name])[order]
        record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
        non_empty = np.flatnonzero(counts)
        for name in self.gradual:
            previous = np.roll(records[name], 1)
            previous[lengths_to_offsets(counts[non_empty])[:-1]] = 0
            records[name] -= previous
        compress = partial(_compress_planes, zstandard.ZstdCompressor(level=1))
        slices = pairwise(lengths_to_offsets(counts[non_empty]))
        return {
            "bucket": first + span * non_empty,
            "records": [
                compress(record_bytes[start:end].T.copy()) for start, end in slices
            ],
        }


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress byte planes into a single zstd frame.

    Long planes get one block each, so that high-entropy hash bytes do not degrade compression of the other planes.
    """
    if planes.shape[1] < _BLOCK_PER_PLANE_THRESHOLD:
        return compressor.compress(planes)
    frame = compressor.compressobj(planes.size)
    blocks = [
        frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, frame.flush()])
