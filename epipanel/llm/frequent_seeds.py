"""Compute anchors for hot seeds: the few that occur too often to be processed in a single task.

Their occurrences are never shuffled. Each batch emits the first and last document it has for each seed. These partial
results are reduced to one row per seed, and the batches are then matched against that small lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from epipanel.llm.words import lengths_to_offsets
from epipanel.llm.workers import Columns, to_binary_column, column_to_numpy, map_batches

DOC_SEEDS_SCHEMA = "doc_id long, seeds binary, places binary"


def pack_doc_seeds(
    doc_ids: pa.Array, rows: np.ndarray, seeds: np.ndarray, positions: np.ndarray
) -> Columns:
    """Pack occurrences of 64-bit ``seeds`` into one row per document that has any. ``rows`` must be ascending."""
    distinct_rows, counts = np.unique(rows, return_counts=True)
    bounds = lengths_to_offsets(counts)
    return {
        "doc_id": doc_ids.take(distinct_rows),
        "seeds": to_binary_column(seeds, bounds),
        "places": to_binary_column(positions.astype(np.int32), bounds),
    }


@dataclass(frozen=True)
class FirstHolders:
    """Maps each of the sorted ``seeds`` to the document id and position of its first occurrence, and its last id."""

    seeds: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    last_ids: np.ndarray

    @classmethod
    def among(cls, held: DataFrame) -> "FirstHolders":
        """Collect the lookup table from ``pack_doc_seeds`` output. The caller must limit the number of distinct seeds."""
        per_batch = map_batches(
            held,
            _first_and_last_occurrences,
            "seed long, doc_id long, at int, last_id long",
        )
        per_seed = per_batch.groupBy("seed").agg(
            F.min(struct("doc_id", "at")), F.max("last_id")
        )
        rows = sorted(
            (seed, *first, last_id) for seed, first, last_id in per_seed.collect()
        )
        return cls(*np.array(rows, np.int64).reshape(-1, 4).T)

    def anchors(self, held: pa.RecordBatch) -> Columns:
        """Pair each repeat (``at``) of a seed found in multiple documents with its first occurrence (``source_at``)."""
        seeds, ids, positions = _unpack_occurrences(held)
        indices = self.seeds.searchsorted(seeds)
        source_ids = self.ids[indices]
        source_positions = self.places[indices]
        is_anchor = (source_ids != self.last_ids[indices]) & (
            (ids != source_ids) | (positions != source_positions)
        )
        anchors = {
            "doc_id": ids,
            "source_doc_id": source_ids,
            "at": positions,
            "source_at": source_positions,
        }
        return {name: values[is_anchor] for name, values in anchors.items()}


def _unpack_occurrences(
    held: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seeds, bounds = column_to_numpy(held["seeds"], np.int64)
    return (
        seeds,
        held["doc_id"].to_numpy().repeat(np.diff(bounds)),
        column_to_numpy(held["places"], np.int32)[0],
    )


def _first_and_last_occurrences(held: pa.RecordBatch) -> Columns:
    seeds, ids, positions = _unpack_occurrences(held)
    order = np.lexsort((positions, ids, seeds))
    distinct_seeds, starts, counts = np.unique(
        seeds[order], return_index=True, return_counts=True
    )
    first_idx = order[starts]
    last_idx = order[starts + counts - 1]
    return {
        "seed": distinct_seeds,
        "doc_id": ids[first_idx],
        "at": positions[first_idx],
        "last_id": ids[last_idx],
    }
