"""The form in which rows and subtrees travel between the tasks of a forest: many records to a compressed value.

This module is sent to the workers by value, like the one that it imports.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.operators.tree_growth import LEAF, Subtree, concat_subtrees

PIECES = "cell int, tree bigint, node bigint, layer int, nodes binary"

# The value is a split's threshold or a leaf's mean, and the number is the node's place in the unpruned subtree.
_NODE = np.dtype([("value", "<f8"), ("feature", "<i4"), ("number", "<i4")])
_NODES_AT_ONCE = 1 << 20
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_POISSON_AT_MOST = list(
    accumulate(math.exp(-1) / math.factorial(times) for times in range(12))
)


class LeafAssignment(NamedTuple):
    """Where some rows end in a ``tree``: each one's leaf, its depth and mean, and the ``layers`` that led there."""

    tree: int
    node: np.ndarray
    depth: np.ndarray
    layers: np.ndarray
    predicted: np.ndarray

    def sample(self, draws: np.ndarray, layers: int) -> tuple[np.ndarray, np.ndarray]:
        """Which rows are in the tree's bootstrap sample and have passed so many ``layers``, and how often it has them.

        That is a Poisson count with mean 1.
        """
        weights = np.searchsorted(
            _POISSON_AT_MOST, uniform(draws, self.tree), side="right"
        )
        chosen = np.flatnonzero((weights > 0) & (self.layers >= layers))
        return chosen, weights[chosen]


def xxhash64_columns(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """The XXH64 of columns of 64-bit integers, equal to their ``xxhash64`` in SQL."""
    one, two, three, four, five = map(np.uint64, _PRIMES)
    state = np.full(len(first), 42, np.uint64)
    for column in (first, *others):
        lane = np.atleast_1d(column).astype(np.uint64) * two
        state = (state + five + 8) ^ ((lane << 31 | lane >> 33) * one)
        state = (state << 27 | state >> 37) * one + four
        state = (state ^ state >> 33) * two
        state = (state ^ state >> 29) * three
        state ^= state >> 32
    return state.view(np.int64)


def uniform(*columns: np.ndarray | int) -> np.ndarray:
    """For each row, a number from 0 up to 1 that depends on these columns alone."""
    return (xxhash64_columns(*columns).view(np.uint64) >> 11) / 2.0**53


def packed(records: np.ndarray) -> bytes:
    """Records as one value. Like bytes lie together, to compress well."""
    planes = records.view(np.uint8).reshape(len(records), -1).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(values: pa.ChunkedArray, record: np.dtype) -> tuple[np.ndarray, list[int]]:
    """The records of several ``packed`` values, and how many each held."""
    planes = (
        pa.decompress(value[4:], int.from_bytes(value[:4], "little"), "zstd")
        for value in values.to_pylist()
    )
    parts = [
        np.frombuffer(part, np.uint8).reshape(record.itemsize, -1) for part in planes
    ]
    return np.concatenate(parts, axis=1).T.ravel().view(record), [
        part.shape[1] for part in parts
    ]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last ends. There must be some."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def find_node_indices(nodes: np.ndarray, known: pa.ChunkedArray) -> np.ndarray:
    """The place of each node among the ``known`` ones, or -1."""
    return pc.index_in(pa.array(nodes), known.combine_chunks()).fill_null(-1).to_numpy()


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches gathered into tables of about so many rows, none of them empty."""
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _iter_subtree_batches(
    subtrees: pa.RecordBatch,
) -> Iterator[tuple[Subtree, np.ndarray, dict[str, np.ndarray]]]:
    """Some subtrees at a time, side by side. For each of them in each of its ``cells``: its root, and its labels."""
    sizes, copies = (
        subtrees[name].value_lengths().to_numpy().astype(np.int64)
        for name in ("mean", "cells")
    )
    for start, end in pairwise(
        run_boundaries(np.cumsum(sizes * copies) // _NODES_AT_ONCE)
    ):
        some, own = subtrees.slice(start, end - start), np.arange(end - start).repeat(
            copies[start:end]
        )
        arrays = (some[name].to_numpy(zero_copy_only=False) for name in Subtree._fields)
        joint, roots = concat_subtrees(
            [Subtree(*part) for part in zip(*arrays, strict=True)]
        )
        labels = {
            name: some[name].to_numpy()[own] for name in ("tree", "node", "layer")
        }
        yield joint, roots[own], {"cell": some["cells"].flatten().to_numpy(), **labels}


def find_reachable_leaves(
    subtrees: pa.RecordBatch, low: np.ndarray, high: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The leaves of each subtree in the box, from ``low`` to ``high``, of each of its ``cells``."""
    for joint, roots, labels in _iter_subtree_batches(subtrees):
        piece, at, reached = joint.within(
            roots, low[labels["cell"]], high[labels["cell"]]
        )
        piece, at = (
            part[reached & (joint.feature[at] == LEAF)] for part in (piece, at)
        )
        leaves = xxhash64_columns(labels["node"][piece], at - roots[piece])
        yield pa.record_batch(
            {
                "cell": labels["cell"][piece],
                "tree": labels["tree"][piece],
                "node": leaves,
            }
        )


def prune_to_cells(
    subtrees: pa.RecordBatch, low: np.ndarray, high: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """``PIECES``: each subtree pruned to the box, from ``low`` to ``high``, of each of its ``cells``."""
    for joint, roots, labels in _iter_subtree_batches(subtrees):
        piece, at, reached = joint.within(
            roots, low[labels["cell"]], high[labels["cell"]]
        )
        nodes = np.empty(len(at), _NODE)
        nodes["value"] = np.where(
            reached, np.where(joint.feature == LEAF, joint.mean, joint.threshold)[at], 0
        )
        nodes["feature"], nodes["number"] = (
            np.where(reached, joint.feature[at], LEAF),
            at - roots[piece],
        )
        values = [
            packed(nodes[first:last]) for first, last in pairwise(run_boundaries(piece))
        ]
        yield pa.record_batch(labels | {"nodes": values})


def route_to_leaves(
    pieces: pa.Table, positions: np.ndarray
) -> Iterator[LeafAssignment]:
    """Send the positions down each tree of the ``pieces`` in turn. Only one tree at a time is unpacked."""
    trees = pieces["tree"].to_numpy()
    for tree in np.unique(trees):
        own = pieces.filter(trees == tree).sort_by("layer")
        nodes, sizes = unpacked(own["nodes"], _NODE)
        piece = np.arange(len(own)).repeat(sizes)
        split = nodes["feature"] != LEAF
        names = xxhash64_columns(own["node"].to_numpy()[piece], nodes["number"])
        # In level order, a piece holds its root and then two children for each of its splits.
        left = piece + 1 + 2 * (np.cumsum(split) - split)
        # A leaf at which another piece starts gives way to the root of that piece.
        below = find_node_indices(names, own["node"])
        grafted = np.where(
            below < 0, np.arange(len(nodes)), (np.cumsum(sizes) - sizes)[below]
        )
        value = nodes["value"][grafted]
        leaves, depths = Subtree(
            nodes["feature"][grafted], value, left[grafted], value
        ).descend(positions)
        ends = grafted[leaves]
        yield LeafAssignment(
            int(tree),
            names[ends],
            depths,
            own["layer"].to_numpy()[piece[ends]] + 1,
            value[leaves],
        )


def assign_to_roots(trees: int, rows: int) -> Iterator[LeafAssignment]:
    """Where so many rows are before any split."""
    zeros = np.zeros(rows, np.int64)
    return (
        LeafAssignment(tree, zeros + tree, zeros, zeros, np.full(rows, np.nan))
        for tree in range(trees)
    )
