"""Executor-side search for the nearest-neighbour join, run on a single cell of bounded size.

This module is pickled by value and shipped to the workers, so it must not import anything else from the package.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF_POINTS = 32
FIRST_LOOK_LEAVES = 8
# Leaves within this fraction of a query's squared search radius (its ``reach``) are searched first.
NEAR_SHARE = 0.25
QUERIES_AT_ONCE = 256
LEAF_VISITS_AT_ONCE = 65_536

# Squared distances that are equal to nine decimal places are treated as ties.
TIE_SCALE = 1e9


def to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _apply_shear(positions: np.ndarray) -> np.ndarray:
    """Apply a small shear, so that a split can separate points with the same value for one feature."""
    return positions + 1e-6 * positions.sum(axis=1, keepdims=True)


def quartile_range(values: np.ndarray, axis: int) -> np.ndarray:
    """Return the interquartile range, which unlike the variance is robust to long tails."""
    q1, q3 = np.quantile(values, (0.25, 0.75), axis=axis)
    return q3 - q1


@dataclass(frozen=True)
class Halving:
    """The median splits of a k-d tree, stored by level, that divide space into ``2 ** depth`` partitions."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]

    @classmethod
    def fit(
        cls, positions: np.ndarray, depth: int, spread_fn: Callable = np.var
    ) -> tuple["Halving", np.ndarray]:
        """Split each node on the axis that maximizes ``spread_fn``; return the tree and each partition's row indices.

        Partitions are padded to equal length with indices past the last row.
        """
        num_points = len(positions)
        members = np.arange(math.ceil(num_points / 2**depth) * 2**depth)[None, :]
        padded = _apply_shear(positions)[members[0] % num_points].T.copy()
        axes, thresholds = [], []
        for _ in range(depth):
            nodes = np.arange(len(members))
            half = members.shape[1] // 2
            split_axes = spread_fn(padded.take(members, axis=1), axis=2).argmax(axis=0)
            values = padded[split_axes[:, None], members]
            order = np.argpartition(values, half, axis=1)
            axes.append(split_axes)
            thresholds.append(values[nodes, order[:, half]])
            members = np.take_along_axis(members, order, axis=1).reshape(-1, half)
        return cls(axes, thresholds), members

    def part_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the partition that contains each position."""
        sheared = _apply_shear(positions)
        rows = np.arange(len(positions))
        node_ids = np.zeros(len(positions), dtype=np.int32)
        for split_axes, thresholds in zip(self.axes, self.cuts, strict=True):
            node_ids = 2 * node_ids + (
                sheared[rows, split_axes[node_ids]] >= thresholds[node_ids]
            )
        return node_ids


class BoundingBoxes:
    """Bounding boxes of a k-d tree's partitions and their ancestor nodes. Empty partitions have infinite bounds."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        # Levels are stored top-down, with sibling nodes adjacent so that both can be fetched in one lookup.
        self.levels = []
        while len(low) > 1:
            low, high = (bound.reshape(-1, 2, bound.shape[1]) for bound in (low, high))
            self.levels.insert(0, (low, high, (low[..., 0] <= high[..., 0]).ravel()))
            low, high = low.min(axis=1), high.max(axis=1)

    def within(
        self, positions: np.ndarray, axis_scales: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (row, partition, squared distance), in row order, for boxes within the squared radius ``reach``."""
        rows = np.arange(len(reach))
        node_ids = np.zeros(len(reach), dtype=np.intp)
        sq_dists = np.zeros(len(reach))
        positions, axis_scales = (
            np.stack([values, values], axis=1) for values in (positions, axis_scales)
        )
        for low, high, is_nonempty in self.levels:
            x = positions.take(rows, axis=0)
            deltas = low.take(node_ids, axis=0)
            np.minimum(
                np.maximum(deltas, x, out=deltas),
                high.take(node_ids, axis=0),
                out=deltas,
            )
            with np.errstate(invalid="ignore"):
                deltas -= x
                deltas *= axis_scales.take(rows, axis=0)
            sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas).ravel()
            hits = np.flatnonzero(sq_dists <= reach.take(rows).repeat(2))
            node_ids = 2 * node_ids.take(hits >> 1) + (hits & 1)
            if not is_nonempty.all():
                hits = hits[is_nonempty[node_ids]]
                node_ids = node_ids[is_nonempty[node_ids]]
            rows = rows.take(hits >> 1)
            sq_dists = sq_dists.take(hits)
        return rows, node_ids, sq_dists


def _quantize_distances(sq_dists: np.ndarray) -> np.ndarray:
    return np.rint(sq_dists * TIE_SCALE)


def _add_tie_tolerance(sq_dists: np.ndarray) -> np.ndarray:
    """Increase squared distances just enough to include all values that tie with them."""
    return sq_dists * (1 + 1e-12) + 1 / TIE_SCALE


def _kth_smallest_distance(
    rows: np.ndarray, sq_dists: np.ndarray, count: int, k: int
) -> np.ndarray:
    """Return the k-th smallest squared distance for each of ``count`` rows, or infinity if a row has fewer than k."""
    num_matches = np.bincount(rows, minlength=count)
    kth = np.full(count, np.inf)
    order = sq_dists.argsort()
    order = order[rows.astype(np.min_scalar_type(count))[order].argsort(kind="stable")]
    kth[num_matches >= k] = sq_dists[
        order[(np.cumsum(num_matches) - num_matches)[num_matches >= k] + k - 1]
    ]
    return kth


class _Queries(NamedTuple):
    positions: np.ndarray
    stretch: np.ndarray
    folds: np.ndarray
    reach: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Queries":
        return _Queries(*(field[rows] for field in self))


class _SearchResult(NamedTuple):
    """Updated squared search radii for a batch of queries, and their matches sorted by query, distance and point."""

    reach: np.ndarray
    rows: np.ndarray
    points: np.ndarray
    squared: np.ndarray


class _LeafIndex:
    """A k-d tree index that groups points into small leaves to limit the comparisons per query."""

    def __init__(self, points: pa.Table) -> None:
        positions = to_matrix(points["position"])
        num_points = len(positions)
        self.halving, members = Halving.fit(
            positions, max(0, math.ceil(math.log2(num_points / LEAF_POINTS)))
        )
        self.members = members % num_points
        self.padding = np.where(members >= num_points, np.inf, 0.0)
        leaf_positions = positions[self.members]
        self.boxes = BoundingBoxes(
            leaf_positions.min(axis=1), leaf_positions.max(axis=1)
        )
        self.coordinates = np.ascontiguousarray(leaf_positions.transpose(2, 0, 1))
        self.folds = points["fold"].to_numpy()[self.members]

    def _distances(
        self, queries: _Queries, rows: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from query ``rows`` to their leaves' points; infinite for padding or same fold."""
        sq_dists = self.padding.take(leaves, axis=0)
        np.putmask(
            sq_dists,
            self.folds.take(leaves, axis=0) == queries.folds[rows, None],
            np.inf,
        )
        for coordinates, x, scale in zip(
            self.coordinates, queries.positions.T, queries.stretch.T, strict=True
        ):
            delta = coordinates.take(leaves, axis=0)
            delta -= x[rows, None]
            if (scale != 1).any():
                delta *= scale[rows, None]
            delta *= delta
            sq_dists += delta
        return sq_dists

    def _pairs(
        self, queries: _Queries, rows: np.ndarray, leaves: np.ndarray, reach: np.ndarray
    ) -> list[np.ndarray]:
        """Return (row, point, squared distance) for each point in ``leaves`` within its query's ``reach``."""
        sq_dists = self._distances(queries, rows, leaves)
        hits = np.flatnonzero(
            sq_dists <= np.minimum(reach, np.finfo(float).max)[rows, None]
        )
        pair_idx, slot_idx = np.divmod(hits, sq_dists.shape[1])
        return [
            rows[pair_idx],
            self.members[leaves[pair_idx], slot_idx],
            sq_dists.take(hits),
        ]

    def _first_look(self, queries: _Queries, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-th squared distance, using its own leaf and adjacent ones."""
        num_queries = len(queries.folds)
        num_leaves = min(FIRST_LOOK_LEAVES, len(self.members))
        if num_leaves * self.members.shape[1] < k:
            return np.full(num_queries, np.inf)
        leaves = (self.halving.part_of(queries.positions) // num_leaves * num_leaves)[
            :, None
        ] + np.arange(num_leaves)
        sq_dists = self._distances(
            queries, np.repeat(np.arange(num_queries), num_leaves), leaves.ravel()
        )
        return _add_tie_tolerance(
            np.partition(sq_dists.reshape(num_queries, -1), k - 1, axis=1)[:, k - 1]
        )

    def search(self, queries: _Queries, k: int) -> Iterator[_SearchResult]:
        """Yield each query's k nearest points, including ties with the k-th, in batches of bounded size."""
        reach = np.minimum(queries.reach, self._first_look(queries, k))
        rows, leaves, box_sq_dists = self.boxes.within(
            queries.positions, queries.stretch, reach
        )
        if len(rows) > LEAF_VISITS_AT_ONCE and len(reach) > 1:
            for half in np.array_split(np.arange(len(reach)), 2):
                yield from self.search(queries.take(half), k)
            return
        # Search the nearest leaves first: they hold most neighbours and tighten the radius enough to prune most others.
        in_first_pass = box_sq_dists <= NEAR_SHARE * reach[rows]
        first_pairs = self._pairs(
            queries, rows[in_first_pass], leaves[in_first_pass], reach
        )
        new_reach = np.minimum(
            reach,
            _add_tie_tolerance(
                _kth_smallest_distance(first_pairs[0], first_pairs[2], len(reach), k)
            ),
        )
        in_second_pass = ~in_first_pass & (box_sq_dists <= new_reach[rows])
        in_range = first_pairs[2] <= new_reach[first_pairs[0]]
        second_pairs = self._pairs(
            queries, rows[in_second_pass], leaves[in_second_pass], new_reach
        )
        rows, points, sq_dists = (
            np.concatenate([old[in_range], new])
            for old, new in zip(first_pairs, second_pairs, strict=True)
        )
        order = np.lexsort((points, _quantize_distances(sq_dists), rows))
        rows = rows[order]
        points = points[order]
        sq_dists = sq_dists[order]

        num_matches = np.bincount(rows, minlength=len(reach))
        kth = np.full(len(reach), np.inf)
        kth[num_matches >= k] = sq_dists[
            (np.cumsum(num_matches) - num_matches)[num_matches >= k] + k - 1
        ]
        in_top_k = _quantize_distances(sq_dists) <= _quantize_distances(kth)[rows]
        yield _SearchResult(
            np.where(num_matches >= k, _add_tie_tolerance(kth), reach),
            rows[in_top_k],
            points[in_top_k],
            sq_dists[in_top_k],
        )


class Cell:
    """The points in one cell, with their ``position``, ``fold`` and the payload columns returned for each neighbour.

    With ``sum_ties``, equidistant points are merged into one neighbour and their payload columns are summed. Otherwise
    ties are broken by the payload columns in ascending order. Either way, a query returns at most k neighbours.
    """

    def __init__(self, points: pa.Table, sum_ties: bool) -> None:
        payload_cols = [
            name for name in points.column_names if name not in ("position", "fold")
        ]
        points = points.sort_by([(name, "ascending") for name in payload_cols])
        self._payload = points.select(payload_cols).combine_chunks()
        self._sum_ties = sum_ties
        self._leaves = _LeafIndex(points) if len(points) else None

    def search(self, queries: pa.Table, k: int, fold_stretch: np.ndarray) -> pa.Table:
        """Add each query's ``neighbours`` within the squared radius ``reach``, and tighten it to the k-th neighbour."""
        reach = queries["reach"].to_numpy()
        empty_idx = np.zeros(0, dtype=int)
        results = [_SearchResult(reach, empty_idx, empty_idx, np.zeros(0))]
        if len(queries) and self._leaves:
            folds = queries["fold"].to_numpy()
            query_arrays = _Queries(
                to_matrix(queries["position"]), fold_stretch[folds], folds, reach
            )
            chunks = (
                query_arrays.take(slice(start, start + QUERIES_AT_ONCE))
                for start in range(0, len(folds), QUERIES_AT_ONCE)
            )
            results = (
                result for chunk in chunks for result in self._leaves.search(chunk, k)
            )
        sq_radii, neighbour_lists = zip(
            *((result.reach, self._neighbours(result, k)) for result in results),
            strict=True,
        )
        updated_queries = queries.set_column(
            queries.column_names.index("reach"), "reach", [np.concatenate(sq_radii)]
        )
        return updated_queries.append_column(
            "neighbours", pa.concat_arrays(neighbour_lists)
        )

    def _neighbours(self, result: _SearchResult, k: int) -> pa.ListArray:
        rows = result.rows
        levels = _quantize_distances(result.squared)
        if self._sum_ties:
            entry_idx = np.flatnonzero(
                (np.diff(rows, prepend=-1) != 0) | (np.diff(levels, prepend=-1) != 0)
            )
            payload = [
                pa.array(
                    np.add.reduceat(column.to_numpy()[result.points], entry_idx),
                    column.type,
                )
                for column in self._payload.columns
            ]
        else:
            entry_idx = np.flatnonzero(
                np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            )
            payload = [
                column.take(result.points[entry_idx]).combine_chunks()
                for column in self._payload.columns
            ]
        field_names = ["level", *self._payload.column_names, "squared_distance"]
        entries = pa.StructArray.from_arrays(
            [levels[entry_idx], *payload, result.squared[entry_idx]], field_names
        )
        offsets = np.searchsorted(rows[entry_idx], np.arange(len(result.reach) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
