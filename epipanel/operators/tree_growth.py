"""Executor-side random forest code: grow and apply a single subtree on a bounded number of rows.

This module is pickled by value for the workers, so it imports nothing else from the package.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1
_NO_CUT = -1.0


class Subtree(NamedTuple):
    """Node arrays in level order. A split routes values <= its threshold to ``left`` and the rest to ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    mean: np.ndarray

    def descend(
        self, positions: np.ndarray, starts: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf and its depth relative to the row's start node in ``starts``."""
        node, depth = np.zeros((2, len(positions)), dtype=np.int64)
        active_rows = np.arange(len(positions))
        current = node + starts
        level = 0
        values = positions.ravel()
        while len(active_rows):
            feature = self.feature.take(current)
            if len(finished := np.flatnonzero(feature == LEAF)):
                node[active_rows[finished]], depth[active_rows[finished]] = (
                    current[finished],
                    level,
                )
                remaining = np.flatnonzero(feature != LEAF)
                active_rows = active_rows.take(remaining)
                current = current.take(remaining)
                feature = feature.take(remaining)
            current = self.left.take(current) + (
                values.take(active_rows * positions.shape[1] + feature)
                > self.threshold.take(current)
            )
            level += 1
        return node, depth

    def within(
        self, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the nodes under each of ``starts`` reachable from the box ``low`` to ``high``, plus their siblings.

        Returns the index into ``starts``, the node index and a reachability mask, ordered by start and level.
        """
        levels = []
        start_idx = np.arange(len(starts))
        node_idx = starts
        reachable = np.ones(len(starts), dtype=bool)
        while len(node_idx):
            levels.append((start_idx, node_idx, reachable))
            split_idx = np.flatnonzero(reachable & (self.feature[node_idx] != LEAF))
            start_idx = start_idx[split_idx]
            node_idx = node_idx[split_idx]
            bound_idx = start_idx * low.shape[1] + self.feature[node_idx]
            threshold = self.threshold[node_idx]
            reachable = np.column_stack(
                [low.take(bound_idx) <= threshold, high.take(bound_idx) > threshold]
            ).ravel()
            start_idx = start_idx.repeat(2)
            node_idx = self.left[node_idx].repeat(2)
            node_idx[1::2] += 1
        start_idx, node_idx, reachable = map(np.concatenate, zip(*levels, strict=True))
        order = np.argsort(start_idx, kind="stable")
        return start_idx[order], node_idx[order], reachable[order]


def concat_subtrees(subtrees: Sequence[Subtree]) -> tuple[Subtree, np.ndarray]:
    """Concatenate subtrees for vectorized traversal, and return the result with each subtree's root index."""
    roots = np.cumsum([0, *(len(subtree.mean) for subtree in subtrees)])[:-1]
    shifted = (
        subtree._replace(left=subtree.left + root)
        for subtree, root in zip(subtrees, roots, strict=True)
    )
    return Subtree(*map(np.concatenate, zip(*shifted, strict=True))), roots


class TreeParams(NamedTuple):
    """Each split samples ``tries`` features. Splitting stops at weight <= ``smallest`` or at depth ``deepest``."""

    tries: int
    smallest: float
    deepest: float


def grow_subtree(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> Subtree:
    """Grow a least-squares regression subtree, splitting all nodes of a level at once.

    Each node samples from the features that are not constant within it and takes the best split, even at zero gain.
    Within the limits in ``params``, a node is therefore a leaf only if all its targets or feature vectors are equal.
    """
    levels, node, width, num_nodes = [], np.zeros(len(y), dtype=np.int64), 1, 0
    num_rows, row_idx, weights = len(y), np.arange(len(y)), weights.astype(np.float64)
    # Sort each column only once. After that, integer ranks order a node's rows and integer codes identify equal values.
    values = np.ascontiguousarray(np.vstack([x.T, y]))
    ranks, codes = _rank_values(values)
    while width:
        num_nodes += width
        weight = np.bincount(node, weights)
        sizes = np.bincount(node)
        mean = np.bincount(node, weights * y) / weight
        feature = np.full(width, LEAF)
        threshold = np.zeros(width)
        best_gain = np.full(width, _NO_CUT)
        non_constant = _non_constant_mask(codes, node, width, len(values))
        splittable = (weight > params.smallest) & non_constant[:, -1]
        is_constant = ~non_constant[:, :-1]
        feature_order = np.argsort(rng.random(is_constant.shape) + is_constant, axis=1)
        weighted_residuals = weights * (y - mean.take(node))
        rank_offset = node * num_rows
        for candidate in feature_order.T[
            : params.tries if len(levels) < params.deepest and splittable.any() else 0
        ]:
            flat_idx = (candidate * num_rows).take(node) + row_idx
            order = (rank_offset + ranks.take(flat_idx)).argsort()
            sorted_arrays = (
                values.take(flat_idx.take(order)),
                weighted_residuals.take(order),
                weights.take(order),
            )
            thresholds, gains = _find_best_splits(*sorted_arrays, sizes, weight)
            improved = (gains > best_gain) & splittable
            feature[improved], threshold[improved], best_gain[improved] = (
                candidate[improved],
                thresholds[improved],
                gains[improved],
            )

        is_split = feature != LEAF
        first_child = 2 * (is_split.cumsum() - 1)
        levels.append((feature, threshold, num_nodes + first_child, mean))
        remaining = is_split.take(node).nonzero()[0]
        row_idx, y, weights, node, codes = (
            array.take(remaining, axis=-1)
            for array in (row_idx, y, weights, node, codes)
        )
        goes_right = values.take(
            (feature * num_rows).take(node) + row_idx
        ) > threshold.take(node)
        node, width = first_child.take(node) + goes_right, 2 * np.count_nonzero(
            is_split
        )
    return Subtree(*map(np.concatenate, zip(*levels, strict=True)))


def _rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable ordinal ranks and dense-rank codes for each variable (one per row of ``values``).

    Equal values share a code. Codes are packed two variables per 64-bit word, so they are compared two at a time.
    """
    order = values.argsort(axis=1, kind="stable")
    ranks = np.empty(values.shape, np.int64)
    codes = np.zeros((values.shape[1], (len(values) + 1) // 2 * 2), np.uint32)
    for var_idx, sort_idx in enumerate(order):
        sorted_values = values[var_idx].take(sort_idx)
        ranks[var_idx, sort_idx] = np.arange(len(sort_idx))
        codes[sort_idx[1:], var_idx] = (
            sorted_values[1:] != sorted_values[:-1]
        ).cumsum()
    return ranks, codes.view(np.uint64).T.copy()


def _non_constant_mask(
    codes: np.ndarray, node: np.ndarray, width: int, num_vars: int
) -> np.ndarray:
    """Return a ``(width, num_vars)`` mask of the variables that take more than one value within each node."""
    reference_row = np.empty(width, np.int64)
    diff_bits = np.zeros((len(codes), width), np.uint64)
    reference_row[node] = np.arange(len(node))
    for words, node_diff_bits in zip(codes, diff_bits, strict=True):
        np.bitwise_or.at(
            node_diff_bits, node, words ^ words.take(reference_row).take(node)
        )
    return diff_bits.T.copy().view(np.uint32)[:, :num_vars] != 0


def _find_best_splits(
    values: np.ndarray,
    weighted_residuals: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    weight: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per node, the threshold between two of its values that most reduces squared error, and the reduction.

    ``values``, ``weighted_residuals`` and ``weights`` are per row, sorted by node and value. ``sizes`` and
    ``weight`` hold each node's row count and total weight.
    """
    starts = sizes.cumsum() - sizes

    def cumsum_by_node(array: np.ndarray) -> np.ndarray:
        sums = array.cumsum()
        return sums - (sums[starts] - array[starts]).repeat(sizes)

    left_weight = cumsum_by_node(weights)
    total_weight = weight.repeat(sizes)
    next_values = np.concatenate([values[1:], values[:1]])
    is_valid = (left_weight < total_weight) & (values < next_values)
    gains = np.full(len(values), _NO_CUT)
    np.divide(
        cumsum_by_node(weighted_residuals) ** 2 * total_weight,
        left_weight * (total_weight - left_weight),
        out=gains,
        where=is_valid,
    )
    best_gains = np.maximum.reduceat(gains, starts)
    max_gain_idx = np.flatnonzero(gains == best_gains.repeat(sizes))
    split_idx = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
    midpoints = (values[split_idx] + next_values[split_idx]) / 2
    return (
        np.where(midpoints < next_values[split_idx], midpoints, values[split_idx]),
        best_gains,
    )
