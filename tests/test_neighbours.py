"""Test broadcast and cell-partitioned nearest-neighbour joins against brute-force pairwise distances."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from epipanel.operators import cell_search, neighbours
from epipanel.operators.cell_search import Cell
from epipanel.operators.neighbours import PointSet, nearest_neighbours

SCHEMA = "id bigint, weight bigint, position array<double>, fold int"


def compute_reference_distances(query, points, mask=True, scale=1.0) -> np.ndarray:
    return np.where(
        mask, np.rint((((points - query) * scale) ** 2).sum(axis=1) * 1e9), np.inf
    )


def compute_expected_neighbour_sums(distances, k) -> tuple[int, int]:
    """Return the count and ID sum of the k nearest points, including ties with the k-th."""
    neighbour_ids = np.flatnonzero(
        (distances <= np.sort(distances)[:k][-1]) & (distances < np.inf)
    )
    return len(neighbour_ids), neighbour_ids.sum()


def compute_actual_neighbour_sums(entries, k) -> tuple[int, int]:
    cutoff = np.repeat(
        [entry["level"] for entry in entries], [entry["weight"] for entry in entries]
    )[:k][-1]
    return tuple(
        sum(entry[name] for entry in entries if entry["level"] <= cutoff)
        for name in ("weight", "id")
    )


def create_points_df(table, positions):
    return table(
        SCHEMA,
        [(i, 1, position, i % 3) for i, position in enumerate(positions.tolist())],
    )


@pytest.fixture(params=["broadcast", "cells", "sharded cells"])
def layout(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(neighbours, "CELL_POINTS", 100)
        monkeypatch.setattr(neighbours, "MIN_TASK_QUERIES", 50)
    if request.param == "sharded cells":
        monkeypatch.setattr(neighbours, "CELLS_PER_SHARD", 0.4)


@pytest.fixture(scope="module")
def points():
    """Return log-normal points, a lattice with many tied distances, and a plane with one constant coordinate."""
    rng = np.random.default_rng(5)
    lattice = np.indices((6, 6, 6)).reshape(3, -1).T / 2
    return np.vstack(
        [rng.lognormal(size=(500, 3)), lattice, rng.normal(size=(500, 3)) * [1, 1, 0]]
    )


@pytest.fixture(scope="module")
def queries(points):
    """Return query points: a third are identical, and the rest lie on, between or far from the reference points."""
    rng = np.random.default_rng(6)
    inliers = rng.normal(size=(150, 3))
    outliers = rng.normal(50, 90, (50, 3))
    return np.vstack([np.full((200, 3), 1.25), points[::6], inliers, outliers])


@pytest.mark.usefixtures("layout")
def test_finds_nearest_neighbours_including_ties(table, points, queries):
    point_set = PointSet(create_points_df(table, points).drop("fold"), 3, len(points))
    results = nearest_neighbours(
        create_points_df(table, queries).drop("fold"), point_set, 5, sum_ties=True
    ).collect()
    assert sorted(row.id for row in results) == list(range(len(queries)))
    for row in results:
        assert compute_actual_neighbour_sums(
            row.neighbours, 5
        ) == compute_expected_neighbour_sums(
            compute_reference_distances(queries[row.id], points), 5
        )
        assert row.neighbours == sorted(row.neighbours)


@pytest.mark.usefixtures("layout")
def test_breaks_ties_by_smallest_id(table, points, queries):
    point_set = PointSet(create_points_df(table, points).drop("fold"), 3, len(points))
    for row in nearest_neighbours(
        create_points_df(table, queries).drop("fold"), point_set, 5
    ).collect():
        expected = np.argsort(
            compute_reference_distances(queries[row.id], points), kind="stable"
        )[:5]
        assert [entry.id for entry in row.neighbours[:5]] == expected.tolist()


@pytest.mark.parametrize("sum_ties", [True, False])
def test_neighbour_lists_stay_bounded_with_many_near_duplicates(table, sum_ties):
    points = 1 + np.random.default_rng(7).normal(0, 1e-8, (20_000, 3))
    df = create_points_df(table, points).drop("fold")
    results = nearest_neighbours(
        df.filter("id < 300"), PointSet(df, 3, len(points)), 5, sum_ties=sum_ties
    ).collect()
    expected = (
        [(sum(range(20_000)), 20_000)] if sum_ties else [(i, 1) for i in range(5)]
    )
    assert [
        [(entry.id, entry.weight) for entry in row.neighbours] for row in results
    ] == [expected] * 300


@pytest.mark.usefixtures("layout")
def test_each_fold_searches_other_folds_with_its_own_scaling(table, points):
    df = create_points_df(table, points)
    scales = [[1.0, 1.0, 1.0], [5.0, 0.2, 1.0], [1.0, 0.0, 2.0]]
    results = nearest_neighbours(
        df, PointSet(df, 3, len(points)), 7, sum_ties=True, fold_stretch=scales
    ).collect()
    assert len(results) == len(points)
    for row in results:
        other_folds_mask = np.arange(len(points)) % 3 != row.fold
        distances = compute_reference_distances(
            points[row.id], points, other_folds_mask, scales[row.fold]
        )
        assert compute_actual_neighbour_sums(
            row.neighbours, 7
        ) == compute_expected_neighbour_sums(distances, 7)


def test_handles_cells_smaller_than_k(table, points, queries, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 2)
    point_set = PointSet(create_points_df(table, points[:9]).drop("fold"), 3, 9)
    results = nearest_neighbours(
        create_points_df(table, queries[-5:]).drop("fold"), point_set, 17
    ).collect()
    assert [len(row.neighbours) for row in results] == [9] * 5


def test_long_tailed_features_need_few_cross_cell_searches(table, monkeypatch):
    rng = np.random.default_rng(8)
    original_visit = neighbours._NeighbourSearch._visit
    visit_dfs = []
    skewed = np.column_stack([rng.lognormal(0, 3, (2000, 2)), rng.uniform(size=2000)])
    df = create_points_df(table, skewed / skewed.std(axis=0) * [1, 1, 0.1]).drop("fold")
    monkeypatch.setattr(neighbours, "CELL_POINTS", 1000)
    monkeypatch.setattr(
        neighbours._NeighbourSearch,
        "_visit",
        lambda *args: visit_dfs.append(args[1]) or original_visit(*args),
    )
    results = (
        nearest_neighbours(df, PointSet(df, 3, 2000), 5)
        .selectExpr("id", "neighbours[0].id")
        .collect()
    )
    assert sorted(results) == [(i, i) for i in range(2000)]
    own_cell_df, cross_cell_df = visit_dfs
    assert (
        0 < cross_cell_df.count() < own_cell_df.count() / 10
        and "row" not in cross_cell_df.columns
    )


@pytest.mark.usefixtures("layout")
def test_handles_empty_queries_or_points(table, points):
    df = create_points_df(table, points).drop("fold")
    assert nearest_neighbours(df.limit(0), PointSet(df, 3, len(points)), 5).count() == 0
    unmatched_df = nearest_neighbours(
        df.filter("id < 2"), PointSet(df.limit(0), 3, len(points)), 5
    )
    assert [row.neighbours for row in unmatched_df.collect()] == [[], []]


def test_approximate_search_returns_guaranteed_neighbours_and_has_high_recall(
    table, points, queries, monkeypatch
):
    monkeypatch.setattr(neighbours, "APPROXIMATE_CELL_POINTS", 100)
    point_set = PointSet(create_points_df(table, points).drop("fold"), 3, len(points))
    hits = []
    for row in nearest_neighbours(
        create_points_df(table, queries[200:]).drop("fold"), point_set, 5, certain=4
    ).collect():
        expected = np.sort(((points - queries[200 + row.id]) ** 2).sum(axis=1))
        actual = np.array([entry.squared_distance for entry in row.neighbours[:5]])
        np.testing.assert_allclose(actual[:4], expected[:4], atol=1e-9)
        hits.append(actual <= expected[4] + 1e-9)
    assert np.mean(hits) > 0.98


def test_cell_search_prunes_most_leaves_despite_loose_initial_bound(monkeypatch):
    rng = np.random.default_rng(9)
    original_distances = cell_search._LeafIndex._distances
    comparison_counts = []
    # Point features are correlated but query features are not, so a query's own leaf gives a loose initial bound.
    points = rng.lognormal(size=(20_000, 1)) * rng.lognormal(0, 0.3, (20_000, 5))
    queries = rng.lognormal(size=(200, 5))

    def spy_distances(*args):
        comparison_counts.append((squared := original_distances(*args)).size)
        return squared

    monkeypatch.setattr(cell_search._LeafIndex, "_distances", spy_distances)
    point_table = pa.table(
        {"position": list(points), "fold": [0] * len(points), "id": range(len(points))}
    )
    query_table = pa.table(
        {
            "position": list(queries),
            "fold": [-1] * len(queries),
            "reach": [np.inf] * len(queries),
        }
    )
    results = (
        Cell(point_table, False)
        .search(query_table, 17, np.ones((1, 5)))["neighbours"]
        .to_pylist()
    )
    for query, entries in zip(queries, results, strict=True):
        assert [entry["id"] for entry in entries] == np.argsort(
            compute_reference_distances(query, points), kind="stable"
        )[:17].tolist()
    assert sum(comparison_counts) < len(queries) * len(points) / 20


@settings(deadline=None, max_examples=150, database=None)
@given(st.data(), st.integers(1, 4), st.integers(1, 300), st.integers(1, 20))
def test_cell_search_matches_brute_force_on_small_lattices(data, dimensions, count, k):
    coordinates = st.integers(-4, 4).map(lambda step: step / 3)
    points = data.draw(arrays(float, (count, dimensions), elements=coordinates))
    query = data.draw(arrays(float, dimensions, elements=coordinates))
    point_table = pa.table(
        {
            "position": list(points),
            "fold": [0] * count,
            "id": range(count),
            "weight": [1] * count,
        }
    )
    query_table = pa.table({"position": [query], "fold": [-1], "reach": [np.inf]})
    distances = compute_reference_distances(query, points)
    aggregated, unaggregated = (
        Cell(point_table, sum_ties)
        .search(query_table, k, np.ones((1, dimensions)))["neighbours"][0]
        .as_py()
        for sum_ties in (True, False)
    )
    assert len(aggregated) <= k and compute_actual_neighbour_sums(
        aggregated, k
    ) == compute_expected_neighbour_sums(distances, k)
    assert [entry["id"] for entry in unaggregated] == np.argsort(
        distances, kind="stable"
    )[:k].tolist()
