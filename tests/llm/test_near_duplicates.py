"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    transform,
    upper,
)

from epipanel.llm import crowds, near_duplicates, queries
from epipanel.llm.bitmap_filter import build_bitmaps, find_link_candidates
from epipanel.llm.components import find_connected_components
from epipanel.llm.minhash import Similarity, chunk_keys, signatures
from epipanel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from epipanel.llm.queries_sql import NEAR_DUPLICATES
from epipanel.llm.words import lengths_to_offsets
from epipanel.runtime import materialize
from tests.helpers import assert_rows_equal, assert_results_equal
from tests.llm.texts import replace_random_words, prose, run_sql_on_documents


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts, similarity) -> list[tuple]:
    size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]
    component_ids = smallest_reachable(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


@pytest.fixture(scope="module")
def families():
    """Return a large near-threshold cluster, an edit chain, texts sharing a passage, duplicates and short texts."""
    original = prose("origin", 150)
    passage = prose("passage", 90)
    chain = [prose("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1, step))
    texts = [
        replace_random_words(original, 1 + i % 5, ("family", i)) for i in range(150)
    ]
    texts += [
        *chain,
        *(passage + prose(i, 30) for i in range(60)),
        *[prose("copy", 40)] * 30,
    ]
    texts += [
        [],
        [],
        ["a"],
        ["a"],
        ["a", "b"],
        ["b", "a"],
        *(prose(("alone", i), 50) for i in range(20)),
    ]
    random.Random(6).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (Similarity(), near_duplicates.SHINGLES_PER_BLOCK),
        (Similarity(), 600),
        (Similarity(0.85, 3), 2000),
    ],
    ids=["one tile per home", "tiny tiles", "three-word shingles"],
)
def test_groups_match_brute_force(documents, families, similarity, block_shingles):
    groups = find_near_duplicate_groups(documents(families), similarity, block_shingles)
    assert_rows_equal(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        cluster_by_brute_force(families, similarity),
    )


def test_templated_pages_avoid_all_pairs_comparison(documents, monkeypatch):
    """Pages match the bare template but not each other, and only a few initially share a tile with the template."""
    template = prose("template", 100)
    replication_factors = []
    find_links = near_duplicates._BucketLinker._links

    def spy_on_links(linker, tiles):
        replication_factors.append(
            tiles.groupBy("home").agg(count("*") / count_distinct("node")).collect()
        )
        return find_links(linker, tiles)

    monkeypatch.setattr(near_duplicates._BucketLinker, "_links", spy_on_links)
    texts = [*(template + prose(i, 10 + i % 12) for i in range(400)), template]
    similarity = Similarity(0.85, 3)
    groups = find_near_duplicate_groups(
        documents(texts), similarity, block_shingles=1000
    )
    assert_rows_equal(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        cluster_by_brute_force(texts, similarity),
    )
    assert 0 < max(tiles_per_node for _, tiles_per_node in replication_factors[1]) < 2


def generate_templated_pages(n_pages: int, values: int) -> list[list[str]]:
    """Generate pages from a 200-word template with ten slots, each with ``values`` possible values."""
    template = prose("form", 200)
    rng = random.Random(10)
    return [
        [
            f"{word}{rng.randrange(values)}" if i % 20 == 10 else word
            for i, word in enumerate(template)
        ]
        for _ in range(n_pages)
    ]


def test_pages_with_repeated_slot_values_group_exactly_with_bounded_replication(
    documents, monkeypatch
):
    tile_row_counts = []
    find_links = near_duplicates._BucketLinker._links

    def spy_on_links(linker, tiles):
        tile_row_counts.append(tiles.count())
        return find_links(linker, tiles)

    monkeypatch.setattr(near_duplicates._BucketLinker, "_links", spy_on_links)
    texts = generate_templated_pages(500, values=12)
    similarity = Similarity(0.85, 3)
    groups = find_near_duplicate_groups(documents(texts), similarity, 4000)
    expected = cluster_by_brute_force(texts, similarity)
    assert_rows_equal(
        groups.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )
    assert sum(not kept for *_, kept in expected) > 30
    assert 0 < tile_row_counts[1] and sum(tile_row_counts) < 4 * len(texts)


@pytest.mark.parametrize(
    "sizes", [[0], [0, 0, 0, 3, 9]], ids=["one size", "several sizes"]
)
def test_repeated_bucket_splitting_colocates_every_similar_pair(table, sizes):
    rng = random.Random(11)
    threshold = Fraction(4, 5)
    n_nodes = 600
    nodes_per_block = 2
    slots = (
        {1000 * slot + rng.randrange(9) for slot in range(1, 8)} for _ in range(n_nodes)
    )
    shingle_sets = [values | set(range(22 + rng.choice(sizes))) for values in slots]
    rows = [
        (
            0,
            node,
            node,
            len(shingles),
            len(shingles),
            np.int64(list(shingles)).tobytes(),
        )
        for node, shingles in enumerate(shingle_sets)
    ]
    nodes = materialize(
        table(
            "home long, node long, label long, n_shingles long, shared long, shingles binary",
            rows,
        )
    )
    tiles = crowds.BucketTiler(
        nodes, threshold, 30 * nodes_per_block, materialize
    ).tiles(nodes.drop("shingles"))
    tile_members = [
        set(row[2])
        for row in tiles.groupBy("home", "tile").agg(collect_list("node")).collect()
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= {
        pair for tile in tile_members for pair in combinations(sorted(tile), 2)
    }
    assert sum(map(len, tile_members)) < n_nodes**2 / nodes_per_block / 4


def test_bitmap_filter_keeps_threshold_pair_and_prunes_dissimilar_pair_across_widths():
    rng = np.random.default_rng(12)
    for size in range(5, 1200, 5):
        hashes = rng.integers(0, 2**64, 2 * size, np.uint64)
        shingle_sets = [hashes[:size], hashes[: size * 4 // 5], hashes[size:]]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitmaps = build_bitmaps(np.concatenate(shingle_sets), lengths_to_offsets(sizes))
        assert find_link_candidates(
            bitmaps, sizes, np.arange(3), 3, Fraction(4, 5)
        ).tolist() == [True, True, False]
        assert not find_link_candidates(
            bitmaps, sizes, np.array([0, 0, 1]), 3, Fraction(4, 5)
        ).any()


def test_links_pairs_at_threshold_but_not_just_below(documents):
    texts = [
        words[:length]
        for i in range(200)
        for words in [prose(i, 102)]
        for length in (102, 87 - i % 2)
    ]
    groups = find_near_duplicate_groups(documents(texts), Similarity(0.85, 3))
    assert sorted(row.doc_id for row in groups.filter("NOT kept").collect()) == list(
        range(1, 400, 4)
    )


def test_signatures_within_radius_share_a_chunk_key(table):
    """Cover the worst case: two mismatched symbols in every chunk but one."""
    similarity = Similarity()
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(200):
        original = rng.integers(0, 256, (similarity.chunks, 8), np.uint8)
        mismatches = rng.permuted(
            np.tile(np.uint8([1, 1, 0, 0, 0, 0, 0, 0]), (similarity.chunks, 1)), axis=1
        )
        mismatches.flat[rng.choice(np.flatnonzero(mismatches))] = 0
        assert mismatches.sum() == similarity.radius
        rows.append(
            [
                signature.view(np.int64).ravel().tolist()
                for signature in (original, original ^ mismatches * np.uint8(129))
            ]
        )
    keys = (flatten(transform(side, chunk_keys)) for side in ("one", "other"))
    pairs = table("one array<long>, other array<long>", rows)
    assert pairs.filter(F.size(array_intersect(*keys)) == 1).count() == 200


def test_minhash_match_rate_estimates_jaccard_similarity():
    hashes = np.random.default_rng(8).integers(0, 2**64, (500, 100), np.uint64)
    left, right = (
        signatures(subset.ravel(), np.arange(501) * 90, 16)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    match_rates = (left.view(np.uint8) == right.view(np.uint8)).mean(axis=1)
    assert match_rates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and match_rates.std() == pytest.approx(0.035, abs=0.005)


@pytest.mark.parametrize("task_links", [10_000, 10])
def test_connected_components_of_chain_star_and_random_graph(table, task_links):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(200, 400)]
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(170)]
    components = find_connected_components(
        table("one long, other long", edges), materialize, task_links
    )
    labels = dict(components.select("node", "label").collect())
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert smallest_reachable(labels, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_query_matches_reference_sql(spark, small):
    expected = run_sql_on_documents(
        pq.read_table(f"{small}/documents.parquet"), NEAR_DUPLICATES
    )
    assert_results_equal(queries.near_duplicates(spark, small), expected)


def test_keeps_one_row_per_id_and_all_rows_with_null_id(odd_documents, documents):
    duplicate = odd_documents.filter("doc_id = 20").withColumns(
        {"doc_id": lit(30).cast("long"), "text": upper("text")}
    )
    deduplicated = materialize(drop_near_duplicates(odd_documents.union(duplicate)))
    assert_rows_equal(
        deduplicated.select("doc_id"), zip([0, 1, 2, 3, 4, 5, 6, 20, 21, None, None])
    )
    assert deduplicated.exceptAll(odd_documents).isEmpty()
    assert drop_near_duplicates(documents([])).collect() == []
