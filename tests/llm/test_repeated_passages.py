"""Tests for seeding, chaining and edit distance against brute force, and for detecting injected repeated passages."""

import functools
import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import queries, repeated_passages
from epipanel.llm.chaining import (
    Match,
    PassageRules,
    align_passages,
    build_collinear_chains,
    edit_distance,
)
from epipanel.llm.frequent_seeds import DOC_SEEDS_SCHEMA, FirstHolders, pack_doc_seeds
from epipanel.llm.packing import FAN_OUT, RecordPartitioner
from epipanel.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from epipanel.llm.seed_extension import WordRuns, can_extend_to_passage
from tests.helpers import assert_rows_equal, assert_results_equal
from tests.llm.texts import (
    replace_random_words,
    prose,
    read_texts_by_id,
    tokenize_words,
)

RULES = PassageRules()
SPAN_COLUMNS = [
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "edits",
]
MATCH_STRATEGY = st.builds(
    Match, st.integers(0, 400), st.integers(0, 400), st.integers(1, 30)
)
HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=200, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(MATCH_STRATEGY, min_size=1, unique=True))
def test_first_chain_has_optimal_score(matches):
    def gaps(prev, match):
        return (
            match.start - prev.start - prev.length,
            match.source_start - prev.source_start - prev.length,
        )

    @functools.cache
    def best_score_at(match):
        predecessors = (prev for prev in matches if min(gaps(prev, match)) >= 0)
        gain = max(
            (
                best_score_at(prev) - RULES.gap_cost * sum(gaps(prev, match))
                for prev in predecessors
            ),
            default=0,
        )
        return match.length + RULES.seed_words - 1 + max(gain, 0)

    chains = list(build_collinear_chains(matches, RULES))
    chain_gaps = [gaps(*pair) for pair in pairwise(chains[0])]
    score = sum(
        match.length + RULES.seed_words - 1 for match in chains[0]
    ) - RULES.gap_cost * sum(map(sum, chain_gaps))
    assert score == pytest.approx(max(map(best_score_at, matches))) and all(
        min(gap) >= 0 for gap in chain_gaps
    )
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 8),
)
def test_edit_distance_matches_full_dp_table(left, right, limit):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_word != right_word),
                )
            )
    assert edit_distance(left, right, limit) == min(row[-1], limit + 1)


def test_vectorized_extension_keeps_all_alignable_seeds_with_few_false_positives():
    rng, flank_pairs = np.random.default_rng(11), []
    for vocab_size, rate in product((3, 6, 5000), np.linspace(0.02, 0.6, 120)):
        before, after = (
            rng.integers(0, vocab_size, rng.integers(90)).tolist() for _ in range(2)
        )

        def mutate(words, rate=rate):
            choices = ([[word], [], [9999], [9999, word]] for word in words)
            return [
                word
                for options in choices
                for word in options[rng.choice(4, p=[1 - rate, *[rate / 3] * 3])]
            ]

        flank_pairs.append([(before, after), (mutate(before), mutate(after))])
    runs, texts = [], []
    for side in zip(*flank_pairs):
        texts.append(
            [
                np.array([*before, 1, 2, 0, 1, *after], np.uint32)
                for before, after in side
            ]
        )
        offsets = np.cumsum([0, *map(len, texts[-1])])
        starts = offsets[:-1] + [len(before) for before, _ in side]
        runs.append(
            WordRuns(
                np.concatenate(texts[-1]), offsets[:-1], starts, starts + 1, offsets[1:]
            )
        )

    anchors = np.column_stack([side.starts - side.firsts for side in runs])[:, None]
    alignable = np.array(
        [bool(align_passages(*pair, RULES)) for pair in zip(*texts, anchors)]
    )
    extendable = can_extend_to_passage(*runs, RULES)
    assert (
        alignable.sum() > 100
        and extendable[alignable].all()
        and extendable[~alignable].mean() < 0.25
    )


@pytest.mark.parametrize(
    "rules", [RULES, PassageRules(20, 0.9, max_gap_edits=3), PassageRules(120, 0.7)]
)
def test_truncated_sketch_has_no_false_negatives_and_few_false_positives(rules):
    rng = np.random.default_rng(14)
    rates = np.linspace(0.02, 1, 3000)
    flank_pairs = []
    for rate in rates:
        flanks = [rng.integers(0, 5000, rng.integers(150)).tolist() for _ in range(2)]

        def mutate(words, rate=rate):
            edit_ops = rng.choice(
                4, len(words), p=[1 - rate, 0.8 * rate, 0.1 * rate, 0.1 * rate]
            )
            choices = zip(words, rng.integers(0, 5000, len(words)), edit_ops)
            return [
                token
                for word, new, op in choices
                for token in ([word], [new], [], [new, word])[op]
            ]

        flank_pairs.append([flanks, list(map(mutate, flanks))])

    def extendable_mask(dtype, window):
        runs = []
        for side in zip(*flank_pairs):
            texts = [[*before[-window:], 1, *after[:window]] for before, after in side]
            offsets = np.cumsum([0, *map(len, texts)])
            starts = offsets[:-1] + [min(len(before), window) for before, _ in side]
            runs.append(
                WordRuns(
                    np.concatenate(texts).astype(dtype),
                    offsets[:-1],
                    starts,
                    starts + 1,
                    offsets[1:],
                )
            )
        return can_extend_to_passage(*runs, rules, window)

    exact = extendable_mask(np.uint32, 1000)
    sketched = extendable_mask(np.uint8, 3 * rules.max_gap_edits)
    assert (
        exact.sum() > 300
        and sketched[exact].all()
        and extendable_mask(np.uint8, 8)[exact].all()
    )
    assert sketched[rates > 0.9].mean() < 0.05


def test_partitioner_packs_many_records_per_row_at_terabyte_scale():
    hashes = np.random.default_rng(12).integers(0, 2**64, 330_000, np.uint64)
    partitioner = RecordPartitioner(
        np.dtype([("seed", "<u8")]), 10**12 // repeated_passages.TEXT_BYTES_PER_BUCKET
    )
    rows = partitioner.packed({"seed": hashes}, hashes)["records"]
    assert len(rows) <= FAN_OUT and sum(map(len, rows)) < 11 * len(hashes)


def test_delta_encoded_ids_use_fewer_bytes_and_round_trip():
    ids = np.append(np.arange(1000).repeat(100) * 37, [-(2**63), 2**63 - 1, 0])
    hashes = np.random.default_rng(13).integers(0, 2**64, len(ids), np.uint64)
    dtype = np.dtype([("doc_id", "<i8")])
    partitioners = RecordPartitioner(dtype, 70), RecordPartitioner(
        dtype, 70, gradual=("doc_id",)
    )
    plain, delta_encoded = (
        partitioner.packed({"doc_id": ids}, hashes) for partitioner in partitioners
    )
    assert sum(map(len, delta_encoded["records"])) < sum(map(len, plain["records"])) / 2
    assert sorted(partitioners[1].unpacked(pa.table(delta_encoded))[0]) == sorted(ids)


def test_finds_exact_spans_of_verbatim_passages_and_ignores_short_ones(documents):
    long = prose("long", 50)
    short = prose("short", 49)
    docs = documents(
        prose(i, 3 * i) + long + prose(-i - 1, 40) + short for i in range(30)
    )
    expected = [(i, 3 * i, 3 * i + 50, 0, 0, 50, 0) for i in range(1, 30)]
    assert_rows_equal(find_repeated_passages(docs).select(SPAN_COLUMNS), expected)


def test_aligns_passage_across_substitutions_insertions_and_deletions(documents):
    passage = prose("passage", 200)
    copy = (
        passage[:20]
        + ["other"]
        + passage[21:90]
        + ["two", "more"]
        + passage[90:150]
        + passage[153:]
    )
    result = find_repeated_passages(
        documents([prose(0, 10) + passage, prose(1, 500) + copy + prose(2, 30)])
    )
    assert_rows_equal(result.select(SPAN_COLUMNS), [(1, 500, 699, 0, 10, 210, 6)])


def test_finds_most_passages_at_five_percent_edit_rate(documents):
    passages = [prose(i, 100) for i in range(100)]
    copies = [
        prose(-i - 1, 20) + replace_random_words(passage, 5, i)
        for i, passage in enumerate(passages)
    ]
    result = find_repeated_passages(documents(passages + copies)).collect()
    assert len({row.doc_id for row in result}) >= 97 and all(
        row.doc_id == row.source_doc_id + 100 for row in result
    )


def test_finds_all_passages_down_to_minimum_identity(documents):
    texts = []
    for length, percent, trial in product((50, 60, 75, 100), (10, 15, 20), range(10)):
        edits, rng = length * percent // 100, random.Random(trial)
        for kind in ("even", "replaced", "mixed"):
            copy = prose((length, percent, trial, kind), length)
            evenly_spaced = [(i + 1) * length // (edits + 1) for i in range(edits)]
            source = list(copy)
            for i in sorted(
                (
                    evenly_spaced
                    if kind == "even"
                    else rng.sample(range(1, length - 1), edits)
                ),
                reverse=True,
            ):
                source[i : i + 1] = (
                    rng.choice([[], ["x"], ["x", copy[i]]])
                    if kind == "mixed"
                    else ["x"]
                )
            for words in (source, copy):
                texts.append(
                    prose(len(texts), 20) + words + prose(("end", len(texts)), 20)
                )
    result = find_repeated_passages(documents(texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in result} == {
        (i + 1, i) for i in range(0, len(texts), 2)
    }
    for row in result:
        copy = texts[row.doc_id][row.start_word : row.end_word]
        source = texts[row.source_doc_id][row.source_start_word : row.source_end_word]
        assert (
            len(copy) >= 50
            and edit_distance(copy, source, row.edits) <= row.edits
            and row.identity >= 0.8
        )


def test_ignores_passage_one_edit_over_limit(documents):
    passage = prose("passage", 50)
    copy = ["x" if i in range(6, 50, 4) else word for i, word in enumerate(passage)]
    assert find_repeated_passages(documents([passage, copy])).collect() == []


def test_finds_edited_passage_when_all_seeds_occur_in_earlier_documents(documents):
    passage = prose("passage", 59)
    phrases = [passage[i : i + 7] for i in range(53)]
    copy = ["x" if i % 10 == 9 else word for i, word in enumerate(passage)]
    result = find_repeated_passages(documents([*phrases, passage, copy]))
    assert_rows_equal(result.select(SPAN_COLUMNS), [(54, 0, 59, 53, 0, 59, 5)])


def test_finds_form_letters_when_each_half_occurs_in_an_earlier_document(documents):
    opening = prose("opening", 40)
    closing = prose("closing", 40)
    letters = [opening + prose(("name", i), 1) + closing for i in range(20)]
    result = find_repeated_passages(documents([opening, closing, *letters]))
    assert_rows_equal(
        result.select(SPAN_COLUMNS), [(i, 0, 81, 2, 0, 81, 1) for i in range(3, 22)]
    )


def test_recall_against_exhaustive_seed_join(documents):
    rng, fragments, copies = random.Random(12), [], []
    for passage in (prose(("template", i), rng.randint(55, 140)) for i in range(40)):
        split_points = [
            0,
            *sorted(rng.sample(range(len(passage)), rng.randint(1, 6))),
            len(passage),
        ]
        fragments += [
            passage[start:end]
            for start, end in pairwise(split_points)
            if rng.random() < 0.8
        ]
        slots = rng.sample(range(len(passage)), rng.randint(0, 3))
        for _ in range(4):
            copy = replace_random_words(
                passage, rng.randint(0, len(passage) // 12), rng.random()
            )
            for pos in sorted(slots, reverse=True):
                copy[pos : pos + 1] = prose(rng.random(), rng.randint(0, 3))
            copies.append(copy)
    texts = [
        prose(i, 15) + words + prose(-i - 1, 15)
        for i, words in enumerate(fragments + copies)
    ]

    occurrences = defaultdict(list)
    expected = set()
    word_ids = {}
    encoded = [
        np.array(
            [word_ids.setdefault(word, len(word_ids)) for word in words], np.uint32
        )
        for words in texts
    ]
    for doc_id, words in enumerate(texts):
        anchors = defaultdict(list)
        for pos, seed in enumerate(
            zip(*(words[offset:] for offset in range(RULES.seed_words)))
        ):
            for source, source_pos in occurrences[seed]:
                anchors[source].append((pos, source_pos))
            occurrences[seed].append((doc_id, pos))
        for source in anchors.keys() - {doc_id}:
            for passage in align_passages(
                encoded[doc_id], encoded[source], np.array(anchors[source]), RULES
            ):
                expected.update(
                    (doc_id, word) for word in range(passage.start, passage.end)
                )

    result = find_repeated_passages(documents(texts)).collect()
    covered = {
        (row.doc_id, word)
        for row in result
        for word in range(row.start_word, row.end_word)
    }
    assert len(expected) > 10_000 and len(covered & expected) >= 0.98 * len(
        expected | covered
    )


def test_frequent_seeds_shared_across_doc_ids_anchor_to_first_occurrence(table):
    rng = random.Random(13)
    ids = [7, -3, 9, 7, 2**40, 4, 11]
    texts = [[2**64 - 1, 2**64 - 1] if doc_id == 7 else [] for doc_id in ids]
    for text in texts[:-1]:
        text += [rng.randrange(16) << 60 for _ in range(20)]
    occurrences = [
        (row, seed, pos)
        for row, text in enumerate(texts)
        for pos, seed in enumerate(text)
    ]
    expected = []
    for row, seed, pos in occurrences:
        locations = sorted(
            (ids[i], other_pos)
            for i, other_seed, other_pos in occurrences
            if other_seed == seed
        )
        if locations[0][0] != locations[-1][0] and (ids[row], pos) != locations[0]:
            expected.append((ids[row], locations[0][0], pos, locations[0][1]))

    batch = pa.record_batch(
        pack_doc_seeds(pa.array(ids), *np.array(occurrences, np.uint64).T)
    )
    first_occurrences = FirstHolders.among(
        table(DOC_SEEDS_SCHEMA, zip(*batch.to_pydict().values())).repartition(3)
    )
    assert len(batch) == 6 and sorted(
        zip(*first_occurrences.anchors(batch).values())
    ) == sorted(expected)


def test_bucketing_and_frequent_seed_lookup_do_not_change_passages(
    documents, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES_PER_BUCKET", 2000)
    monkeypatch.setattr(repeated_passages, "FAN_OUT", 2)
    monkeypatch.setattr(repeated_passages, "MAX_OCCURRENCES_IN_BUCKET", 10)
    monkeypatch.setattr(repeated_passages, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(repeated_passages, "SEEDS_PER_SALT", 7)
    common = prose("common", 60)
    rare = prose("rare", 50)
    result = find_repeated_passages(
        documents([*(prose(i, i) + common for i in range(30)), rare, rare])
    )
    expected = [(i, i, i + 60, 0, 0, 60, 0) for i in range(1, 30)]
    assert_rows_equal(
        result.select(SPAN_COLUMNS), [*expected, (31, 0, 50, 30, 0, 50, 0)]
    )


def test_finds_passage_when_each_part_occurs_in_an_earlier_document(documents):
    passage = prose("passage", 70)
    parts = [
        prose(i, 20) + passage[start : start + 45] + prose(-i - 1, 20)
        for i, start in enumerate((0, 12, 25))
    ]
    result = find_repeated_passages(
        documents([*parts, passage + prose("one", 9), prose("other", 9) + passage])
    )
    assert_rows_equal(result.select(SPAN_COLUMNS), [(4, 9, 79, 3, 0, 70, 0)])


def test_removal_keeps_first_occurrence_and_text_between_swapped_passages(documents):
    first, second, unique = (
        " ".join(prose(name, length))
        for name, length in (("one", 60), ("other", 70), ("own", 25))
    )
    texts = [
        f"{first} {second}",
        f"Start\n{second}\n\n{unique}\t{first.upper()} énd",
        f"{first} {unique} {second}",
        first,
    ]
    expected = [texts[0], f"Start\n{unique}\ténd", f"{unique} ", ""]
    result = remove_repeated_passages(documents(texts))
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars"),
        [(i, text, len(text)) for i, text in enumerate(expected)],
    )


def test_duplicate_of_periodic_text_is_fully_removed(documents):
    texts = [["la"] * 2000, prose("verse", 30) * 20]
    result = remove_repeated_passages(documents(texts * 2))
    assert [row.text for row in result.filter("doc_id > 1").collect()] == ["", ""]


def test_long_run_of_one_word_is_reported_in_few_spans(documents):
    result = find_repeated_passages(documents([["la"] * 60, ["la"] * 200]))
    assert_rows_equal(
        result.select("start_word", "end_word"),
        [(0, 60), (60, 120), (120, 180), (140, 200)],
    )


def test_query_covers_verbatim_repeats_and_excludes_unrelated_documents(spark, small):
    occurrences = defaultdict(list)
    for doc_id, words in (
        (doc_id, tokenize_words(text))
        for doc_id, text in read_texts_by_id(small).items()
    ):
        for size in (20, 50):
            for start in range(len(words) - size + 1):
                occurrences[size, hash(tuple(words[start : start + size]))].append(
                    (doc_id, start)
                )
    repeats = [
        (size, locs)
        for (size, _), locs in occurrences.items()
        if min(locs)[0] < max(locs)[0]
    ]
    result = queries.repeated_passages(spark, small).collect()
    covered = {
        (row.doc_id, word)
        for row in result
        for word in range(row.start_word, row.end_word)
    }

    copies = [
        loc
        for size, locs in repeats
        if size == 50
        for loc in locs
        if loc[0] > min(locs)[0]
    ]
    sample = random.Random(10).sample(copies, 5000)
    assert all(
        (doc_id, start + offset) in covered
        for doc_id, start in sample
        for offset in range(50)
    )
    required_ids = {
        doc_id for size, locs in repeats if size == 50 for doc_id, _ in locs
    }
    candidate_ids = {doc_id for _, locs in repeats for doc_id, _ in locs}
    assert required_ids <= {row.doc_id for row in result} <= candidate_ids


def test_edge_case_rows_pass_through_unchanged(odd_documents, documents):
    assert_results_equal(remove_repeated_passages(odd_documents), odd_documents)
    assert remove_repeated_passages(documents([])).collect() == []


def test_all_copies_of_common_passage_match_source_with_salting(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEEDS_PER_SALT", 20)
    monkeypatch.setattr(repeated_passages, "PAIRS_PER_SALT", 7)
    passage = prose("common", 60)
    result = find_repeated_passages(
        documents(prose(i, i % 9) + passage + prose(("end", i), 20) for i in range(150))
    )
    expected = [(i, i % 9, i % 9 + 60, 0) for i in range(1, 150)]
    assert_rows_equal(
        result.select("doc_id", "start_word", "end_word", "source_doc_id"), expected
    )


def test_finds_verbatim_passage_overlapping_a_reported_passage(documents):
    texts, expected = [], []
    for trial, boundary_seen in product(range(20), (False, True)):
        passage = prose(("passage", trial, boundary_seen), 60)
        footer = prose(("footer", trial, boundary_seen), 40)
        texts += [passage[-10:] + footer[:10]] * boundary_seen
        texts += [passage, footer, passage[30:] + footer, passage + footer]
        last_id = len(texts) - 1
        expected += [
            (last_id, 0, 60, last_id - 3, 0, 60, 0),
            (last_id, 30, 100, last_id - 1, 0, 70, 0),
        ]
    assert_rows_equal(
        find_repeated_passages(documents(texts)).select(SPAN_COLUMNS), expected
    )


def test_finds_verbatim_passage_whose_source_is_inside_an_edited_passage(documents):
    passage = prose("passage", 200)
    edited = passage[:94] + prose("change", 11) + passage[105:]
    result = find_repeated_passages(
        documents([passage, edited[85:115], edited, edited[75:125]])
    )
    assert_rows_equal(
        result.select(SPAN_COLUMNS),
        [(2, 0, 200, 0, 0, 200, 11), (3, 0, 50, 2, 75, 125, 0)],
    )
