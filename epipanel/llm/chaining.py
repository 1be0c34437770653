"""Seed-chain-extend alignment between two sequences of word hashes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

# Slack added to bounds so that rounding errors never exclude a passage that is exactly at a threshold.
FLOAT_TOLERANCE = 1e-3
_ENDED_DIAGONAL = -(1 << 20)


@dataclass(frozen=True)
class PassageRules:
    """Alignment thresholds: a passage has at least ``min_words`` words and ``min_identity`` identity with its source.

    A passage starts and ends on a matching word. In a chain, each matched word scores 1 and each gap word, in either
    sequence, costs ``gap_cost``. A passage ends at any gap that needs more than ``max_gap_edits`` edits, so original
    text between two copied passages is not flagged as copied.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.05
    max_gap_edits: int = 12

    def __post_init__(self):
        if self.seed_words < 1:
            raise ValueError("a passage must be long enough to be sure of a seed")

    @cached_property
    def seed_words(self) -> int:
        """Seed length: every passage has an exact match of this many words, wherever its edits fall. 4 by default."""
        return math.floor(
            (self.min_words + 1 - FLOAT_TOLERANCE)
            / (self.min_words * (1 - self.min_identity) + 1)
        )

    @property
    def seed_share(self) -> float:
        """Minimum fraction of intact seeds in a long passage. An edit breaks at most ``seed_words`` (Ukkonen, 1992)."""
        return 1 - self.seed_words * (1 - self.min_identity)


class Match(NamedTuple):
    """An ungapped match between the text and the source, from its first seed's start to its last seed's, inclusive."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def align_passages(
    text: np.ndarray, source: np.ndarray, anchors: np.ndarray, rules: PassageRules
) -> list[Alignment]:
    """Find the passages of ``text`` copied from ``source``. Each ``anchors`` row is a seed's position in both.

    A match is not extended if passages from higher-scoring chains already cover all the matching words around it.
    """
    passages, covered = [], np.zeros(len(text), bool)

    def is_covered(core: Alignment) -> bool:
        if not covered[core.start : core.end].all():
            return False
        left_len = _common_prefix_length(
            text[: core.start][::-1], source[: core.source_start][::-1]
        )
        return covered[
            core.start
            - left_len : core.end
            + _common_prefix_length(text[core.end :], source[core.source_end :])
        ].all()

    for chain in build_collinear_chains(_matches(text, source, anchors, rules), rules):
        if all(
            covered[
                max(start - rules.min_words, 0) : start + length + rules.min_words
            ].all()
            for start, _, length in chain
        ):
            continue
        for core in _align_chain(text, source, chain, rules):
            passage = (
                None
                if is_covered(core)
                else _extend_alignment(text, source, core, rules)
            )
            if passage and not covered[passage.start : passage.end].all():
                passages.append(passage)
                covered[passage.start : passage.end] = True
    return _drop_covered_passages(passages)


def has_min_seed_density(positions: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Return a mask of the sorted seed hit ``positions`` that lie in a region dense enough to be a passage."""
    seed_len = rules.seed_words
    min_density = rules.seed_share
    indices = np.arange(len(positions))
    surplus = indices - min_density * positions
    first_indices = np.searchsorted(
        np.maximum.accumulate(-surplus),
        -surplus - seed_len * (1 - min_density) - FLOAT_TOLERANCE,
    )
    first_indices[
        indices - first_indices + seed_len + FLOAT_TOLERANCE
        < min_density * rules.min_words
    ] = len(positions)
    return np.minimum.accumulate(first_indices[::-1])[::-1] <= indices


def find_multi_match_windows(
    seed_hits: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the start of each window of ``width`` consecutive seed hits that overlaps more than one match."""
    last_hits = seed_hits[width - 1 :]
    window_starts = (
        last_hits[last_hits - seed_hits[: len(last_hits)] < width] - width + 1
    )
    n_started = np.sort(starts).searchsorted(window_starts + width)
    n_ended = np.sort(starts + lengths).searchsorted(window_starts, "right")
    return window_starts[n_started - n_ended > 1]


def find_bridgeable_gaps(
    seed_hits: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hits before and after each gap that could be an edit within a single passage."""
    seed_hits = seed_hits[has_min_seed_density(seed_hits, rules)]
    distances = np.diff(seed_hits)
    gaps = np.flatnonzero(
        (distances > 1) & (distances <= rules.seed_words + rules.max_gap_edits)
    )
    return seed_hits[gaps], seed_hits[gaps + 1]


def within_passages(
    starts: np.ndarray, ends: np.ndarray, passages: list[list[int]]
) -> np.ndarray:
    """Return a mask of the word spans that are fully contained in one of the passages."""
    contained = np.zeros(len(starts), bool)
    for start, end in passages:
        contained |= (starts >= start) & (ends <= end)
    return contained


def build_collinear_chains(
    matches: list[Match], rules: PassageRules
) -> Iterator[list[Match]]:
    """Partition the matches into chains that ascend in both sequences, yielding the highest-scoring chain first.

    With a linear gap cost, the best predecessor of a match is the one with the largest score plus cost-weighted end
    among those that end before it in both sequences. A sweep along the text reduces this to a prefix maximum query
    over the source, which a Fenwick tree answers in logarithmic time (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = [match.source_start + match.length for match in matches]
    columns = np.unique(source_ends)
    prefix_lengths = np.searchsorted(
        columns, [match.source_start for match in matches], "right"
    ).tolist()
    end_columns = np.searchsorted(columns, source_ends).tolist()
    events = [(match.start, True, i) for i, match in enumerate(matches)]
    events += [
        (match.start + match.length, False, i) for i, match in enumerate(matches)
    ]

    tree = _PrefixMaxFenwickTree(len(columns))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for position, is_start, i in sorted(events):
        if is_start:
            value, predecessor = tree.largest(prefix_lengths[i])
            gain = value - rules.gap_cost * (position + matches[i].source_start)
            scores[i] = matches[i].length + rules.seed_words - 1 + max(gain, 0)
            predecessors[i] = predecessor if gain > 0 else -1
        else:
            tree.offer(
                end_columns[i],
                (scores[i] + rules.gap_cost * (position + source_ends[i]), i),
            )

    unused = set(range(len(matches)))
    for i in sorted(unused, key=lambda j: -scores[j]):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def edit_distance(a: list[int], b: list[int], max_edits: int) -> int:
    """Return the Levenshtein distance between two lists, or ``max_edits + 1`` if it exceeds ``max_edits``.

    Tracks the furthest-reaching point on each diagonal for each number of edits (Ukkonen, 1985).
    """
    frontier = {0: -1}
    for edits in range(max_edits + 1):
        next_frontier = {}
        for diagonal in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            pos = max(
                frontier.get(diagonal, -2) + 1,
                frontier.get(diagonal + 1, -2) + 1,
                frontier.get(diagonal - 1, -2),
            )
            pos = min(pos, len(a), len(b) - diagonal)
            while (
                pos < len(a) and pos + diagonal < len(b) and a[pos] == b[pos + diagonal]
            ):
                pos += 1
            next_frontier[diagonal] = pos
        if next_frontier.get(len(b) - len(a)) == len(a):
            return edits
        frontier = next_frontier
    return max_edits + 1


class _PrefixMaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over columns."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, columns: int):
        self._nodes = [self._NOTHING] * (columns + 1)

    def offer(self, column: int, entry: tuple[float, int]) -> None:
        node = column + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def largest(self, columns: int) -> tuple[float, int]:
        best = self._NOTHING
        while columns:
            best = max(best, self._nodes[columns])
            columns -= columns & -columns
        return best


def _drop_covered_passages(passages: list[Alignment]) -> list[Alignment]:
    """Drop passages covered by others. These arise because periodic text aligns with its source at every shift."""
    kept: list[Alignment] = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end)):
        if not kept or passage.end > kept[-1].end:
            if len(kept) > 1 and passage.start <= kept[-2].end:
                kept.pop()
            kept.append(passage)
    return kept


def _matches(
    text: np.ndarray, source: np.ndarray, anchors: np.ndarray, rules: PassageRules
) -> list[Match]:
    """Merge consecutive anchors on the same diagonal whose seeds are at most one word apart."""
    anchors = anchors[(anchors[:, 0] < len(text)) & (anchors[:, 1] < len(source))]
    text_pos, source_pos = anchors[text[anchors[:, 0]] == source[anchors[:, 1]]].T
    if not len(text_pos):
        return []
    order = np.lexsort((text_pos, text_pos - source_pos))
    text_pos, source_pos = text_pos[order], source_pos[order]
    breaks = 1 + np.flatnonzero(
        (np.diff(text_pos - source_pos) != 0)
        | (np.diff(text_pos) > rules.seed_words + 1)
    )
    text_pos, source_pos = text_pos.tolist(), source_pos.tolist()
    runs = pairwise([0, *breaks.tolist(), len(text_pos)])
    return sorted(
        Match(
            text_pos[start], source_pos[start], text_pos[end - 1] - text_pos[start] + 1
        )
        for start, end in runs
    )


def _align_chain(
    text: np.ndarray, source: np.ndarray, chain: list[Match], rules: PassageRules
) -> Iterator[Alignment]:
    """Align the gaps of a chain, splitting it wherever ``max_gap_edits`` or ``min_identity`` would be violated."""
    current = None
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        mismatches = int((text[start:end] != source[source_start:source_end]).sum())
        segment = Alignment(start, end, source_start, source_end, mismatches)
        if current:
            gaps = (
                text[current.end : start].tolist(),
                source[current.source_end : source_start].tolist(),
            )
            gap_edits = edit_distance(*gaps, rules.max_gap_edits)
            merged = current._replace(
                end=end,
                source_end=source_end,
                edits=current.edits + gap_edits + segment.edits,
            )
            if (
                gap_edits <= rules.max_gap_edits
                and merged.identity >= rules.min_identity
            ):
                segment = merged
            else:
                yield current
        current = segment
    yield current


def _extend_alignment(
    text: np.ndarray, source: np.ndarray, core: Alignment, rules: PassageRules
) -> Alignment | None:
    """Extend ``core`` in both directions to the valid passage that maximizes matching words minus edits, if any."""
    left_endpoints = _find_extension_endpoints(
        text[: core.start][::-1], source[: core.source_start][::-1], rules
    )
    right_endpoints = _find_extension_endpoints(
        text[core.end :], source[core.source_end :], rules
    )
    best, best_score = None, -math.inf
    for left_score, left_len, source_left_len, left_edits in left_endpoints:
        for right_score, right_len, source_right_len, right_edits in right_endpoints:
            if left_score + right_score <= best_score:
                break
            candidate = Alignment(
                core.start - left_len,
                core.end + right_len,
                core.source_start - source_left_len,
                core.source_end + source_right_len,
                core.edits + left_edits + right_edits,
            )
            if (
                candidate.end - candidate.start >= rules.min_words
                and candidate.identity >= rules.min_identity
            ):
                best = candidate
                best_score = left_score + right_score
    return best


def _find_extension_endpoints(
    text: np.ndarray, source: np.ndarray, rules: PassageRules
) -> list[tuple[int, int, int, int]]:
    """Return the endpoints of prefix alignments as ``(score, text words, source words, edits)``, best first.

    As in ``edit_distance``, each edit advances every diagonal to its furthest-reaching point. Diagonals that fall too
    far behind the best are pruned (X-drop).
    """
    text_view = memoryview(text)
    source_view = memoryview(source)
    prefix_len = _common_prefix_length(text, source)
    text_len = len(text_view)
    source_len = len(source_view)
    x_drop = rules.max_gap_edits
    max_edit_rate = 1 - rules.min_identity
    endpoints = [(prefix_len, prefix_len, prefix_len, 0)]
    best_score = prefix_len
    best_slack = max_edit_rate * prefix_len
    # Each edit skips at most one word, so every diagonal gets pruned unless the next few words have one in common.
    if set(text_view[prefix_len : prefix_len + x_drop + 2]).isdisjoint(
        source_view[prefix_len : prefix_len + x_drop + 2]
    ):
        return endpoints
    # The furthest-reaching position on each diagonal, starting at ``min_diagonal``.
    frontier, min_diagonal, edits = [prefix_len], 0, 0
    while frontier:
        previous = [
            _ENDED_DIAGONAL,
            _ENDED_DIAGONAL,
            *frontier,
            _ENDED_DIAGONAL,
            _ENDED_DIAGONAL,
        ]
        frontier = []
        min_diagonal = min_diagonal - 1
        edits = edits + 1
        for diagonal, ins_pos, sub_pos, del_pos in zip(
            count(min_diagonal), previous, previous[1:], previous[2:]
        ):
            pos = start = max(ins_pos, sub_pos + 1, del_pos + 1)
            limit = (
                text_len if text_len + diagonal <= source_len else source_len - diagonal
            )
            if start > limit:
                pos = start = max(
                    (p for p in (ins_pos, sub_pos + 1, del_pos + 1) if p <= limit),
                    default=_ENDED_DIAGONAL,
                )
            while 0 <= pos < limit and text_view[pos] == source_view[pos + diagonal]:
                pos += 1
            n_words = pos + diagonal if diagonal > 0 else pos
            score = n_words - 2 * edits
            slack = max_edit_rate * n_words - edits
            if pos > start:
                endpoints.append((score, pos, pos + diagonal, edits))
                best_score = max(best_score, score)
                best_slack = max(best_slack, slack)
            if best_score - score < x_drop and best_slack - slack < x_drop:
                frontier.append(pos)
            elif frontier:
                frontier.append(_ENDED_DIAGONAL)
            else:
                min_diagonal += 1
        while frontier and frontier[-1] == _ENDED_DIAGONAL:
            frontier.pop()
    return sorted(endpoints, key=lambda endpoint: -endpoint[0])


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length, start = min(len(a), len(b)), 0
    while start < length:
        end = min(length, 2 * start + 64)
        mismatches = a[start:end] != b[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start = end
    return length
