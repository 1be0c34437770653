"""Vectorized prefilters that separate seeds that could extend to a passage from chance matches.

Most shared seeds are common phrases. Aligning around each one would cost far more than aligning all real passages, so
pairs are first filtered by word overlap, and their seeds are then extended in batches of thousands with NumPy. Both
filters are more permissive than the full alignment.
"""

import math
from dataclasses import dataclass

import numpy as np

from epipanel.llm.chaining import FLOAT_TOLERANCE, PassageRules
from epipanel.llm.words import owners

_SEEDS_PER_BATCH = 2048
_UNREACHED = -(1 << 20)
# The concatenated words of one side of a batch of pairs, and the offsets that delimit each pair's words.
WordSpans = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordRuns:
    """Runs ``[starts, ends)`` in ``words``, each belonging to a text that spans ``[firsts, lasts)``."""

    words: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lasts: np.ndarray

    def onward(self, rows: np.ndarray, direction: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected run's next word position in ``direction``, and the number of words remaining."""
        if direction > 0:
            return self.ends[rows, None], (self.lasts[rows] - self.ends[rows])[:, None]
        return (
            self.starts[rows, None] - 1,
            (self.starts[rows] - self.firsts[rows])[:, None],
        )


def has_min_word_overlap(
    texts: WordSpans, sources: WordSpans, rules: PassageRules
) -> np.ndarray:
    """Check, per pair, that each side has a passage-length span with enough words occurring anywhere in the other."""
    pair_ids = [owners(offsets) for _, offsets in (texts, sources)]
    n_buckets = 16 << max(map(len, pair_ids)).bit_length()
    buckets = [
        (words + ids * 0x9E3779B1) & (n_buckets - 1)
        for (words, _), ids in zip((texts, sources), pair_ids, strict=True)
    ]
    min_lengths = rules.min_words, max(
        math.floor(rules.min_words * rules.min_identity), 1
    )
    has_overlap = np.zeros((2, len(texts[1]) - 1), bool)
    for side, min_length in enumerate(min_lengths):
        in_other_side = np.zeros(n_buckets, bool)
        in_other_side[buckets[1 - side]] = True
        scores = in_other_side[buckets[side]] - rules.min_identity
        # Subtract a large penalty at each pair boundary so that no span crossing two pairs can qualify.
        prefix_sums = np.cumsum(scores) - pair_ids[side] * len(scores)
        end_sums = prefix_sums[min_length - 1 :]
        meets_threshold = (
            end_sums + FLOAT_TOLERANCE
            >= np.minimum.accumulate(prefix_sums - scores)[: len(end_sums)]
        )
        has_overlap[side, pair_ids[side][np.flatnonzero(meets_threshold)]] = True
    return has_overlap.all(axis=0)


def can_extend_to_passage(
    text: WordRuns,
    source: WordRuns,
    rules: PassageRules,
    max_lookahead: float = math.inf,
) -> np.ndarray:
    """Check, per run shared by a text and its source, whether extending it in both directions could yield a passage.

    An extension that reaches ``max_lookahead`` words from its run is accepted, so the texts may be truncated there.
    """
    lengths = text.ends - text.starts
    in_bounds = (text.ends <= text.lasts) & (source.ends <= source.lasts)
    is_candidate = ~in_bounds | (lengths + rules.seed_words > rules.min_words)
    pending_rows = np.flatnonzero(~is_candidate)
    for batch_start in range(0, len(pending_rows), _SEEDS_PER_BATCH):
        rows = pending_rows[batch_start : batch_start + _SEEDS_PER_BATCH]
        # An extension still active at the maximum edit count is deferred to the full alignment.
        backward = _max_extension_lengths(text, source, rows, -1, rules, max_lookahead)
        is_candidate[rows] = backward[:, -1] >= 0
        rows, backward = rows[~is_candidate[rows]], backward[~is_candidate[rows]]
        forward = _max_extension_lengths(text, source, rows, 1, rules, max_lookahead)
        is_candidate[rows] = forward[:, -1] >= 0
        # Find the longest extension for each total edit count, over all splits between the two directions.
        n_levels = backward.shape[1]
        spans = np.full((len(rows), 2 * n_levels), _UNREACHED, np.int32)
        for edits in range(n_levels):
            spans[:, edits : edits + n_levels] = np.maximum(
                spans[:, edits : edits + n_levels], backward[:, edits, None] + forward
            )
        is_candidate[rows] |= _meets_passage_thresholds(
            spans + lengths[rows, None], np.arange(2 * n_levels), rules
        ).any(axis=1)
    return is_candidate


def _meets_passage_thresholds(
    n_words: np.ndarray, edits: np.ndarray | int, rules: PassageRules
) -> np.ndarray:
    return (n_words >= rules.min_words) & (
        edits <= (1 - rules.min_identity) * n_words + FLOAT_TOLERANCE
    )


def _within_edit_budget(
    n_words: np.ndarray, edits: np.ndarray | int, rules: PassageRules
) -> np.ndarray:
    return (
        np.maximum(2 * edits - n_words, edits - (1 - rules.min_identity) * n_words)
        <= rules.max_gap_edits
    )


def _max_extension_lengths(
    text: WordRuns,
    source: WordRuns,
    rows: np.ndarray,
    direction: int,
    rules: PassageRules,
    max_lookahead: float,
) -> np.ndarray:
    """Return the longest extension in ``direction``, in words, for each run and edit count (Ukkonen, 1985)."""
    max_lengths = np.full(
        (len(rows), 3 * rules.max_gap_edits + 2), _UNREACHED, np.int32
    )
    text_start, text_limit, source_start, source_limit = np.int32(
        (*text.onward(rows, direction), *source.onward(rows, direction))
    )
    active, frontier = np.arange(len(rows)), np.zeros((len(rows), 1), np.int32)
    for edits in range(max_lengths.shape[1]):
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)
        limits = np.minimum(text_limit, source_limit - diagonals)
        frontier[frontier > limits] = _UNREACHED
        text_pos = (text_start + direction * frontier).ravel()
        source_pos = (source_start + direction * (frontier + diagonals)).ravel()
        cells = np.flatnonzero(
            text.words.take(text_pos, mode="clip")
            == source.words.take(source_pos, mode="clip")
        )
        flat_frontier = frontier.ravel()
        limits = limits.ravel()
        n_matched = 0
        while (
            len(
                cells := cells[
                    (flat_frontier[cells] >= 0) & (flat_frontier[cells] < limits[cells])
                ]
            )
            and n_matched < rules.min_words
        ):
            flat_frontier[cells] += 1
            n_matched += 1
            words = text.words.take(
                text_pos[cells] + direction * n_matched, mode="clip"
            )
            cells = cells[
                words
                == source.words.take(
                    source_pos[cells] + direction * n_matched, mode="clip"
                )
            ]

        max_lengths[active, edits] = words = (frontier + np.maximum(diagonals, 0)).max(
            axis=1
        )
        # Stop early once this direction alone yields a passage.
        accepted = _meets_passage_thresholds(words, edits, rules) | (
            words >= max_lookahead
        )
        max_lengths[active[cells // len(diagonals)], -1] = max_lengths[
            active[accepted], -1
        ] = 0
        unfinished = _within_edit_budget(words, edits, rules) & (
            max_lengths[active, -1] < 0
        )
        if not edits:
            failed, lengths = _find_failed_extensions(
                text, source, rows, direction, words, rules
            )
            failed &= unfinished & (lengths.max(axis=1) < max_lookahead)
            max_lengths[failed, : lengths.shape[1]] = lengths[failed]
            unfinished &= ~failed
        if not len(remaining := np.flatnonzero(unfinished)):
            break
        active, text_start, text_limit, source_start, source_limit = (
            arr[remaining]
            for arr in (active, text_start, text_limit, source_start, source_limit)
        )
        prev_frontier = np.full(
            (len(remaining), len(diagonals) + 4), _UNREACHED, np.int32
        )
        prev_frontier[:, 2:-2] = frontier[remaining]
        frontier = np.maximum(
            np.maximum(prev_frontier[:, 1:-1], prev_frontier[:, 2:]) + 1,
            prev_frontier[:, :-2],
        )
    return max_lengths


def _find_failed_extensions(
    text: WordRuns,
    source: WordRuns,
    rows: np.ndarray,
    direction: int,
    n_matched: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Flag extensions that, after ``n_matched`` matching words, exceed the edit budget before another word matches.

    This is the common case. Each edit then advances exactly one word, which gives the second return value: the leading
    columns of ``_max_extension_lengths`` for those extensions.
    """
    edits = np.arange(
        2 * rules.max_gap_edits + min(rules.seed_words, rules.max_gap_edits + 1),
        dtype=np.int32,
    )
    lengths = n_matched[:, None] + edits
    within_budget = _within_edit_budget(lengths, edits, rules)
    attempted = np.column_stack((np.ones(len(rows), bool), within_budget[:, :-1]))
    (text_start, text_limit), (source_start, source_limit) = text.onward(
        rows, direction
    ), source.onward(rows, direction)
    # Pad the two sides with different values. A real word that equals the padding only disables this fast path.
    text_words = np.where(
        attempted & (lengths < text_limit),
        text.words.take(text_start + direction * lengths, mode="clip"),
        0,
    )
    source_words = np.where(
        attempted & (lengths < source_limit),
        source.words.take(source_start + direction * lengths, mode="clip"),
        1,
    )
    failed = ~within_budget[:, -1] & ~(
        text_words[:, :, None] == source_words[:, None]
    ).any(axis=(1, 2))
    return failed, np.where(
        attempted & (lengths <= np.maximum(text_limit, source_limit)),
        lengths,
        _UNREACHED,
    )
