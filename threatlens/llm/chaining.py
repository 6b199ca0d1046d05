"""Collinear chaining of seed matches between two texts, and word-level alignment of the chains.

Positions are zero-based word offsets. A fragment ``(x, y, n)`` is an exact match of ``n`` words
starting at ``x`` in the target and ``y`` in the source.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate, pairwise
from math import ceil, inf
from typing import NamedTuple

Fragment = tuple[int, int, int]


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for duplicate passage detection.

    A passage needs at least ``min_words`` words and ``matches / (matches + edits) >= min_identity``.
    Any exact match of ``seed_words`` words is a seed. A chain scores 1 per matched word, with a penalty
    of ``gap_cost`` per word skipped in either text. Each gap is limited to ``max_gap`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    max_gap: int = 50
    gap_cost: float = 0.05

    def __post_init__(self):
        if (
            not 0 < 2 * self.seed_words - 1 <= self.min_words
            or not 0 < self.min_identity < 1
        ):
            raise ValueError(
                "min_words must be at least 2 * seed_words - 1, and min_identity between 0 and 1"
            )

    @property
    def edit_cost(self) -> float:
        """Number of matching words required per edit to meet ``min_identity``."""
        return self.min_identity / (1 - self.min_identity) - 1e-9

    @property
    def anchor_words(self) -> int:
        """Minimum length, in words, of the exact match at each end of a passage."""
        return min(max(ceil(self.edit_cost), 1), self.seed_words)


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    identity: float


class PrefixMaximum:
    """Fenwick tree for O(log n) prefix maximum queries over indices 1 to ``size``."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def up_to(self, index: int):
        max_value = self._tree[0]
        while index:
            max_value = max(max_value, self._tree[index])
            index &= index - 1
        return max_value


def merge_spans(spans: Iterable[tuple[int, int]], max_gap: int = 0) -> list[list[int]]:
    """Merge sorted ``(start, end)`` spans that overlap or are at most ``max_gap`` apart."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1] + max_gap:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def find_candidate_spans(
    anchors: Iterable[tuple[int, int]], min_length: int, rules: PassageRules
) -> list[list[int]]:
    """Find spans of at least ``min_length`` words that could contain a passage.

    ``anchors`` must list all exact matches of ``anchor_words`` words in ascending order. Scores are upper
    bounds: every anchor word matches, and a gap's only edits are its first word and then one in every
    ``anchor_words``. A passage spans a gap only if the scores on both sides are each at least the gap cost.
    """
    spans = merge_spans(anchors)
    penalty = min(rules.edit_cost, rules.anchor_words)
    cost_per_word = (penalty + 1) / rules.anchor_words - 1
    gap_costs = [
        penalty + cost_per_word * (start - end - 1)
        for (_, end), (start, _) in pairwise(spans)
    ]
    right_scores = [end - start for start, end in spans]
    for index in reversed(range(len(gap_costs))):
        right_scores[index] += max(right_scores[index + 1] - gap_costs[index], 0)
    merged, left_score = [], 0
    for (start, end), cost, right_score in zip(
        spans, [inf, *gap_costs], right_scores, strict=False
    ):
        if min(left_score, right_score) >= cost:
            merged[-1][1] = end
        else:
            merged.append([start, end])
        left_score = max(left_score - cost, 0) + end - start
    return [[start, end] for start, end in merged if end - start >= min_length]


def find_collinear_chains(
    fragments: Iterable[Fragment], rules: PassageRules
) -> list[list[Fragment]]:
    """Group fragments into chains with increasing positions in both texts, highest-scoring chain first."""
    fragments = sorted(fragments)
    if len(fragments) == 1:
        return [fragments]
    scores, predecessors = _best_predecessors(fragments, rules.gap_cost)
    chains, unused = [], set(range(len(fragments)))
    for current in sorted(unused, key=lambda index: (-scores[index], index)):
        chain = []
        while current in unused:
            x, y, n = fragments[current]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) - n > rules.max_gap:
                break
            chain.append(fragments[current])
            unused.remove(current)
            current = predecessors[current]
        if chain:
            chains.append(chain[::-1])
    return chains


def _best_predecessors(
    fragments: list[Fragment], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index (-1 if none) of the best chain ending at each fragment.

    The gap cost separates into one term per fragment. A sweep over the target can therefore index completed
    fragments by their source end position and find the best predecessor with a prefix maximum query.
    """
    source_ends = sorted({y + n for _, y, n in fragments})
    prefix_max = PrefixMaximum(len(source_ends), (0.0, -1))
    pending_ends = sorted(
        ((x + n, y + n, index) for index, (x, y, n) in enumerate(fragments)),
        reverse=True,
    )
    scores, predecessors = [], []
    for x, y, n in fragments:
        while pending_ends[-1][0] <= x:
            x_end, y_end, index = pending_ends.pop()
            prefix_max.offer(
                bisect_right(source_ends, y_end),
                (scores[index] + gap_cost * (x_end + y_end), index),
            )
        best_score, index = prefix_max.up_to(bisect_right(source_ends, y))
        gain = best_score - gap_cost * (x + y)
        scores.append(n + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def align_chain(
    target: Sequence, source: Sequence, chain: Iterable[Fragment], rules: PassageRules
) -> list[Passage]:
    """Return the exact and approximate matches along a chain that meet the length and identity thresholds.

    Fragments are extended to maximal exact matches. The gaps between them, plus ``min_words`` words
    beyond each end, are aligned word by word.
    """
    runs = _exact_runs(target, source, chain)
    if not runs:
        return []
    margin = rules.min_words
    blocks = []
    x_end = max(runs[0][0] - margin, 0)
    y_end = max(runs[0][1] - margin, 0)
    chain_start = min(x for x, _, _ in runs)
    chain_end = max(x + n for x, _, n in runs)
    if not _has_enough_words(
        target[max(chain_start - margin, 0) : chain_end + margin], set(source), rules
    ):
        return []
    for x, y, n in runs:
        overlap = max(x_end - x, y_end - y, 0)
        if overlap < n:
            blocks += _matching_blocks(
                target, source, x_end, x + overlap, y_end, y + overlap
            )
            blocks.append((x + overlap, y + overlap, n - overlap))
            x_end, y_end = x + n, y + n
    blocks += _matching_blocks(
        target, source, x_end, x_end + margin, y_end, y_end + margin
    )
    candidates = [
        *(Passage(x, x + n, y, 1.0) for x, y, n in runs),
        *_maximal_scoring_segments(blocks, rules.edit_cost),
    ]
    return [
        passage
        for passage in candidates
        if passage.end - passage.start >= rules.min_words
    ]


def _has_enough_words(target: Sequence, source_vocab: set, rules: PassageRules) -> bool:
    """Check whether a passage is possible, using the upper bound that every word in ``source_vocab`` matches."""
    in_source = list(map(source_vocab.__contains__, target))
    if sum(in_source) < rules.min_words * (rules.min_identity - 1e-6):
        return False
    prefix_sums = [
        0,
        *accumulate(is_match - rules.min_identity + 1e-9 for is_match in in_source),
    ]
    return any(
        high >= low
        for high, low in zip(
            prefix_sums[rules.min_words :], accumulate(prefix_sums, min), strict=False
        )
    )


def _exact_runs(
    target: Sequence, source: Sequence, chain: Iterable[Fragment]
) -> list[Fragment]:
    """Verify each fragment against the actual words and extend it in both directions to a maximal exact match."""
    runs, end_by_diagonal = [], {}
    for x, y, n in chain:
        if x < end_by_diagonal.get(y - x, 0) or target[x : x + n] != source[y : y + n]:
            continue
        while x and y and target[x - 1] == source[y - 1]:
            x, y, n = x - 1, y - 1, n + 1
        max_length = min(len(target) - x, len(source) - y)
        while n < max_length and target[x + n] == source[y + n]:
            n += 1
        runs.append((x, y, n))
        end_by_diagonal[y - x] = x + n
    return runs


def _matching_blocks(
    target: Sequence, source: Sequence, x: int, x_end: int, y: int, y_end: int
) -> list[Fragment]:
    target_words = target[x:x_end]
    source_words = source[y:y_end]
    if set(target_words).isdisjoint(source_words):
        return []
    blocks = SequenceMatcher(
        None, target_words, source_words, autojunk=False
    ).get_matching_blocks()
    return [(x + i, y + j, n) for i, j, n in blocks if n]


def _maximal_scoring_segments(
    blocks: list[Fragment], penalty: float
) -> Iterator[Passage]:
    """Yield the maximal-scoring segments of an alignment (Ruzzo and Tompa, 1999).

    The penalty is the number of matches ``min_identity`` requires per edit, so a segment is kept
    intact only if all of its prefixes and suffixes meet that threshold.
    """
    segments, matches, edits = [], 0, 0
    x_end, y_end, _ = blocks[0]
    for x, y, n in blocks:
        edits += max(x - x_end, y - y_end)
        start_score = matches - penalty * edits
        start_state = (x, y, matches, edits)
        matches, x_end, y_end = matches + n, x + n, y + n
        end_score = matches - penalty * edits
        index = len(segments) - 1
        while index >= 0:
            prev_start_score, prev_end_score, prev_index, prev_start_state, _ = (
                segments[index]
            )
            if prev_start_score < start_score:
                if prev_end_score >= end_score:
                    break
                start_score = prev_start_score
                start_state = prev_start_state
                del segments[index:]
            index = prev_index
        segments.append(
            (start_score, end_score, index, start_state, (x_end, matches, edits))
        )
    for (
        *_,
        (start, source_start, matches_before, edits_before),
        (end, matches, edits),
    ) in segments:
        segment_matches = matches - matches_before
        yield Passage(
            start,
            end,
            source_start,
            segment_matches / (segment_matches + edits - edits_before),
        )
