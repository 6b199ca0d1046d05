"""Set similarity search over a bounded number of sets, used for one tile of the Jaccard join.

Implements the filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008), vectorized over all candidates of a set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from threatlens.llm.arrays import lengths_to_offsets, concat_ranges

SUFFIX_PIVOTS = 8


class TokenSets:
    """A collection of token sets that supports Jaccard similarity search.

    ``sizes`` holds the full set sizes. ``tokens`` holds only the elements that may occur in another set,
    sorted within each set and delimited by ``offsets``. Two sets are similar when
    ``100 * intersection >= percent * union``. Every set must have enough tokens to reach that threshold.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ):
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.starts = offsets[:-1]
        self.counts = np.diff(offsets)
        self.sizes = sizes
        self.percent = percent
        self.prefix_counts = self.counts - (percent * sizes + 99) // 100 + 1
        self.n_tokens = len(vocabulary)
        self._ascending_keys = (
            np.repeat(np.arange(len(sizes)), self.counts) * self.n_tokens + self.tokens
        )
        self._marks = np.zeros(self.n_tokens, bool)

    def similar(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched probe, the similar ``indexed`` sets that precede it, and their intersection sizes."""
        prefix_lengths = self.prefix_counts[indexed]
        postings = concat_ranges(self.starts[indexed], prefix_lengths)
        order = np.argsort(self.tokens[postings], kind="stable")
        postings = postings[order]
        set_ids = np.repeat(indexed, prefix_lengths)[order]
        posting_offsets = np.searchsorted(
            self.tokens[postings], np.arange(self.n_tokens + 1)
        )
        for probe in probes.tolist():
            prefix = self._tokens_of(probe)[: self.prefix_counts[probe]]
            posting_counts = posting_offsets[prefix + 1] - posting_offsets[prefix]
            hits = concat_ranges(posting_offsets[prefix], posting_counts)
            hit_set_ids = set_ids[hits]
            prefix_overlaps = np.bincount(hit_set_ids, minlength=probe)[:probe]
            candidates = np.flatnonzero(prefix_overlaps)
            candidates = candidates[self._lengths_agree(probe, candidates)]
            if not len(candidates):
                continue
            last_hits = np.zeros(len(self.sizes), np.int64)
            np.maximum.at(last_hits, hit_set_ids, np.arange(len(hits)))
            probe_pos = (
                np.searchsorted(
                    np.cumsum(posting_counts), last_hits[candidates], side="right"
                )
                + 1
            )
            candidate_pos = (
                postings[hits[last_hits[candidates]]] - self.starts[candidates] + 1
            )
            min_suffix_overlap = (
                self._needed(probe, candidates) - prefix_overlaps[candidates]
            )

            # Positional filter: the remaining overlap must come from tokens after the last shared prefix token.
            mask = (
                np.minimum(
                    self.counts[probe] - probe_pos,
                    self.counts[candidates] - candidate_pos,
                )
                >= min_suffix_overlap
            )
            candidates = candidates[mask]
            candidates = candidates[
                self._suffix_bound(
                    probe, candidates, probe_pos[mask], candidate_pos[mask]
                )
                >= min_suffix_overlap[mask]
            ]
            intersection_sizes = self._intersections(probe, candidates)
            is_similar = intersection_sizes >= self._needed(probe, candidates)
            if is_similar.any():
                yield probe, candidates[is_similar], intersection_sizes[is_similar]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[
            self.starts[set_id] : self.starts[set_id] + self.counts[set_id]
        ]

    def _needed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for each pair to meet the similarity threshold."""
        return -(
            -self.percent
            * (self.sizes[probe] + self.sizes[candidates])
            // (100 + self.percent)
        )

    def _lengths_agree(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Apply the length filter: the ratio of the smaller set size to the larger must meet the threshold."""
        probe_size = self.sizes[probe]
        candidate_sizes = self.sizes[candidates]
        return 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self.percent * np.maximum(probe_size, candidate_sizes)

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Bound the suffix overlap: split both suffixes at the same pivots and sum the shorter length of each pair."""
        count = self.counts[probe]
        pivots = np.arange(self.prefix_counts[probe], count, count // SUFFIX_PIVOTS + 1)
        candidate_pivots = np.searchsorted(
            self._ascending_keys,
            candidates[:, None] * self.n_tokens + self._tokens_of(probe)[pivots],
        )
        probe_splits = np.column_stack(
            [probe_pos, np.tile(np.append(pivots, count), (len(candidates), 1))]
        )
        candidate_splits = np.column_stack(
            [
                candidate_pos,
                candidate_pivots - self.starts[candidates, None],
                self.counts[candidates],
            ]
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def _intersections(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens_of(probe)
        self._marks[probe_tokens] = True
        is_common = self._marks[
            self.tokens[concat_ranges(self.starts[candidates], self.counts[candidates])]
        ]
        self._marks[probe_tokens] = False
        return np.add.reduceat(
            is_common, lengths_to_offsets(self.counts[candidates])[:-1], dtype=np.int64
        )
