"""Compute LCP arrays and matching statistics from the Burrows-Wheeler transform of one shard's passages."""

import numpy as np

from bibliomart.llm.arrays import mark_run_starts, lengths_to_offsets
from bibliomart.llm.dedup.wavelet import WaveletMatrix

TERMINATOR = 0


class FMIndex:
    """An FM-index over passages of positive ``codes``, delimited by ``offsets`` (Ferragina and Manzini, 2000).

    ``text`` holds the passages, each followed by a terminator, and ``starts`` holds their offsets in it.
    Terminators are treated as distinct, so matches never cross a passage boundary. Rows are the sorted
    suffixes of ``text``.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.text = np.insert(codes, offsets[1:], TERMINATOR)
        self.starts = offsets + np.arange(len(offsets))
        self.suffixes = build_suffix_array(self.text)
        self.preceding = WaveletMatrix(self.text[self.suffixes - 1])

    def common_prefixes(self, max_length: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, capped at ``max_length``, with a trailing 0.

        Each entry compares a row with the previous row. Step ``k`` processes the row intervals of strings of
        ``k + 1`` symbols; a boundary not seen for any shorter string has an LCP of exactly ``k``. Only intervals
        that find a new boundary are extended backwards, so each boundary is processed once (Beller, Gog,
        Ohlebusch and Schnattinger, 2013).
        """
        lcp = np.full(len(self.text) + 1, max_length, np.int32)
        lcp[0] = 0
        first_column = self.text[self.suffixes]
        boundaries = np.append(
            np.flatnonzero(
                mark_run_starts(first_column) | (first_column == TERMINATOR)
            ),
            len(first_column),
        )
        intervals = np.stack([boundaries[:-1], boundaries[1:]])
        for length in range(max_length):
            if not intervals.size:
                break
            lcp[intervals[1]] = length
            symbols, extended = self.preceding.partition(intervals)
            intervals = extended.compress(
                (symbols != TERMINATOR) & (lcp.take(extended[1]) == max_length), axis=1
            )
        return lcp

    def matching_statistics(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        passage_ranks: np.ndarray,
        rank_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        ``codes`` and ``offsets`` define the queries. Query ``q`` may only match a passage ``p`` with
        ``passage_ranks[p] < rank_limits[q]``. Backward search is vectorized across all queries. A match that
        cannot be extended is truncated on the right until more rows match (Ohlebusch, Gog and Kuegel, 2010).
        """
        lengths = np.diff(self.starts)
        row_ranks = WaveletMatrix(np.repeat(passage_ranks, lengths)[self.suffixes])
        lcp = self.common_prefixes(int(lengths.max()))
        lcp_intervals = _find_lcp_intervals(lcp)

        statistics = np.zeros(len(codes), np.int32)
        query_ids = np.flatnonzero(np.diff(offsets))
        positions = offsets[query_ids + 1] - 1
        match_lengths = np.zeros(len(query_ids), np.int32)
        intervals = np.repeat([[0], [len(self.text)]], len(query_ids), axis=1)
        while len(query_ids):
            extended = self.preceding.sorted_positions(codes[positions], intervals)
            has_match = (extended[0] < extended[1]) & (
                row_ranks.minimum(extended) < rank_limits[query_ids]
            )
            consumed = has_match | (match_lengths == 0)
            parent_boundaries = np.where(
                lcp[intervals[0]] >= lcp[intervals[1]], intervals[0], intervals[1]
            )
            intervals = np.where(
                has_match, extended, lcp_intervals[:, parent_boundaries]
            )
            match_lengths = np.where(
                has_match, match_lengths + 1, lcp[parent_boundaries]
            )
            statistics[positions[has_match]] = match_lengths[has_match]
            positions = positions - consumed
            active = np.flatnonzero(positions >= offsets[query_ids])
            query_ids = query_ids[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals[:, active]
        return statistics


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end in a terminator.

    Uses prefix doubling, sorting only the suffixes that are still tied in each pass (Larsson and
    Sadakane, 2007). Terminators are ordered by position.
    """
    suffix_array = np.argsort(text, kind="stable")
    rank = lengths_to_offsets(np.bincount(text))[text]
    num_terminators = np.count_nonzero(text == TERMINATOR)
    rank[suffix_array[:num_terminators]] = np.arange(num_terminators)
    tied_rows = np.arange(num_terminators, len(text))
    prefix_length = 1
    suffixes = suffix_array[tied_rows]
    while len(tied_rows):
        keys = rank.take(suffixes) * len(text) + rank.take(suffixes + prefix_length)
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[tied_rows] = suffixes = suffixes.take(sort_order)
        is_run_start = mark_run_starts(keys.take(sort_order))
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied_rows = tied_rows.take(still_tied)
        suffixes = suffixes.take(still_tied)
        prefix_length = 2 * prefix_length
    return suffix_array


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return, for each row boundary, the widest enclosing interval whose LCP is at least the boundary's."""
    bounds = []
    for step, sentinel in ((-1, 0), (1, len(lcp) - 1)):
        nearest_smaller = np.where(lcp > 0, np.arange(len(lcp)) + step, sentinel)
        active = np.flatnonzero(lcp > 0)
        while len(active := active[lcp[nearest_smaller[active]] >= lcp[active]]):
            nearest_smaller[active] = nearest_smaller[nearest_smaller[active]]
        bounds.append(nearest_smaller)
    return np.stack(bounds)
