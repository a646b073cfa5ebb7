"""A wavelet matrix, the levelwise form of a wavelet tree (Claude, Navarro and Ordonez, 2015).

It stores ``n`` integers below ``sigma`` in ``n log sigma`` bits plus rank counts. Queries are vectorised over
intervals, passed as an array with two rows: the starts and the exclusive ends.
"""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _Level:
    """A rank bit vector holding one bit of each value. The next level is stably partitioned by it, zeros first."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map the positions into the 0-bit and 1-bit partitions of the next level."""
        word_idx = positions >> 6
        rank1 = self.ones_before.take(word_idx)
        rank1 += np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return positions - rank1, rank1 + self.zeros


class WaveletMatrix:
    """An index for range queries over a sequence of non-negative integers."""

    def __init__(self, values: np.ndarray):
        counts = np.bincount(values, minlength=2)
        self._levels: list[tuple[int, _Level]] = []
        for bit in reversed(range((len(counts) - 1).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((1 << bit, _Level(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        alphabet = np.arange(len(counts))
        self._to_sorted = (
            np.cumsum(counts)
            - counts
            - self._descend(alphabet, np.zeros_like(alphabet))
        )

    def sorted_positions(self, values: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Map each value's occurrences within its interval to their range in the stably sorted sequence."""
        return self._descend(values, intervals) + self._to_sorted[values]

    def partition(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values in each interval and their ``sorted_positions``."""
        values = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            intervals = np.concatenate(level.children(intervals), axis=1)
            nonempty = np.flatnonzero(intervals[0] < intervals[1])
            intervals = intervals.take(nonempty, axis=1)
            values = np.concatenate([values, values | bit]).take(nonempty)
        return values, intervals + self._to_sorted.take(values)

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval. Intervals must not be empty."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            zeros, ones = level.children(intervals)
            only_ones = zeros[0] == zeros[1]
            min_values += only_ones * bit
            intervals = np.where(only_ones, ones, zeros)
        return min_values

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            zeros, ones = level.children(positions)
            positions = np.where(values & bit, ones, zeros)
        return positions
