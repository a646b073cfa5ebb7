"""Split texts into passages so that identical windows always fall in passages with the same anchor.

A window's anchor is its minimizer: the lowest hash among its ``span`` overlapping k-grams, where
``k = window - span + 1`` (winnowing; Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's
content. Adjacent windows usually share an anchor, and a passage is a run of about ``span / 2`` such windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from bibliomart.llm.arrays import Symbols, mark_run_starts, mix_bits

# Maximum number of windows hashed at a time, regardless of text length.
BLOCK_WINDOWS = 1 << 18

_HASH_BASE = 0xD6E8FEB86659FD93
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Passages(NamedTuple):
    """A columnar batch of passages.

    ``text`` is the index of the source text, ``start`` is the offset of the passage's first window in that text,
    and ``sightings`` is the number of positions in the passage that were selected as its anchor.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    sightings: np.ndarray


class PassageSplitter:
    """Splits texts so that each sliding window of ``window`` symbols belongs to exactly one passage."""

    def __init__(self, window: int, span: int):
        self.window, self.span = window, span
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def passages(self, symbols: Symbols) -> Iterator[Passages]:
        num_windows = int(symbols.offsets[-1]) - self.window + 1
        for first in range(0, num_windows, BLOCK_WINDOWS):
            yield self._cut_block(
                symbols, first, min(first + BLOCK_WINDOWS, num_windows)
            )

    def _cut_block(self, symbols: Symbols, first: int, end: int) -> Passages:
        hashes = self._substring_hashes(
            symbols.data, symbols.bounds[first : end + self.window]
        )
        minimizers = _find_minimizers(hashes, self.span)

        # Find runs of windows with the same minimizer position, excluding windows that cross a text boundary.
        text_ends = symbols.offsets[1:] - self.window + 1
        boundaries = np.concatenate(
            [
                first + np.flatnonzero(mark_run_starts(minimizers)),
                symbols.offsets,
                text_ends,
                [end],
            ]
        )
        boundaries = np.unique(boundaries.clip(first, end))
        text_indices = np.searchsorted(symbols.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < text_ends[text_indices]
        text_indices = text_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        anchors = hashes[minimizers[starts - first]].view(np.int64)

        # In periodic text the same anchor recurs every few symbols. Merge these runs up to the usual passage length.
        anchor_run_starts = np.maximum.accumulate(
            starts * mark_run_starts(text_indices, anchors)
        )
        first_runs = np.flatnonzero(
            mark_run_starts(
                anchor_run_starts, (starts - anchor_run_starts) // self.span
            )
        )
        anchor_counts = np.diff(first_runs, append=len(starts))
        text_indices = text_indices[first_runs]
        starts = starts[first_runs]
        stops = stops[first_runs + anchor_counts - 1]

        data = memoryview(symbols.data)
        byte_ranges = zip(
            symbols.bounds[starts].tolist(),
            symbols.bounds[stops + self.window - 1].tolist(),
            strict=True,
        )
        digests = np.array(
            [xxhash.xxh3_64_intdigest(data[low:high]) for low, high in byte_ranges],
            np.uint64,
        )
        return Passages(
            text_indices,
            starts - symbols.offsets[text_indices],
            stops - starts,
            anchors[first_runs],
            digests.view(np.int64),
            anchor_counts,
        )

    def _substring_hashes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash over the bytes of every ``window - span + 1`` consecutive symbols."""
        data = data[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if len(self._powers) < len(data):
            self._powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(data), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        prefix_sums = prefix_sums.take(bounds)
        length = self.window - self.span + 1
        return mix_bits(
            (prefix_sums[length:] - prefix_sums[:-length])
            * self._inverse_powers.take(bounds[:-length])
        )


def _find_minimizers(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum of every ``span`` consecutive hashes, comparing only high bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)
