"""Configuration and span removal shared by the operators that deduplicate text windows."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bibliomart.llm.arrays import (
    Symbols,
    to_binary_array,
    mark_run_starts,
    flatten,
    lengths_to_offsets,
    build_struct_lists,
)

VARIANTS_PER_ANCHOR = 256


class Shard(NamedTuple):
    """Text segments (``stretches``) and the candidate windows to check for duplicates.

    ``earliest`` holds the lowest id of a document containing each segment. ``windows`` holds the start position
    of each window, and ``copies`` the number of occurrences it represents.
    """

    stretches: Symbols
    earliest: np.ndarray
    windows: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class RepeatFinder:
    """A strategy for finding duplicate windows of ``window`` symbols, as tokenized by ``split``.

    ``search`` takes a shard and the window length. It returns two flags per window: whether it is a duplicate in
    its earliest document, and whether it is a duplicate in the later documents that contain it.
    """

    window: int
    split: Callable[[pa.Array], Symbols]
    search: Callable[[Shard, int], tuple[np.ndarray, np.ndarray]]
    variants_per_anchor: int = VARIANTS_PER_ANCHOR

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window has at least one symbol")

    @property
    def spans(self) -> list[int]:
        """The number of candidate anchor substrings per window, initially and after each split."""
        max_span = math.ceil(2 * self.window / 3)
        return sorted({max_span, math.isqrt(2 * max_span), 1}, reverse=True)

    def cut_out(self, texts: pa.Array, runs: pa.Array) -> list:
        """Remove every window that starts in one of a text's sorted runs.

        Returns the symbol count, the removed symbol count, the removed spans and the remaining bytes.
        """
        symbols, (data, offsets) = self.split(texts), flatten(texts)
        text_idx = runs.value_parent_indices().to_numpy()
        starts, stops = (
            symbols.offsets[text_idx] + column.to_numpy()
            for column in runs.flatten().flatten()
        )
        max_stops = np.maximum.accumulate(stops + self.window - 1)
        is_span_start = mark_run_starts(text_idx) | (starts > np.roll(max_stops, 1))
        text_idx, starts, stops = (
            text_idx[is_span_start],
            starts[is_span_start],
            max_stops[np.roll(is_span_start, -1)],
        )

        byte_starts = symbols.origins[starts]
        byte_stops = np.minimum(symbols.origins[stops], offsets[text_idx + 1])
        lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(data),
        )
        output_data = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        output_offsets = offsets - lengths_to_offsets(
            np.bincount(text_idx, byte_stops - byte_starts, len(texts))
        )
        text_starts = symbols.offsets[text_idx]
        spans = build_struct_lists(
            text_idx, len(texts), start=starts - text_starts, stop=stops - text_starts
        )
        removed_counts = np.bincount(text_idx, stops - starts, len(texts)).astype(
            np.int64
        )
        return [
            symbols.lengths,
            removed_counts,
            spans,
            to_binary_array(output_data, output_offsets),
        ]
