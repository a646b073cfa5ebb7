"""A hierarchical index for Hamming search over 64-bit fingerprints (Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each tree node groups a few adjacent nodes
from the level below and factors out their common bits. A search accumulates the Hamming distance as it descends
and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from bibliomart.llm.arrays import mark_run_starts, owners, concat_ranges

FANOUT = 4

# Maximum number of (query, node) pairs that a search expands at a time.
FRONTIER = 1 << 16


@dataclass
class _Level:
    """One tree level: each node's ``mask`` of tested bits, their ``pattern``, its last leaf and its child offsets."""

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """A Hamming distance index over unsigned ``fingerprints``, with one tree per group."""

    def __init__(self, fingerprints: np.ndarray, group_ids: np.ndarray):
        self._order = np.lexsort([gray_rank(fingerprints), group_ids])
        leaves = fingerprints[self._order]
        group_ids = group_ids[self._order]
        self._roots = np.cumsum(mark_run_starts(group_ids)) - 1
        self._levels = [_Level(~np.zeros_like(leaves), leaves, np.arange(len(leaves)))]
        while not mark_run_starts(group_ids).all():
            child_level = self._levels[-1]
            nodes = np.arange(len(group_ids))
            child_starts = np.flatnonzero(
                (nodes - np.maximum.accumulate(nodes * mark_run_starts(group_ids)))
                % FANOUT
                == 0
            )
            child_offsets = np.append(child_starts, len(nodes))
            common_ones = np.bitwise_and.reduceat(
                child_level.mask & child_level.pattern, child_starts
            )
            common_zeros = np.bitwise_and.reduceat(
                child_level.mask & ~child_level.pattern, child_starts
            )
            child_level.mask &= ~(common_ones | common_zeros)[owners(child_offsets)]
            self._levels.append(
                _Level(
                    common_ones | common_zeros,
                    common_ones,
                    child_level.last_leaf[child_offsets[1:] - 1],
                    child_offsets,
                )
            )
            group_ids = group_ids[child_starts]

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-group index pair within Hamming distance ``max_distance`` once, in bounded batches."""
        leaves = self._levels[0].pattern
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(leaves)),
                self._roots,
                np.zeros(len(leaves), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((height, *(values[FRONTIER:] for values in frontier)))
            query, node, distance = (values[:FRONTIER] for values in frontier)

            level = self._levels[height]
            distance = distance + np.bitwise_count(
                (leaves[query] ^ level.pattern[node]) & level.mask[node]
            )
            is_candidate = (distance <= max_distance) & (level.last_leaf[node] > query)
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level.children is None:
                yield self._order[query], self._order[node]
            else:
                child_counts = level.children[node + 1] - level.children[node]
                children = concat_ranges(level.children[node], child_counts)
                stack.append(
                    (
                        height - 1,
                        query.repeat(child_counts),
                        children,
                        distance.repeat(child_counts),
                    )
                )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes
