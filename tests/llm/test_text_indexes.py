"""Test the in-memory deduplication data structures against brute-force implementations."""

from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bibliomart.llm.arrays import (
    as_bytes,
    as_words,
    to_binary_array,
    lengths_to_offsets,
)
from bibliomart.llm.dedup import anchors, gray_index
from bibliomart.llm.dedup.fm_index import FMIndex
from bibliomart.llm.dedup.gray_index import GrayIndex, gray_rank
from bibliomart.llm.dedup.wavelet import WaveletMatrix
from tests.llm.corpora import prose, split_words

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=6
)


def flatten_with_offsets(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\u00a0", max_size=9), max_size=6))
def test_words_are_split_on_ascii_whitespace(texts):
    words = as_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert to_binary_array(words.data, words.bounds).to_pylist() == [
        f"{word} ".encode() for word in expected
    ]
    assert words.lengths.tolist() == [len(split_words(text)) for text in texts]
    original = "".join(text or "" for text in texts).encode()
    assert all(
        original.startswith(word.encode(), pos)
        for word, pos in zip(expected, words.origins[:-1], strict=True)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=150), st.data())
def test_wavelet_queries(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    matrix = WaveletMatrix(np.array(values))
    interval = np.array([[start], [stop]])
    assert matrix.minimum(interval)[0] == min(values[start:stop])

    distinct_values, positions = matrix.partition(interval)
    assert sorted(distinct_values) == sorted(set(values[start:stop]))
    for value, (low, high) in zip(distinct_values, positions.T, strict=True):
        n_smaller = sum(other < value for other in values)
        assert (low, high) == (
            n_smaller + values[:start].count(value),
            n_smaller + values[:stop].count(value),
        )
    assert (
        matrix.sorted_positions(
            distinct_values, interval.repeat(len(distinct_values), axis=1)
        )
        == positions
    ).all()


@settings(deadline=None)
@given(PASSAGES, st.integers(1, 13))
def test_suffixes_are_sorted_and_common_prefix_lengths_are_capped(passages, limit):
    index = FMIndex(*flatten_with_offsets(passages))
    text = [
        symbol
        for passage_id, passage in enumerate(passages)
        for symbol in (*passage, passage_id - len(passages))
    ]
    suffixes = [text[start:] for start in index.suffixes]
    assert suffixes == sorted(suffixes)
    prefix_lengths = [
        min(len(commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert index.common_prefixes(limit).tolist() == [0, *prefix_lengths, 0]


@settings(deadline=None)
@given(PASSAGES, PASSAGES, st.integers(0, 7))
def test_matching_statistics_use_only_earlier_passages(passages, queries, cutoff):
    passages = [*passages, [3]]
    earlier = [bytes(passage) for passage in passages[:cutoff]]
    expected = [
        sum(
            any(bytes(query[pos:end]) in passage for passage in earlier)
            for end in range(pos + 1, len(query) + 1)
        )
        for query in queries
        for pos in range(len(query))
    ]
    index = FMIndex(*flatten_with_offsets(passages))
    actual = index.matching_statistics(
        *flatten_with_offsets(queries),
        np.arange(len(passages)),
        np.full(len(queries), cutoff),
    )
    assert actual.tolist() == expected


def get_window_anchors(
    texts: list[str], window: int, span: int
) -> dict[tuple[int, int], int]:
    window_anchors = [
        ((text_id, start + offset), anchor)
        for block in anchors.PassageSplitter(window, span).passages(
            as_bytes(pa.array(texts, pa.string()))
        )
        for text_id, start, n_windows, anchor in zip(*block[:4], strict=True)
        for offset in range(n_windows)
    ]
    assert len(window_anchors) == len(dict(window_anchors))
    return dict(window_anchors)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=30), max_size=6),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_each_window_maps_to_one_passage_and_equal_windows_share_an_anchor(
    texts, window, span
):
    window_anchors = get_window_anchors(texts, window, min(span, window))
    assert set(window_anchors) == {
        (text_id, pos)
        for text_id, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    }
    seen = {}
    for (text_id, pos), anchor in window_anchors.items():
        assert seen.setdefault(texts[text_id][pos : pos + window], anchor) == anchor


def test_anchors_do_not_depend_on_the_block_size(monkeypatch):
    texts = [prose(1, 200), "short", "", prose(2, 90)]
    expected = get_window_anchors(texts, 40, 27)
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 17)
    assert get_window_anchors(texts, 40, 27) == expected


def test_gray_rank_inverts_the_gray_code():
    ranks = np.append(
        np.arange(300, dtype=np.uint64), np.array([2**63, 2**64 - 1], np.uint64)
    )
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_gray_index_finds_exactly_the_pairs_within_hamming_distance_per_group(
    monkeypatch,
):
    monkeypatch.setattr(gray_index, "FRONTIER", 50)
    rng = np.random.default_rng(0)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (400, 3), np.uint64)
    noise = np.bitwise_xor.reduce(bit_flips * (rng.random((400, 3)) < 0.6), axis=1)
    codes = rng.choice(rng.integers(0, 2**64, 12, np.uint64), 400) ^ noise
    groups = rng.integers(0, 3, 400)
    actual = [
        sorted(pair)
        for batch in GrayIndex(codes, groups).links(3)
        for pair in zip(*batch, strict=True)
    ]
    close_pairs = [
        [a, b]
        for a, b in combinations(range(400), 2)
        if int(codes[a] ^ codes[b]).bit_count() <= 3
    ]
    assert (
        sorted(actual)
        == [[a, b] for a, b in close_pairs if groups[a] == groups[b]]
        != []
    )
