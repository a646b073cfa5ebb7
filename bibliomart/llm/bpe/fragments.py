"""Pre-tokenization: split texts at guaranteed token boundaries into fragments that can be encoded independently."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bibliomart.llm.arrays import SPACE, decode_code_points, concat_ranges
from bibliomart.llm.bpe.vocabulary import Vocabulary

# Contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def find_fragment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte offsets that delimit the fragments in a batch of UTF-8 texts.

    Tokens never cross a text, special token or word boundary. They also cannot span a byte pair that appears
    in no vocabulary token, so splitting there as well breaks up text without spaces.
    """
    special_spans = _find_special_tokens(data, offsets, vocabulary)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[_find_word_starts(data, np.append(offsets, special_spans))] = True
    is_boundary[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start and end offsets of each special token, preferring the longest match at a position."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    spans = [
        match.span()
        for start, stop in pairwise(offsets.tolist())
        for match in pattern.finditer(data, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word starts and of ``boundaries``, which delimit independently split segments.

    A word is a contraction, a run of letters, numbers or other symbols with an optional leading space, or a
    run of whitespace. A whitespace run excludes its last character if a word follows.
    """
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lead_bytes = np.append(data, np.zeros(1, np.uint8))[char_offsets]
    char_classes = _classify_characters(np.arange(128))[lead_bytes & 0x7F]
    non_ascii, inverse = np.unique(
        decode_code_points(data[data >= 0x80]), return_inverse=True
    )
    char_classes[lead_bytes >= 0x80] = _classify_characters(non_ascii)[inverse]
    is_boundary = np.zeros(len(lead_bytes), bool)
    is_boundary[np.searchsorted(char_offsets, boundaries)] = True

    is_whitespace = char_classes == _BLANK
    is_word_start = (char_classes != np.roll(char_classes, 1)) & (
        np.roll(lead_bytes, 1) != SPACE
    )
    is_word_start |= is_boundary | (
        is_whitespace & ~np.roll(is_whitespace | is_boundary, -1)
    )

    apostrophes = np.flatnonzero(is_word_start & (lead_bytes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + step] == byte) & ~is_boundary[matches + step]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_offsets[is_word_start]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a letter, number, whitespace or other.

    Uses Arrow's Unicode tables because they are as recent as those of the tokenizers library.
    """
    characters = pa.array(
        [chr(code_point) for code_point in code_points.tolist()], pa.string()
    )
    arrow_masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]"),
    )
    masks = [mask.to_numpy(zero_copy_only=False) for mask in arrow_masks]
    return np.select(masks, [_LETTER, _NUMBER, _BLANK], _OTHER).astype(np.uint8)
