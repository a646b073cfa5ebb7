"""Detect documents that contain exact or approximate matches of benchmark test items.

An edit inserts, deletes or replaces a word. If an item is split into ``k + 1`` pieces, ``k`` edits leave at least
one unchanged (Wu and Manber, 1992), so an exact search for the pieces has no false negatives. Only the candidate
region around each hit is then verified, using bit-parallel edit distance (Myers, 1999). The corpus is scanned
without a shuffle.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.arrays import SPACE, Symbols, as_words, to_binary_array, flatten
from bibliomart.llm.batches import with_arrow_columns, sanitize_text
from bibliomart.operators.frames import union_all
from bibliomart.operators.numbering import with_running_total
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MAX_ERROR_RATE = 0.2

# The benchmark is sent to tasks in blocks of up to this size plus one item. The corpus is scanned once per block.
BLOCK_BYTES = 4 << 20

_MATCHES_SCHEMA = "matches array<struct<item_id: {}, distance: int, item_words: int, last_word: long>>"
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    min_item_words: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    An item of ``item_words`` words matches if it is within ``error_rate * item_words`` edits of a span of the
    document. ``distance`` is the minimum edit distance, and ``last_word`` is the index of the last word of the
    first span at that distance. Words are case-insensitive runs of letters and digits; each Chinese or Japanese
    character counts as one word.

    Items too short to allow an edit must match exactly. Only items with no words (including nulls) or fewer than
    ``min_item_words`` are skipped, and a warning reports their count.

    Null texts match nothing, and long texts are never truncated. Duplicate items are deduplicated, but duplicate
    documents are each reported. Null ids are preserved, and other columns are ignored. The result is empty if
    either input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    sized_items = with_running_total(
        items.withColumn("size", F.octet_length("text") + 8),
        items.columns,
        "size",
        "end",
    )
    block = F.floor((F.col("end") - F.col("size")) / block_bytes)
    items, metrics = materialize_with_metrics(
        sized_items.withColumn("block", block), blocks=F.collect_set("block")
    )

    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = _MATCHES_SCHEMA.format(items.schema["item_id"].dataType.simpleString())
    block_results = []
    num_skipped = 0
    for block_id in sorted(metrics["blocks"]) or [0]:
        block_items = items.filter(F.col("block") == block_id).toArrow()
        matcher = ItemMatcher(
            block_items["item_id"].to_pylist(),
            block_items["text"].combine_chunks(),
            error_rate,
            min_item_words,
        )
        num_skipped += matcher.left_out
        matched = with_arrow_columns(
            texts,
            lambda batch, matcher=matcher: [matcher.matches(batch)],
            [F.col("text")],
            schema,
        )
        block_results.append(
            materialize(
                matched.select(F.col("id").alias(id_column), F.inline("matches"))
            )
        )
    if num_skipped:
        log.warning(
            "%d benchmark items of fewer than %d words were not searched",
            num_skipped,
            max(min_item_words, 1),
        )
    drop_materialized(items)
    return union_all(block_results)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by ``find_contamination``, using a null-safe anti join."""
    contaminated = find_contamination(docs, benchmark, id_column=id_column, **options)
    return docs.join(
        contaminated, docs[id_column].eqNullSafe(contaminated[id_column]), "left_anti"
    )


class ItemMatcher:
    """Approximate string matcher for one block of benchmark items."""

    def __init__(
        self, ids: Sequence, texts: pa.Array, error_rate: float, min_words: int
    ):
        ids_by_words, self.left_out = defaultdict(dict), 0
        for item_id, line in zip(
            ids, _iter_padded_lines(_tokenize_normalized(texts)), strict=True
        ):
            if len(words := _split_padded_line(line)) >= max(min_words, 1):
                ids_by_words[tuple(words)][item_id] = None
            else:
                self.left_out += 1
        self._items = [
            (words, int(error_rate * len(words) + 1e-9), list(ids))
            for words, ids in ids_by_words.items()
        ]
        self._automaton = None

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches in each text as ``(item_id, distance, item_words, last_word)`` tuples."""
        if not self._items:
            return [[] for _ in texts]
        if self._automaton is None:
            self._automaton = self._piece_automaton()
        words = _tokenize_normalized(texts)
        ends_per_text = (
            words.bounds[start + 1 : stop + 1] - words.bounds[start]
            for start, stop in pairwise(words.offsets)
        )
        return [
            list(self._search(line, word_ends))
            for line, word_ends in zip(
                _iter_padded_lines(words), ends_per_text, strict=True
            )
        ]

    def _piece_automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton mapping each piece to its (item index, end word offset) pairs."""
        postings_by_piece = defaultdict(list)
        for item_index, (words, max_edits, _) in enumerate(self._items):
            for start, stop in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_piece[f" {' '.join(words[start:stop])} "].append(
                    (item_index, stop)
                )
        automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            automaton.add_word(piece, postings)
        automaton.make_automaton()
        return automaton

    def _search(self, line: str, word_ends: np.ndarray) -> Iterator[tuple]:
        candidate_starts = defaultdict(set)
        for end, postings in self._automaton.iter(line):
            end_word_offset = int(word_ends.searchsorted(end)) + 1
            for item_index, stop in postings:
                candidate_starts[item_index].add(end_word_offset - stop)

        text_words = _split_padded_line(line) if candidate_starts else []
        for item_index, starts in candidate_starts.items():
            words, max_edits, ids = self._items[item_index]
            regions = _merge_overlapping_regions(
                (max(start - max_edits, 0), start + len(words) + max_edits)
                for start in sorted(starts)
            )
            distance, last_word = min(
                find_best_substring_match(words, text_words[low:high], low)
                for low, high in regions
            )
            if distance <= max_edits:
                yield from (
                    (item_id, distance, len(words), last_word) for item_id in ids
                )


def find_best_substring_match(
    pattern: Sequence[str], text: Sequence[str], offset: int = 0
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and that substring's last index.

    Indices start at ``offset``. One column of the edit distance matrix is stored as two bit vectors, which mark
    its positive and negative vertical deltas.
    """
    word_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        word_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, offset)
    for position, word in enumerate(text, offset):
        match_or_neg = word_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, position)
    return best


def _tokenize_normalized(texts: pa.Array) -> Symbols:
    lowered = pc.utf8_lower(texts)
    cleaned = pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pN\pM]", " ")
    data, offsets = flatten(
        pc.replace_substring_regex(
            cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    )
    return as_words(
        to_binary_array(
            np.frombuffer(
                data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8
            ),
            offsets,
        )
    )


def _iter_padded_lines(words: Symbols) -> Iterator[str]:
    """Yield each text with a space on both sides of every word, decoded as Latin-1 to preserve byte offsets."""
    concatenated = f" {words.data.tobytes().decode('latin-1')}"
    return (
        concatenated[start : stop + 1]
        for start, stop in pairwise(words.bounds[words.offsets].tolist())
    )


def _split_padded_line(line: str) -> list[str]:
    return line.split(" ")[1:-1]


def _merge_overlapping_regions(
    regions: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge overlapping regions. Both their starts and their stops must be in ascending order."""
    merged = []
    for start, stop in regions:
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, stop)
        )
    return merged
