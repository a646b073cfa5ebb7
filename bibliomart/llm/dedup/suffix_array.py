"""Remove every long byte string that occurs more than once in a corpus (Lee et al., 2022)."""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bibliomart.llm.arrays import as_bytes
from bibliomart.llm.dedup.fm_index import TERMINATOR, FMIndex
from bibliomart.llm.dedup.repeats import with_repeats
from bibliomart.llm.dedup.windows import VARIANTS_PER_ANCHOR, RepeatFinder, Shard

MIN_BYTES = 400

_OUTPUT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    variants_per_anchor: int = VARIANTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross a document boundary. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (byte offsets, end
    exclusive) and the ``kept`` bytes to every row, replacing existing columns with those names. A span can start
    or end inside a multibyte character.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows count as separate
    occurrences, and null or duplicate ids do not affect the result. Empty input gives an empty result.
    """
    finder = RepeatFinder(min_bytes, as_bytes, repeated_strings, variants_per_anchor)
    return with_repeats(
        docs, finder, id_column, text_column, finder.cut_out, _OUTPUT_SCHEMA
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with the ``kept`` output of ``remove_repeated_bytes``, dropping partial characters."""
    finder = RepeatFinder(min_bytes, as_bytes, repeated_strings)

    def remove_repeats_and_decode(texts: pa.Array, runs: pa.Array) -> list:
        _, _, spans, _ = finder.cut_out(texts, runs)
        return [list(map(_decode_outside_spans, texts.to_pylist(), spans.to_pylist()))]

    return with_repeats(
        docs,
        finder,
        id_column,
        text_column,
        remove_repeats_and_decode,
        f"`{text_column}` string",
    )


def repeated_strings(shard: Shard, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows of ``length`` bytes that occur more than once in a shard, weighted by their copy counts.

    Equal substrings are adjacent in the suffix array, so it is enough to check where the longest common prefix
    of adjacent suffixes reaches ``length``.
    """
    data = shard.stretches.data
    offsets = shard.stretches.offsets
    byte_to_code = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    index = FMIndex(byte_to_code[data], offsets)
    substring_ids = np.empty(len(index.text), np.int64)
    substring_ids[index.suffixes] = np.cumsum(
        index.common_prefixes(length)[:-1] < length
    )

    window_substring_ids = substring_ids[index.text != TERMINATOR][shard.windows]
    is_repeat = (
        np.bincount(window_substring_ids, shard.copies)[window_substring_ids] > 1
    )
    return is_repeat, is_repeat


def _decode_outside_spans(text: bytes, spans: list[dict]) -> str:
    """Decode each segment outside ``spans`` separately, so two partial characters cannot combine into a new one."""
    boundaries = [0, *(bound for span in spans for bound in span.values()), len(text)]
    return "".join(
        text[start:stop].decode(errors="ignore")
        for start, stop in batched(boundaries, 2)
    )
