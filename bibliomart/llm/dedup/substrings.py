"""Remove long word passages that already occur in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.arrays import (
    as_words,
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from bibliomart.llm.dedup.fm_index import FMIndex
from bibliomart.llm.dedup.repeats import with_repeats
from bibliomart.llm.dedup.windows import VARIANTS_PER_ANCHOR, RepeatFinder, Shard

MIN_WORDS = 50

_OUTPUT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    variants_per_anchor: int = VARIANTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. The earliest document keeps all its occurrences of
    a passage. Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` (word offsets, end exclusive) and
    the ``kept`` text (original whitespace preserved) to every row, replacing existing columns with those names.

    Null texts are treated as empty, and long texts are never truncated. Rows with the same integer id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Empty input gives an empty
    result.
    """
    finder = RepeatFinder(min_words, as_words, earlier_passages, variants_per_anchor)
    deduplicated = with_repeats(
        docs, finder, id_column, text_column, finder.cut_out, _OUTPUT_SCHEMA
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``docs`` with each text replaced by the ``kept`` output of ``remove_repeated_passages``."""
    finder = RepeatFinder(min_words, as_words, earlier_passages)

    def remove_repeats(texts: pa.Array, runs: pa.Array) -> list:
        return finder.cut_out(texts, runs)[-1:]

    deduplicated = with_repeats(
        docs, finder, id_column, text_column, remove_repeats, f"`{text_column}` binary"
    )
    return deduplicated.withColumn(text_column, F.col(text_column).cast("string"))


def earlier_passages(shard: Shard, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows in a shard that start a match of at least ``length`` words with an earlier document.

    Returns two masks. Each segment is queried once for its earliest document and, if it contains windows with
    multiple copies, once more for all later documents.
    """
    words = shard.stretches
    codes = (
        to_binary_array(words.data, words.bounds).dictionary_encode().indices.to_numpy()
        + 1
    )
    doc_ranks = np.unique(shard.earliest, return_inverse=True)[1]
    repeated_segments = np.unique(
        owners(words.offsets)[shard.windows[shard.copies > 1]]
    )
    requery_positions = concat_ranges(
        words.offsets[repeated_segments], words.lengths[repeated_segments]
    )

    queries = np.append(codes, codes[requery_positions]), lengths_to_offsets(
        np.append(words.lengths, words.lengths[repeated_segments])
    )
    match_lengths = FMIndex(codes, words.offsets).matching_statistics(
        *queries, doc_ranks, np.append(doc_ranks, doc_ranks[repeated_segments] + 1)
    )
    later_match_lengths = np.zeros(len(codes), match_lengths.dtype)
    later_match_lengths[requery_positions] = match_lengths[len(codes) :]
    return match_lengths[shard.windows] >= length, (
        later_match_lengths[shard.windows] >= length
    ) & (shard.copies > 1)
