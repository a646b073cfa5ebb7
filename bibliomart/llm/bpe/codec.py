"""Encode text to token ids and decode it back, matching the output of the tokenizers library.

Every operator adds its columns without a shuffle, replacing columns of the same name. It reads one column, so
duplicate rows and nulls in other columns pass through. Texts of any length are processed without truncation
or padding, and an empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from bibliomart.llm.batches import with_arrow_columns, sanitize_text
from bibliomart.llm.bpe.fragments import find_fragment_offsets
from bibliomart.llm.bpe.vocabulary import Vocabulary

# Larger batches have a higher share of duplicate fragments, which are encoded only once.
_BATCH_BYTES = 2 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null text. Special token strings are encoded as their special ids."""

    def encode_batch(texts: pa.Array) -> list:
        return [encode_texts(vocabulary, texts)]

    return with_arrow_columns(
        docs,
        encode_batch,
        [sanitize_text(text_column)],
        "token_ids array<int>",
        _BATCH_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, empty for a null list.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return with_arrow_columns(
        df,
        lambda ids: [decode_ids(vocabulary, ids)],
        [F.col(ids_column)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass."""

    def round_trip_batch(texts: pa.Array) -> list:
        ids = encode_texts(vocabulary, texts)
        return [ids, decode_ids(vocabulary, ids)]

    return with_arrow_columns(
        docs,
        round_trip_batch,
        [sanitize_text(text_column)],
        "token_ids array<int>, decoded string",
        _BATCH_BYTES,
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Split texts into fragments, encode each distinct fragment once, and reassemble the token ids in order."""
    data, offsets = flatten(texts)
    fragment_offsets = find_fragment_offsets(data, offsets, vocabulary)
    fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
    ids, id_offsets = vocabulary.merge(
        *_get_initial_token_ids(vocabulary, fragments.dictionary)
    )
    encoded = pa.ListArray.from_arrays(id_offsets, ids).take(fragments.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(fragment_offsets, offsets)), encoded.values
    )


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens))
    )
    data, offsets = flatten(
        vocabulary.tokens.take(pc.if_else(in_vocabulary, ids, None))
    )
    texts = to_binary_array(
        data,
        offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _get_initial_token_ids(
    vocabulary: Vocabulary, fragments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return unmerged token ids and their fragment offsets: one id per byte, or a single id for a special token."""
    data, offsets = flatten(fragments)
    special_indices = (
        pc.index_in(fragments, pa.array(vocabulary.special_ids, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    is_special = special_indices >= 0
    ids = vocabulary.byte_ids[data]
    ids[offsets[:-1][is_special]] = np.array(
        [*vocabulary.special_ids.values()], np.int32
    )[special_indices[is_special]]
    lengths = np.where(is_special, 1, np.diff(offsets))
    return ids[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
