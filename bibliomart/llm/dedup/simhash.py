"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Two fingerprints within Hamming
distance ``d`` match in at least one of ``d + 1`` blocks (Manku, Jain and Das Sarma, 2007), so the blocks serve as
bucket keys. Each task finds near-duplicate pairs with a Gray-order index and emits only their spanning forest.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.graph.components import connected_components, union_roots
from bibliomart.llm.arrays import as_words, concat_ranges
from bibliomart.llm.batches import (
    with_arrow_columns,
    map_shards,
    sanitize_text,
    make_temp_column_name,
)
from bibliomart.llm.dedup.gray_index import GrayIndex
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

BUCKET_SIZE = 4096
FINGERPRINTS_PER_SHARD = 1 << 15

_BUCKET_KEYS = ["fixed_bits", "key"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its 64-bit ``fingerprint``, and the lowest id in its group as ``component_id``.

    Groups are connected components, with an edge between fingerprints that differ in at most ``max_distance`` bits.
    Null or blank texts get fingerprint 0, which is matched like any other. Long texts are never truncated, and
    duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    hashed = with_arrow_columns(
        texts,
        lambda batch: [compute_fingerprints(batch, shingle_words)],
        [F.col("text")],
        "fingerprint long",
    )
    doc_fingerprints = materialize(hashed.select("id", "fingerprint"))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )

    nodes = distinct_fingerprints.select("fingerprint")
    components = connected_components(find_spanning_edges(nodes, max_distance), nodes)
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    labelled = materialize(labelled.select("fingerprint", "id", "component"))
    drop_materialized(distinct_fingerprints)
    component_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    component_lookup = lookup_join(labelled, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(doc_fingerprints, component_lookup, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``near_duplicate_groups``, with all its columns.

    Ties are broken by the text that sorts first. Rows with a null id are always dropped.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_ids = groups.filter(F.col(id_column) == F.col("component_id")).select(
        id_column
    )
    row_column = make_temp_column_name(docs, "row")
    grouped_docs = docs.join(canonical_ids, id_column, "left_semi").groupBy(id_column)
    return grouped_docs.agg(
        F.min_by(F.struct(docs["*"]), sanitize_text(text_column)).alias(row_column)
    ).select(f"{row_column}.*")


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text), ASCII-lowercased and
    joined by spaces.
    """
    words = as_words(pc.ascii_lower(texts))
    shingle_counts = np.minimum(
        words.lengths, np.maximum(words.lengths - shingle_words + 1, 1)
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    byte_ends = (
        words.bounds[
            np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
        ]
        - 1
    )

    data = words.data.tobytes()
    hash_func = xxhash.xxh64_intdigest
    byte_ranges = zip(
        memoryview(words.bounds[first_words]), memoryview(byte_ends), strict=True
    )
    hashes = np.fromiter(
        (hash_func(data[low:high], HASH_SEED) for low, high in byte_ranges),
        "<u8",
        len(first_words),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each near-duplicate component of the distinct ``fingerprint`` values.

    A bucket holds the fingerprints that are equal under a bit mask. Buckets larger than ``bucket_size`` are split
    by extending the mask with each block of the remaining bits in turn. This repeats until every bucket is small
    enough or cannot be split further, and misses no near-duplicate pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    needs_split = (F.col("size") > bucket_size) & (
        64 - F.bit_count("fixed_bits") > max_distance
    )
    pending, masks = nodes.withColumn("fixed_bits", F.lit(0).cast("long")), [0]
    final_buckets, num_rows = [], 0
    while masks:
        extended_masks = {
            mask: _extend_mask_by_block(mask, max_distance + 1) for mask in masks
        }
        mask_lookup = F.create_map(
            *(
                F.lit(value)
                for mask in masks
                for value in (np.int64(mask), extended_masks[mask])
            )
        )
        exploded = pending.withColumn(
            "finer", F.explode(mask_lookup[F.col("fixed_bits")])
        )
        bucket_key = F.col("fingerprint").bitwiseAND(F.col("finer"))
        bucketed = exploded.select(
            "fingerprint", F.col("finer").alias("fixed_bits"), bucket_key.alias("key")
        )
        bucket_counts = (
            bucketed.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        candidates, metrics = materialize_with_metrics(
            lookup_join(bucketed, bucket_counts, _BUCKET_KEYS),
            settled=F.count_if(~needs_split),
            masks=F.collect_set(F.when(needs_split, F.col("fixed_bits"))),
        )
        final_buckets.append(candidates.filter(~needs_split).drop("size"))
        pending, masks, num_rows = (
            candidates.filter(needs_split),
            metrics["masks"],
            num_rows + metrics["settled"],
        )

    num_shards = math.ceil(num_rows / FINGERPRINTS_PER_SHARD)
    return map_shards(
        union_all(final_buckets),
        _BUCKET_KEYS,
        num_shards,
        lambda shard: _build_spanning_forest(shard, max_distance),
        "a long, b long",
    )


def _extend_mask_by_block(fixed_bits: int, num_blocks: int) -> np.ndarray:
    """Split the unset bits of the signed mask ``fixed_bits`` evenly and return one extended mask per block."""
    free_bits = np.left_shift(
        1, [bit for bit in range(64) if not fixed_bits >> bit & 1], dtype=np.int64
    )
    return fixed_bits | np.array(
        [np.bitwise_or.reduce(block) for block in np.array_split(free_bits, num_blocks)]
    )


def _build_spanning_forest(
    shard: pa.RecordBatch, max_distance: int
) -> list[np.ndarray]:
    fingerprints = shard["fingerprint"].to_numpy()
    mask_ids, key_ids = (
        np.unique(shard[name].to_numpy(), return_inverse=True)[1]
        for name in _BUCKET_KEYS
    )
    roots = np.arange(len(fingerprints))
    for src, dst in GrayIndex(
        fingerprints.view(np.uint64), mask_ids * len(fingerprints) + key_ids
    ).links(max_distance):
        roots = union_roots(roots, src, dst)
    has_parent = roots != np.arange(len(fingerprints))
    return [fingerprints[roots[has_parent]], fingerprints[has_parent]]
