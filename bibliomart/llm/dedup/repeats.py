"""Remove repeated windows from a corpus of any size by indexing one small shard at a time.

1. Split each text into passages so that identical windows share an anchor (``anchors.py``). Only the passage
   hashes are shuffled. A passage whose anchor occurs once in the corpus cannot contain a repeat.
2. Deduplicate identical passages into one variant with a count, so even a very frequent passage is indexed once.
3. Partition the variants by a locality key (``home``) derived from their anchor's first occurrence. Adjacent
   variants usually share a key and are shuffled as one text segment. Index and search each shard.
4. Split skewed (``crowded``) anchors, which have too many variants for a shard, by repeating these steps on their
   variants with longer anchors. The longest anchor is the whole window, which has one variant. No window is skipped.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliomart.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    owners,
    concat_ranges,
    build_struct_lists,
)
from bibliomart.llm.batches import (
    with_arrow_columns,
    map_slices,
    map_shards,
    make_temp_column_name,
)
from bibliomart.llm.dedup.anchors import PassageSplitter
from bibliomart.llm.dedup.windows import RepeatFinder, Shard
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics
from bibliomart.session import overridden

SHARD_SYMBOLS = 1 << 19

# A locality key covers a text range of LOCALITY_WINDOWS window lengths. To balance the load across keys, the range
# is halved each time an anchor's variant count doubles beyond MAX_COLOCATED_VARIANTS.
LOCALITY_WINDOWS = 6
MAX_COLOCATED_VARIANTS = 4

# Small enough for a batch's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17

_SPARK_CONF = {
    # Every step materializes its output, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, and tasks process much smaller slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_MAX_ID = (1 << 63) - 1
_TEXT_KEYS = ["text_id", "text_hash"]
_VARIANT_KEYS = ["anchor", "digest"]
_OCCURRENCE_COLUMNS = ["earliest", "copies"]
_PASSAGES_SCHEMA = (
    "text_id long, text_hash long, earliest long, copies long,"
    " start long, windows int, anchor long, digest long, sightings int"
)
_SEGMENTS_SCHEMA = (
    "home long, crowded boolean, earliest long, symbols long, content binary,"
    " variants array<struct<anchor: long, digest: long, copies: long, start: long, windows: int>>"
)
_RUNS_SCHEMA = "anchor long, digest long, start long, stop long, spared long"


def with_repeats(
    docs: DataFrame,
    finder: RepeatFinder,
    id_column: str,
    text_column: str,
    compute_columns: Callable[[pa.Array, pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to the texts and their runs of repeated windows.

    Rows are keyed by both id and text, and null ids sort last.
    """
    content = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    join_keys = [
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)),
        F.xxhash64(content),
    ]
    texts = docs.select(*join_keys, join_keys[0], F.lit(1).cast("long"), content).toDF(
        *_TEXT_KEYS, *_OCCURRENCE_COLUMNS, "content"
    )
    with overridden(docs.sparkSession, _SPARK_CONF):
        doc_runs = _find_repeated_windows(
            texts, finder, finder.spans, _collect_runs_per_document
        )

    text_id_column, hash_column, runs_column = (
        make_temp_column_name(docs, name) for name in doc_runs.columns
    )
    keyed_docs = docs.withColumns(
        {text_id_column: join_keys[0], hash_column: join_keys[1]}
    )
    joined = keyed_docs.join(
        doc_runs.toDF(text_id_column, hash_column, runs_column),
        [text_id_column, hash_column],
        "left",
    )
    return with_arrow_columns(
        joined, compute_columns, [content, F.col(runs_column)], schema
    ).drop(text_id_column, hash_column, runs_column)


def _find_repeated_windows(
    texts: DataFrame,
    finder: RepeatFinder,
    spans: Sequence[int],
    aggregate_runs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the runs of repeated windows in each text, apply ``aggregate_runs`` and materialize the result.

    A run does not apply to the document whose id is in its ``spared`` column.
    """
    passages = _find_shared_passages(texts, finder, spans[0])
    variants = materialize(_deduplicate_passages(passages))
    keyed_variants = _with_locality_keys(
        variants,
        LOCALITY_WINDOWS * finder.window,
        finder.variants_per_anchor if spans[1:] else math.inf,
    )
    is_skewed = F.col("crowded")
    segments, metrics = materialize_with_metrics(
        _extract_segments(keyed_variants, texts, finder),
        crowded=F.count_if(is_skewed),
        symbols=F.coalesce(F.sum(F.when(~is_skewed, F.col("symbols"))), F.lit(0)),
    )
    drop_materialized(variants)

    num_shards = math.ceil(metrics["symbols"] / SHARD_SYMBOLS)
    shard_runs = map_shards(
        segments.filter(~is_skewed),
        ["home"],
        num_shards,
        partial(_search, finder),
        _RUNS_SCHEMA,
    )
    skewed_runs = []
    if metrics["crowded"]:
        skewed_variants = segments.filter(is_skewed).select(
            "earliest", "content", F.inline("variants")
        )
        skewed_texts = skewed_variants.select(
            *_VARIANT_KEYS, *_OCCURRENCE_COLUMNS, "content"
        ).toDF(*texts.columns)
        skewed_runs.append(
            _find_repeated_windows(
                skewed_texts, finder, spans[1:], _merge_adjacent_runs
            )
        )

    occurrences = passages.select(
        *_VARIANT_KEYS, *_TEXT_KEYS, F.col("start").alias("offset")
    )
    shifted_bounds = (
        (F.col(bound) + F.col("offset")).alias(bound) for bound in ("start", "stop")
    )
    runs = lookup_join(
        occurrences, union_all([shard_runs, *skewed_runs]), _VARIANT_KEYS
    ).select(*_TEXT_KEYS, *shifted_bounds, "spared")
    aggregated = materialize(aggregate_runs(runs))
    drop_materialized(passages, segments, *skewed_runs)
    return aggregated


def _find_shared_passages(
    texts: DataFrame, finder: RepeatFinder, span: int
) -> DataFrame:
    """Materialize and return the passages whose anchor occurs more than once."""
    splitter = PassageSplitter(finder.window, span)

    def split_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for text_indices, *columns in splitter.passages(finder.split(batch["content"])):
            yield [*batch.drop_columns("content").take(text_indices).columns, *columns]

    passages = materialize(
        map_slices(texts, split_batch, _PASSAGES_SCHEMA, "content", _SLICE_BYTES)
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum(F.col("sightings") * F.col("copies")).alias("sightings")
    )
    repeated_anchors = anchor_counts.filter(F.col("sightings") > 1).select("anchor")
    shared_passages = materialize(
        lookup_join(passages.drop("sightings"), repeated_anchors, "anchor", "left_semi")
    )
    drop_materialized(passages)
    return shared_passages


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its first occurrence in its earliest document.

    The text around that occurrence is then known to be in the same document, which allows variants to be merged.
    """
    occurrence = F.struct("earliest", *_TEXT_KEYS, "start", "windows")
    return passages.groupBy(*_VARIANT_KEYS).agg(
        F.sum("copies").alias("copies"), F.min(occurrence).alias("place")
    )


def _with_locality_keys(
    variants: DataFrame, locality_symbols: int, max_variants_per_anchor: float
) -> DataFrame:
    """Add the locality key (``home``) and skew flag (``crowded``) of each variant's anchor."""
    anchors = variants.groupBy("anchor").agg(
        F.min("place").alias("first"), F.count("*").alias("variants")
    )
    split_depth = F.ceil(
        F.log2(F.greatest(F.col("variants") / MAX_COLOCATED_VARIANTS, F.lit(1.0)))
    )
    range_index = F.floor(F.col("first.start") * 2**split_depth / locality_symbols)
    locality_key = F.xxhash64(
        "first.text_id", "first.text_hash", split_depth, range_index
    )
    keyed_anchors = anchors.select(
        "anchor",
        locality_key.alias("home"),
        (F.col("variants") > max_variants_per_anchor).alias("crowded"),
    )
    return lookup_join(variants, keyed_anchors, "anchor").select(
        *_VARIANT_KEYS, "copies", "home", "crowded", "place.*"
    )


def _extract_segments(
    variants: DataFrame, texts: DataFrame, finder: RepeatFinder
) -> DataFrame:
    """Extract the text segments that cover the variants, dropping duplicates caused by repeated input rows."""
    variant_struct = F.struct(
        "home", "crowded", "earliest", "start", "windows", *_VARIANT_KEYS, "copies"
    )
    variants_by_text = variants.groupBy(*_TEXT_KEYS).agg(
        F.sort_array(F.collect_list(variant_struct)).alias("wanted")
    )
    source_texts = texts.join(variants_by_text, _TEXT_KEYS).select("content", "wanted")
    return map_slices(
        source_texts,
        partial(_extract_batch_segments, finder),
        _SEGMENTS_SCHEMA,
        "content",
        _SLICE_BYTES,
    ).distinct()


def _extract_batch_segments(
    finder: RepeatFinder, batch: pa.RecordBatch
) -> Iterator[list]:
    """Merge overlapping variants with the same locality key and earliest document into segments.

    Each variant of a skewed anchor gets its own segment.
    """
    symbols = finder.split(batch["content"])
    text_indices = batch["wanted"].value_parent_indices().to_numpy()
    locality_key, is_skewed, earliest, start, windows, anchor, digest, copies = (
        _flatten_struct_fields(batch["wanted"])
    )
    start = start + symbols.offsets[text_indices]
    stop = start + windows + finder.window - 1
    is_segment_start = (
        mark_run_starts(text_indices, locality_key, earliest)
        | is_skewed
        | (start >= np.roll(stop, 1))
    )
    segment_indices = np.cumsum(is_segment_start) - 1
    segment_starts = start[is_segment_start]
    segment_stops = stop[np.roll(is_segment_start, -1)]

    data = symbols.data.tobytes()
    contents = [
        data[low:high]
        for low, high in zip(
            symbols.bounds[segment_starts], symbols.bounds[segment_stops], strict=True
        )
    ]
    variants = build_struct_lists(
        segment_indices,
        len(segment_starts),
        anchor=anchor,
        digest=digest,
        copies=copies,
        start=start - segment_starts[segment_indices],
        windows=windows,
    )
    yield [
        locality_key[is_segment_start],
        is_skewed[is_segment_start],
        earliest[is_segment_start],
        segment_stops - segment_starts,
        contents,
        variants,
    ]


def _search(finder: RepeatFinder, shard: pa.RecordBatch) -> list:
    """Find the runs of repeated windows in each variant of a shard."""
    segments = finder.split(shard["content"])
    earliest = shard["earliest"].to_numpy()
    segment_indices = shard["variants"].value_parent_indices().to_numpy()
    anchor, digest, copies, start, windows = _flatten_struct_fields(shard["variants"])
    window_offsets = lengths_to_offsets(windows)
    variant_indices = owners(window_offsets)
    positions = concat_ranges(segments.offsets[segment_indices] + start, windows)
    repeated_in_earliest, repeated_in_later = finder.search(
        Shard(segments, earliest, positions, copies[variant_indices]), finder.window
    )

    boundaries = np.flatnonzero(
        mark_run_starts(variant_indices, repeated_in_earliest, repeated_in_later)
    )
    is_repeat = (repeated_in_earliest | repeated_in_later)[boundaries]
    starts = boundaries[is_repeat]
    stops = np.append(boundaries[1:], len(variant_indices))[is_repeat]
    run_variants = variant_indices[starts]
    exempt_doc_ids = pa.array(
        earliest[segment_indices[run_variants]], mask=repeated_in_earliest[starts]
    )
    return [
        anchor[run_variants],
        digest[run_variants],
        starts - window_offsets[run_variants],
        stops - window_offsets[run_variants],
        exempt_doc_ids,
    ]


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge each variant's adjacent runs before they are joined back to all of its occurrences."""
    window_spec = Window.partitionBy(*_TEXT_KEYS, "spared").orderBy("start")
    is_run_start = ~F.lag("stop").over(window_spec).eqNullSafe(F.col("start"))
    numbered = runs.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    merged = numbered.groupBy(*_TEXT_KEYS, "spared", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.drop("run").withColumnsRenamed(
        dict(zip(_TEXT_KEYS, _VARIANT_KEYS, strict=True))
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    applicable_runs = runs.filter(~F.col("text_id").eqNullSafe(F.col("spared")))
    return applicable_runs.groupBy(*_TEXT_KEYS).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("runs")
    )


def _flatten_struct_fields(struct_lists: pa.Array) -> list[np.ndarray]:
    """Flatten an array of struct lists into one NumPy array per field."""
    return [
        field.to_numpy(zero_copy_only=False)
        for field in struct_lists.flatten().flatten()
    ]
