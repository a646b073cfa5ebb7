"""Exact intersections of sets stored as distinct ``(owner, element)`` rows.

Examples are an author's works or a work's references. Array sizes are bounded by the tile dimensions, and
very frequent elements do not generate a pair for every two sets that contain them.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import explode_salts, lookup_join, hash_salt
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.session import get_shuffle_partitions

# An element's owners are compared in tiles of about TILE_SIZE x TILE_SIZE.
TILE_SIZE = 1024

# Small enough for one task to aggregate in memory.
PAIRS_PER_TASK = 2_000_000


def find_overlapping_pairs(
    sets: DataFrame,
    owner: str,
    element: str,
    min_shared: int,
    span: str | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all owner pairs ``a < b`` with at least ``min_shared`` common elements, counted in ``shared``.

    If ``span`` names an element attribute, also return its ``lowest`` and ``highest`` value among those elements.
    ``sets`` is read several times and should be materialized.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each owner's ``min_shared - 1`` most frequent
    elements form its suffix, and the rest form its prefix. A qualifying pair must share a prefix element, so
    only prefixes generate candidates, and suffix elements are then looked up to complete the count. An element
    that is in the suffix of all its owners, such as the most frequent one, generates no candidates.
    """
    if min_shared < 1:
        raise ValueError("pairs must share at least one element")
    span_value = F.col(span) if span else F.lit(None).cast("int")
    entries_df = sets.select(
        F.col(owner).alias("owner"),
        F.col(element).alias("element"),
        span_value.alias("value"),
    )
    suffix_cols = [f"aside_{index}" for index in range(min_shared - 1)]
    if suffix_cols:
        # Order each pair so that the owner whose prefix ends earlier comes first. Any remaining common
        # elements are then guaranteed to be in that owner's suffix.
        prefixes_df = materialize(_build_prefix_entries(entries_df, suffix_cols))
        matches_df = _tiled_self_join(
            prefixes_df, F.struct("aside_spread", suffix_cols[0], "owner"), tile_size
        )
    else:
        matches_df = _tiled_self_join(entries_df, F.col("owner"), tile_size)

    pairs = matches_df.groupBy(
        "owner", F.col("partner_owner").alias("partner"), *suffix_cols
    ).agg(
        F.count("*").alias("shared"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    for num_checked, name in enumerate(suffix_cols, start=1):
        pairs = _add_suffix_overlap(pairs, name, entries_df).filter(
            F.col("shared") + (len(suffix_cols) - num_checked) >= min_shared
        )
    return pairs.select(
        F.least("owner", "partner").alias("a"),
        F.greatest("owner", "partner").alias("b"),
        "shared",
        *(["lowest", "highest"] if span else []),
    )


def build_cooccurrence_tiles(
    sets: DataFrame, owner: str, element: str, *attributes: str
) -> tuple[DataFrame, int]:
    """Return tiles covering all owner pairs of each element, backed by a materialized table, and the pair count.

    A tile holds two arrays, ``owners`` and ``fellows``, which are much cheaper to shuffle than the pairs they
    represent. Self-pairs are included. Each tile also has its element's ``attributes`` and owner count (``spread``).
    """
    entries_df = sets.select(owner, element, *attributes).dropna(
        subset=[owner, element]
    )
    with_frequency_df = lookup_join(
        entries_df,
        entries_df.groupBy(element).agg(F.count("*").alias("spread")),
        element,
    )
    shard = hash_salt(F.ceil(F.col("spread") / TILE_SIZE), owner).alias("strip")
    owner_lists_df = with_frequency_df.groupBy(
        element, *attributes, "spread", shard
    ).agg(F.collect_list(owner).alias("owners"))
    shards_df, metrics = materialize_with_metrics(
        owner_lists_df.drop("strip"),
        pairs=F.sum(F.array_size("owners") * F.col("spread")),
    )
    fits_one_tile = F.col("spread") <= TILE_SIZE
    single_tile_df = shards_df.filter(fits_one_tile).withColumn(
        "fellows", F.col("owners")
    )
    split_df = shards_df.filter(~fits_one_tile)
    tiles_df = split_df.join(
        split_df.select(element, F.col("owners").alias("fellows")), element
    )
    return union_all([single_tile_df, tiles_df]).drop(element), metrics["pairs"] or 0


def explode_pairs(adjacency_df: DataFrame, pairs: int) -> DataFrame:
    """Explode the ``fellows`` of each owner ``a`` into ``b``, with enough partitions for about ``pairs`` rows.

    Rows are partitioned by owner first, so grouping or ranking an owner's pairs needs no further shuffle.
    """
    num_partitions = max(
        get_shuffle_partitions(adjacency_df.sparkSession), ceil(pairs / PAIRS_PER_TASK)
    )
    return (
        adjacency_df.repartition(num_partitions, "a")
        .withColumn("b", F.explode("fellows"))
        .drop("fellows")
    )


def aggregate_pair_weights(
    tiles_df: DataFrame, pairs: int, weight: Column, *attributes: str
) -> DataFrame:
    """Sum ``weight`` over the common elements of each owner pair ``a != b`` from ``build_cooccurrence_tiles``.

    Also returns the maximum of each of the ``attributes`` over those elements.
    """
    adjacency_df = tiles_df.select(
        F.explode("owners").alias("a"), "fellows", weight.alias("weight"), *attributes
    )
    by_pair = explode_pairs(adjacency_df, pairs).filter("a != b").groupBy("a", "b")
    return by_pair.agg(
        F.sum("weight").alias("weight"),
        *(F.max(name).alias(name) for name in attributes),
    )


def with_set_sizes(pairs: DataFrame, sets: DataFrame, owner: str) -> DataFrame:
    """Add ``size_a`` and ``size_b``, the element counts of owners ``a`` and ``b``."""
    sizes_df = sets.groupBy(owner).count()
    return lookup_join(
        lookup_join(pairs, sizes_df.toDF("a", "size_a"), "a"),
        sizes_df.toDF("b", "size_b"),
        "b",
    )


def cosine_similarity() -> Column:
    return F.col("shared") / F.sqrt(F.col("size_a").cast("double") * F.col("size_b"))


def common_elements(
    pairs: DataFrame, sets: DataFrame, owner: str, element: str
) -> DataFrame:
    """Return one row per pair and common element. ``pairs`` must consist of two owner columns.

    Only the smaller set of each pair is expanded, and its elements are looked up in the larger one. A
    very large set therefore adds no extra cost, however many pairs it appears in.
    """

    def select_by_size(first_col: str, second_col: str) -> Column:
        return F.when(F.col("a_is_smaller"), F.col(first_col)).otherwise(
            F.col(second_col)
        )

    entries_df = sets.select(owner, element)
    return (
        with_set_sizes(pairs.toDF("a", "b"), sets, owner)
        .withColumn("a_is_smaller", F.col("size_a") <= F.col("size_b"))
        .select(
            select_by_size("a", "b").alias("smaller"),
            select_by_size("b", "a").alias("larger"),
            "a_is_smaller",
        )
        .join(entries_df.toDF("smaller", element), "smaller")
        .join(entries_df.toDF("larger", element), ["larger", element], "left_semi")
        .select(
            select_by_size("smaller", "larger"),
            select_by_size("larger", "smaller"),
            element,
        )
        .toDF(*pairs.columns, element)
    )


def _build_prefix_entries(entries_df: DataFrame, suffix_cols: list[str]) -> DataFrame:
    """Return the prefix entries, each with its owner's suffix elements in ``suffix_cols``, rarest first."""
    frequencies_df = (
        entries_df.groupBy("element")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    ranked_df = lookup_join(entries_df, frequencies_df, "element").withColumn(
        "rank", F.struct("spread", "element")
    )
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("spread"), F.desc("element")
    )
    suffixes_df = (
        ranked_df.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= len(suffix_cols))
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("rank")).alias("aside"))
    )
    return (
        lookup_join(ranked_df, suffixes_df, "owner")
        .filter(F.col("rank") < F.get("aside", 0))
        .select(
            *entries_df.columns,
            F.get("aside", 0)["spread"].alias("aside_spread"),
            *(
                F.get("aside", index)["element"].alias(name)
                for index, name in enumerate(suffix_cols)
            ),
        )
    )


def _tiled_self_join(
    entries_df: DataFrame, order_by: Column, tile_size: int
) -> DataFrame:
    """Join each entry to the later entries of the same element, prefixing their columns with ``partner_``.

    The owners of a frequent element are salted into shards, and each pair of shards is joined as a separate tile.
    """
    num_shards = F.col("strips")
    own_shard = F.col("own_strip")
    other_shard = F.col("other_strip")
    hot_elements_df = (
        entries_df.groupBy("element")
        .agg(F.ceil(F.count("*") / tile_size).alias("strips"))
        .filter(num_shards > 1)
    )
    replicated_df = (
        lookup_join(entries_df, hot_elements_df, "element", "left")
        .fillna({"strips": 1})
        .withColumn("own_strip", hash_salt(num_shards, "owner"))
        .withColumn("other_strip", explode_salts(num_shards))
    )
    # The join's output is much larger than its input, so AQE must not coalesce partitions based on input size.
    num_partitions = get_shuffle_partitions(entries_df.sparkSession)
    key_cols = ["element", "tile"]
    left_df, right_df = (
        replicated_df.select(*entries_df.columns, tile.alias("tile"))
        .repartition(num_partitions, *key_cols)
        .withColumn("order", order_by)
        for tile in (
            own_shard * num_shards + other_shard,
            other_shard * num_shards + own_shard,
        )
    )
    partners_df = right_df.withColumnsRenamed(
        {name: f"partner_{name}" for name in right_df.columns if name not in key_cols}
    )
    return left_df.join(partners_df, key_cols).filter(
        F.col("order") < F.col("partner_order")
    )


def _add_suffix_overlap(
    pairs: DataFrame, element: str, entries_df: DataFrame
) -> DataFrame:
    """Add the owner's suffix ``element`` to each pair's overlap statistics if the partner also has it."""
    partner_entries_df = entries_df.toDF("partner", element, "value").withColumn(
        "found", F.lit(1)
    )
    updated_cols = {
        "shared": F.col("shared") + F.coalesce("found", F.lit(0)),
        "lowest": F.least("lowest", "value"),
        "highest": F.greatest("highest", "value"),
    }
    return (
        pairs.join(partner_entries_df, ["partner", element], "left")
        .withColumns(updated_cols)
        .drop(element, "value", "found")
    )
