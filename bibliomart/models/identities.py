"""Entity resolution for author ids that belong to the same person.

A matching name is not enough, so authors with the same name are compared on their features: institutions,
co-authors and topics. A match requires two shared feature types, so one must be an institution or a co-author. Such
a feature is a blocking key by itself if it is rare within the name, and is otherwise combined with a second feature.
This loses no matches and avoids comparing all pairs of authors with a common name at a large institution.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import get_author_version_links
from bibliomart.functions.text import words
from bibliomart.graph.components import connected_components
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join, salted_join, with_counts
from bibliomart.operators.numbering import with_row_number
from bibliomart.operators.overlap import (
    common_elements,
    build_cooccurrence_tiles,
    find_overlapping_pairs,
    aggregate_pair_weights,
)
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

# Compare all pairs when at most this many authors in a name block share an institution or co-author.
RARE_FEATURE_THRESHOLD = 16

_FEATURE_TYPES = ("coauthor", "institution", "topic")
_NAME_BLOCK_SHIFT = 32
_SCORE_DIGITS = 6
_PAIR_KEY = ["author_id", "matched_author_id"]


def resolve_author_identities(
    spark: SparkSession, source: Source, min_score: float = 6.0
) -> DataFrame:
    """Assign each author id a ``person_id`` (the person's lowest author id) and count that person's ``ids``.

    Two ids match if their names are equal, or one abbreviates the other's given name, and they share features
    of at least two types. ``score`` is the log-odds against a chance match: the rarity of the shared features minus
    the log frequency of the name. Ids on the same work never match, and an abbreviated name that fits two different
    full names is left unmatched. Matched ids get a ``matched_author_id`` and the shared feature types in ``evidence``.
    """
    tables = open_tables(spark, source)
    links = materialize(
        get_author_version_links(tables).select("work_id", "author_id").distinct()
    )
    authors, metrics = materialize_with_metrics(
        _with_author_index(materialize(_get_author_names(tables, links))),
        authors=F.count("*"),
    )
    author_index = authors.select("author_id", "author")
    indexed_links = materialize(
        links.join(author_index, "author_id", "left").drop("author_id")
    )
    features = materialize(
        _find_shared_features(tables, indexed_links, author_index, metrics["authors"])
    )
    is_selective = (_decode_feature_type("trait") != "topic") & (
        F.col("bearers") <= RARE_FEATURE_THRESHOLD
    )
    selective_pairs = materialize(_pair_on_one_feature(features.filter(is_selective)))
    broad_features = features.filter(~is_selective)
    pairs = union_all(
        df.select("a", "b")
        for df in (
            selective_pairs,
            _pair_on_two_features(broad_features, authors, min_score),
        )
    )
    candidates = materialize(_filter_compatible_pairs(pairs.distinct(), authors))
    coauthor_pairs = common_elements(
        candidates.select("a", "b"), indexed_links, "author", "work_id"
    )
    eligible_pairs = materialize(
        candidates.join(coauthor_pairs, ["a", "b"], "left_anti")
    )
    matches = materialize(
        _select_best_matches(
            _score_candidates(eligible_pairs, selective_pairs, broad_features).filter(
                F.col("score") >= min_score
            )
        )
    )
    components = connected_components(
        matches.select("author_id", "matched_author_id"), authors.select("author_id")
    )
    return components.toDF("author_id", "person_id", "ids").join(
        matches, "author_id", "left"
    )


def _get_author_names(tables: Snapshot, links: DataFrame) -> DataFrame:
    """Return each author's work count and latest name, in abbreviated form and, where available, in full."""
    key_if_named = F.when(F.col("display_name").isNotNull(), F.col("author_key"))
    authors = (
        tables["dim_authors"]
        .groupBy("author_id")
        .agg(F.max_by("display_name", key_if_named).alias("name"))
    )
    # "Family, Given" is parsed as "Given Family"; middle names are ignored.
    parts = words(F.regexp_replace("name", r"^([^,]+),(.+)$", "$2 $1"))
    given = F.get("parts", 0)
    family = F.try_element_at("parts", F.lit(-1))
    is_complete = F.array_size("parts") > 1
    return with_counts(
        authors.withColumn("parts", parts), {"works": links}, "author_id"
    ).select(
        "author_id",
        "works",
        F.when(is_complete, F.concat_ws(" ", F.substring(given, 1, 1), family)).alias(
            "short_name"
        ),
        F.when(
            is_complete & (F.length(given) > 1), F.concat_ws(" ", given, family)
        ).alias("full_name"),
    )


def _with_author_index(authors: DataFrame) -> DataFrame:
    """Add a ``namesakes`` count and an integer ``author`` that is cheap to shuffle and encodes ``_name_block_id``."""
    indexed = with_row_number(authors, ["short_name", "author_id"], "number")
    name_blocks = indexed.groupBy("short_name").agg(
        F.min("number").alias("name"), F.count("*").alias("namesakes")
    )
    block_id = F.coalesce("name", "number")
    author = F.when(
        F.isnotnull("author_id"),
        block_id * (1 << _NAME_BLOCK_SHIFT) + F.col("number") - block_id,
    )
    enriched = lookup_join(indexed, name_blocks, "short_name", "left")
    return enriched.select(
        "author_id", author.alias("author"), "works", "full_name", "namesakes"
    )


def _name_block_id(author: str) -> Column:
    """Extract the block id that uniquely identifies the author's short name."""
    return F.shiftright(author, _NAME_BLOCK_SHIFT).alias("name")


def _encode_feature(kind: str, number: Column) -> Column:
    return (number * len(_FEATURE_TYPES) + _FEATURE_TYPES.index(kind)).alias("trait")


def _decode_feature_type(column: str) -> Column:
    return F.get(
        F.lit(list(_FEATURE_TYPES)), (F.col(column) % len(_FEATURE_TYPES)).cast("int")
    )


def _find_shared_features(
    tables: Snapshot, links: DataFrame, author_index: DataFrame, num_authors: int
) -> DataFrame:
    """Return author features shared within a name block, with in-block count (``bearers``) and global ``rarity``."""

    def encode_column(df: DataFrame, kind: str, column: str) -> DataFrame:
        wrapped = df.withColumn(column, F.struct(column))
        codes = (
            wrapped.select(column)
            .distinct()
            .select(column, _encode_feature(kind, F.monotonically_increasing_id()))
        )
        return wrapped.join(materialize(codes), column).drop(column)

    count_in_block = F.count("*").over(Window.partitionBy("name", "trait"))
    topics = salted_join(
        links,
        encode_column(tables["bridge_work_concepts"], "topic", "concept_id"),
        "work_id",
    )
    affiliations = (
        tables["dim_authors"]
        .select("author_id", "institution_id")
        .dropna(subset="institution_id")
    )
    institutions = encode_column(affiliations, "institution", "institution_id").join(
        author_index, "author_id", "left"
    )
    combined = union_all(
        df.select("author", _name_block_id("author"), "trait")
        for df in (topics, institutions)
    )
    features = materialize(
        combined.repartition("name", "trait")
        .distinct()
        .withColumn("bearers", count_in_block)
        .drop("name")
    )
    global_counts = features.groupBy("trait").agg(F.count("*").alias("holders"))

    coauthors = aggregate_pair_weights(
        *build_cooccurrence_tiles(links, "author", "work_id"), F.lit(1)
    ).select(
        F.col("b").alias("author"),
        _encode_feature("coauthor", F.col("a")),
        F.count("*")
        .over(Window.partitionBy("a", _name_block_id("b")))
        .alias("bearers"),
        F.count("*").over(Window.partitionBy("a")).alias("holders"),
    )
    shared = union_all(
        [lookup_join(features, global_counts, "trait"), coauthors]
    ).filter("bearers > 1")
    return shared.select(
        "author",
        "trait",
        "bearers",
        F.log(num_authors / F.col("holders")).alias("rarity"),
    )


def _pair_on_one_feature(features: DataFrame) -> DataFrame:
    """Return pairs ``a < b`` in a name block that share a feature, with the maximum ``rarity`` per ``kind``."""
    blocking_key = ["name", "trait", "rarity"]
    left, right = (
        features.select(
            F.col("author").alias(side), _name_block_id("author"), "trait", "rarity"
        )
        for side in "ab"
    )
    pairs = left.join(right, blocking_key).filter("a < b")
    return pairs.groupBy("a", "b", _decode_feature_type("trait").alias("kind")).agg(
        F.max("rarity").alias("rarity")
    )


def _pair_on_two_features(
    features: DataFrame, authors: DataFrame, min_score: float
) -> DataFrame:
    """Return pairs ``a < b`` in a name block that could reach ``min_score`` on ``features`` alone.

    The score sums one feature per type. Pairs are blocked on the two rarest, and a third adds no more than either.
    """
    anchors = features.filter(_decode_feature_type("trait") != "topic").selectExpr(
        "author", "trait AS other", "rarity AS other_rarity"
    )
    feature_pairs = anchors.join(authors.select("author", "namesakes"), "author").join(
        features, "author"
    )
    max_score = (
        F.col("rarity")
        + F.col("other_rarity")
        + F.least("rarity", "other_rarity")
        - F.log("namesakes")
    )
    viable = feature_pairs.filter(
        (_decode_feature_type("other") < _decode_feature_type("trait"))
        & (max_score >= min_score - 10**-_SCORE_DIGITS)
    )
    blocks = materialize(
        viable.select(
            "author",
            F.struct(_name_block_id("author"), "other", "trait").alias("block"),
        )
    )
    return find_overlapping_pairs(blocks, "author", "block", min_shared=1)


def _filter_compatible_pairs(pairs: DataFrame, authors: DataFrame) -> DataFrame:
    """Keep ``pairs`` with compatible names and add their ids, the preferred one (full name, more works) second."""
    priority = F.struct(
        F.isnotnull("full_name").alias("in_full"),
        "works",
        "author_id",
        "full_name",
        "namesakes",
    )
    block_members = authors.filter("namesakes > 1")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            block_members.select(
                F.col("author").alias(side), priority.alias(f"standing_{side}")
            ),
            side,
        )
    secondary = F.least("standing_a", "standing_b")
    primary = F.greatest("standing_a", "standing_b")
    compatible = pairs.filter(
        ~secondary["in_full"] | (secondary["full_name"] == primary["full_name"])
    )
    match_columns = (
        secondary["author_id"],
        primary["author_id"],
        primary["full_name"],
        primary["namesakes"],
    )
    return compatible.select("a", "b", *match_columns).toDF(
        "a", "b", *_PAIR_KEY, "matched_name", "namesakes"
    )


def _score_candidates(
    candidates: DataFrame, selective_pairs: DataFrame, features: DataFrame
) -> DataFrame:
    """Score candidates that share at least two feature types, using the rarest shared feature of each type.

    Shared features come from ``selective_pairs``, plus any of the remaining ``features`` that both authors have.
    """
    overlap = common_elements(candidates.select("a", "b"), features, "author", "trait")
    shared = lookup_join(
        overlap, features.select("trait", "rarity").distinct(), "trait"
    ).withColumn("kind", _decode_feature_type("trait"))
    max_rarity_aggs = (
        F.max(F.when(F.col("kind") == kind, F.col("rarity"))).alias(kind)
        for kind in _FEATURE_TYPES
    )
    pair_rarities = (
        union_all([selective_pairs, shared]).groupBy("a", "b").agg(*max_rarity_aggs)
    )
    shared_types = F.array_compact(
        F.array(*(F.when(F.isnotnull(kind), F.lit(kind)) for kind in _FEATURE_TYPES))
    )
    return (
        pair_rarities.filter(F.array_size(shared_types) > 1)
        .join(candidates, ["a", "b"])
        .select(
            *_PAIR_KEY,
            "matched_name",
            F.array_join(shared_types, "+").alias("evidence"),
            F.round(
                sum(map(F.zeroifnull, _FEATURE_TYPES)) - F.log("namesakes"),
                _SCORE_DIGITS,
            ).alias("score"),
        )
    )


def _select_best_matches(scored: DataFrame) -> DataFrame:
    """Keep the best unambiguous match per id, so that an abbreviated name never links two different people."""
    best_match = F.max(F.struct("score", "matched_author_id", "evidence")).alias("best")
    is_unambiguous = (
        F.min("matched_name").eqNullSafe(F.max("matched_name")).alias("unambiguous")
    )
    matches = (
        scored.groupBy("author_id")
        .agg(best_match, is_unambiguous)
        .filter("unambiguous")
    )
    return matches.select(
        "author_id", "best.matched_author_id", "best.evidence", "best.score"
    )
