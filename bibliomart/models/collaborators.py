"""Co-author recommendations based on the co-authorship graph."""

from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import authorships
from bibliomart.models.evaluation import publish_predictions
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join, matching
from bibliomart.operators.numbering import with_row_number
from bibliomart.operators.overlap import (
    build_cooccurrence_tiles,
    explode_pairs,
    aggregate_pair_weights,
)
from bibliomart.scratch import materialize, materialize_with_metrics, temporary_tables
from bibliomart.sources.tables import Source, open_tables

_PAIR_KEY = ["author_id", "candidate_id"]


def recommend_collaborators(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    last_year: int = 2020,
    limit: int = 10,
) -> DataFrame:
    """Recommend up to ``limit`` new co-authors for each author, training on works up to ``last_year``.

    A work adds ``1 / (authors - 1)`` to the edge weight between each pair of its authors. A candidate is scored by
    the best two-hop path: the author's edge weight to a co-author, times the candidate's share of that co-author's
    total edge weight. This down-weights hubs without sampling. Later works are used only to measure recall.
    """
    with temporary_tables():
        links = materialize(authorships(open_tables(spark, source), "publication_year"))
        author_index = _index_authors(links)
        is_past = (F.col("publication_year") <= last_year).alias("is_past")
        indexed_links = materialize(
            links.join(author_index, "author_id").select("work_id", "author", is_past)
        )
        train_links = indexed_links.filter("is_past")
        works = with_row_number(
            train_links.groupBy("work_id").count(), ["count", "work_id"], "work"
        ).drop("count")
        train_tiles, num_train_pairs = build_cooccurrence_tiles(
            train_links.join(works, "work_id"), "author", "work_id", "work"
        )
        connected_authors = train_tiles.filter("spread > 1").select(
            F.explode("owners").alias("author")
        )
        test_links = materialize(
            matching(indexed_links.filter("NOT is_past"), connected_authors, "author")
        )
        test_tiles, num_test_pairs = build_cooccurrence_tiles(
            test_links, "author", "work_id"
        )
        past_work_counts = aggregate_pair_weights(
            union_all([train_tiles, test_tiles]),
            num_train_pairs + num_test_pairs,
            F.isnotnull("work").cast("int"),
        )
        new_coauthors = (
            past_work_counts.filter("weight = 0").select("a", "b").toDF(*_PAIR_KEY)
        )

        top_k = materialize(
            _top_k_candidates(train_tiles, num_train_pairs, limit).select(
                "a", "b", "place"
            )
        )
        recommendations = top_k.join(author_index.toDF("candidate_id", "b"), "b").join(
            author_index.toDF("author_id", "a"), "a"
        )
        recall = mean_recall(top_k.toDF(*_PAIR_KEY, "place"), new_coauthors)
        return publish_predictions(
            "collaborators",
            recommendations.select("author_id", "place", "candidate_id"),
            lambda _: recall,
            destination,
        )


def build_coauthor_edges(tiles: DataFrame, num_pairs: int) -> DataFrame:
    """Build weighted edges from each author ``a`` to each co-author ``b``, given ``build_cooccurrence_tiles`` output.

    The ``work`` index increases with a work's author count. Each edge keeps the highest index among its works.
    """
    edges = aggregate_pair_weights(
        tiles.filter("spread > 1"), num_pairs, 1 / (F.col("spread") - 1), "work"
    )
    # Round so that equal weights compare equal regardless of floating-point summation order.
    return edges.withColumn("weight", F.round("weight", 12))


def mean_recall(recommendations: DataFrame, new_coauthors: DataFrame) -> DataFrame:
    """Compute the fraction of each author's ``new_coauthors`` that were recommended, averaged over authors."""
    by_author = new_coauthors.join(recommendations, _PAIR_KEY, "left").groupBy(
        "author_id"
    )
    recalls = by_author.agg((F.count("place") / F.count("*")).alias("recall"))
    return recalls.agg(
        F.count("*").alias("authors_with_new_partners"),
        F.avg("recall").alias("mean_recall"),
    )


def _index_authors(links: DataFrame) -> DataFrame:
    """Map each ``author_id`` to an integer ``author`` that preserves sort order and is much cheaper to shuffle."""
    indexed = with_row_number(
        links.select("author_id").distinct(), ["author_id"], "author"
    )
    return indexed.withColumn("author", F.col("author").cast("int"))


def _top_k_candidates(tiles: DataFrame, num_pairs: int, limit: int) -> DataFrame:
    """Return the exact top ``limit`` new co-authors ``b`` per author ``a``, without pairing all neighbours of a hub.

    Each author's edges are ranked into tiers that double in size. The heaviest edges of their closest co-authors set
    a score threshold. Other tiers are expanded only if they can still reach it, and never past rank
    ``degree + limit``: at most ``degree`` of a co-author's neighbours are already known to the author, so by that rank
    this co-author alone has yielded ``limit`` better candidates. Two edges from the same work never lead to a new
    co-author, so those paths are pruned to avoid cubic cost on works with many authors.
    """
    author_window = Window.partitionBy("a")
    ranked = build_coauthor_edges(tiles, num_pairs).withColumns(
        {
            "rank": F.row_number().over(author_window.orderBy(F.desc("weight"), "b")),
            "degree": F.count("*").over(author_window),
            "strength": F.round(F.sum("weight").over(author_window), 6),
        }
    )
    tier = F.ceil(F.log2(F.ceil(F.col("rank") / max(limit, 1))))
    edges, metrics = materialize_with_metrics(
        ranked.withColumn("tier", tier), closest=F.count_if(F.col("tier") == 0)
    )
    second_hops = edges.selectExpr(
        "a AS via", "tier", "b", "weight", "strength", "rank", "work"
    )
    first_hops = edges.selectExpr(
        "a",
        "b AS via",
        "weight AS tie",
        "rank AS own_rank",
        "work AS own_work",
        f"degree + {limit} AS depth",
    ).withColumn("is_close", F.col("own_rank") <= limit)
    is_different_work = ~F.col("own_work").eqNullSafe(F.col("work"))
    score = (F.col("tie") / F.col("strength") * F.col("weight")).alias("score")
    existing_coauthors = tiles.select(
        F.explode("owners").alias("a"), "fellows", F.lit(inf).alias("score")
    )

    def select_top_k(scored: DataFrame) -> DataFrame:
        adjacency_lists = union_all(
            [
                existing_coauthors,
                scored.select("a", F.array("b").alias("fellows"), "score"),
            ]
        )
        pairs = explode_pairs(adjacency_lists, num_pairs + limit * metrics["closest"])
        candidates = (
            pairs.groupBy("a", "b")
            .agg(F.max("score").alias("score"))
            .filter(F.col("score") < inf)
        )
        rank = F.row_number().over(author_window.orderBy(F.desc("score"), "b"))
        return candidates.withColumn("place", rank).filter(F.col("place") <= limit)

    seed_paths = (
        first_hops.filter(F.col("own_rank") <= limit**2)
        .drop("own_rank")
        .join(second_hops.filter("tier = 0"), "via")
    )
    seed_top_k = materialize(
        select_top_k(
            seed_paths.filter("is_close OR rank = 1")
            .filter(is_different_work)
            .select("a", "b", score)
        )
    )
    thresholds = seed_top_k.filter(F.col("place") == limit).select(
        "a", F.col("score").alias("bar")
    )
    # The weight of the first hop is an upper bound on a path's score.
    viable_hops = (
        first_hops.join(thresholds, "a", "left").fillna(0, ["bar"]).filter("tie >= bar")
    )
    single_work = F.when(F.min("work") == F.max("work"), F.min("work")).alias("work")
    tiers = second_hops.groupBy("via", "tier", "strength")
    tier_bounds = tiers.agg(
        F.max("weight").alias("weight"), F.min("rank").alias("rank"), single_work
    )
    is_viable = (
        is_different_work & (score >= F.col("bar")) & (F.col("rank") <= F.col("depth"))
    )
    viable_tiers = lookup_join(viable_hops, tier_bounds, "via").filter(
        is_viable & ~(F.col("is_close") & (F.col("tier") == 0))
    )
    extra_paths = (
        viable_tiers.drop("strength", "weight", "rank", "work")
        .join(second_hops, ["via", "tier"])
        .filter(is_viable)
    )
    return select_top_k(
        union_all([seed_top_k.drop("place"), extra_paths.select("a", "b", score)])
    )
