"""Influence metrics on the citation graph: PageRank, citation generations and approximate reach."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.relations import (
    get_citation_edges,
    build_indexed_citation_graph,
)
from bibliomart.analytics.works import top_cited_works
from bibliomart.graph.messages import PinnedGraph, pinned
from bibliomart.operators.frames import create_literal_df, union_all
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics
from bibliomart.sources.tables import Source, open_tables

# Each search origin uses one bit of a signed 64-bit bitmask.
MAX_ORIGINS = 63

# Compact the visited frontiers above this count so the query plan stays small in a deep search.
_MAX_PARTS = 6


def citation_pagerank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each work's PageRank, weighting a citation by the citing work's score. Scores average 1.

    A score is a ``base_score`` common to all works plus the damped ``inflow`` from citing works. Because
    scores sum to the number of works, the base score is derived from the total inflow, which is collected
    as an observed metric while each iteration is materialized.
    """
    works, citations = build_indexed_citation_graph(open_tables(spark, source))
    with pinned(materialize(citations).toDF("node", "neighbour")) as graph:
        initial_state = works.select("node", F.lit(0.0).alias("inflow")).join(
            graph.degrees, "node", "left"
        )
        state, initial_metrics = materialize_with_metrics(
            initial_state, works=F.count("*")
        )
        base_score = 1.0
        for _ in range(iterations if initial_metrics["works"] else 0):
            contribution = (base_score + damping * F.col("inflow")) / F.col("degree")
            messages = graph.send(
                state.dropna(subset="degree").select(
                    "node", contribution.alias("inflow")
                )
            )
            totals = (
                union_all([state.withColumn("inflow", F.lit(0.0)), messages])
                .groupBy("node")
                .agg(F.sum("inflow").alias("inflow"), F.max("degree").alias("degree"))
            )
            previous, (state, metrics) = state, materialize_with_metrics(
                totals, inflow=F.sum("inflow")
            )
            base_score = 1 - damping * metrics["inflow"] / initial_metrics["works"]
            drop_materialized(previous)
    return state.join(works, "node").select(
        "work_id", (base_score + damping * F.col("inflow")).alias("score")
    )


def citation_generations(
    spark: SparkSession, source: Source, origins: int = 10
) -> DataFrame:
    """Return every work that transitively cites one of the most cited works, with its shortest path length.

    Runs a multi-source breadth-first search. Each work tracks the origins that have reached it in a bitmask,
    so an edge is traversed once per generation rather than once per origin.
    """
    if origins > MAX_ORIGINS:
        raise ValueError(f"one trace follows at most {MAX_ORIGINS} origins")
    tables = open_tables(spark, source)
    origin_ids = [
        row.work_id
        for row in top_cited_works(spark, tables, origins).select("work_id").collect()
    ]
    bitmasks = create_literal_df(
        spark,
        [(work_id, 1 << bit) for bit, work_id in enumerate(origin_ids)],
        "work_id string, origins bigint",
    )
    works, citations = build_indexed_citation_graph(tables)
    with pinned(materialize(citations).toDF("neighbour", "node")) as graph:
        visited = _search(
            graph, materialize(works.join(bitmasks, "work_id").drop("work_id"))
        )
    exploded_origins = F.posexplode(F.lit(origin_ids).cast("array<string>")).alias(
        "bit", "origin_id"
    )
    descendants = (
        visited.join(works, "node")
        .select("*", exploded_origins)
        .filter(F.getbit("origins", "bit") == 1)
    )
    return descendants.select("origin_id", "work_id", "generation")


def approx_citation_reach(
    spark: SparkSession, source: Source, steps: int = 3, precision: int = 9
) -> DataFrame:
    """Estimate how many other works reach each work within ``steps`` citation hops.

    HyperLogLog sketches of ``2^precision`` registers are merged along the edges (Boldi, Rosa and Vigna,
    2011), so paths are never enumerated. The default precision has a standard error of about 5%.
    """
    tables = open_tables(spark, source)
    edges = materialize(get_citation_edges(tables)).toDF("citer", "work_id")
    # Add each work to its own sketch and subtract it at the end, so a cycle cannot make it count itself.
    members = edges.select(
        "work_id", F.explode(F.array("citer", "work_id")).alias("member")
    )
    direct_sketches = materialize(
        members.groupBy("work_id").agg(
            F.hll_sketch_agg("member", precision).alias("sketch"),
            F.count_if(F.col("member") != F.col("work_id")).alias("direct_citers"),
        )
    )
    sketches = direct_sketches
    for _ in range(steps - 1):
        citer_sketches = lookup_join(
            edges, sketches.select(F.col("work_id").alias("citer"), "sketch"), "citer"
        )
        sketches = (
            union_all([direct_sketches, citer_sketches])
            .groupBy("work_id")
            .agg(
                F.hll_union_agg("sketch").alias("sketch"),
                F.max("direct_citers").alias("direct_citers"),
            )
        )
    reach = F.greatest(F.hll_sketch_estimate("sketch") - 1, "direct_citers")
    estimates = sketches.select("work_id", "direct_citers", reach.alias("reach"))
    return (
        tables["fact_works"]
        .select("work_id")
        .join(estimates, "work_id", "left")
        .fillna(0)
    )


def _search(graph: PinnedGraph, start_nodes: DataFrame) -> DataFrame:
    """Run a multi-source BFS, returning the bitmask of ``origins`` that first reach each ``node`` per ``generation``."""
    frontier = start_nodes.withColumn("generation", F.lit(0))
    visited = [frontier]
    for generation in count(1):
        messages = graph.send(
            frontier.select("node", F.col("origins").alias("offered"))
        )
        new_origins = F.expr("bit_or(offered) & ~coalesce(bit_or(origins), 0)")
        reached = (
            union_all([messages, *visited])
            .groupBy("node")
            .agg(new_origins.alias("origins"))
        )
        frontier, metrics = materialize_with_metrics(
            reached.filter(F.col("origins") != 0).withColumn(
                "generation", F.lit(generation)
            ),
            nodes=F.count("*"),
        )
        if not metrics["nodes"]:
            break
        visited.append(frontier)
        if len(visited) > _MAX_PARTS:
            previous = visited[:-1]
            visited = [materialize(union_all(visited[:-1]).hint("rebalance")), frontier]
            drop_materialized(*previous)
    return union_all(visited)
