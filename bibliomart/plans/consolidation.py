"""Deduplicate works that are stored under multiple IDs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.graph.components import connected_components
from bibliomart.operators.joins import with_counts
from bibliomart.quality.stored import find_duplicate_work_pairs
from bibliomart.schemas import BRIDGES, FACT_WORKS, WAREHOUSE_TABLES, TableSpec
from bibliomart.scratch import materialize, temporary_tables
from bibliomart.session import run_concurrently
from bibliomart.sources.store import Snapshot, TableStore
from bibliomart.sources.tables import Source, open_tables, create_working_copy

MERGED_WORKS = TableSpec(
    "merged_works", {"work_id": "string", "survivor_id": "string"}, key=("work_id",)
)


def merge_duplicate_groups(store: TableStore) -> Snapshot:
    """Merge each group of works connected by matching titles and shared authors into its lowest ID, in one commit.

    The survivor keeps its own row and inherits the links of its duplicates, which are recorded in ``merged_works``.
    Every bridge table is deduplicated. Citations between different works in the same group are dropped.
    """
    draft = store.begin()
    draft.create([MERGED_WORKS])
    base = draft.base
    with temporary_tables():
        pairs_df = materialize(find_duplicate_work_pairs(base))
        components_df = connected_components(
            pairs_df, pairs_df.select(F.explode(F.array(*pairs_df.columns))).distinct()
        )
        id_mapping_df = components_df.filter(F.col("node") != F.col("component")).drop(
            "size"
        )
        id_mapping_df = draft.append(
            MERGED_WORKS, id_mapping_df.toDF(*MERGED_WORKS.columns)
        )
        run_concurrently(
            store.spark,
            lambda: draft.remove(
                FACT_WORKS,
                base.matching(FACT_WORKS.name, id_mapping_df.select("work_id")),
            ),
            *(
                partial(
                    draft.put,
                    bridge.name,
                    _remap_links(base[bridge.name], bridge, id_mapping_df),
                )
                for bridge in BRIDGES
            ),
        )
    return draft.publish()


def merge_duplicate_works(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Merge duplicates in a copy of the warehouse and return each remaining work's group size and link counts."""
    snapshot = merge_duplicate_groups(
        create_working_copy(
            spark, open_tables(spark, source), WAREHOUSE_TABLES, destination
        )
    )
    citations_df = snapshot["bridge_work_citations"]
    link_dfs = {
        "merged_works": snapshot[MERGED_WORKS.name].select(
            F.col("survivor_id").alias("work_id")
        ),
        "author_links": snapshot["bridge_work_authors"],
        "concept_links": snapshot["bridge_work_concepts"],
        "reference_count": citations_df.select(
            F.col("citing_work_id").alias("work_id")
        ),
        "inbound_count": citations_df.select(F.col("cited_work_id").alias("work_id")),
    }
    counts_df = with_counts(
        snapshot[FACT_WORKS.name].select("work_id"), link_dfs, "work_id"
    )
    return counts_df.withColumn("merged_works", F.col("merged_works") + 1)


def _remap_links(
    links_df: DataFrame, bridge: TableSpec, id_mapping_df: DataFrame
) -> DataFrame:
    fk_cols = [
        column for column, parent in bridge.references.items() if parent is FACT_WORKS
    ]
    for fk_col in fk_cols:
        links_df = links_df.join(
            id_mapping_df.toDF(fk_col, f"new_{fk_col}"), fk_col, "left"
        )
    remapped_cols = {fk_col: F.coalesce(f"new_{fk_col}", fk_col) for fk_col in fk_cols}
    first_col, last_col = fk_cols[0], fk_cols[-1]
    is_intra_group = (remapped_cols[first_col] == remapped_cols[last_col]) & (
        F.col(first_col) != F.col(last_col)
    )
    return (
        links_df.filter(~is_intra_group)
        .withColumns(remapped_cols)
        .select(*bridge.columns)
        .distinct()
    )
