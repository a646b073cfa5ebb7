"""Apply delete requests while preserving referential integrity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import key_table, matching
from bibliomart.plans.summaries import table_changes
from bibliomart.schemas import (
    DIM_AUTHORS,
    DIM_CONCEPTS,
    DIM_INSTITUTIONS,
    FACT_WORKS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from bibliomart.scratch import temporary_tables
from bibliomart.session import run_concurrently
from bibliomart.sources.store import Draft, Snapshot, TableStore
from bibliomart.sources.tables import Source, open_tables, create_working_copy

REFUSED_REQUESTS = "refused_requests"

# Maps each table that supports deletes to its request kind and the request column that holds the key.
_REQUEST_KINDS = {
    FACT_WORKS.name: ("work", "entity_id"),
    DIM_CONCEPTS.name: ("concept", "entity_id"),
    DIM_AUTHORS.name: ("author_version", "author_key"),
    DIM_INSTITUTIONS.name: ("institution", "entity_id"),
}


def delete_rows(store: TableStore, requests_df: DataFrame) -> Snapshot:
    """Apply all delete requests in one commit.

    Deletes of works, concepts and author versions cascade to the bridge tables. Institutions referenced by a
    remaining author version are kept, and their requests are recorded in ``refused_requests``. Only
    directories that contain a deleted row are rewritten.
    """
    draft = store.begin()
    base = draft.base

    def get_requested_keys(spec: TableSpec) -> DataFrame:
        kind, column = _REQUEST_KINDS[spec.name]
        requested_keys_df = requests_df.filter(F.col("entity_kind") == kind).select(
            F.col(column).alias(spec.key[0])
        )
        return matching(base[spec.name].select(*spec.key), requested_keys_df, spec.key)

    remaining_versions_df = base[DIM_AUTHORS.name].join(
        get_requested_keys(DIM_AUTHORS), "author_key", "left_anti"
    )
    referenced_ids_df = remaining_versions_df.select("institution_id").distinct()
    target_keys = {
        spec.name: get_requested_keys(spec)
        for spec in (FACT_WORKS, DIM_CONCEPTS, DIM_AUTHORS)
    }
    target_keys[DIM_INSTITUTIONS.name] = get_requested_keys(DIM_INSTITUTIONS).join(
        referenced_ids_df, "institution_id", "left_anti"
    )

    with temporary_tables():
        key_results = run_concurrently(
            store.spark,
            *(
                partial(key_table, keys_df, keys=F.count("*"))
                for keys_df in target_keys.values()
            )
        )
        keys_to_delete = {
            name: keys_df
            for name, (keys_df, metrics) in zip(target_keys, key_results, strict=True)
            if metrics["keys"]
        }
        run_concurrently(
            store.spark,
            *(
                partial(_delete_from_table, draft, spec, keys_to_delete)
                for spec in WAREHOUSE_TABLES
            )
        )
    remaining_institutions_df = draft.preview()[DIM_INSTITUTIONS.name].select(
        F.col("institution_id").alias("entity_id")
    )
    refused_df = requests_df.filter(F.col("entity_kind") == "institution").join(
        remaining_institutions_df, "entity_id", "left_semi"
    )
    draft.put(REFUSED_REQUESTS, refused_df.select(*requests_df.columns))
    return draft.publish()


def cascade_delete(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Apply ``delete_requests`` to a copy of the warehouse and return deletion counts per table."""
    tables = open_tables(spark, source)
    store = create_working_copy(spark, tables, WAREHOUSE_TABLES, destination)
    before = store.snapshot()
    after = delete_rows(store, tables["delete_requests"])
    refused_count = after[REFUSED_REQUESTS].select("entity_id").distinct().count()
    return table_changes(before, after).select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
        F.when(F.col("table_name") == DIM_INSTITUTIONS.name, refused_count)
        .otherwise(0)
        .cast("bigint")
        .alias("refused"),
    )


def _delete_from_table(
    draft: Draft, spec: TableSpec, doomed: dict[str, DataFrame]
) -> None:
    """Delete rows whose primary key (or foreign key, for bridge tables) matches the per-table keys in ``doomed``."""
    specs_by_column = (
        {spec.key[0]: spec} if spec.name in _REQUEST_KINDS else spec.references
    )
    table_df = draft.base.located(spec.name)
    matched_dfs = [
        table_df.join(doomed[entity_spec.name].toDF(column), column, "left_semi")
        for column, entity_spec in specs_by_column.items()
        if entity_spec.name in doomed
    ]
    if matched_dfs:
        draft.remove(spec, union_all(matched_dfs))
