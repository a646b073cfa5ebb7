"""Filter warehouse tables to the rows referenced by a batch of records.

The merges and their validation share this subset, so a load scans each stored table once and all
downstream work scales with the size of the batch.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.joins import key_table
from bibliomart.schemas import (
    BRIDGES,
    DIM_AUTHORS,
    DIM_CONCEPTS,
    DIM_INSTITUTIONS,
    FACT_WORKS,
)
from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot

# Entry in a commit's progress metadata that holds the highest author surrogate key assigned so far.
LAST_AUTHOR_KEY = "last author key"

# Table name -> (join key, SQL expression for the array of key values in a cleaned record).
_LOOKUP_KEYS = {
    DIM_INSTITUTIONS.name: ("institution_id", "authors.institution.institution_id"),
    DIM_AUTHORS.name: ("author_id", "authors.author_id"),
    DIM_CONCEPTS.name: ("concept_id", "concepts.concept_id"),
    FACT_WORKS.name: (
        "work_id",
        "array_append(coalesce(cited_work_ids, array()), work_id)",
    ),
    **{bridge.name: (bridge.key[0], "array(work_id)") for bridge in BRIDGES},
}


class StoredSubset:
    """Lazy view of ``base``: ``subset[name]`` returns the rows referenced by ``records``, with their file locations."""

    def __init__(self, base: Snapshot, records: DataFrame):
        self._base, self._records = base, records
        self._known: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._once(name, lambda: self._narrowed(name))

    def last_author_key(self) -> int:
        """Return the highest assigned author key, scanning the table only if no load has recorded it."""
        if (
            LAST_AUTHOR_KEY in self._base.progress
            or not self._base.tables[DIM_AUTHORS.name].folders
        ):
            return self._base.progress.get(LAST_AUTHOR_KEY, 0)
        return self._base[DIM_AUTHORS.name].agg(F.max("author_key")).first()[0] or 0

    def _narrowed(self, name: str) -> DataFrame:
        table_df, (join_key, keys_expr) = self._base.located(name), _LOOKUP_KEYS[name]
        if not self._base.tables[name].folders:
            return table_df
        keys_df = self._once(
            keys_expr,
            lambda: key_table(self._records.selectExpr(f"explode_outer({keys_expr})"))[
                0
            ],
        )
        return materialize(table_df.join(keys_df.toDF(join_key), join_key, "left_semi"))

    def _once(self, cache_key: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Memoize ``compute`` under a per-key lock, since concurrent merges share tables and join keys."""
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._known:
                self._known[cache_key] = compute()
            return self._known[cache_key]


StoredTables = Snapshot | StoredSubset
