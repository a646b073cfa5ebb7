"""Fault injection on real data and storage to verify that an interrupted load neither loses nor duplicates rows."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.overview import row_counts
from bibliomart.operators.frames import union_all
from bibliomart.operators.numbering import get_nth_row
from bibliomart.plans.load import load
from bibliomart.schemas import WAREHOUSE_TABLES
from bibliomart.sources.store import TableStore
from bibliomart.sources.tables import Source, open_tables, create_working_copy

log = logging.getLogger(__name__)


class StorageOutage(OSError):
    """A simulated storage failure."""


class FailingStore(TableStore):
    """A store whose warehouse table writes raise ``StorageOutage`` after the first ``good_writes``."""

    def __init__(self, spark: SparkSession, location: str, good_writes: int):
        super().__init__(spark, location)
        self._writes_left = count(good_writes, -1)

    def write_folder(self, name: str, rows: DataFrame) -> str:
        if (
            any(spec.name == name for spec in WAREHOUSE_TABLES)
            and next(self._writes_left) <= 0
        ):
            raise StorageOutage(f"cannot write {name}")
        return super().write_folder(name, rows)


def resume_failed_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load ``raw_works`` into a copy of the warehouse in four stages and return the committed row counts after each.

    Stage 1 loads the first half of the pages. Stage 2 receives all pages but fails between two table writes.
    Stage 3 resumes from persisted state alone, and stage 4 replays the full input to check idempotency.
    """
    tables = open_tables(spark, source)
    raw_works = tables["raw_works"]
    location = create_working_copy(
        spark, tables, WAREHOUSE_TABLES, destination
    ).location
    stages = [
        (TableStore(spark, location), _take_first_half_of_pages(raw_works)),
        (FailingStore(spark, location, good_writes=2), raw_works),
        (TableStore(spark, location), raw_works),
        (TableStore(spark, location), raw_works),
    ]
    stage_counts = []
    for stage_no, (store, incoming) in enumerate(stages, start=1):
        try:
            load(store, incoming)
        except StorageOutage as exc:
            log.warning("stage %d failed as planned: %s", stage_no, exc)
        counts = row_counts(open_tables(spark, location))
        stage_counts.append(counts.select(F.lit(stage_no).alias("stage_no"), "*"))
    return union_all(stage_counts)


def _take_first_half_of_pages(raw_works: DataFrame) -> DataFrame:
    pages = raw_works.select("batch_id").distinct()
    midpoint = (pages.count() + 1) // 2
    return (
        raw_works.filter(F.col("batch_id") <= get_nth_row(pages, midpoint).batch_id)
        if midpoint
        else raw_works
    )
