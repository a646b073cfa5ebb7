"""Harvest slices of the catalog in parallel.

Cursor pagination is sequential, so a slice is the unit of parallelism. Split the catalog into small
slices, for instance by publication day, so that the cluster can fetch them concurrently.

A harvest runs in rounds with a page limit per slice, and each round is committed to the landing directory. Every
page is stored with its slice's resume cursor, so that directory is the only harvest state. An interruption loses
at most one round, and no failure can leave a page and its cursor out of sync. The directory is read when a harvest
starts. After that each round passes its progress to the next, so rounds do not slow down as the directory grows.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from math import inf

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bibliomart.operators.frames import union_all
from bibliomart.operators.numbering import with_row_number
from bibliomart.schemas import FETCH_ATTEMPTS, WORK_PAGES, TableSpec
from bibliomart.scratch import (
    drop_materialized,
    materialize_with_metrics,
    temporary_tables,
)
from bibliomart.sources import service as service_module
from bibliomart.sources.landing import write_to_landing, landed_so_far, landing_part
from bibliomart.sources.service import (
    FIRST_CURSOR,
    FetchPolicy,
    Service,
    paginate_slice,
)

# Pickle the service module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(service_module)

log = logging.getLogger(__name__)

PAGES_PER_ROUND = 100

HARVESTED_PAGES = TableSpec(
    WORK_PAGES.name,
    {
        **WORK_PAGES.columns,
        "page_no": "bigint",
        "records": "bigint",
        "outcome": "string",
        "resume_cursor": "string",
    },
)

_FETCH_SCHEMA = (
    f"{HARVESTED_PAGES.ddl}, backoff_seconds bigint, calls array<struct<"
    "attempt_no: int, requested_at: timestamp, http_status: int, failure: string, elapsed_ms: int>>"
)
_COUNTER_COLUMNS = ("calls", "pages", "records", "backoff_seconds")


@dataclass(frozen=True)
class Harvester:
    """Fetches pages from ``service`` into the ``landing`` directory.

    ``connections`` limits the number of concurrent requests and defaults to one per core. If a
    ``call_log`` directory is set, every request is logged there as a ``fetch_attempts`` row.
    """

    service: Service
    landing: str
    policy: FetchPolicy = field(default_factory=FetchPolicy)
    connections: int | None = None
    call_log: str | None = None
    pages_per_round: int = PAGES_PER_ROUND

    def landed(self, slices: DataFrame) -> DataFrame:
        """Summarize the landed data for each ``slice_name``.

        Returns the counts of non-empty ``pages`` and their ``records``, and the ``resume_cursor``. For a slice
        in a terminal state, the cursor is null and ``outcome`` is 'complete' or 'loop'.
        """
        return self._progress(slices).select(
            "slice_name", "outcome", "pages", "records", "resume_cursor"
        )

    def unfinished(self, slices: DataFrame) -> DataFrame:
        """Return the ``slice_name`` and ``resume_cursor`` of each slice whose last page has not landed yet."""
        return self.landed(slices).select("slice_name", "resume_cursor").dropna()

    def fetch(self, slices: DataFrame) -> DataFrame:
        """Fetch the unfinished ``slices``, committing one delivery per round.

        ``page_no`` is zero-based within a slice. ``batch_id`` increases by round, slice and page, with gaps.
        Returns one row per fetched slice with its ``outcome``: 'complete', 'paused', 'gave_up', 'http_error',
        'bad_body' or 'loop'. Calling again resumes every slice whose outcome is neither 'complete' nor 'loop'.
        """
        spark = slices.sparkSession
        is_paused = F.col("outcome") == "paused"
        first_batch_id = _get_next_id(spark, self.landing, WORK_PAGES, "batch_id")
        first_attempt_id = (
            _get_next_id(spark, self.call_log, FETCH_ATTEMPTS, "attempt_id")
            if self.call_log
            else 0
        )
        resume_state = self._progress(slices).select(
            "slice_name", "resume_cursor", "next_page_no", "requested"
        )
        progress = pending = _with_slice_index(
            resume_state.dropna(subset="resume_cursor")
        )
        num_tasks = self.connections or spark.sparkContext.defaultParallelism
        remaining_pages = self.policy.max_pages or inf
        call_count = 0
        while True:
            page_limit = min(self.pages_per_round, remaining_pages)
            previous_progress = progress
            with self._round(
                pending.repartition(num_tasks),
                first_batch_id,
                page_limit,
                first_attempt_id + call_count,
            ) as fetches:
                progress, metrics = materialize_with_metrics(
                    _update_slice_progress(
                        previous_progress,
                        fetches.withColumn(
                            "place",
                            F.expr(f"(batch_id - {first_batch_id}) div {page_limit}"),
                        ),
                    ),
                    paused=F.count_if(is_paused),
                    last_place=F.max(F.when(is_paused, F.col("place"))),
                    last_batch_id=F.max("last_batch_id"),
                    calls=F.sum("calls"),
                )
            drop_materialized(previous_progress)
            log.info("a round has landed; %d slices go on", metrics["paused"])
            remaining_pages = remaining_pages - page_limit
            call_count = metrics["calls"]
            if not (remaining_pages and metrics["paused"]):
                return progress.select("slice_name", "outcome", *_COUNTER_COLUMNS)
            pending = progress.where(is_paused)
            first_batch_id = metrics["last_batch_id"] + 1
            num_tasks = min(num_tasks, metrics["paused"])
            if metrics["last_place"] >= metrics["paused"]:
                pending = _with_slice_index(pending)

    def _progress(self, slices: DataFrame) -> DataFrame:
        """Return the ``landed`` summary plus the next page number and the hashes of all cursors already fetched."""
        landed_stats = (
            landed_so_far(slices.sparkSession, self.landing, HARVESTED_PAGES)
            .groupBy("slice_name")
            .agg(
                F.max_by(F.struct("resume_cursor", "outcome"), "batch_id").alias(
                    "last"
                ),
                F.count_if(F.col("records") > 0).alias("pages"),
                F.sum("records").alias("records"),
                F.count("*").alias("next_page_no"),
                F.collect_set(_cursor_digest()).alias("requested"),
            )
        )
        cursor = F.when(F.col("last").isNull(), FIRST_CURSOR).otherwise(
            F.col("last.resume_cursor")
        )
        progress = (
            slices.select("slice_name")
            .distinct()
            .join(landed_stats, "slice_name", "left")
            .fillna(0)
        )
        return progress.withColumns(
            {
                "resume_cursor": cursor,
                "outcome": F.when(cursor.isNull(), F.col("last.outcome")),
            }
        )

    @contextmanager
    def _round(
        self,
        pending: DataFrame,
        first_batch_id: int,
        page_limit: int,
        first_attempt_id: int,
    ) -> Iterator[DataFrame]:
        """Fetch up to ``page_limit`` pages per slice, yield the results, and commit the pages when the block succeeds.

        Each slice is preallocated a range of batch ids, counting from ``first_batch_id``, so response bodies
        are written once and never shuffled.
        """
        slice_states = pending.withColumn(
            "first_batch_id", first_batch_id + F.col("place") * page_limit
        )
        fetch_df = _paginate_slices(
            slice_states, self.service, replace(self.policy, max_pages=page_limit)
        )
        with landing_part(
            fetch_df, F.col("fetched_at").isNotNull(), self.landing
        ) as fetches:
            if self.call_log:
                with temporary_tables():
                    _write_call_log(fetches, self.call_log, first_attempt_id)
            yield fetches


def _with_slice_index(slices: DataFrame) -> DataFrame:
    """Add ``place``, a contiguous zero-based index of the slices in a round."""
    return with_row_number(slices, ["slice_name"], "place", after=-1)


def _paginate_slices(
    slice_states: DataFrame, service: Service, policy: FetchPolicy
) -> DataFrame:
    schema = StructType.fromDDL(_FETCH_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Convert row by row: a batch holds cursor hashes for thousands of slices, which triple in size as Python objects.
        for state in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            fetches = paginate_slice(
                service,
                state["slice_name"],
                state["resume_cursor"],
                policy,
                state["requested"] or (),
            )
            for offset, fetch in enumerate(fetches):
                page_ids = {
                    "batch_id": state["first_batch_id"] + offset,
                    "page_no": state["next_page_no"] + offset,
                }
                yield pa.RecordBatch.from_pylist([vars(fetch) | page_ids], arrow_schema)

    return slice_states.mapInArrow(fetch_slices, schema)


def _update_slice_progress(progress: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge one round's ``fetches`` into each slice's resume state, outcome and running totals."""
    updates = fetches.select(
        *(
            "slice_name",
            "place",
            "outcome",
            "resume_cursor",
            "records",
            "backoff_seconds",
        ),
        F.array_size("calls").alias("calls"),
        (F.col("records") > 0).cast("long").alias("pages"),
        (F.col("page_no") + 1).alias("next_page_no"),
        F.array(_cursor_digest()).alias("requested"),
        F.when(F.col("fetched_at").isNotNull(), F.col("batch_id")).alias(
            "last_batch_id"
        ),
    )
    updated_progress = (
        union_all([progress, updates])
        .groupBy("slice_name")
        .agg(
            *(
                F.max_by(name, "next_page_no").alias(name)
                for name in ("place", "outcome", "resume_cursor")
            ),
            *(F.max(name).alias(name) for name in ("next_page_no", "last_batch_id")),
            *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
            F.flatten(F.collect_list("requested")).alias("requested"),
        )
    )
    return updated_progress.withColumn(
        "requested", F.when(F.col("outcome") == "paused", F.col("requested"))
    )


def _cursor_digest() -> Column:
    return F.unhex(F.md5("request_cursor"))


def _write_call_log(fetches: DataFrame, call_log: str, first_attempt_id: int) -> None:
    calls = fetches.select(
        "batch_id", "slice_name", "request_cursor", F.inline("calls")
    )
    attempts = with_row_number(
        calls, ["batch_id", "attempt_no"], "attempt_id", after=first_attempt_id - 1
    )
    write_to_landing(attempts.select(*FETCH_ATTEMPTS.columns), call_log)


def _get_next_id(
    spark: SparkSession, landing: str, spec: TableSpec, id_column: str
) -> int:
    max_id = landed_so_far(spark, landing, spec).agg(F.max(id_column)).first()[0]
    return 0 if max_id is None else max_id + 1
