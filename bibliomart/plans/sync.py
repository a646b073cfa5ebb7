"""Sync the catalog to the warehouse in one job, alternating between harvesting and loading until a target is met."""

import logging
from dataclasses import replace
from itertools import count
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.plans.intake import LoadOptions
from bibliomart.plans.load import load
from bibliomart.schemas import TARGET_WORKS, WORK_PAGES
from bibliomart.sources.harvest import Harvester
from bibliomart.sources.landing import landed_so_far
from bibliomart.sources.service import SUCCESS_OUTCOMES
from bibliomart.sources.store import TableStore
from bibliomart.staging.records import Position

log = logging.getLogger(__name__)

# Upper bound on the records an iteration expects to fetch per missing work.
MAX_RECORDS_PER_NEW_WORK = 1024


class LandingMismatchError(ValueError):
    """Raised when a landing folder would reuse page numbers that the warehouse has already loaded."""


class SyncResult(NamedTuple):
    """Metrics for one run. ``failed_slices`` ended early; the next run retries them unless their cursors loop."""

    pages_fetched: int
    failed_slices: int
    records_consumed: int
    records_loaded: int
    works_after: int
    target_met: bool


def sync(
    store: TableStore,
    harvester: Harvester,
    slices: DataFrame,
    options: LoadOptions | None = None,
) -> SyncResult:
    """Fetch and load ``slices`` until the warehouse reaches the target work count or the slices are exhausted.

    Pages landed by an earlier run are loaded first, and nothing is fetched once the target is met. The first
    iteration requests about one record per missing work. Duplicate and rejected records add no new works, so
    each later iteration doubles that ratio. The policy's ``max_pages`` limit applies to each iteration.
    """
    options = options or LoadOptions()
    if options.target is None:
        options = replace(options, target=TARGET_WORKS)
    _validate_page_numbering(store, harvester.landing, options.harvest)
    pending_slices = slices
    pending_count = harvester.unfinished(slices).count()
    pages_fetched = failed_slices = consumed = loaded = 0
    for iteration in count():
        result = load(
            store, landed_so_far(store.spark, harvester.landing, WORK_PAGES), options
        )
        # The first iteration has verified the previously loaded pages, and all later pages come from this run.
        options = replace(options, trust_page_numbers=True)
        consumed = consumed + result.records_consumed
        loaded = loaded + result.records_loaded
        work_count = result.snapshot["fact_works"].count()
        log.info(
            "%d of %d works stored, %d slices to go",
            work_count,
            options.target,
            pending_count,
        )
        if work_count >= options.target or not pending_count:
            break

        records_to_fetch = (options.target - work_count) * min(
            2**iteration, MAX_RECORDS_PER_NEW_WORK
        )
        fetch_results = _with_page_limit(
            harvester, records_to_fetch / pending_count
        ).fetch(pending_slices)
        outcome = F.col("outcome")
        pending_slices = fetch_results.filter(outcome == "paused")
        pending_count, new_failures, new_pages = fetch_results.agg(
            F.count_if(outcome == "paused"),
            F.count_if(~outcome.isin(*SUCCESS_OUTCOMES)),
            F.sum("pages"),
        ).first()
        pages_fetched = pages_fetched + new_pages
        failed_slices = failed_slices + new_failures
    return SyncResult(
        pages_fetched,
        failed_slices,
        consumed,
        loaded,
        work_count,
        work_count >= options.target,
    )


def _validate_page_numbering(store: TableStore, landing: str, harvest: str) -> None:
    """Raise if new pages would reuse loaded page numbers, since they would be skipped as redeliveries."""
    if position := store.snapshot().progress.get(harvest):
        last_page = Position(*position).batch_id
        if (
            landed_so_far(store.spark, landing, WORK_PAGES)
            .filter(F.col("batch_id") >= last_page)
            .isEmpty()
        ):
            raise LandingMismatchError(
                f"{landing} lacks page {last_page} of the harvest {harvest!r}; name a new harvest"
            )


def _with_page_limit(harvester: Harvester, records_per_slice: float) -> Harvester:
    policy = harvester.policy
    page_limit = ceil(records_per_slice / policy.page_size)
    return replace(
        harvester,
        policy=replace(
            policy, max_pages=min(page_limit, policy.max_pages or page_limit)
        ),
    )
