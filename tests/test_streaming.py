"""Tests that streaming results match batch results regardless of input splits, ordering, duplicates or restarts."""

import random
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bibliomart.analytics.works import AS_OF_YEAR, get_recent_trends
from bibliomart.schemas import FETCH_ATTEMPTS, RAW_WORKS, TableSpec
from bibliomart.sources.landing import write_to_landing, read_landing_stream
from bibliomart.sources.store import Draft, TableStore
from bibliomart.sources.tables import open_tables
from bibliomart.staging.records import get_accepted_records
from bibliomart.streaming import sql
from bibliomart.streaming.affiliations import start_affiliation_changes
from bibliomart.streaming.citations import start_resolve_citations
from bibliomart.streaming.fetch_health import start_fetch_health
from bibliomart.streaming.trends import start_publication_trends
from tests.building import authorship, body, make_df, page, record
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.odd_corpus import generate_edge_case_corpus


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that runs a stream over batches, injecting one crash right after the second is published."""
    store = TableStore(spark, str(tmp_path / "state"))
    landing_dir = str(tmp_path / "landing")
    original_publish = Draft.publish

    def publish_and_crash(draft: Draft, *progress):
        snapshot = original_publish(draft, *progress)
        if snapshot != draft.base:
            raise RuntimeError("power cut")
        return snapshot

    def run_stream(start_query, batches, spec: TableSpec = RAW_WORKS):
        def read_stream():
            stream_df = read_landing_stream(spark, landing_dir, spec)
            return get_accepted_records(stream_df) if spec is RAW_WORKS else stream_df

        for batch_index, batch_df in enumerate(batches):
            write_to_landing(batch_df, landing_dir)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Draft, "publish", publish_and_crash)
                    start_query(read_stream(), store).awaitTermination()
            start_query(read_stream(), store).awaitTermination()
        return store.snapshot()

    return run_stream


def split_into_shuffled_batches(spark, spec: TableSpec) -> list:
    rows = generate_edge_case_corpus()[spec.name]
    random.Random(4).shuffle(rows)
    return [make_df(spark, spec, rows[offset::3]) for offset in range(3)]


def test_trends_are_independent_of_batching_and_arrival_order(spark, odd, feed):
    state = feed(
        start_publication_trends, split_into_shuffled_batches(spark, RAW_WORKS)
    )
    assert_matches_sql(
        get_recent_trends(state["yearly_totals"], AS_OF_YEAR),
        sql.STREAM_PUBLICATION_TRENDS,
        odd,
    )


def test_trends_apply_work_updates_without_python_udfs(spark, feed, plans_of):
    updates = [(5, 2020, 7), (9, 2021, 3), (1, 2019, 50)]
    records = [
        record(n, n, "W1", publication_year=year, cited_by_count=citations)
        for n, year, citations in updates
    ]
    queries = []

    def start_query(*args):
        queries.append(start_publication_trends(*args))
        return queries[-1]

    totals_df = feed(
        start_query, [make_df(spark, RAW_WORKS, [row]) for row in records]
    )["yearly_totals"]
    assert collect_sorted_rows(totals_df) == [(2019, 1, 3)]
    queries[-1].explain()
    assert not re.search("InPandas|InArrow|EvalPython", plans_of(totals_df))


def test_citations_stay_pending_until_cited_work_arrives_and_use_earliest_timestamps(
    spark, odd, feed
):
    state = feed(start_resolve_citations, split_into_shuffled_batches(spark, RAW_WORKS))
    assert_matches_sql(state["citations"], sql.STREAM_RESOLVE_CITATIONS, odd)
    assert (
        not state["pending"].isEmpty()
        and state["pending"].join(state["arrivals"], "cited_work_id").isEmpty()
    )


def test_fetch_attempts_are_deduplicated_and_grouped_by_utc_hour(
    spark, odd, feed, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    state = feed(
        start_fetch_health,
        split_into_shuffled_batches(spark, FETCH_ATTEMPTS),
        FETCH_ATTEMPTS,
    )
    assert_matches_sql(state["fetch_health"], sql.STREAM_FETCH_HEALTH, odd)


def test_affiliation_changes_are_emitted_once_and_late_pages_are_flagged(
    spark, odd, feed
):
    inputs = open_tables(spark, odd)
    raw_df = inputs["raw_works"]
    late_df = make_df(
        spark,
        RAW_WORKS,
        [record(-5, 9000, "W1", authorships=[authorship("A0", "I-late")])],
    )
    batches = [
        raw_df.where("batch_id < 1"),
        raw_df.where("batch_id < 65536"),
        raw_df.union(late_df),
    ]
    state = feed(
        partial(start_affiliation_changes, versions=inputs["dim_authors"]), batches
    )
    assert_matches_sql(
        state["affiliation_changes"], sql.STREAM_AFFILIATION_CHANGES, odd
    )
    assert collect_sorted_rows(state["seen_pages"].where("late")) == [(-5, True)]
