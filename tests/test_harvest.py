"""Tests for harvesting against an in-process stub service. No network requests are made."""

import gc
import gzip
import http.client
import json
import urllib.parse
import urllib.request
from itertools import pairwise
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from bibliomart.operators.frames import create_literal_df
from bibliomart.plans.sync import sync
from bibliomart.quality.incoming import audit_cursor_chains
from bibliomart.schemas import FETCH_ATTEMPTS, WORK_FIELDS, WORK_PAGES
from bibliomart.sources.harvest import HARVESTED_PAGES, Harvester
from bibliomart.sources.landing import write_to_landing, landed_so_far, read_landing
from bibliomart.sources.service import (
    FetchPolicy,
    HttpService,
    Request,
    Response,
    Service,
    paginate_slice,
)
from bibliomart.sources.store import TableStore
from tests.building import body, page
from tests.comparing import collect_sorted_rows


def follow(*responses: Response) -> tuple[list, list[float]]:
    response_iter, delays = iter(responses), []
    return (
        list(
            paginate_slice(
                lambda request: next(response_iter),
                "s",
                "*",
                FetchPolicy(sleep=delays.append),
            )
        ),
        delays,
    )


def catalog(cursors_by_slice: dict[str, list[str]]) -> dict:
    """Build responses keyed by (slice, cursor). Each page has one unique work and one duplicated on every page."""
    return {
        (slice_name, cursor): Response(
            200,
            body(
                [{"id": slice_name + cursor, "title": "a"}, {"id": "W", "title": "b"}],
                next_cursor,
            ),
        )
        for slice_name, cursors in cursors_by_slice.items()
        for cursor, next_cursor in pairwise([*cursors, None])
    }


def make_stub_service(responses: dict) -> Service:
    return lambda request: responses[request.slice_name, request.cursor]


def make_no_wait_policy(**limits) -> FetchPolicy:
    return FetchPolicy(max_calls=2, sleep=lambda seconds: None, **limits)


def test_retries_use_exponential_backoff_with_jitter():
    (fetch,), delays = follow(
        *map(Response, (429, 503, None, 500)), Response(200, body([1, 2]))
    )
    assert (fetch.outcome, len(fetch.calls), fetch.records, fetch.backoff_seconds) == (
        "complete",
        5,
        2,
        15,
    )
    assert [int(delay) for delay in delays] == [1, 2, 4, 8]
    assert any(delay % 1 for delay in delays)


def test_seventh_failure_aborts_slice_without_sleeping_again():
    (fetch,), delays = follow(*[Response(429)] * 7)
    assert (fetch.outcome, fetch.backoff_seconds, len(delays)) == ("gave_up", 127, 6)


@pytest.mark.parametrize(
    ("last", "outcome"),
    [
        (Response(200, body([1], None)), "complete"),
        (Response(200, body([1], "")), "complete"),
        (Response(200, body([], "more")), "complete"),
        (Response(200, '{"meta": 1, "results": [1]}'), "complete"),
        (Response(200, body([1], "*")), "loop"),
        (Response(200, body([1], "second")), "loop"),
        (Response(200, None), "bad_body"),
        (Response(200, "[]"), "bad_body"),
        (Response(200, '{"results": [NaN]}'), "bad_body"),
        (Response(404), "http_error"),
        (Response(502), "http_error"),
    ],
)
def test_pagination_reports_outcome_on_last_page(last, outcome):
    fetches, _ = follow(Response(200, body([1], "second")), last)
    assert [(fetch.request_cursor, fetch.outcome) for fetch in fetches] == [
        ("*", None),
        ("second", outcome),
    ]


def test_fetch_policy_rejects_page_size_above_limit():
    with pytest.raises(ValueError, match="page size"):
        FetchPolicy(page_size=201)


def make_response(status: int, content: bytes = b"", **headers: str) -> SimpleNamespace:
    return SimpleNamespace(status=status, headers=headers, read=lambda: content)


@pytest.fixture
def network(monkeypatch) -> SimpleNamespace:
    """Stub HTTPS to return or raise ``answers`` in order, recording ``connections`` and ``paths``."""
    stub = SimpleNamespace(answers=[], connections=[], paths=[])

    def get_response():
        if isinstance(response := stub.answers.pop(0), Exception):
            raise response
        return response

    def connect(host: str, timeout: float) -> SimpleNamespace:
        stub.connections.append((host, timeout))
        return SimpleNamespace(
            request=lambda _, path, headers: stub.paths.append(path),
            getresponse=get_response,
            close=int,
        )

    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    return stub


@pytest.mark.parametrize(
    ("headers", "encode"), [({}, bytes), ({"Content-Encoding": "gzip"}, gzip.compress)]
)
def test_http_service_requests_required_fields_with_timeout(network, headers, encode):
    network.answers = [make_response(200, encode("𝒳".encode()), **headers)]
    service = HttpService("https://catalog.example/works", "team@example.org")
    (fetch,) = paginate_slice(service, "year:2020", "*", FetchPolicy())
    query_params = dict(
        urllib.parse.parse_qsl(network.paths[0].removeprefix("/works?"))
    )
    assert fetch.body == "𝒳"
    assert query_params.pop("select").split(",") == list(WORK_FIELDS)
    assert network.connections == [("catalog.example", 30)]
    assert query_params == {
        "filter": "year:2020",
        "cursor": "*",
        "per-page": "200",
        "mailto": "team@example.org",
    }


@pytest.mark.parametrize(
    ("first", "response", "connections"),
    [
        ([make_response(429)], Response(429), 1),
        (
            [make_response(301, Location="/v2/works"), make_response(200, b"moved")],
            Response(200, "moved"),
            1,
        ),
        ([TimeoutError()], Response(None, failure="timeout"), 2),
        ([ConnectionResetError()], Response(None, failure="connection"), 2),
    ],
)
def test_http_service_reuses_connection_unless_broken(
    network, first, response, connections
):
    network.answers = [*first, make_response(200, b"next")]
    service = HttpService("https://catalog.example/works")
    request = Request("", "*", 1, 200, 30)
    assert [service(request), service(request)] == [response, Response(200, "next")]
    assert len(network.connections) == connections


def test_slices_land_in_order_and_are_resumable(spark, tables, tmp_path):
    responses = catalog({"a": ["*", "a2", "a3"], "b": ["*"], "c": ["*", "c2"]})
    landing_path = str(tmp_path / "pages")
    call_log_path = str(tmp_path / "calls")

    def run_harvest(error_responses: dict) -> list:
        harvester = Harvester(
            make_stub_service(responses | error_responses),
            landing_path,
            make_no_wait_policy(max_pages=2),
            2,
            call_log_path,
        )
        return collect_sorted_rows(
            harvester.fetch(create_literal_df(spark, "cbaa", "slice_name string"))
        )

    assert run_harvest({("c", "c2"): Response(503)}) == [
        ("a", "paused", 2, 2, 4, 0),
        ("b", "complete", 1, 1, 2, 0),
        ("c", "gave_up", 3, 1, 2, 3),
    ]
    assert run_harvest({}) == [
        ("a", "complete", 1, 1, 2, 0),
        ("c", "complete", 1, 1, 2, 0),
    ]
    assert run_harvest({}) == []

    pages_df = read_landing(spark, landing_path, WORK_PAGES)
    expected = [
        (0, "a", "*"),
        (1, "a", "a2"),
        (2, "b", "*"),
        (4, "c", "*"),
        (5, "a", "a3"),
        (7, "c", "c2"),
    ]
    assert [row[:3] for row in collect_sorted_rows(pages_df)] == expected
    audit_df = audit_cursor_chains(
        spark, tables(work_pages=pages_df.toArrow().to_pylist())
    )
    assert {row[2:] for row in collect_sorted_rows(audit_df)} == {(0, 0, 0, True, True)}
    logged_attempts = collect_sorted_rows(
        read_landing(spark, call_log_path, FETCH_ATTEMPTS).select(
            "attempt_id", "http_status"
        )
    )
    assert logged_attempts == list(enumerate([200, 200, 200, 200, 503, 503, 200, 200]))


def test_interrupted_harvest_resumes_without_refetching_completed_rounds(
    spark, tmp_path
):
    responses = catalog({"a": ["*", *"bcde"]})
    slices_df = create_literal_df(spark, "a", "slice_name string")

    def run_harvest(cursors: str) -> list:
        service = make_stub_service(
            {("a", cursor): responses["a", cursor] for cursor in cursors}
        )
        return collect_sorted_rows(
            Harvester(
                service, str(tmp_path), make_no_wait_policy(), pages_per_round=2
            ).fetch(slices_df)
        )

    with pytest.raises(Exception, match="KeyError"):
        run_harvest("*bc")
    assert run_harvest("cde") == [("a", "complete", 3, 3, 6, 0)]
    landed_pages = collect_sorted_rows(
        read_landing(spark, str(tmp_path), HARVESTED_PAGES).select(
            "batch_id", "page_no", "request_cursor"
        )
    )
    assert landed_pages == [(i, i, cursor) for i, cursor in enumerate("*bcde")]


def test_multi_round_harvest_reads_landing_directory_only_at_start(
    spark, monkeypatch, tmp_path
):
    responses = catalog({"a": ["*"], "b": ["*", *"bcdef"], "c": ["*", *"bcde"]})
    responses["c", "e"] = Response(200, body([1], "b"))
    monkeypatch.setattr(
        "bibliomart.sources.harvest.landed_so_far",
        read_spy := Mock(wraps=landed_so_far),
    )
    harvester = Harvester(
        make_stub_service(responses),
        str(tmp_path),
        make_no_wait_policy(),
        pages_per_round=2,
    )
    assert collect_sorted_rows(
        harvester.fetch(create_literal_df(spark, "abc", "slice_name string"))
    ) == [
        ("a", "complete", 1, 1, 2, 0),
        ("b", "complete", 6, 6, 12, 0),
        ("c", "loop", 5, 5, 9, 0),
    ]
    assert read_spy.call_count == 2
    landed_pages = collect_sorted_rows(
        read_landing(spark, str(tmp_path), WORK_PAGES).select("batch_id", "slice_name")
    )
    assert landed_pages == [(0, "a"), *enumerate("bbccbbccbbc", start=2)]


def test_attempt_ids_continue_across_rounds_without_rereading_call_log(
    spark, monkeypatch, tmp_path
):
    service = make_stub_service(catalog({"a": ["*", *"bcde"]}))
    call_log_path = str(tmp_path / "calls")
    monkeypatch.setattr(
        "bibliomart.sources.harvest.landed_so_far",
        read_spy := Mock(wraps=landed_so_far),
    )
    harvester = Harvester(
        service,
        str(tmp_path / "pages"),
        make_no_wait_policy(),
        call_log=call_log_path,
        pages_per_round=2,
    )
    harvester.fetch(create_literal_df(spark, "a", "slice_name string"))
    assert [call.args[1] for call in read_spy.call_args_list].count(call_log_path) == 1
    attempts_df = read_landing(spark, call_log_path, FETCH_ATTEMPTS).select(
        "attempt_id", "request_cursor"
    )
    assert collect_sorted_rows(attempts_df) == list(enumerate("*bcde"))


def test_task_deserializes_cursor_history_one_slice_at_a_time(spark, tmp_path):
    num_slices, pages_per_slice = 12, 317
    history_df = spark.range(num_slices * pages_per_slice).selectExpr(
        "id AS batch_id",
        f"string(id % {num_slices}) AS slice_name",
        "string(id) AS request_cursor",
        "'z' AS resume_cursor",
    )
    write_to_landing(history_df, str(tmp_path))

    def return_one_record_per_deserialized_slice(request: Request) -> Response:
        candidate_lists = (
            obj
            for obj in gc.get_objects()
            if type(obj) is list and len(obj) == pages_per_slice
        )
        return Response(
            200,
            json.dumps(
                {
                    "results": [
                        1
                        for candidate in candidate_lists
                        if isinstance(candidate[0], bytes)
                    ]
                }
            ),
        )

    harvester = Harvester(
        return_one_record_per_deserialized_slice,
        str(tmp_path),
        make_no_wait_policy(),
        connections=1,
    )
    assert (
        collect_sorted_rows(harvester.fetch(history_df).select("outcome", "records"))
        == [("complete", 1)] * num_slices
    )


def test_cursor_loop_across_sync_iterations_terminates_without_duplicate_pages(
    spark, tmp_path
):
    responses = catalog({"a": ["*", "b", "c"]}) | {
        ("a", "c"): Response(200, body([{"id": "W9", "title": "a"}], "*"))
    }
    harvester = Harvester(
        make_stub_service(responses),
        str(tmp_path / "pages"),
        make_no_wait_policy(max_pages=2),
    )
    slices_df = create_literal_df(spark, "a", "slice_name string")
    result = sync(TableStore(spark, str(tmp_path / "warehouse")), harvester, slices_df)
    assert (result.pages_fetched, result.failed_slices, result.works_after) == (3, 1, 4)
    assert collect_sorted_rows(harvester.landed(slices_df)) == [
        ("a", "loop", 3, 5, None)
    ]
