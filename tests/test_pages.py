"""Tests for page decoding and record validation. The malformed JSON in these tests is synthetic."""

import json

from bibliomart.quality.incoming import audit_cursor_chains
from bibliomart.schemas import WORK_FIELDS, WORK_PAGES
from bibliomart.sources.pages import decode_pages, scan_work_pages
from bibliomart.sources.tables import open_tables
from bibliomart.staging.records import project_work_fields, quarantine_works
from tests.building import authorship, body, make_df, page, record
from tests.comparing import collect_sorted_rows


def decoded(spark, bodies: list, *columns: str) -> list[tuple]:
    pages_df = make_df(
        spark,
        WORK_PAGES,
        [page(batch_id, text) for batch_id, text in enumerate(bodies)],
    )
    return [
        row[2:]
        for row in collect_sorted_rows(
            decode_pages(pages_df).select("batch_id", "seq", *columns)
        )
    ]


def test_page_is_unreadable_unless_valid_json_object_with_results_array(spark):
    valid = body([{"id": "W1"}])
    unreadable = [
        *(
            None,
            "",
            "null",
            "7",
            f"[{valid}]",
            valid[:-1],
            valid[:-2],
            valid + "}",
            valid + " x",
            valid + valid,
        ),
        *(
            "{'results': []}",
            '{"results": {}}',
            '{"results": null}',
            '{"results": [NaN]}',
            '{"Results": []}',
        ),
        *(
            '{"results": [{"id": "W1"},]}',
            '{"meta": {"x": tru}, "results": [{"id": "W1"}]}',
        ),
    ]
    assert decoded(spark, unreadable, "defect", "payload") == [
        ("unreadable_page", text) for text in unreadable
    ]


def test_decoding_tolerates_whitespace_escapes_and_unknown_fields(spark):
    bodies = [
        ' \n{"x": [1, {"results": 2}],\r\n "results" : [ {"z": {"id": 1}, "\\u0069d": "W\\u0031"} ]}\n',
        '{"meta": 5, "results": [{"id": "W0", "id": "W1"}]}',
        '{"results": [{"id": "W1", "_corrupt": "not ours"}], "bytes": "many"}',
    ]
    assert decoded(spark, bodies, "defect", "id") == [(None, "W1")] * 3


def test_malformed_record_is_isolated_with_its_payload(spark):
    valid = {"id": 12, "title": '{"quoted": "braces"}', "referenced_works": [3, None]}
    malformed = [
        None,
        7,
        [valid],
        {**valid, "cited_by_count": "3"},
        {**valid, "concepts": [{"level": 1.0}]},
    ]
    rows = decoded(
        spark,
        [body([valid, *malformed, json.dumps(valid), valid])],
        "defect",
        "id",
        "title",
        "payload",
    )
    assert [row[:3] for row in (rows[0], rows[-1])] == [
        (None, "12", valid["title"])
    ] * 2
    assert [row[:3] for row in rows[1:-1]] == [("malformed_record", None, None)] * 6
    assert [json.loads(row[3]) for row in rows[1:6]] == malformed


def test_scan_retains_malformed_input_for_inspection(spark, tables, tmp_path):
    pages = [
        page(1, body([{"id": "W1"}, 7])),
        page(2, '{"results": ['),
        page(3, body([])),
    ]
    result_df = scan_work_pages(
        spark, tables(work_pages=pages * 2), str(tmp_path / "scan")
    )
    assert [row[:4] for row in collect_sorted_rows(result_df)] == [
        (1, 0, False, "W1"),
        (1, 1, True, None),
    ]
    scanned_df = open_tables(spark, tmp_path / "scan")["scanned_records"].select(
        "defect", "payload"
    )
    assert {("malformed_record", "7"), ("unreadable_page", '{"results": [')} <= set(
        collect_sorted_rows(scanned_df)
    )


def test_projected_documents_contain_exactly_the_loaded_fields(spark, tables):
    authorships = [authorship("A1", "I1", "Ana")]
    expected = {
        "id": "W1",
        "title": 'a "b"\n𝒳',
        "authorships": authorships,
        "concepts": [{"level": 0}],
    }
    raw_work = {
        **expected,
        "abstract": "long",
        "concepts": [{"level": 0, "score": 0.5}],
    }
    ((_, item_no, document),) = collect_sorted_rows(
        project_work_fields(
            spark, tables(work_pages=[page(1, body([7, raw_work]))] * 2)
        )
    )
    assert (item_no, json.loads(document)) == (1, expected)
    assert set(expected) <= set(WORK_FIELDS)


def test_every_record_is_accepted_or_quarantined_unchanged(spark, tables, tmp_path):
    cases = [
        ("missing_id", {"id": " ", "title": None}),
        ("missing_title", {"title": "", "display_name": None, "authorships": [None]}),
        ("null_authorship", {"authorships": [{"institutions": [None]}, None]}),
        (
            "null_institution",
            {"authorships": [{"institutions": [None]}], "concepts": [None]},
        ),
        ("null_concept", {"concepts": [{"id": "C1"}, None]}),
        (
            "accepted",
            {
                "title": " ",
                "authorships": [{"institutions": [{}, None]}],
                "referenced_works": [None],
            },
        ),
        (
            "accepted",
            {
                "title": None,
                "display_name": "Fallback",
                "authorships": [{"institutions": []}],
            },
        ),
    ]
    source = tables(
        raw_works=[
            record(0, seq, "W1") | fields for seq, (_, fields) in enumerate(cases)
        ]
    )
    status_df = quarantine_works(spark, source, str(tmp_path / "split"))
    assert [row[3] for row in collect_sorted_rows(status_df)] == [
        status for status, _ in cases
    ]
    raw_df = open_tables(spark, source)["raw_works"]
    outputs = open_tables(spark, tmp_path / "split")
    assert (
        collect_sorted_rows(outputs["rejected_works"].select(*raw_df.columns))
        == collect_sorted_rows(raw_df)[:5]
    )
    assert (
        collect_sorted_rows(outputs["accepted_works"].select(*raw_df.columns))
        == collect_sorted_rows(raw_df)[5:]
    )


def test_cursor_chain_audit_distinguishes_complete_and_broken_slices(spark, tables):
    pages = [
        *(page(1, body([1], "b"), "whole"), page(2, body([], "unused"), "whole", "b")),
        *(
            page(3, body([1], "b"), "broken", "a"),
            page(4, None, "broken", "a"),
            page(4, None, "broken", "a"),
        ),
    ]
    assert collect_sorted_rows(
        audit_cursor_chains(spark, tables(work_pages=pages))
    ) == [
        ("broken", 2, 1, 1, 1, False, False),
        ("whole", 2, 0, 0, 0, True, True),
    ]
