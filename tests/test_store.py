"""Tests for versioned tables, landing directories and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from bibliomart import scratch
from bibliomart.plans.ingest import ingest_work_pages
from bibliomart.schemas import FACT_WORKS, TableSpec
from bibliomart.session import run_concurrently
from bibliomart.sources.commits import CommitConflictError
from bibliomart.sources.landing import write_to_landing, read_landing
from bibliomart.sources.store import Draft, TableStore
from bibliomart.sources.tables import open_tables, register_views, create_working_copy
from tests.building import body, make_df, page, work
from tests.comparing import collect_sorted_rows

NOTES = TableSpec("notes", {"id": "int", "text": "string"}, key=("id",))


def local_files(rows) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in rows.inputFiles()]


def upsert(draft: Draft, rows: list) -> None:
    appended_df = draft.append(NOTES, make_df(draft.store.spark, NOTES, rows))
    draft.remove(NOTES, draft.base.matching(NOTES.name, appended_df.select("id")))


def commit(store: TableStore, rows: list):
    draft = Draft(store.create([NOTES]))
    upsert(draft, rows)
    return draft.publish()


def test_changes_are_invisible_until_published_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    first = commit(store, [(1, "a")])
    draft = store.begin()
    upsert(draft, [(1, "b"), (2, "c")])
    assert collect_sorted_rows(store.snapshot()["notes"]) == [(1, "a")]
    draft.publish({"position": 7})
    latest = open_tables(spark, tmp_path)
    assert (collect_sorted_rows(latest["notes"]), latest.progress) == (
        [(1, "b"), (2, "c")],
        {"position": 7},
    )
    assert (
        collect_sorted_rows(first["notes"])
        == collect_sorted_rows(store.snapshot(first.version)["notes"])
        == [(1, "a")]
    )


def test_table_creation_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.create([NOTES]).version == store.create([NOTES]).version == 1
    assert store.snapshot()["notes"].dtypes == [("id", "int"), ("text", "string")]


def test_second_concurrent_writer_raises_commit_conflict(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    slow_draft = store.begin()
    fast_draft = store.begin()
    fast_draft.publish({"writer": "fast"})
    with pytest.raises(CommitConflictError):
        slow_draft.publish({"writer": "slow"})
    assert store.snapshot().progress == {"writer": "fast"}


def test_each_commit_increments_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert [store.begin().publish({"number": i}).version for i in range(11)] == list(
        range(1, 12)
    )


def test_upsert_rewrites_only_directories_with_matching_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a folder with 100% odd #näme"))
    folders = (
        [commit(store, [(key, "a"), (-key, "b")]) for key in (1, 2, 3)][-1]
        .tables["notes"]
        .folders
    )
    updated = commit(store, [(2, None), (4, "new")])
    assert [folder in updated.tables["notes"].folders for folder in folders] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_rows(updated["notes"]) == [
        (-3, "b"),
        (-2, "b"),
        (-1, "b"),
        (1, "a"),
        (2, None),
        (3, "a"),
        (4, "new"),
    ]


def test_ingestion_leaves_session_config_unchanged(spark, tables):
    session = spark.newSession()
    conf_before = session.conf.getAll
    ingest_work_pages(
        session, tables(work_pages=[page(0, body([{"id": "W1", "title": "a"}]))])
    ).collect()
    assert session.conf.getAll == conf_before


def test_working_copy_of_missing_tables_fails_before_publishing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_works"):
        create_working_copy(
            spark, open_tables(spark, tmp_path), [FACT_WORKS], str(tmp_path / "copy")
        )
    assert not (tmp_path / "copy").exists()


def test_working_copy_shares_files_and_isolates_changes(spark, tmp_path):
    original = commit(TableStore(spark, str(tmp_path / "original")), [(1, "a")])
    copy = create_working_copy(spark, original, [NOTES], str(tmp_path / "copy"))
    assert local_files(copy.snapshot()["notes"]) == local_files(original["notes"])
    commit(copy, [(1, "b")])
    assert collect_sorted_rows(open_tables(spark, tmp_path / "original")["notes"]) == [
        (1, "a")
    ]


def test_tables_can_be_queried_as_views(spark, tables):
    assert "fact_works" in register_views(spark, tables(fact_works=[work("W1")]))
    assert spark.sql("SELECT work_id FROM fact_works").collect() == [("W1",)]


def test_read_landing_ignores_incomplete_writes(spark, tmp_path):
    write_to_landing(make_df(spark, NOTES, [(1, "whole")]), str(tmp_path))
    make_df(spark, NOTES, [(2, "half")]).write.parquet(
        str(tmp_path / "_delivery-unfinished")
    )
    assert collect_sorted_rows(read_landing(spark, str(tmp_path), NOTES)) == [
        (1, "whole")
    ]


def test_temporary_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tables
):
    source_df = open_tables(spark, tables(fact_works=[work("W1")]))["fact_works"]
    retained_df = scratch.materialize(source_df)
    with scratch.temporary_tables():
        (temp_files,) = map(
            local_files, run_concurrently(spark, lambda: scratch.materialize(source_df))
        )
        scratch.drop_materialized(source_df)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in temp_files
    )
    assert temp_files and not any(path.exists() for path in temp_files)
    assert all(
        path.exists() for path in local_files(retained_df) + local_files(source_df)
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster)
