"""Tests for document quality metrics and per-group thresholds."""

import re

from pyspark.sql import functions as F

from bibliomart.llm import queries, sql
from bibliomart.llm.quality.measures import METRIC_COLUMNS, with_quality_metrics
from bibliomart.llm.quality.rules import (
    filter_by_quality,
    evaluate_quality,
    build_signal_sketches,
    thresholds,
)
from bibliomart.operators.frames import create_literal_df
from tests.comparing import assert_scalable, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_duckdb_query,
    prose,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def make_tabular_text(seed: int) -> str:
    return prose(seed, 60).replace(" ", "| ")


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c d e X a b c d e f": (12, 12, 0, 1, 1, 0, 10),
        "a a a a a a": (6, 6, 0, 0, 1, 0, 6),
        "a a a a a": (5, 5, 0, 0, 1, 0, 0),
        "É#\n \nÉ#\n \nÉ# \n🙂<\x0b>": (5, 9, 5, 3, 4, 1, 0),
        None: (0,) * 7,
    }
    metrics_df = with_quality_metrics(
        documents(spark, cases).withColumns(
            {"of_words": F.lit(1), "N_WORDS": F.lit("mine")}
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(metrics_df.select("doc_id", *METRIC_COLUMNS))
    ] == list(cases.values())


def test_metrics_match_sql_for_edge_case_and_long_texts(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, f"{prose(1, 3000)} {prose(1, 700)}", "ab cd " * 500]
    )
    quality_df = evaluate_quality(
        docs.withColumns({"lang": F.lit("xx"), "source": F.lit(None).cast("string")})
    )
    columns, expected = run_duckdb_query(sql.QUALITY_COUNTS, docs)
    assert collect_sorted_rows(quality_df.select(*columns)) == expected


def test_metrics_do_not_truncate_very_long_text_with_repeats(spark):
    words = [f"w{i}" for i in range(400_000)]
    row = with_quality_metrics(documents(spark, [" ".join(words + words[:7])])).first()
    assert (row.n_words, row.n_repeat_words) == (400_007, 14)


def test_quality_rules_match_sql_and_keep_high_quality_documents(
    spark, supplied, plans_of
):
    result = queries.quality_rules(spark, supplied)
    columns, expected = run_duckdb_query(
        sql.QUALITY_COUNTS, spark.read.parquet(f"{supplied}/documents.parquet")
    )
    assert collect_sorted_rows(result.select(*columns)) == expected

    labelled_df = result.where("n_words >= 10").join(
        spark.read.parquet(f"{supplied}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.05
    plans = plans_of(result)
    assert_scalable(plans)
    assert not re.search("Python|Pandas|Arrow", plans)


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rows = [(n, prose(n, 60), "xx", "essays") for n in range(90)]
    rows += [(n, make_tabular_text(n), "xx", "tables") for n in range(100, 120)]
    rows += [
        (200, make_tabular_text(0), "xx", "essays"),
        (201, make_tabular_text(0), "xx", "tiny"),
        (202, prose(0, 60), "xx", None),
    ]
    rows += [
        (203, make_tabular_text(0), None, None),
        (204, "too short", "xx", "essays"),
        (205, None, "yy", "essays"),
    ]
    actual = collect_by_id(
        evaluate_quality(create_literal_df(spark, rows, SCHEMA), min_group_size=20)
    )
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {
        200,
        201,
        204,
        205,
    }
    assert actual[200].violates == ["symbols_per_word"] and actual[205].base_failed


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    docs = documents(spark, [prose(n, 20 + 3 * n) for n in range(80)])
    metrics_df = with_quality_metrics(docs).withColumn(
        "group", F.struct(F.lit("xx").alias("lang"))
    )
    sketches = [
        build_signal_sketches(metrics_df.where(condition))
        for condition in ("doc_id < 30", "doc_id >= 30")
    ]
    assert (
        thresholds(sketches[0].union(sketches[1])).collect()
        == thresholds(build_signal_sketches(metrics_df)).collect()
    )


def test_filter_preserves_ties_duplicate_rows_and_input_columns(spark):
    docs = create_literal_df(
        spark, [(n // 2, prose(0, 40), "xx", "a") for n in range(6)], SCHEMA
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "group", "n_words")}
    )
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(docs)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_literal_df(spark, [], SCHEMA)).collect() == []
