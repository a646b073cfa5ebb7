"""Tests for benchmark decontamination, using dynamic-programming edit distance as the reference implementation."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.decontamination import (
    ItemMatcher,
    find_best_substring_match,
    decontaminate,
    find_contamination,
)
from bibliomart.operators.frames import create_literal_df
from tests.comparing import assert_scalable, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, prose

BENCHMARK_SCHEMA = "item_id long, text string"


def words(max_size: int):
    return st.lists(
        st.sampled_from(["a", "b", "ab", "à"]), min_size=1, max_size=max_size
    )


def find_best_match_dp(pattern: list[str], text: list[str]) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for position, word in enumerate(text):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], position))
    return best


@settings(deadline=None)
@given(words(80), words(100))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_substring_match(pattern, text) == find_best_match_dp(pattern, text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(words(12), max_size=4),
    st.lists(words(30), max_size=4),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_matcher_has_no_false_negatives(items, texts, max_edit_rate):
    matcher = ItemMatcher(
        range(len(items)),
        pa.array(map(" ".join, items), pa.string()),
        max_edit_rate,
        min_words=1,
    )
    for text, matches in zip(
        texts,
        matcher.matches(pa.array(map(", ".join, texts), pa.string())),
        strict=True,
    ):
        best_matches = [
            (item_id, len(item), *find_best_match_dp(item, text))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            (n, edits, size, end)
            for n, size, edits, end in best_matches
            if edits <= max_edit_rate * size
        ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_fuzzy_matches_in_edge_case_rows(spark, block_bytes):
    item_words = prose(1, 20).split()
    other_item = prose(2, 30)
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (None, other_item),
        (3, None),
        (4, "x"),
        (5, "这是一道测试题吗"),
    ]
    texts = {
        10: f"{prose(3, 100_000)} “{' — '.join(item_words).upper()}”",
        11: " ".join(
            [
                *item_words[:3],
                "zu",
                *item_words[4:9],
                *item_words[10:14],
                "zu",
                "zu",
                *item_words[14:],
            ]
        ),
        12: " ".join(word if n % 4 != 2 else "zu" for n, word in enumerate(item_words)),
        13: "前文：这是一道测验题吗？",
        None: other_item,
        **dict(enumerate(EDGE_CASE_TEXTS, 20)),
    }
    docs = documents(spark, [*texts.values(), texts[11]], [*texts, 11]).withColumn(
        "matches", F.lit("mine")
    )
    benchmark = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    matches_df = find_contamination(docs, benchmark, block_bytes=block_bytes)
    expected = [
        (None, None, 0, 30, 29),
        (10, 1, 0, 20, 100_019),
        *[(11, 1, 4, 20, 20)] * 2,
        (13, 5, 1, 8, 9),
    ]
    assert collect_sorted_rows(matches_df) == [*expected, (23, 4, 0, 1, 0)]
    clean_df = docs.filter("doc_id = 12 OR (doc_id >= 20 AND doc_id != 23)")
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == collect_sorted_rows(
        clean_df
    )


def test_matches_short_items_exactly_and_logs_count_of_items_without_words(
    spark, caplog
):
    benchmark = create_literal_df(
        spark,
        [(1, "kalo mitur senpa ri"), (2, "turka lo"), (3, "?!"), (4, None)],
        BENCHMARK_SCHEMA,
    )
    docs = documents(
        spark,
        ["pa Kalo, mitur senpa ri.", "kalo mitur zu ri", "ri turka lo", "turka lomi"],
    )
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (0, 1, 0, 4, 4),
        (2, 2, 0, 2, 2),
    ]
    assert "2 benchmark items" in caplog.text
    assert set(collect_by_id(decontaminate(docs, benchmark))) == {1, 3}


def test_empty_inputs_have_no_contamination(spark):
    text = prose(1, 20)
    assert (
        decontaminate(
            documents(spark, [text]), create_literal_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []),
            create_literal_df(spark, [(1, text)], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_flags_supplied_documents_containing_benchmark_items(spark, supplied, plans_of):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize_text(text)
        for text in pq.read_table(f"{supplied}/benchmark.parquet")["text"].to_pylist()
    ]
    result = queries.benchmark_decontamination(spark, supplied)
    rows_by_id = collect_by_id(result)
    for doc in pq.read_table(f"{supplied}/documents.parquet").to_pylist():
        text = normalize_text(doc["text"])
        assert (rows_by_id[doc["doc_id"]].distance == 0) == any(
            item in text for item in items
        )
    assert (
        0 < sum(row.contaminated for row in rows_by_id.values()) < 0.1 * len(rows_by_id)
    )
    assert_scalable(plans_of(result))
