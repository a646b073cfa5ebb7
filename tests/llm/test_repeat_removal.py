"""Test byte-level and word-level substring deduplication against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.dedup import repeats
from bibliomart.llm.dedup.substrings import remove_repeated_passages
from bibliomart.llm.dedup.suffix_array import (
    remove_repeated_bytes,
    deduplicate_substrings,
)
from tests.comparing import assert_scalable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
)


def build_coverage_mask(length: int, starts: list[int], window: int) -> list[bool]:
    flags = [False] * length
    for start in starts:
        flags[start : start + window] = [True] * window
    return flags


def flag_repeated_bytes(texts: list[bytes], window: int) -> list[list[bool]]:
    hashes_per_text = [
        [hash(text[pos : pos + window]) for pos in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    return [
        build_coverage_mask(
            len(text),
            [pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1],
            window,
        )
        for text, hashes in zip(texts, hashes_per_text, strict=True)
    ]


def flag_repeated_words(texts: list[list[str]], window: int) -> list[list[bool]]:
    seen, flags = set(), []
    for words in texts:
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        flags.append(
            build_coverage_mask(
                len(words),
                [pos for pos, ngram in enumerate(ngrams) if ngram in seen],
                window,
            )
        )
        seen.update(ngrams)
    return flags


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for removed, run in groupby(range(len(flags)), flags.__getitem__)
        if removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def drop_flagged(symbols, flags: list[bool]) -> list:
    return [
        symbol for symbol, removed in zip(symbols, flags, strict=True) if not removed
    ]


def make_overlapping_texts() -> list[str | None]:
    """Generate a mix of exact and near duplicates, shared passages, and periodic, edge-case and unique texts."""
    rng = random.Random(7)
    base_words = prose(1, 120).split()
    near_duplicates = [
        " ".join(word if rng.random() > 0.05 else "zu" for word in base_words)
        for _ in range(12)
    ]
    shared_passages = [
        f"{prose(100 + n, n % 9)}\n{prose(2, 14)} \t{prose(200 + n, n % 7)}"
        for n in range(40)
    ]
    binary = [" ".join(rng.choices("ab", k=150)) for _ in range(4)]
    periodic = ["a" * 300, "ab " * 70, f"{prose(3, 20)} " * 3]
    duplicates = [prose(4, 60)] * 5
    unique = [prose(n, 80) for n in range(5, 9)]
    texts = [
        *near_duplicates,
        *shared_passages,
        *binary,
        *periodic,
        *EDGE_CASE_TEXTS,
        *duplicates,
        *unique,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window, variants_per_anchor", [(24, 512), (24, 2), (1, 512)])
def test_repeated_bytes_match_brute_force(
    spark, monkeypatch, window, variants_per_anchor
):
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 5000)
    texts = make_overlapping_texts()
    actual = collect_by_id(
        remove_repeated_bytes(
            documents(spark, texts), window, variants_per_anchor=variants_per_anchor
        )
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, flags in enumerate(flag_repeated_bytes(encoded, window)):
        expected = (
            texts[doc_id],
            len(flags),
            sum(flags),
            flags_to_spans(flags),
            bytes(drop_flagged(encoded[doc_id], flags)),
        )
        assert actual[doc_id][1:] == expected


@pytest.mark.parametrize("window, variants_per_anchor", [(9, 512), (9, 2), (1, 512)])
def test_repeated_passages_match_brute_force(
    spark, monkeypatch, window, variants_per_anchor
):
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 1000)
    texts = make_overlapping_texts()
    actual = collect_by_id(
        remove_repeated_passages(
            documents(spark, texts), window, variants_per_anchor=variants_per_anchor
        )
    )
    tokenized = [split_words(text) for text in texts]
    for doc_id, flags in enumerate(flag_repeated_words(tokenized, window)):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(flags),
            sum(flags),
            flags_to_spans(flags),
        )
        assert split_words(row.kept) == drop_flagged(tokenized[doc_id], flags)
        assert any(flags) or row.kept == (texts[doc_id] or "")


def test_suffix_array_dedup_matches_brute_force_on_supplied_documents(
    spark, supplied, plans_of
):
    table = pq.read_table(f"{supplied}/documents.parquet").to_pydict()
    encoded = [(text or "").encode() for text in table["text"]]
    result = queries.suffix_array_dedup(spark, supplied)
    actual = collect_by_id(result)
    for doc_id, text, flags in zip(
        table["doc_id"], encoded, flag_repeated_bytes(encoded, 400), strict=True
    ):
        digest = sha256(bytes(drop_flagged(text, flags))).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            len(text),
            sum(flags),
            len(flags_to_spans(flags)),
            digest,
        )
    assert_scalable(plans_of(result))


def test_suffix_array_dedup_measures_min_length_in_bytes_not_words(spark, tmp_path):
    short, long = (
        " ".join(f"{letter}{n:03}" for n in range(80)) + suffix
        for letter, suffix in (("a", ""), ("b", "."))
    )
    texts = [f"<{short}>", f"({short})", f"<{long}>", f"({long})"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(
        queries.suffix_array_dedup(spark, str(tmp_path)).select(
            "doc_id", "n_bytes", "n_removed"
        )
    )
    assert [actual[doc_id][1:] for doc_id in range(4)] == [
        (401, 0),
        (401, 0),
        (402, 400),
        (402, 400),
    ]


def test_substring_dedup_matches_brute_force_on_supplied_documents(spark, supplied):
    table = pq.read_table(f"{supplied}/documents.parquet").sort_by("doc_id").to_pydict()
    tokenized = [split_words(text) for text in table["text"]]
    actual = collect_by_id(queries.substring_dedup(spark, supplied))
    for doc_id, words, flags in zip(
        table["doc_id"], tokenized, flag_repeated_words(tokenized, 50), strict=True
    ):
        digest = sha256(" ".join(drop_flagged(words, flags)).encode()).hexdigest()
        assert actual[doc_id] == (doc_id, len(words), sum(flags), digest)


def make_edge_case_df(spark):
    """Build documents with a very long text, a duplicate row, a reused id, a null id and conflicting column names."""
    long_text = prose(1, 150_000)
    duplicate_text = prose(2, 90)
    unique_text = prose(3, 90)
    tail = " ".join(long_text.split()[-90:])
    texts = [long_text, duplicate_text, duplicate_text, unique_text, "few words", tail]
    ids = [1, 2, 2, 3, 3, None]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("text_id", "runs", "result", "content", "N_REMOVED", "a.b")
    }
    return (
        documents(spark, texts, ids).withColumns(conflicting_columns),
        len(duplicate_text.encode()),
        len(tail.encode()),
    )


def test_removes_repeated_bytes_from_edge_case_rows(spark):
    docs, duplicate_size, tail_size = make_edge_case_df(spark)
    rows = remove_repeated_bytes(docs).collect()
    expected = {
        (1, tail_size): 1,
        (2, duplicate_size): 2,
        (3, 0): 2,
        (None, tail_size): 1,
    }
    assert Counter((row.doc_id, row.n_removed) for row in rows) == expected
    assert {
        row[name]
        for row in rows
        for name in ("text_id", "runs", "result", "content", "a.b")
    } == {"mine"}


def test_removes_passages_from_edge_case_rows_only_if_seen_in_lower_id(spark):
    rows = remove_repeated_passages(make_edge_case_df(spark)[0]).collect()
    assert Counter((row.doc_id, row.n_removed) for row in rows) == {
        (1, 0): 1,
        (2, 0): 2,
        (3, 0): 2,
        (None, 90): 1,
    }


def test_partially_removed_multibyte_characters_are_dropped(spark):
    docs = documents(spark, ["1à|shared|é2", "3Ġ|shared|è4", "alone �", None])
    actual = collect_by_id(deduplicate_substrings(docs, min_bytes=8))
    assert [tuple(actual[doc_id]) for doc_id in range(4)] == [
        (0, "12"),
        (1, "34"),
        (2, "alone �"),
        (3, ""),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
