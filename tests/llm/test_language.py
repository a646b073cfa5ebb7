"""Tests for language identification: inference against brute-force enumeration, and accuracy on held-out data."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.language.crf import forward_backward
from bibliomart.llm.language.features import tokenize
from bibliomart.llm.language.identification import (
    filter_by_language,
    identify_languages,
    train_language_model,
)
from bibliomart.llm.language.model import fit_model
from bibliomart.operators.frames import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_id, documents, prose

# Three synthetic languages that share the word "no".
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "no"),
    "bb": ("sch", "ung", "eit", "no"),
    "cc": ("жи", "ва", "ло", "no"),
}


def make_language_text(language: str, num_words: int, seed: int = 1000) -> str:
    return prose(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model():
    return fit_model(
        {
            language: [make_language_text(language, 200, seed) for seed in range(10)]
            for language in SYLLABLES
        }
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9])
    scores = rng.normal(size=(3, 9))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 9))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        paths, positions = [
            list(path) for path in product(range(3), repeat=stop - start)
        ], np.arange(start, stop)
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_chunked_probabilities_match_single_chain(model, monkeypatch):
    mixed_text = " ".join(
        f"{make_language_text(language, 3, seed)} no no no no"
        for seed in range(100)
        for language in SYLLABLES
    )
    tokens = tokenize(pa.array([mixed_text, "", "no"]))
    chunked_probabilities = model.probabilities(tokens)
    monkeypatch.setattr("bibliomart.llm.language.model.CHAIN_WORDS", len(tokens.codes))
    np.testing.assert_allclose(
        chunked_probabilities, model.probabilities(tokens), atol=1e-4
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    segments = [
        "Kalo mika no lomi kaka, mimi no loka. ",
        "Schung no eitsch ungeit! 42 ",
        "Жива no ложи.",
    ]
    row = identify_languages(documents(spark, ["".join(segments)]), model).first()
    byte_offsets = [len("".join(segments[:n]).encode()) for n in range(3)]
    assert row.lang_spans == list(zip(SYLLABLES, byte_offsets, (8, 4, 3), strict=True))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(8 / 15, abs=0.03))


def test_handles_edge_case_rows_and_long_texts_without_truncation(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 … 🙂",
        "\u0301",
        f"{make_language_text('aa', 2000)} {make_language_text('bb', 300_000)}",
        "ka" * 100_000,
    ]
    rows_by_id = collect_by_id(
        identify_languages(
            documents(spark, texts).withColumn("Score", F.lit("mine")), model
        )
    )
    assert [rows_by_id[n].lang_pred for n in range(7)] == ["und"] * 5 + ["bb", "aa"]
    assert all(
        (rows_by_id[n].score, rows_by_id[n].lang_spans) == (0, []) for n in range(5)
    )


def test_filter_leaves_retained_rows_unchanged(spark, model):
    mixed_text = " ".join(make_language_text(language, 30) for language in SYLLABLES)
    texts = [
        make_language_text("aa", 30),
        make_language_text("aa", 30),
        make_language_text("bb", 30),
        mixed_text,
        None,
    ]
    docs = documents(spark, texts, [1, 1, None, 3, 4]).withColumns(
        {"score": F.lit("mine"), "language": F.lit(0)}
    )
    assert (
        collect_sorted_rows(filter_by_language(docs, model))
        == collect_sorted_rows(docs)[:3]
    )
    assert (
        collect_sorted_rows(filter_by_language(docs, model, ["bb"]))
        == collect_sorted_rows(docs)[:1]
    )


@pytest.mark.parametrize(
    "rows, language",
    [([], "und"), ([("12", "aa"), (None, "bb")], "und"), ([("ka", "aa")], "aa")],
)
def test_trains_on_empty_or_minimal_data(spark, rows, language):
    model = train_language_model(
        create_literal_df(spark, [*rows, ("lo", None)], "text string, lang string")
    )
    assert (
        identify_languages(documents(spark, ["word"]), model).first().lang_pred
        == language
    )
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_supplied_documents(spark, supplied):
    rows = queries.language_id(spark, supplied).join(
        spark.read.parquet(f"{supplied}/documents.parquet"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
