"""Tests for the compression-based quality classifier, including accuracy and calibration on held-out documents."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.quality.compression import (
    fit_classifier,
    score_quality,
    train_quality_classifier,
)
from bibliomart.llm.sampling import sample_excerpts_by_label
from bibliomart.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def make_spam_text(seed: int, num_words: int = 80) -> str:
    return prose(seed, num_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def classifier():
    return fit_classifier(
        [prose(n, 80).encode() for n in range(60)],
        [make_spam_text(n).encode() for n in range(60)],
        0.8,
    )


def test_ranking_and_calibration_on_held_out_documents(spark):
    # Use sf0.1 because the smaller datasets hold out only a dozen low-quality documents.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.quality_classifier(spark, data_dir)
    rows = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores, labels = np.array(
        [
            (row.score, row.quality)
            for row in rows
            if row.held_out and row.quality is not None
        ]
    ).T
    assert (scores[labels == 1][:, None] > scores[labels == 0]).mean() > 0.97
    assert ((scores >= 0.3) == labels).mean() > 0.94
    assert abs(scores.mean() - labels.mean()) < 0.05


def test_score_uses_full_text(classifier):
    text_with_clean_prefix = f"{prose(100, 300)} {make_spam_text(100, 20_000)}"
    text_with_spam_prefix = f"{make_spam_text(100, 300)} {prose(100, 20_000)}"
    low_score, high_score = classifier.scores(
        [text_with_clean_prefix.encode(), text_with_spam_prefix.encode()]
    )
    assert low_score < 0.3 and high_score > 0.7


def test_scores_edge_case_rows(spark, classifier):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], [None] * 2 * len(EDGE_CASE_TEXTS)
    ).withColumn("SCORE", F.lit("mine"))
    rows = score_quality(docs, classifier).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0}


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([1, 1, None, 7], 0.75), ([1, 1, 0, 0], None)]
)
def test_trains_on_empty_or_minimal_data(spark, labels, score):
    docs = documents(spark, [prose(n, 9) for n in range(len(labels))])
    classifier = train_quality_classifier(
        docs, create_literal_df(spark, enumerate(labels), "doc_id long, quality int")
    )
    actual_score = classifier.scores([b"any text"])[0]
    assert 0 <= actual_score <= 1 and score in (None, actual_score)
    assert score_quality(docs.limit(0), classifier).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = (
        [(prose(n, 50), "common") for n in range(300)]
        + [("copied", "rare")] * 300
        + [(None, "a"), ("b", None)]
    )
    df = create_literal_df(spark, rows, "text string, label string")
    sample = sample_excerpts_by_label(df, "text", "label", max_rows=20, max_chars=30)
    assert sample == sample_excerpts_by_label(
        df.repartition(5), "text", "label", max_rows=20, max_chars=30
    )
    assert list(sample) == ["common", "rare"] and sample["rare"] == ["copied"]
    assert [len(excerpt) for excerpt in sample["common"]] == [30] * 10
