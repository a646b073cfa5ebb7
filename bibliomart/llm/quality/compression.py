"""A compression-based document quality classifier.

One Zstandard dictionary is trained on good documents and another on bad ones. The bytes saved by the good
dictionary relative to the bad one, per byte of text, are calibrated to a probability by isotonic regression on
held-out documents (Zadrozny and Elkan, 2002). Savings vary widely between types of low-quality text, so a
logistic curve would fit poorly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.batches import with_arrow_columns, sanitize_text
from bibliomart.llm.sampling import sample_excerpts_by_label
from bibliomart.operators.frames import union_all
from bibliomart.scratch import materialize, temporary_tables

MAX_TRAINING_DOCUMENTS = 3_000
MAX_EXCERPT_CHARS = 3_000

DICTIONARY_BYTES = 1 << 15
COMPRESSION_LEVEL = 3

# Compress chunks independently, because the dictionary's effect fades as the compressor adapts to its input.
CHUNK_BYTES = 512

# Short texts give noisy estimates, so smooth each one as if it had this many extra bytes of an average document.
PRIOR_BYTES = 64

CALIBRATION_FOLDS = 4

# Minimum number of chunks required to train a dictionary.
_MIN_CHUNKS = 16

_TIE_BREAK_SLOPE = 0.01


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-class compression dictionaries and a calibration curve that maps savings per byte to a probability."""

    good: bytes
    bad: bytes
    typical_advantage: float = 0.0
    knots: Sequence[float] = (0.0,)
    probabilities: Sequence[float] = (0.5,)

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved by compressing each text with the good dictionary instead of the bad one."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        return np.array(
            [
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _split_chunks(text)
                )
                for text in texts
            ]
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for empty texts."""
        sizes = np.array([len(text) for text in texts])
        smoothed_savings = _compute_smoothed_savings(
            self.savings(texts), sizes, self.typical_advantage
        )
        return np.interp(smoothed_savings, self.knots, self.probabilities) * (sizes > 0)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_EXCERPT_CHARS,
) -> CompressionClassifier:
    """Train on up to ``max_documents`` texts labelled 1 (good) or 0 (bad), using at most ``max_chars`` of each.

    Samples from ``labels`` to avoid shuffling text. Other label values and documents without text are ignored.
    The class prior is estimated from all valid labels. If either class has fewer than two examples, the
    classifier uses the smoothed prior as its score.
    """
    valid_labels = (
        labels.select(id_column, F.col(label_column).try_cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    class_samples = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    training_df = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(F.broadcast(union_all(class_samples)), "id")
    )
    with temporary_tables():
        excerpts_by_label = sample_excerpts_by_label(
            materialize(training_df), "text", "label", max_documents, max_chars
        )
    bad_texts, good_texts = (
        [text.encode() for text in excerpts_by_label.get(label, [])] for label in "01"
    )
    return fit_classifier(
        good_texts,
        bad_texts,
        prior=(class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2),
    )


def score_quality(
    docs: DataFrame, classifier: CompressionClassifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each text is good.

    Null and empty texts score 0. Texts are never truncated. Only the text column is read, so duplicate rows
    and nulls in other columns are preserved. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> list:
        return [classifier.scores(texts.to_pylist())]

    return with_arrow_columns(
        docs, score_batch, [sanitize_text(text_column).cast("binary")], "score double"
    )


def fit_classifier(
    good_texts: Sequence[bytes], bad_texts: Sequence[bytes], prior: float
) -> CompressionClassifier:
    """Fit and calibrate a classifier. ``prior`` is the fraction of good documents in the corpus."""
    if min(len(good_texts), len(bad_texts)) < 2:
        return CompressionClassifier(b"", b"", probabilities=[prior])
    calibration_rows = []
    for fold in range(CALIBRATION_FOLDS):
        training_sets = (
            [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS != fold]
            for texts in (good_texts, bad_texts)
        )
        classifier = CompressionClassifier(*map(_train_dictionary, training_sets))
        for texts, label, class_prior in (
            (good_texts, 1, prior),
            (bad_texts, 0, 1 - prior),
        ):
            holdout = texts[fold::CALIBRATION_FOLDS]
            calibration_rows += zip(
                classifier.savings(holdout),
                map(len, holdout),
                repeat(label),
                repeat(class_prior / len(texts)),
            )
    savings, sizes, labels, weights = np.array(calibration_rows).T
    mean_savings_rate = float(np.average(savings / sizes, weights=weights))
    curve = _fit_isotonic_regression(
        _compute_smoothed_savings(savings, sizes, mean_savings_rate), labels, weights
    )
    return CompressionClassifier(
        classifier.good, classifier.bad, mean_savings_rate, *curve
    )


def _compute_smoothed_savings(
    savings: np.ndarray, sizes: np.ndarray, mean_savings_rate: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * mean_savings_rate) / (sizes + PRIOR_BYTES)


def _split_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated texts if there is too little data."""
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    if sum(map(len, chunks)) < _MIN_CHUNKS * CHUNK_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, chunks, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _fit_isotonic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[list, list]:
    """Fit a weighted isotonic regression using the pool adjacent violators algorithm (PAVA).

    A small slope is added to break ties, so scores still rank documents within the same pool.
    """
    values, inverse = np.unique(values, return_inverse=True)
    pools = []
    for value, positive, total in zip(
        values,
        np.bincount(inverse, labels * weights),
        np.bincount(inverse, weights),
        strict=True,
    ):
        low = value
        while pools and pools[-1][2] / pools[-1][3] >= positive / total:
            low, _, pooled_positive, pooled_total = pools.pop()
            positive, total = positive + pooled_positive, total + pooled_total
        pools.append((low, value, positive, total))
    curve = {
        knot: positive / total
        for low, high, positive, total in pools
        for knot in (low, high)
    }
    probabilities = (1 - _TIE_BREAK_SLOPE) * np.array(
        [*curve.values()]
    ) + _TIE_BREAK_SLOPE * np.linspace(0, 1, len(curve))
    return list(curve), probabilities.clip(0, 1).tolist()
