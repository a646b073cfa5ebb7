"""Language identification for monolingual and mixed-language documents."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.arrays import mark_run_starts, flatten, owners, build_struct_lists
from bibliomart.llm.batches import (
    with_arrow_columns,
    sanitize_text,
    make_temp_column_name,
)
from bibliomart.llm.language.features import tokenize
from bibliomart.llm.language.model import LanguageModel, fit_model
from bibliomart.llm.sampling import sample_excerpts_by_label

UNDETERMINED = "und"
MIN_SCORE = 0.5

MAX_TRAINING_DOCUMENTS = 3_000
MAX_EXCERPT_CHARS = 1_500

# Each task stores one probability per word and language, so the batch size shrinks as the language count grows.
_BATCH_BYTES_BUDGET = 6 << 20

_OUTPUT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, words: long>>"


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_EXCERPT_CHARS,
) -> LanguageModel:
    """Train a model on up to ``max_documents`` labelled texts, using at most ``max_chars`` characters of each."""
    return fit_model(
        sample_excerpts_by_label(
            docs, text_column, lang_column, max_documents, max_chars
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict the language of each word and the dominant language of each document.

    Adds or replaces ``lang_pred`` (the language with the highest expected fraction of words), ``score`` (that
    fraction) and ``lang_spans`` (runs of words in the same language, each with the byte offset of its first word).

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if the model has
    no languages. Ties resolve to the language that sorts first. Texts are never truncated. Only the text column
    is read, so duplicate rows and nulls in other columns are preserved. Empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        docs,
        partial(label_texts, model),
        [sanitize_text(text_column)],
        _OUTPUT_SCHEMA,
        _batch_bytes(model),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) that score at least ``min_score``."""
    lang_column = make_temp_column_name(docs, "language")
    score_column = make_temp_column_name(docs, "score")
    schema = f"{lang_column} string, {score_column} double"
    inputs = [sanitize_text(text_column)]
    scored_df = with_arrow_columns(
        docs,
        lambda texts: label_texts(model, texts)[:2],
        inputs,
        schema,
        _batch_bytes(model),
    )
    is_target_language = F.col(lang_column).isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.filter(
        is_target_language & (F.col(score_column) >= min_score)
    ).drop(lang_column, score_column)


def label_texts(model: LanguageModel, texts: pa.Array) -> list:
    """Return the predicted language, score and language spans for each text."""
    if not model.languages:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
    tokens = tokenize(texts)
    language_names = pa.array([*model.languages, UNDETERMINED])
    probabilities = model.probabilities(tokens)
    text_ids = owners(tokens.offsets)
    word_counts = np.diff(tokens.offsets)
    scores = np.array(
        [np.bincount(text_ids, row, len(texts)) for row in probabilities]
    ) / np.maximum(word_counts, 1)
    text_labels = np.where(word_counts > 0, scores.argmax(axis=0), len(model.languages))

    word_labels = probabilities.argmax(axis=0)
    span_starts = np.flatnonzero(mark_run_starts(text_ids, word_labels))
    spans = build_struct_lists(
        text_ids[span_starts],
        len(texts),
        lang=language_names.take(word_labels[span_starts]),
        start=tokens.origins[span_starts] - flatten(texts)[1][text_ids[span_starts]],
        words=np.diff(span_starts, append=len(word_labels)),
    )
    return [
        language_names.take(text_labels),
        scores.max(axis=0).round(5).clip(0, 1),
        spans,
    ]


def _batch_bytes(model: LanguageModel) -> int:
    return _BATCH_BYTES_BUDGET // max(len(model.languages), 4)
