"""Training and inference for a conditional random field (CRF) that predicts the language of each word.

Corpora provide document-level labels, and documents rarely switch language. The CRF is therefore trained on
synthetic chains that concatenate runs of words from different documents, so every word has a known label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bibliomart.llm.arrays import lengths_to_offsets, owners, concat_ranges
from bibliomart.llm.language.crf import forward_backward
from bibliomart.llm.language.features import (
    Lexicon,
    Tokens,
    feature_count,
    tokenize,
    word_features,
)

# Long texts are labelled in parallel chunks. Each chunk has enough context that more would not change the result.
CHAIN_WORDS = 384
CONTEXT_WORDS = 48

LEXICON_WORDS = 1_000
LEXICON_MIN_COUNT = 3

TRAINING_STEPS = 120
CHAINS_PER_STEP = 64
TRAINING_CHAIN_WORDS = 64
MEAN_RUN_WORDS = 24
LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with ``weights`` of shape (languages, features). ``languages`` is empty if trained on no words."""

    languages: Sequence[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability of each language (rows) for each word (columns), given its context."""
        chunk_counts = -(-np.diff(tokens.offsets) // CHAIN_WORDS)
        text_starts = np.repeat(tokens.offsets[:-1], chunk_counts)
        text_ends = np.repeat(tokens.offsets[1:], chunk_counts)
        starts = text_starts + CHAIN_WORDS * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(starts + CHAIN_WORDS, text_ends)
        low = np.maximum(starts - CONTEXT_WORDS, text_starts)
        high = np.minimum(ends + CONTEXT_WORDS, text_ends)

        scores = self.scores(
            *word_features(tokens.spellings, self.lexicon), len(tokens.spellings)
        )
        emissions = scores.take(tokens.codes[concat_ranges(low, high - low)], axis=1)
        offsets = lengths_to_offsets(high - low)
        probabilities, _ = forward_backward(emissions, offsets, self.transitions)
        return probabilities.take(
            concat_ranges(offsets[:-1] + starts - low, ends - starts), axis=1
        )

    def scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(word_ids, weights.take(feature_ids), num_words)
                for weights in self.weights
            ],
            np.float32,
        )


def fit_model(
    texts_by_language: Mapping[str, Sequence[str]], seed: int = 0
) -> LanguageModel:
    """Fit the CRF by maximising the likelihood of synthetic chains with AdaGrad. Skip languages with no words."""
    tokens = tokenize(
        pa.array([" ".join(texts) for texts in texts_by_language.values()], pa.string())
    )
    word_counts = np.diff(tokens.offsets)
    languages = [
        language
        for language, count in zip(texts_by_language, word_counts, strict=True)
        if count
    ]
    offsets = lengths_to_offsets(word_counts[word_counts > 0])
    num_labels = len(languages)
    lexicon = _build_lexicon(tokens, offsets)
    model = LanguageModel(
        languages,
        lexicon,
        np.zeros((num_labels, feature_count(num_labels))),
        np.zeros((num_labels, num_labels)),
    )

    rng = np.random.default_rng(seed)
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(TRAINING_STEPS if num_labels > 1 else 0):
        positions, labels = _sample_training_chains(offsets, rng)
        gradients = _compute_gradients(
            model, tokens.spellings, tokens.codes[positions], labels
        )
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            parameter += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _build_lexicon(tokens: Tokens, offsets: np.ndarray) -> Lexicon:
    membership = np.zeros((len(tokens.spellings), len(offsets) - 1), bool)
    for language_id, codes in enumerate(np.split(tokens.codes, offsets[1:])[:-1]):
        counts = np.bincount(codes)
        most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        membership[most_frequent, language_id] = (
            counts[most_frequent] >= LEXICON_MIN_COUNT
        )
    word_ids = np.flatnonzero(membership.any(axis=1))
    return Lexicon(tokens.spellings.take(word_ids), membership[word_ids])


def _sample_training_chains(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word positions and language labels for one training step. ``offsets`` delimits each language's words."""
    num_words = CHAINS_PER_STEP * TRAINING_CHAIN_WORDS
    run_ids = np.cumsum(rng.random(num_words) < 1 / MEAN_RUN_WORDS)
    labels = rng.integers(len(offsets) - 1, size=run_ids[-1] + 1)[run_ids]
    shifts = rng.integers(offsets[-1], size=run_ids[-1] + 1)[run_ids]
    return (
        offsets[labels] + (shifts + np.arange(num_words)) % np.diff(offsets)[labels],
        labels,
    )


def _compute_gradients(
    model: LanguageModel, vocabulary: pa.Array, codes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature and transition gradients as observed minus expected counts."""
    unique_codes, codes = np.unique(codes, return_inverse=True)
    word_ids, feature_ids = word_features(vocabulary.take(unique_codes), model.lexicon)
    chain_offsets = np.arange(0, len(codes) + 1, TRAINING_CHAIN_WORDS)
    emissions = model.scores(word_ids, feature_ids, len(unique_codes))[:, codes]
    probabilities, expected_transitions = forward_backward(
        emissions, chain_offsets, model.transitions
    )

    errors = (labels == np.arange(len(model.languages))[:, None]) - probabilities
    weight_gradients = [
        np.bincount(
            feature_ids, np.bincount(codes, error)[word_ids], model.weights.shape[1]
        )
        for error in errors
    ]
    transition_starts = np.flatnonzero(np.diff(owners(chain_offsets)) == 0)
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(
        observed_transitions,
        (labels[transition_starts], labels[transition_starts + 1]),
        1,
    )
    return np.array(weight_gradients), observed_transitions - expected_transitions
