"""Word features for language identification: affixes, character n-grams and lexicon lookups."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bibliomart.llm.arrays import (
    as_words,
    to_binary_array,
    decode_code_points,
    flatten,
    owners,
    mix_bits,
)

NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (1, 2, 3, 4)
HASH_BITS = 16


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words. ``codes`` indexes the vocabulary ``spellings``, and ``offsets`` delimits the texts."""

    spellings: pa.Array
    codes: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Common words by language. ``listed[w, l]`` is true if ``words[w]`` is common in language ``l``."""

    words: pa.Array
    listed: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, keeping only letters and marks and dropping words without a letter."""
    words = as_words(texts)
    raw_tokens = to_binary_array(words.data, words.bounds).dictionary_encode()
    vocabulary = pc.utf8_lower(
        pc.ascii_rtrim(raw_tokens.dictionary.cast(pa.string()), " .,")
    )
    needs_cleaning = pc.invert(pc.utf8_is_alpha(vocabulary))
    replacements = pc.replace_substring_regex(
        vocabulary.filter(needs_cleaning), r"^\PL+|[^\pL\pM]+", ""
    )
    cleaned = pc.replace_with_mask(
        vocabulary, needs_cleaning, replacements
    ).dictionary_encode()

    codes = cleaned.indices.to_numpy().take(raw_tokens.indices.to_numpy())
    valid = np.flatnonzero(pc.binary_length(cleaned.dictionary).to_numpy().take(codes))
    return Tokens(
        cleaned.dictionary,
        codes[valid],
        words.origins[valid],
        np.searchsorted(valid, words.offsets),
    )


def feature_count(num_languages: int) -> int:
    return (1 << HASH_BITS) + num_languages


def word_features(
    vocabulary: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features as parallel arrays of word indices and feature indices."""
    code_points = decode_code_points(flatten(vocabulary)[0]).astype(np.uint64)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    ends = np.cumsum(lengths)
    char_to_word = owners(np.append(0, ends))
    remaining_chars = ends[char_to_word] - np.arange(len(code_points))

    word_ids, hashes = [], []
    ngram_hashes = np.zeros_like(code_points)
    for size in range(1, max(*NGRAM_SIZES, *AFFIX_SIZES) + 1):
        ngram_hashes = mix_bits(ngram_hashes + np.roll(code_points, 1 - size))
        if size in NGRAM_SIZES:
            ngram_starts = np.flatnonzero(remaining_chars >= size)
            word_ids.append(char_to_word[ngram_starts])
            hashes.append(ngram_hashes[ngram_starts])
        if size in AFFIX_SIZES:
            eligible_words = np.flatnonzero(lengths >= size)
            for affix_type, starts in enumerate((ends - lengths, ends - size)):
                word_ids.append(eligible_words)
                hashes.append(
                    mix_bits(
                        ngram_hashes[starts[eligible_words]] + np.uint64(affix_type)
                    )
                )
    hash_buckets = (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)

    lexicon_idx = pc.index_in(vocabulary, lexicon.words).fill_null(-1).to_numpy()
    matched = np.flatnonzero(lexicon_idx >= 0)
    match_idx, lang_idx = np.nonzero(lexicon.listed[lexicon_idx[matched]])
    return np.concatenate([*word_ids, matched[match_idx]]), np.concatenate(
        [hash_buckets, (1 << HASH_BITS) + lang_idx]
    )
