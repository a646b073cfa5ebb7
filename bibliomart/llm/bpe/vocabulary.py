"""Byte-level BPE vocabulary and merge rules (Sennrich, Haddow and Birch, 2016; Radford et al., 2019)."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from bibliomart.llm.arrays import mark_run_starts, flatten, owners

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token ids to bytes, with the BPE merge rules.

    ``pairs`` is a sorted array of each rule's two ids packed into one integer, ``ranks`` holds that rule's
    priority, and ``products`` maps each rank to the merged token id. ``joinable[a, b]`` is true if byte ``b``
    follows byte ``a`` in any merged token.
    """

    tokens: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    joinable: np.ndarray

    def merge(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merge rules to the non-empty fragments delimited by ``offsets`` until no rule matches.

        Each iteration applies every fragment's highest-priority rule to all its matches, from left to right.
        """
        output_ids = np.full(len(ids), -1, np.int32)
        ids, positions, fragment_ids = (
            ids.copy(),
            np.arange(len(ids), dtype=np.int32),
            owners(offsets).astype(np.int32),
        )
        ranks, is_stale = np.empty_like(ids), np.ones(len(ids), bool)
        while len(ids):
            is_first = mark_run_starts(fragment_ids)
            is_last = np.roll(is_first, -1)
            fragment_starts = np.flatnonzero(is_first)
            left = np.flatnonzero((is_stale | np.roll(is_stale, -1)) & ~is_last)
            ranks[left], ranks[fragment_starts - 1] = (
                self._rank(ids[left], ids[left + 1]),
                NO_MERGE,
            )

            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, fragment_starts),
                np.diff(fragment_starts, append=len(ids)),
            )
            is_active = min_ranks != NO_MERGE
            output_ids[positions[~is_active]] = ids[~is_active]

            left = _select_non_overlapping(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            is_stale = np.zeros(len(ids), bool)
            ids[left], is_stale[left], is_active[left + 1] = (
                self.products[ranks[left]],
                True,
                False,
            )
            active_indices = np.flatnonzero(is_active)
            ids, positions, fragment_ids, ranks, is_stale = (
                column.take(active_indices)
                for column in (ids, positions, fragment_ids, ranks, is_stale)
            )
        token_starts = np.flatnonzero(output_ids >= 0)
        return output_ids[token_starts], np.searchsorted(token_starts, offsets)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = pa.array(
            left.astype(np.int64) * len(self.tokens) + right
        ).dictionary_encode()
        distinct_keys = pair_keys.dictionary.to_numpy()
        positions = np.searchsorted(self.pairs, distinct_keys)
        return np.where(
            self.pairs[positions] == distinct_keys, self.ranks[positions], NO_MERGE
        ).take(pair_keys.indices.to_numpy())


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a tokenizers JSON file. Other tokenizer types raise ``ValueError``.

    Defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
    id_to_bytes |= {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
        if token_id not in id_to_bytes
    }
    tokens = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )

    merges = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    left, right, merged_ids = (
        np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int64,
        )
        .reshape(-1, 3)
        .T
    )
    id_to_rank = np.full(len(tokens), -1)
    id_to_rank[merged_ids] = np.arange(len(merged_ids))
    if (
        np.maximum(id_to_rank[left], id_to_rank[right]) >= np.arange(len(merged_ids))
    ).any():
        raise ValueError("a merge rule uses a token that a later rule makes")

    data, offsets = flatten(tokens.take(merged_ids))
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    joinable = np.zeros((256, 256), bool)
    joinable[data[inner_positions - 1], data[inner_positions]] = True

    # Append a sentinel greater than any real pair so lookups need no bounds check.
    pairs = np.append(left * len(tokens) + right, len(tokens) ** 2)
    ranks = np.argsort(pairs).astype(np.int32)
    byte_ids = np.array([token_to_id[character] for character in alphabet], np.int32)
    return Vocabulary(
        tokens,
        special_ids,
        byte_ids,
        pairs[ranks],
        ranks,
        merged_ids.astype(np.int32),
        joinable,
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only byte-level BPE without normalization, affixes or dropout is supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to code points from 256."""
    remapped_bytes = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on in each run of consecutive positions, since pairs overlap as in ``aaa``."""
    run_starts = np.maximum.accumulate(
        positions * mark_run_starts(positions - np.arange(len(positions)))
    )
    return positions[(positions - run_starts) % 2 == 0]
