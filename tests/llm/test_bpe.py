"""Tests for BPE encoding and decoding, using the tokenizers library as the reference implementation."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bibliomart.llm import queries
from bibliomart.llm.arrays import flatten
from bibliomart.llm.bpe.codec import decode, decode_ids, encode, encode_texts
from bibliomart.llm.bpe.fragments import find_fragment_offsets
from bibliomart.llm.bpe.vocabulary import load_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
VOCABULARY = load_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))

EDGE_CASE_FRAGMENTS = [
    *" \n\t'stdmé1²!. \x85\x1c漢🙂\u0301",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference(texts):
    encoded = encode_texts(VOCABULARY, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert decode_ids(VOCABULARY, encoded).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(90, 260) | st.integers(50_000, 50_300), max_size=12),
        max_size=5,
    )
)
def test_decoding_matches_reference(id_lists):
    decoded = decode_ids(
        VOCABULARY, pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize("alphabet", ["aaabe", "-=.*_"])
def test_merging_long_runs_within_fragment_matches_reference(alphabet):
    rng = random.Random(0)
    text = "".join(
        rng.choice(alphabet) * rng.choice([1, 2, 3, 50, 129, 300, 701])
        for _ in range(300)
    )
    assert encode_texts(VOCABULARY, pa.array([text])).to_pylist() == [library_ids(text)]


def test_splits_word_between_unmergeable_bytes():
    assert not VOCABULARY.joinable[ord("q"), ord("Z")]
    assert find_fragment_offsets(
        *flatten(pa.array(["IraqZone then"])), VOCABULARY
    ).tolist() == [0, 4, 8, 13]


def test_edge_case_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a" * 100_001,
        " " * 5000,
        prose(1, 3000).replace(" ", ""),
        prose(2, 60_000),
    ]
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "TOKEN_IDS", F.lit("mine")
    )
    rows = decode(encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(rows) == len(texts)
    assert all(
        (row.token_ids, row.decoded) == (library_ids(row.text), row.text or "")
        for row in rows
    )
    assert encode(documents(spark, []), VOCABULARY).collect() == []


def test_decoding_ignores_nulls_and_invalid_ids():
    assert decode_ids(
        VOCABULARY, pa.array([None, [None, -1, 64, 99_999]])
    ).to_pylist() == ["", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")


def test_report_matches_reference_on_supplied_documents(spark, supplied):
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, supplied))
    for doc in pq.read_table(f"{supplied}/documents.parquet").to_pylist():
        ids = library_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids), *digests)
