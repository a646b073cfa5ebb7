"""Test SimHash fingerprints and near-duplicate grouping against brute-force implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.dedup.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
    find_spanning_edges,
)
from bibliomart.operators.frames import create_literal_df
from tests.comparing import assert_scalable, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_words


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(hashes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "One\tTWO  three",
        "É é a b",
        "a b c d",
        "a a a a a a",
        prose(1, 30_000),
    ]
    assert compute_fingerprints(pa.array(texts)).view(np.uint64).tolist() == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 4096), (3, 60), (0, 4096), (6, 4096)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, bucket_size
):
    rng = random.Random(3)
    hashes = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(500):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = {simhash - 2**63: simhash for simhash in hashes}
    nodes = create_literal_df(
        spark, [(simhash,) for simhash in signed], "fingerprint long"
    )
    edges = find_spanning_edges(nodes, max_distance, bucket_size).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, max_distance)
    )


def test_groups_match_brute_force_on_supplied_documents(spark, supplied, plans_of):
    table = pq.read_table(f"{supplied}/documents.parquet").to_pydict()
    hashes = dict(zip(table["doc_id"], map(fingerprint, table["text"]), strict=True))
    groups = find_connected_components(hashes, find_near_duplicate_pairs(hashes, 3))
    result = queries.simhash_near_dedup(spark, supplied)
    assert collect_sorted_rows(result) == sorted(
        (doc_id, f"{simhash:016x}", groups[doc_id])
        for doc_id, simhash in hashes.items()
    )
    assert_scalable(plans_of(result))


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    text, other_text = prose(1, 2000), prose(2, 50)
    texts = [
        None,
        " ",
        text,
        f"{text} more",
        other_text,
        other_text,
        text.upper().replace("É", "é"),
    ]
    ids = [5, 4, 7, 6, 8, 8, None]
    docs = documents(spark, texts, ids).withColumns(
        {name: F.lit("mine") for name in ("fingerprint", "row", "a.b")}
    )
    groups = collect_sorted_rows(near_duplicate_groups(docs).drop("fingerprint"))
    assert groups == [(None, 6), (4, 4), (5, 4), (6, 6), (7, 6), (8, 8), (8, 8)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id, texts[ids.index(doc_id)], *["mine"] * 3) for doc_id in (4, 6, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
