"""End-to-end tests for the corpus pipeline, from synthetic documents to token IDs."""

from pyspark.sql import functions as F

import corpus_pipeline
from bibliomart.llm.bpe.codec import decode
from bibliomart.llm.bpe.vocabulary import load_vocabulary
from bibliomart.operators.frames import create_literal_df
from bibliomart.scratch import materialize
from tests.llm.corpora import collect_by_id, documents, prose

PASSAGE, ITEM = prose(100, 90), prose(101, 30)


def write_corpus(spark, data_dir, texts: dict) -> str:
    """Write a corpus with some null languages, all-null sources, a duplicated third row and a column name collision."""
    rows = [
        (doc_id, text, "xx" if doc_id % 5 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows_with_duplicate = [*rows, *rows[2:3]]
    docs = create_literal_df(
        spark,
        rows_with_duplicate,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.withColumn("score", F.lit("mine")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: prose(n, 400) for n in range(8)} | {9: prose(9, 100_000)}
    dirty_texts = {
        10: None,
        11: "1 2 3",
        12: clean_texts[0],
        13: clean_texts[1].replace("ka", "KA"),
        14: f"{prose(14, 200)}<{PASSAGE}>",
        15: f"[{PASSAGE}]{prose(15, 200)}",
        16: PASSAGE,
        17: f"{prose(17, 200)} {ITEM}",
    }
    data_dir = write_corpus(spark, tmp_path, clean_texts | dirty_texts)
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, data_dir))
        assert name == "bpe_encoding" or output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert dropped_ids == [{10, 11}, {2, 12, 13}, {16}, {17}, set()]

    expected = clean_texts | {14: f"{prose(14, 200)}<>", 15: f"[]{prose(15, 200)}"}
    for doc_id, row in collect_by_id(decode(docs, load_vocabulary())).items():
        assert row.round_trips and row.text == row.decoded == expected[doc_id]
        assert (row.n_chars, row.n_tokens, row.score) == (
            len(row.text),
            len(row.token_ids),
            "mine",
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert result.collect() == [] and result.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trips",
    ]


def test_deduplicates_passages_below_byte_threshold_or_with_different_whitespace(spark):
    short_passage = prose(102, 51, ("a", "b", "c", "d"))
    assert len(short_passage.encode()) < 400
    texts = [
        f"one {short_passage} two",
        f"three {short_passage} four",
        PASSAGE,
        "five " + PASSAGE.replace(" ", "\n") + " six",
    ]
    rows_by_id = collect_by_id(
        corpus_pipeline.cut_repeated_strings(spark, documents(spark, texts), "")
    )
    assert [rows_by_id[doc_id].text for doc_id in range(4)] == [
        texts[0],
        "three four",
        PASSAGE,
        "five six",
    ]
