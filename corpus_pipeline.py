"""Preprocessing pipeline that converts raw documents to token IDs for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. All stages except the last preserve the input columns, regardless of name, and leave nulls
unchanged. Every stage processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.llm.bpe.codec import round_trip
from bibliomart.llm.bpe.vocabulary import load_vocabulary
from bibliomart.llm.decontamination import decontaminate
from bibliomart.llm.dedup.simhash import drop_near_duplicates
from bibliomart.llm.dedup.substrings import deduplicate_passages
from bibliomart.llm.dedup.suffix_array import deduplicate_substrings
from bibliomart.llm.language.identification import (
    filter_by_language,
    train_language_model,
)
from bibliomart.llm.tables import read_table
from bibliomart.scratch import drop_materialized, materialize
from bibliomart.session import overridden


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one of the languages present in the ``lang`` column.

    Texts that are null or contain no letters are dropped. Documents with a null ``lang`` are classified like any
    other, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 400-byte substrings, then 50-word passages that appear in an earlier document.

    The second pass catches passages that have fewer bytes or differ in whitespace. ``n_chars`` is recomputed.
    Documents with no remaining words are dropped, including null texts and long duplicate rows.
    """
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        substring_deduped_df = materialize(deduplicate_substrings(docs))
    deduped_df = deduplicate_passages(substring_deduped_df).filter(
        F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark test item. Null texts and uncontaminated duplicate rows are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the tokens decode to the original text).

    Existing columns with these names are overwritten, and any ``decoded`` column is dropped. Null texts have no tokens.
    """
    encoded_df = round_trip(docs, load_vocabulary())
    metric_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.expr("decoded = coalesce(text, '')"),
    }
    return encoded_df.withColumns(metric_columns).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_near_duplicate),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage reads the previous stage's output from the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = output_df
    return docs
