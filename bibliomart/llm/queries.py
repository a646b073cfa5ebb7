"""Jobs that run each operator with production settings on a directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text). Every job returns one row per document or page, and reports long
outputs as SHA-256 hashes so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.llm.bpe.codec import round_trip
from bibliomart.llm.bpe.vocabulary import load_vocabulary
from bibliomart.llm.decontamination import find_contamination
from bibliomart.llm.dedup.simhash import near_duplicate_groups
from bibliomart.llm.dedup.substrings import remove_repeated_passages
from bibliomart.llm.dedup.suffix_array import remove_repeated_bytes
from bibliomart.llm.html.extraction import extract_main_text, train_extractor
from bibliomart.llm.language.identification import (
    identify_languages,
    train_language_model,
)
from bibliomart.llm.quality.compression import score_quality, train_quality_classifier
from bibliomart.llm.quality.rules import evaluate_quality
from bibliomart.llm.tables import read_table

GOOD_SCORE_THRESHOLD = 0.3


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that are duplicated in the corpus and summarise the result per document."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    span_count = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        _sha256("kept").alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in an earlier document and summarise the result per document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("kept", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its transitive near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("violates", ",").alias("violates")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the 20% marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    scored = score_quality(
        docs,
        train_quality_classifier(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenized = round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_file)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("distance").alias("distance")
    )
    doc_stats = (
        docs.select("doc_id").join(summary, "doc_id", "left").fillna(0, ["n_items"])
    )
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "distance"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
