"""Validate and clean raw records.

Validation and cleaning are row-level transformations that need no shuffle. Redelivered duplicates are kept:
downstream merges resolve them by arrival order, so only jobs that list or count records deduplicate.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.dates import date_source, publication_date
from bibliomart.functions.ids import ID_PREFIX, clean_id
from bibliomart.functions.text import null_if_empty
from bibliomart.operators.dedup import keep_last_per_key
from bibliomart.operators.frames import union_all
from bibliomart.operators.numbering import get_nth_row
from bibliomart.operators.splitting import spread, build_expanding_ranges
from bibliomart.schemas import (
    COUNTRY_CODE_LENGTH,
    MAX_CODE_LENGTH,
    MAX_TITLE_LENGTH,
    TRIAL_WORKS,
    WORK_FIELDS,
)
from bibliomart.session import run_concurrently
from bibliomart.sources.pages import decode_pages, materialize_page_query
from bibliomart.sources.tables import Source, open_tables, open_output_store

ACCEPTED = "accepted"

# Sort columns that define the arrival order of records.
ARRIVAL_ORDER = ("batch_id", "seq")


class Position(NamedTuple):
    """A record's position in the arrival order."""

    batch_id: int
    seq: int

    def is_passed(self) -> Column:
        """Return a predicate matching rows that arrived after this position."""
        batch_id = F.col("batch_id")
        return (batch_id > self.batch_id) | (
            (batch_id == self.batch_id) & (F.col("seq") > self.seq)
        )


def with_verdict(raw_df: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """Add the normalized ``work_id`` and a ``verdict``: 'accepted', or the first rejection reason."""

    def has_null_first_institution(authorship: Column) -> Column:
        institutions = authorship["institutions"]
        return (F.array_size(institutions) > 0) & F.get(institutions, 0).isNull()

    verdict = (
        F.when(F.col("work_id").isNull(), "missing_id")
        .when(_title().isNull(), "missing_title")
        .when(F.exists("authorships", F.isnull), "null_authorship")
        .when(F.exists("authorships", has_null_first_institution), "null_institution")
        .when(F.exists("concepts", F.isnull), "null_concept")
        .otherwise(ACCEPTED)
    )
    return raw_df.withColumn("work_id", clean_id(F.col("id"), id_prefix)).withColumn(
        "verdict", verdict
    )


def validate_records(input_df: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """Validate landed pages or decoded records and return the records with a ``verdict``.

    A page without records yields a single row whose verdict gives the reason.
    """
    if "body" in input_df.columns:
        validated_df = with_verdict(decode_pages(input_df), id_prefix)
        return validated_df.withColumn("verdict", F.coalesce("defect", "verdict"))
    return with_verdict(spread(input_df, max_bytes_per_core=1 << 20), id_prefix)


def raw_record_json(validated_df: DataFrame) -> Column:
    """Return a validated record as JSON: the original payload if available, otherwise its serialized fields."""
    return (
        F.col("payload")
        if "payload" in validated_df.columns
        else F.to_json(F.struct(*WORK_FIELDS))
    )


def clean_columns(id_prefix: str = ID_PREFIX) -> list[Column]:
    """Return the column expressions that clean a validated record.

    Entity arrays preserve the positions of the raw arrays; an element without a usable id gets a null id.
    """

    def clean_author(authorship: Column) -> Column:
        return F.struct(
            clean_id(authorship["author"]["id"], id_prefix).alias("author_id"),
            authorship["author"]["display_name"].alias("display_name"),
            clean_institution(F.get(authorship["institutions"], 0)).alias(
                "institution"
            ),
        )

    def clean_institution(institution: Column) -> Column:
        return F.struct(
            clean_id(institution["id"], id_prefix).alias("institution_id"),
            institution["display_name"].alias("display_name"),
            institution["ror"].alias("ror"),
            null_if_empty(
                F.substring(institution["country_code"], 1, COUNTRY_CODE_LENGTH)
            ).alias("country_code"),
            institution["type"].alias("type"),
        )

    def clean_concept(concept: Column) -> Column:
        return F.struct(
            clean_id(concept["id"], id_prefix).alias("concept_id"),
            concept["display_name"].alias("display_name"),
            concept["level"].alias("level"),
        )

    cited_ids = F.transform(
        "referenced_works", lambda raw_id: clean_id(raw_id, id_prefix)
    )
    return [
        *map(F.col, ("seq", "batch_id", "fetched_at", "work_id")),
        F.substring(_title(), 1, MAX_TITLE_LENGTH).alias("title"),
        F.col("publication_year"),
        F.coalesce("cited_by_count", F.lit(0)).alias("cited_by_count"),
        F.col("type"),
        publication_date(F.col("publication_date"), F.col("publication_year")).alias(
            "pub_date"
        ),
        F.transform("authorships", clean_author).alias("authors"),
        F.transform("concepts", clean_concept).alias("concepts"),
        F.array_distinct(cited_ids).alias("cited_work_ids"),
    ]


def has_overlong_code(record: Column) -> Column:
    """Check whether any id, type or ROR code in a ``clean_columns`` struct exceeds ``MAX_CODE_LENGTH``."""
    work_codes = F.array(record["work_id"], record["type"])
    institution_codes = (
        record["authors"]["institution"][name]
        for name in ("institution_id", "ror", "type")
    )
    arrays = F.array(
        work_codes,
        record["authors"]["author_id"],
        record["concepts"]["concept_id"],
        *institution_codes,
    )
    codes = F.flatten(F.array_compact(arrays))
    return F.exists(codes, lambda code: F.length(code) > MAX_CODE_LENGTH)


def get_accepted_records(input_df: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """Return the cleaned, accepted records from landed pages or decoded records."""
    validated_df = validate_records(input_df, id_prefix)
    return validated_df.filter(F.col("verdict") == ACCEPTED).select(
        *clean_columns(id_prefix)
    )


def read_accepted_records(spark: SparkSession, source: Source) -> DataFrame:
    return get_accepted_records(open_tables(spark, source)["raw_works"])


def deduplicate_works_per_page(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the last record per page and work. Only that record's links are loaded."""
    return keep_last_per_key(
        records.select("batch_id", "work_id", "seq", *columns),
        ["batch_id", "work_id"],
        "seq",
    )


def quarantine_works(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Split ``raw_works`` into the tables ``accepted_works`` and ``rejected_works``, preserving all columns.

    Returns each record's verdict, read back from the two tables.
    """
    validated_df = with_verdict(open_tables(spark, source)["raw_works"])
    is_accepted = F.col("verdict") == ACCEPTED
    txn = open_output_store(spark, destination).begin()
    run_concurrently(
        spark,
        lambda: txn.put(
            "accepted_works", validated_df.filter(is_accepted).dropDuplicates(["seq"])
        ),
        lambda: txn.put(
            "rejected_works", validated_df.filter(~is_accepted).dropDuplicates(["seq"])
        ),
    )
    snapshot = txn.publish()
    combined_df = union_all(
        snapshot[name] for name in ("accepted_works", "rejected_works")
    )
    return combined_df.select("seq", "batch_id", "work_id", "verdict")


def project_work_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Project each well-formed record of ``work_pages`` to a JSON document of the fields that are loaded."""
    decoded_df = decode_pages(open_tables(spark, source)["work_pages"]).filter(
        F.col("defect").isNull()
    )
    document = F.to_json(F.struct(*WORK_FIELDS))
    documents_df = decoded_df.select(
        "batch_id",
        F.col("seq").cast("int").alias("item_no"),
        document.alias("document"),
    )
    return materialize_page_query(documents_df.distinct())


def filter_valid_works(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records that have both required fields: an id and a title."""
    validated_df = with_verdict(open_tables(spark, source)["raw_works"])
    valid_df = validated_df.filter(F.col("work_id").isNotNull() & _title().isNotNull())
    return valid_df.select(
        "seq", "batch_id", "work_id", _title().alias("title")
    ).distinct()


def project_fact_works(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned fact row per accepted record, without deduplicating by work."""
    columns = [
        "seq",
        "batch_id",
        "work_id",
        "title",
        "publication_year",
        "cited_by_count",
        "type",
    ]
    return read_accepted_records(spark, source).select(*columns).distinct()


def limit_to_target(
    spark: SparkSession, source: Source, target: int = TRIAL_WORKS
) -> DataFrame:
    """Return the first ``target`` raw records by arrival order, avoiding the single-partition shuffle of ``limit``."""
    raw_df = open_tables(spark, source)["raw_works"].select("seq", "batch_id", "id")
    for range_df in build_expanding_ranges(raw_df, "batch_id", 2 * target):
        if cutoff := get_nth_row(range_df.select(*ARRIVAL_ORDER).distinct(), target):
            return range_df.filter(~Position(*cutoff).is_passed()).distinct()
    return raw_df.distinct()


def last_work_per_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``seq`` of the last record per page and work, which supplies the work's links."""
    return deduplicate_works_per_page(read_accepted_records(spark, source))


def resolve_publication_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the publication date and its source for every raw record, including rejected ones."""
    raw_date = F.col("publication_date")
    year = F.col("publication_year")
    raw_df = open_tables(spark, source)["raw_works"]
    return raw_df.select(
        "seq",
        publication_date(raw_date, year).alias("pub_date"),
        date_source(raw_date, year).alias("date_source"),
    ).distinct()


def normalize_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Count mentions and distinct raw variants per entity kind and normalized id."""
    institution_ids = F.transform(
        "authorships", lambda authorship: authorship["institutions"]["id"]
    )
    id_arrays = {
        "work": F.array("id"),
        "author": F.col("authorships.author.id"),
        "institution": F.flatten(F.array_compact(institution_ids)),
        "concept": F.col("concepts.id"),
        "reference": F.col("referenced_works"),
    }
    raw_df = open_tables(spark, source)["raw_works"]
    records_df = raw_df.select(
        "seq", *(ids.alias(kind) for kind, ids in id_arrays.items())
    ).dropDuplicates(["seq"])
    raw_id_counts_df = (
        records_df.unpivot([], list(id_arrays), "entity_kind", "raw_ids")
        .select("entity_kind", F.explode("raw_ids").alias("raw_id"))
        .filter(F.col("raw_id").isNotNull())
        .groupBy("entity_kind", "raw_id")
        .agg(F.count("*").alias("mentions"))
    )
    return raw_id_counts_df.groupBy(
        "entity_kind", clean_id(F.col("raw_id")).alias("clean_id")
    ).agg(F.sum("mentions").alias("mentions"), F.count("*").alias("spellings"))


def _title() -> Column:
    return F.coalesce(
        null_if_empty(F.col("title")), null_if_empty(F.col("display_name"))
    )
