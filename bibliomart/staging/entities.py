"""Flatten cleaned records into mentions of institutions, authors, concepts and cited works.

Each array is exploded separately to avoid a Cartesian product. Outer explodes are used because Spark infers
a filter from a regular explode, which would evaluate the array's cleaning expression two more times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.operators.dedup import keep_first_per_key
from bibliomart.sources.tables import Source
from bibliomart.staging.records import ARRIVAL_ORDER, read_accepted_records

# Arrival order of mentions: by record, then by position in the record's array.
MENTION_ORDER = (*ARRIVAL_ORDER, "pos")


def extract_institution_mentions(records: DataFrame) -> DataFrame:
    """Return the first institution of every authorship, including authorships without an author."""
    exploded = records.select(
        *ARRIVAL_ORDER,
        "work_id",
        F.posexplode_outer("authors.institution").alias("pos", "entry"),
    )
    return exploded.select(*MENTION_ORDER, "work_id", "entry.*").filter(
        F.col("institution_id").isNotNull()
    )


def extract_author_mentions(records: DataFrame) -> DataFrame:
    """Return every author mention that has an ID, with its affiliation and the record's publication date."""
    exploded = records.select(
        *ARRIVAL_ORDER,
        "work_id",
        "pub_date",
        F.posexplode_outer("authors").alias("pos", "entry"),
    )
    return exploded.select(
        *MENTION_ORDER,
        "work_id",
        "entry.author_id",
        "entry.display_name",
        "entry.institution.institution_id",
        "pub_date",
    ).filter(F.col("author_id").isNotNull())


def extract_concept_mentions(records: DataFrame) -> DataFrame:
    exploded = records.select(
        *ARRIVAL_ORDER, "work_id", F.posexplode_outer("concepts").alias("pos", "entry")
    )
    return exploded.select(*MENTION_ORDER, "work_id", "entry.*").filter(
        F.col("concept_id").isNotNull()
    )


def explode_references(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record and cited work, retaining the given ``columns`` of the record."""
    citing = F.col("work_id").alias("citing_work_id")
    cited = F.explode_outer("cited_work_ids").alias("cited_work_id")
    return records.select(*columns, citing, cited).filter(
        F.col("cited_work_id").isNotNull()
    )


def extract_institutions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct primary institutions of each accepted record, keeping the first mention of each."""
    mentions = extract_institution_mentions(
        read_accepted_records(spark, source)
    ).select(
        "seq",
        "institution_id",
        "work_id",
        "pos",
        "display_name",
        "ror",
        "country_code",
        "type",
    )
    return keep_first_per_key(mentions, ["seq", "institution_id"], "pos")


def extract_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Return one dated observation per accepted record and author, as input to the affiliation history."""
    mentions = extract_author_mentions(read_accepted_records(spark, source)).select(
        "seq",
        "author_id",
        "batch_id",
        "work_id",
        "pos",
        "display_name",
        "institution_id",
        "pub_date",
    )
    return keep_first_per_key(mentions, ["seq", "author_id"], "pos")


def extract_concepts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct concepts of each accepted record, keeping the first mention of each."""
    mentions = extract_concept_mentions(read_accepted_records(spark, source)).select(
        "seq", "concept_id", "work_id", "pos", "display_name", "level"
    )
    return keep_first_per_key(mentions, ["seq", "concept_id"], "pos")


def extract_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct works cited by each accepted record, whether or not they are stored."""
    references = explode_references(read_accepted_records(spark, source), "seq")
    return references.select("seq", "cited_work_id", "citing_work_id").distinct()
