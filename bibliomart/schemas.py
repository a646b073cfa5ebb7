"""Explicit schemas for the incoming data and the warehouse tables. No schema is ever inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Length limits for stored strings, in code points.
MAX_CODE_LENGTH = 255
MAX_TITLE_LENGTH = 5000
COUNTRY_CODE_LENGTH = 2

# Target work counts for a trial run and a full harvest.
TRIAL_WORKS = 1_000
TARGET_WORKS = 500_000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the constraints that a database would enforce on it.

    ``required`` lists the non-null columns besides the primary key. ``references`` maps each foreign key
    column to the table it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: Mapping[str, "TableSpec"] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _code_length_limits(*columns: str) -> dict[str, int]:
    return dict.fromkeys(columns, MAX_CODE_LENGTH)


# Schema of a work as returned by the catalog service. Every field and array element is nullable.
WORK_FIELDS = {
    "id": "string",
    "title": "string",
    "display_name": "string",
    "publication_year": "int",
    "publication_date": "string",
    "cited_by_count": "int",
    "type": "string",
    "authorships": (
        "array<struct<author: struct<id: string, display_name: string>, institutions: array<struct<"
        "id: string, display_name: string, ror: string, country_code: string, type: string>>>>"
    ),
    "concepts": "array<struct<id: string, display_name: string, level: int>>",
    "referenced_works": "array<string>",
}

WORK_PAGES = TableSpec(
    "work_pages",
    {
        "batch_id": "bigint",
        "slice_name": "string",
        "request_cursor": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
RAW_WORKS = TableSpec(
    "raw_works",
    {"seq": "bigint", "batch_id": "bigint", "fetched_at": "timestamp", **WORK_FIELDS},
)
FETCH_ATTEMPTS = TableSpec(
    "fetch_attempts",
    {
        "attempt_id": "bigint",
        "slice_name": "string",
        "request_cursor": "string",
        "attempt_no": "int",
        "requested_at": "timestamp",
        "http_status": "int",
        "failure": "string",
        "elapsed_ms": "int",
    },
)
DELETE_REQUESTS = TableSpec(
    "delete_requests",
    {
        "request_id": "bigint",
        "entity_kind": "string",
        "entity_id": "string",
        "author_key": "bigint",
        "requested_at": "timestamp",
    },
    key=("request_id",),
)

DIM_INSTITUTIONS = TableSpec(
    "dim_institutions",
    {
        "institution_id": "string",
        "display_name": "string",
        "ror": "string",
        "country_code": "string",
        "type": "string",
    },
    key=("institution_id",),
    max_lengths={
        **_code_length_limits("institution_id", "ror", "type"),
        "country_code": COUNTRY_CODE_LENGTH,
    },
)
DIM_AUTHORS = TableSpec(
    "dim_authors",
    {
        "author_key": "bigint",
        "author_id": "string",
        "display_name": "string",
        "institution_id": "string",
        "start_date": "date",
        "end_date": "date",
        "is_current": "boolean",
    },
    key=("author_key",),
    required=("author_id", "start_date", "is_current"),
    references={"institution_id": DIM_INSTITUTIONS},
    max_lengths=_code_length_limits("author_id", "institution_id"),
)
DIM_CONCEPTS = TableSpec(
    "dim_concepts",
    {"concept_id": "string", "display_name": "string", "level": "int"},
    key=("concept_id",),
    max_lengths=_code_length_limits("concept_id"),
)
FACT_WORKS = TableSpec(
    "fact_works",
    {
        "work_id": "string",
        "title": "string",
        "publication_year": "int",
        "cited_by_count": "int",
        "type": "string",
    },
    key=("work_id",),
    required=("title", "cited_by_count"),
    max_lengths=_code_length_limits("work_id", "type"),
)
BRIDGE_WORK_AUTHORS = TableSpec(
    "bridge_work_authors",
    {"work_id": "string", "author_key": "bigint"},
    key=("work_id", "author_key"),
    references={"work_id": FACT_WORKS, "author_key": DIM_AUTHORS},
    max_lengths=_code_length_limits("work_id"),
)
BRIDGE_WORK_CONCEPTS = TableSpec(
    "bridge_work_concepts",
    {"work_id": "string", "concept_id": "string"},
    key=("work_id", "concept_id"),
    references={"work_id": FACT_WORKS, "concept_id": DIM_CONCEPTS},
    max_lengths=_code_length_limits("work_id", "concept_id"),
)
BRIDGE_WORK_CITATIONS = TableSpec(
    "bridge_work_citations",
    {"citing_work_id": "string", "cited_work_id": "string"},
    key=("citing_work_id", "cited_work_id"),
    references={"citing_work_id": FACT_WORKS, "cited_work_id": FACT_WORKS},
    max_lengths=_code_length_limits("citing_work_id", "cited_work_id"),
)

INCOMING_TABLES = (WORK_PAGES, RAW_WORKS, FETCH_ATTEMPTS, DELETE_REQUESTS)
BRIDGES = (BRIDGE_WORK_AUTHORS, BRIDGE_WORK_CONCEPTS, BRIDGE_WORK_CITATIONS)

# Tables in which a load can update existing rows. Loads only append to the others.
MUTABLE_TABLES = (DIM_AUTHORS, FACT_WORKS)

# In dependency order: every table comes after the tables it references.
WAREHOUSE_TABLES = (DIM_INSTITUTIONS, DIM_AUTHORS, DIM_CONCEPTS, FACT_WORKS, *BRIDGES)

# Audit tables that a load commits together with the warehouse tables.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "harvest": "string",
        "batch_id": "bigint",
        "seq": "bigint",
        "reason": "string",
        "payload": "string",
    },
)
LOAD_LOG = TableSpec(
    "load_log",
    {
        "harvest": "string",
        "batch_id": "bigint",
        "fetched": "bigint",
        "loaded": "bigint",
        "digest": "bigint",
    },
)
