"""Decode landed response pages into one typed row per record.

A page is parsed in two steps. Its records are first extracted as JSON strings and then parsed individually,
so a schema mismatch in one record does not affect the rest of the page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.text import null_if_empty
from bibliomart.operators.splitting import spread
from bibliomart.schemas import WORK_FIELDS, to_ddl
from bibliomart.scratch import materialize
from bibliomart.session import PAGE_SETTINGS, job_defaults
from bibliomart.sources.tables import Source, open_tables, open_output_store

# The ``seq`` of the placeholder row for a page without records.
WHOLE_PAGE_SEQ = -1

UNREADABLE_PAGE = "unreadable_page"
EMPTY_PAGE = "empty_page"
MALFORMED_RECORD = "malformed_record"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_ENVELOPE_SCHEMA = (
    "page struct<meta: string, results: array<string>>, bytes int, _corrupt string"
)
_RECORD_SCHEMA = f"{to_ddl(WORK_FIELDS)}, _corrupt string"


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``results`` (the records as JSON strings) and ``next_cursor`` (null on the last page).

    Both are null unless the body is a complete JSON object with a ``results`` array.
    """
    # The parser ignores content after the first JSON value. Wrapping the body makes trailing content an error.
    body_bytes = F.octet_length("body")
    wrapped = F.concat(
        F.lit('{"page":'),
        "body",
        F.lit(',"bytes":'),
        body_bytes.cast("string"),
        F.lit("}"),
    )
    pages = spread(pages, max_bytes_per_core=32 << 20)
    parsed = _with_column_evaluated_once(
        pages, F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), "_parsed"
    )
    is_complete = F.col("_parsed._corrupt").isNull() & (
        F.col("_parsed.bytes") == body_bytes
    )
    is_readable = is_complete & F.col("_parsed.page.results").isNotNull()
    cursor = F.from_json("_parsed.page.meta", "next_cursor string")["next_cursor"]
    return parsed.withColumns(
        {
            "results": F.when(is_readable, F.col("_parsed.page.results")),
            "next_cursor": F.when(is_readable, null_if_empty(cursor)),
        }
    ).drop("_parsed")


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Explode each page's results into rows with the element's index (``place``) and JSON ``text``.

    A page without results yields one placeholder row, which retains the ``body`` if it is not ``readable``.
    """
    page_results = with_envelope(pages).select(
        "batch_id",
        "fetched_at",
        F.col("results").isNotNull().alias("readable"),
        F.when(F.col("results").isNull(), F.col("body")).alias("body"),
        _quote_string_elements(F.col("results"), F.col("body")).alias("results"),
    )
    return page_results.select(
        "*", F.posexplode_outer("results").alias("place", "text")
    ).drop("results")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Return one row per record in the ``raw_works`` schema, with its index in the page as ``seq``.

    ``defect`` flags a malformed record, or the placeholder row for an empty or unreadable page.
    The record fields of such a row are null. ``payload`` is the row's source JSON.
    """
    parsed = _with_column_evaluated_once(
        explode_page_results(pages),
        F.from_json("text", _RECORD_SCHEMA, _STRICT_JSON_OPTIONS),
        "record",
    )

    is_well_formed = F.col("text").startswith("{") & F.col("record._corrupt").isNull()
    defect = (
        F.when(~F.col("readable"), UNREADABLE_PAGE)
        .when(F.col("place").isNull(), EMPTY_PAGE)
        .when(is_well_formed, None)
        .otherwise(MALFORMED_RECORD)
    )
    return parsed.select(
        F.coalesce("place", F.lit(WHOLE_PAGE_SEQ)).cast("bigint").alias("seq"),
        "batch_id",
        "fetched_at",
        *(
            F.when(is_well_formed, F.col(f"record.{name}")).alias(name)
            for name in WORK_FIELDS
        ),
        defect.alias("defect"),
        F.when(F.col("place").isNull(), F.col("body"))
        .otherwise(F.coalesce("text", F.lit("null")))
        .alias("payload"),
    )


def materialize_page_query(df: DataFrame) -> DataFrame:
    """Materialize a query that reads page bodies, using buffer settings small enough for such large rows."""
    with job_defaults(df.sparkSession, PAGE_SETTINGS):
        return materialize(df)


def scan_work_pages(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Return every record of ``work_pages`` with its page, position, scalar fields and array lengths.

    The table ``scanned_records`` at ``destination`` also keeps the text of malformed records and of
    unreadable pages for inspection.
    """
    lengths = {
        "authorship_count": F.array_size("authorships"),
        "concept_count": F.array_size("concepts"),
        "reference_count": F.array_size("referenced_works"),
    }
    scanned = decode_pages(open_tables(spark, source)["work_pages"]).select(
        "batch_id",
        F.col("seq").cast("int").alias("item_no"),
        F.col("defect").isNotNull().alias("malformed"),
        *(
            name
            for name, data_type in WORK_FIELDS.items()
            if not data_type.startswith("array")
        ),
        *(length.alias(name) for name, length in lengths.items()),
        "defect",
        F.when(F.col("defect").isNotNull(), F.col("payload")).alias("payload"),
    )
    draft = open_output_store(spark, destination).begin()
    # Deduplicate redelivered pages after decoding, to shuffle narrow rows instead of whole page bodies.
    with job_defaults(spark, PAGE_SETTINGS):
        draft.put("scanned_records", scanned.distinct())
    records = draft.publish()["scanned_records"].filter(
        F.col("item_no") != WHOLE_PAGE_SEQ
    )
    return records.drop("defect", "payload")


def _with_column_evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer cannot inline it into downstream filters."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _quote_string_elements(results: Column, body: Column) -> Column:
    """Quote string elements that look like JSON objects, so they are not mistaken for records.

    The parser strips a string's quotes, making the two indistinguishable. In the rare case that a page has
    a string starting with a brace, it is parsed again with an escaped quote inserted before that brace.
    """
    marked_body = F.regexp_replace(body, r'"(?=\{|\\u007[bB])', r'"\\"')
    marked_results = F.from_json(marked_body, "results array<string>")["results"]
    quoted_results = F.zip_with(
        results,
        marked_results,
        lambda text, marked: F.when(
            marked.startswith('"{'), F.concat(marked, F.lit('"'))
        ).otherwise(text),
    )
    return F.when(
        body.contains('"{') | body.contains('"\\u007'), quoted_results
    ).otherwise(results)
