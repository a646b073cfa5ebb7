"""DuckDB SQL reference queries that independently verify the merges, loads, deletions and reports."""

from bibliomart.analytics import sql as analytics
from bibliomart.schemas import WAREHOUSE_TABLES
from bibliomart.staging.sql import (
    STAGED_PAGES,
    STAGED_RECORDS,
    build_staging_ctes,
    build_scd2_ctes,
)


def _upsert_works_sql(existing_works: str) -> str:
    return f"""
    SELECT work_id, first(title ORDER BY arrival) AS title,
           first(publication_year ORDER BY arrival) AS publication_year,
           last(cited_by_count ORDER BY arrival) AS cited_by_count,
           last(type ORDER BY arrival) FILTER (type IS NOT NULL) AS type
    FROM (SELECT *, 0 AS arrival FROM {existing_works}
          UNION ALL
          SELECT work_id, left(any_title, 5000), publication_year, coalesce(cited_by_count, 0), type,
                 row_number() OVER (ORDER BY batch_id, seq) FROM accepted)
    GROUP BY work_id"""


_INCOMING_LINKS = {
    "bridge_work_authors": """
        SELECT b.work_id, coalesce(o.author_key, k.author_key)
        FROM bylines b ASOF LEFT JOIN opened o ON b.author_id = o.author_id AND b.batch_id >= o.batch_id
        LEFT JOIN known k ON k.author_id = b.author_id
        WHERE b.is_last_copy AND b.author_id IS NOT NULL""",
    "bridge_work_concepts": "SELECT work_id, concept_id FROM topics WHERE is_last_copy",
    "bridge_work_citations": """
        SELECT citing_work_id, cited_work_id FROM listed l
        WHERE is_last_copy AND (cited_work_id IN (SELECT work_id FROM fact_works)
            OR l.batch_id >= (SELECT min(batch_id) FROM accepted WHERE work_id = cited_work_id))""",
}

# Queries for each table's contents after a load, built on the staging CTEs.
_MERGED_TABLE_QUERIES = {
    "dim_institutions": """
        SELECT * FROM dim_institutions UNION ALL
        SELECT institution_id, display_name, ror, country_code, type
        FROM institutions ANTI JOIN dim_institutions USING (institution_id)
        QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY batch_id, seq, pos) = 1""",
    "dim_authors": "SELECT * FROM history",
    "dim_concepts": """
        SELECT * FROM dim_concepts UNION ALL
        SELECT concept_id, display_name, level FROM topics ANTI JOIN dim_concepts USING (concept_id)
        QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY batch_id, seq, pos) = 1""",
    "fact_works": _upsert_works_sql("fact_works"),
    **{
        name: f"FROM {name} UNION ALL ({query} EXCEPT FROM {name})"
        for name, query in _INCOMING_LINKS.items()
    },
}

_LOAD_CTES = f"WITH {STAGED_RECORDS}, {build_scd2_ctes('dim_authors')}"

MERGE_INSTITUTIONS = f"{_LOAD_CTES} {_MERGED_TABLE_QUERIES['dim_institutions']}"
MERGE_CONCEPTS = f"{_LOAD_CTES} {_MERGED_TABLE_QUERIES['dim_concepts']}"
UPSERT_WORKS = f"{_LOAD_CTES} {_MERGED_TABLE_QUERIES['fact_works']}"
SCD2_AUTHORS = f"{_LOAD_CTES} {_MERGED_TABLE_QUERIES['dim_authors']}"
LINK_WORK_AUTHORS = f"{_LOAD_CTES} SELECT DISTINCT * FROM ({_MERGED_TABLE_QUERIES['bridge_work_authors']})"
LINK_WORK_CONCEPTS = f"{_LOAD_CTES} SELECT DISTINCT * FROM ({_MERGED_TABLE_QUERIES['bridge_work_concepts']})"
BRIDGE_CITATIONS_WAREHOUSE = f"{_LOAD_CTES} SELECT DISTINCT * FROM ({_MERGED_TABLE_QUERIES['bridge_work_citations']})"

BRIDGE_CITATIONS_BATCH = f"""
WITH {STAGED_RECORDS}
SELECT * FROM bridge_work_citations UNION
SELECT citing_work_id, cited_work_id FROM listed l
JOIN accepted a ON a.work_id = cited_work_id AND a.batch_id = l.batch_id WHERE l.is_last_copy"""

BACKFILL_CITATIONS = f"""
WITH {STAGED_RECORDS},
edges AS (
    SELECT citing_work_id, cited_work_id, max(batch_id) AS citing_batch_id FROM listed
    WHERE is_last_copy GROUP BY ALL),
targets AS (SELECT work_id AS cited_work_id, min(batch_id) AS resolved_batch_id FROM accepted GROUP BY ALL)
SELECT citing_work_id, cited_work_id, citing_batch_id, resolved_batch_id
FROM edges JOIN targets USING (cited_work_id) ANTI JOIN bridge_work_citations USING (citing_work_id, cited_work_id)
WHERE resolved_batch_id > citing_batch_id AND cited_work_id NOT IN (SELECT work_id FROM fact_works)"""

_CITATION_AND_WORK_EVENTS = """
    SELECT batch_id, citing_work_id, cited_work_id FROM listed WHERE is_last_copy
    UNION ALL SELECT batch_id, NULL, work_id FROM accepted"""

COMPLETE_CITATIONS = f"""
WITH events AS (
    SELECT [1, batch_id] AS page, * FROM (WITH {STAGED_PAGES} {_CITATION_AND_WORK_EVENTS})
    UNION ALL SELECT [2, batch_id], * FROM (WITH {STAGED_RECORDS} {_CITATION_AND_WORK_EVENTS})),
targets AS (SELECT cited_work_id, min(page) AS arrival FROM events WHERE citing_work_id IS NULL GROUP BY ALL)
SELECT citing_work_id, cited_work_id, min(page)[1]::INT AS listed_load, min(page)[2] AS listed_batch_id,
       arrival[1]::INT AS resolved_load, arrival[2] AS resolved_batch_id
FROM events JOIN targets USING (cited_work_id) ANTI JOIN bridge_work_citations USING (citing_work_id, cited_work_id)
WHERE citing_work_id IS NOT NULL AND cited_work_id NOT IN (SELECT work_id FROM fact_works)
GROUP BY citing_work_id, cited_work_id, arrival HAVING max(page) FILTER (page[1] <= arrival[1]) < arrival"""

MERGE_DUPLICATE_WORKS = r"""
WITH RECURSIVE signed AS (
    SELECT work_id, author_id, trim(regexp_replace(lower(title), '[^\pL\p{Nd}]+', ' ', 'g')) AS title_key
    FROM fact_works JOIN bridge_work_authors USING (work_id) JOIN dim_authors USING (author_key)),
twins AS (
    SELECT DISTINCT a.work_id, b.work_id AS twin FROM signed a JOIN signed b USING (title_key, author_id)
    WHERE title_key <> ''),
reached(work_id, twin) AS (
    SELECT work_id, work_id FROM fact_works
    UNION SELECT r.work_id, t.twin FROM reached r JOIN twins t ON t.work_id = r.twin),
survivors AS (SELECT work_id, min(twin) AS survivor FROM reached GROUP BY ALL),
citations AS (
    SELECT DISTINCT coalesce(a.survivor, citing_work_id) AS citing, coalesce(b.survivor, cited_work_id) AS cited
    FROM bridge_work_citations
    LEFT JOIN survivors a ON a.work_id = citing_work_id LEFT JOIN survivors b ON b.work_id = cited_work_id
    WHERE citing <> cited OR citing_work_id = cited_work_id)
SELECT kept AS work_id, merged_works,
       (SELECT count(DISTINCT author_key) FROM bridge_work_authors JOIN survivors USING (work_id)
        WHERE survivor = kept) AS author_links,
       (SELECT count(DISTINCT concept_id) FROM bridge_work_concepts JOIN survivors USING (work_id)
        WHERE survivor = kept) AS concept_links,
       (SELECT count(*) FROM citations WHERE citing = kept) AS reference_count,
       (SELECT count(*) FROM citations WHERE cited = kept) AS inbound_count
FROM (SELECT survivor AS kept, count(*) AS merged_works FROM survivors GROUP BY ALL)"""

CREATE_WAREHOUSE = analytics.TABLE_ROW_COUNTS

LOAD_BATCH = _LOAD_CTES + "\nUNION ALL".join(
    f"""
    SELECT '{spec.name}' AS table_name, count(s.{spec.key[0]}) AS rows_before,
           count(*) - rows_before AS rows_inserted,
           count(s.{spec.key[0]}) FILTER (s IS DISTINCT FROM m) AS rows_updated, count(*) AS rows_after
    FROM ({_MERGED_TABLE_QUERIES[spec.name]}) m LEFT JOIN (SELECT DISTINCT * FROM {spec.name}) s USING ({", ".join(spec.key)})"""
    for spec in WAREHOUSE_TABLES
)

_CONTROL_TOTALS = {
    "fact_works": "coalesce(sum(m.cited_by_count), 0)",
    "dim_authors": "count(*) FILTER (m.is_current)",
}

_REFRESH_STATS = "\nUNION ALL".join(
    f"""
    SELECT '{spec.name}' AS table_name, count(*) - count(s.{spec.key[0]}) AS inserted,
           count(s.{spec.key[0]}) FILTER (s IS DISTINCT FROM m) AS updated, count(*) AS row_count,
           ({_CONTROL_TOTALS.get(spec.name, "NULL")})::BIGINT AS control_total, '{",".join(spec.key)}' AS key_columns
    FROM (SELECT DISTINCT * FROM ({_MERGED_TABLE_QUERIES[spec.name]})) m
    LEFT JOIN (SELECT DISTINCT * FROM {spec.name}) s USING ({", ".join(spec.key)})"""
    for spec in WAREHOUSE_TABLES
)

REFRESH_DATABASE = f"""{_LOAD_CTES}
SELECT run_no, table_name, if(run_no = 1, inserted, 0) AS rows_inserted, if(run_no = 1, updated, 0) AS rows_updated,
       row_count, control_total, key_columns
FROM (SELECT unnest([1, 2]) AS run_no, * FROM ({_REFRESH_STATS}))"""

_FIRST_HALF = """
    SELECT DISTINCT * FROM raw_works
    QUALIFY dense_rank() OVER (ORDER BY batch_id) <= ceil(count(DISTINCT batch_id) OVER () / 2)"""
_MERGED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _MERGED_TABLE_QUERIES.items()
)

RESUME_FAILED_LOAD = f"""
SELECT unnest([1, 2]) AS stage_no, * FROM (WITH {build_staging_ctes(_FIRST_HALF)}, {build_scd2_ctes("dim_authors")} {_MERGED_ROW_COUNTS})
UNION ALL SELECT unnest([3, 4]), * FROM ({_LOAD_CTES} {_MERGED_ROW_COUNTS})"""

RUN_TO_TARGET = f"""
WITH {STAGED_RECORDS},
arrived AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, seq) AS place,
           verdict = 'accepted'
               AND row_number() OVER (PARTITION BY work_id, verdict ORDER BY batch_id, seq) = 1 AS is_new
    FROM judged),
counted AS (SELECT *, sum(is_new::INT) OVER (ORDER BY place) - is_new::INT AS works_before FROM arrived),
runs AS (
    SELECT run_no, target::BIGINT AS target,
           (SELECT count(*) FROM counted WHERE works_before < target) AS reached
    FROM (VALUES (1, 1000), (2, 1000), (3, 500000)) AS planned(run_no, target)),
stored AS (
    SELECT run_no, work_id, arg_max(coalesce(cited_by_count, 0), place) AS citations
    FROM runs JOIN arrived ON place <= reached AND verdict = 'accepted' GROUP BY ALL)
SELECT run_no, target, reached - lag(reached, 1, 0) OVER (ORDER BY run_no) AS records_consumed,
       count(work_id) AS works_after, coalesce(sum(citations), 0)::BIGINT AS total_citations,
       count(work_id) >= target AS target_met
FROM runs LEFT JOIN stored USING (run_no) GROUP BY run_no, target, reached"""

INGEST_WORK_PAGES = f"""
WITH {STAGED_PAGES},
works AS ({_upsert_works_sql("(FROM fact_works LIMIT 0)")}),
edges AS (
    SELECT DISTINCT citing_work_id, cited_work_id FROM listed l
    WHERE is_last_copy AND l.batch_id >= (SELECT min(batch_id) FROM accepted WHERE work_id = cited_work_id))
SELECT w.*,
       (SELECT count(DISTINCT author_id) FROM bylines WHERE is_last_copy AND work_id = w.work_id) AS author_count,
       (SELECT count(DISTINCT concept_id) FROM topics WHERE is_last_copy AND work_id = w.work_id) AS concept_count,
       (SELECT count(*) FROM edges WHERE citing_work_id = w.work_id) AS reference_count,
       (SELECT count(*) FROM edges WHERE cited_work_id = w.work_id) AS inbound_count
FROM works w"""

# Per-table predicates matching the rows that the delete requests remove.
_DELETE_PREDICATES = {
    "dim_institutions": "institution_id IN (SELECT institution_id FROM institutions WHERE NOT in_use)",
    "dim_authors": "author_key IN (FROM versions)",
    "dim_concepts": "concept_id IN (FROM concepts)",
    "fact_works": "work_id IN (FROM works)",
    "bridge_work_authors": "work_id IN (FROM works) OR author_key IN (FROM versions)",
    "bridge_work_concepts": "work_id IN (FROM works) OR concept_id IN (FROM concepts)",
    "bridge_work_citations": "citing_work_id IN (FROM works) OR cited_work_id IN (FROM works)",
}

CASCADE_DELETE = """
WITH works AS (SELECT work_id FROM fact_works JOIN delete_requests ON entity_kind = 'work' AND entity_id = work_id),
concepts AS (
    SELECT concept_id FROM dim_concepts JOIN delete_requests ON entity_kind = 'concept' AND entity_id = concept_id),
versions AS (
    SELECT author_key FROM dim_authors JOIN delete_requests USING (author_key) WHERE entity_kind = 'author_version'),
institutions AS (
    SELECT DISTINCT institution_id,
           EXISTS (FROM dim_authors a
                   WHERE a.institution_id = i.institution_id AND a.author_key NOT IN (FROM versions)) AS in_use
    FROM dim_institutions i JOIN delete_requests ON entity_kind = 'institution' AND entity_id = institution_id)
""" + "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER ({predicate}) AS rows_deleted,
           count(*) FILTER (NOT ({predicate})) AS rows_after,
           (SELECT count(*) FROM institutions WHERE in_use AND '{name}' = 'dim_institutions') AS refused
    FROM {name}""" for name, predicate in _DELETE_PREDICATES.items()
)

_REPAIRED_TABLE_QUERIES = {
    "dim_institutions": """
        SELECT institution_id FROM dim_institutions
        UNION SELECT institution_id FROM dim_authors WHERE institution_id IS NOT NULL""",
    "dim_authors": "FROM dim_authors",
    "dim_concepts": "FROM dim_concepts",
    "fact_works": "FROM fact_works",
    "bridge_work_authors": """
        SELECT DISTINCT work_id, author_key
        FROM bridge_work_authors JOIN fact_works USING (work_id) JOIN dim_authors USING (author_key)""",
    "bridge_work_concepts": """
        SELECT DISTINCT work_id, concept_id
        FROM bridge_work_concepts JOIN fact_works USING (work_id) JOIN dim_concepts USING (concept_id)""",
    "bridge_work_citations": """
        SELECT DISTINCT citing_work_id, cited_work_id FROM bridge_work_citations
        JOIN fact_works a ON a.work_id = citing_work_id JOIN fact_works b ON b.work_id = cited_work_id""",
}

REPAIR_WAREHOUSE = """
WITH rechained AS (
    SELECT *, lead(start_date) OVER (PARTITION BY author_id ORDER BY author_key) AS next_start FROM dim_authors
    QUALIFY end_date IS DISTINCT FROM next_start OR is_current <> (next_start IS NULL))
""" + "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
           (SELECT count(*) FROM rechained WHERE '{name}' = 'dim_authors') AS rows_updated, count(*) AS rows_after
    FROM ({query})""" for name, query in _REPAIRED_TABLE_QUERIES.items()
)

ANALYSIS_REPORT = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, sum({column})::DOUBLE AS total FROM ({query})"
    for name, query, column in [
        ("table_row_counts", analytics.TABLE_ROW_COUNTS, "row_count"),
        ("publication_trends", analytics.PUBLICATION_TRENDS, "total_works"),
        ("top_cited_works", analytics.TOP_CITED_WORKS, "cited_by_count"),
        ("top_concepts", analytics.TOP_CONCEPTS, "usage_count"),
        (
            "concept_level_distribution",
            analytics.CONCEPT_LEVEL_DISTRIBUTION,
            "total_assignments",
        ),
        ("top_institutions", analytics.TOP_INSTITUTIONS, "author_count"),
        (
            "institutions_by_country",
            analytics.INSTITUTIONS_BY_COUNTRY,
            "institution_count",
        ),
        (
            "author_affiliation_changes",
            analytics.AUTHOR_AFFILIATION_CHANGES,
            "version_count",
        ),
        ("most_coauthored_works", analytics.MOST_COAUTHORED_WORKS, "co_author_count"),
        (
            "avg_authors_per_work",
            analytics.AVG_AUTHORS_PER_WORK,
            "avg_authors_per_work",
        ),
        ("top_inbound_citations", analytics.TOP_INBOUND_CITATIONS, "inbound_citations"),
        ("data_quality_counts", analytics.DATA_QUALITY_COUNTS, "uncited_works"),
    ]
)
