"""DuckDB reference queries used to independently verify the staging jobs."""

from bibliomart.sources.sql import DECODED_PAGES


def clean_id_sql(id_expr: str) -> str:
    whitespace = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"
    trimmed = f"regexp_replace({id_expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"
    return rf"nullif(regexp_replace({trimmed}, '(?s)^https://catalog\.example/(.*/)?', ''), '')"


def build_staging_ctes(source_query: str = "SELECT DISTINCT * FROM raw_works") -> str:
    """Build the CTEs that validate and flatten the records returned by ``source_query``."""
    return f"""
judged AS (
    SELECT *, {clean_id_sql("id")} AS work_id,
           coalesce(nullif(title, ''), nullif(display_name, '')) AS any_title,
           CASE WHEN regexp_full_match(left(publication_date, 10), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     AND left(publication_date, 4) <> '0000'
                THEN try_cast(left(publication_date, 10) AS DATE) END AS stated_date,
           CASE WHEN publication_year BETWEEN 1 AND 9999 THEN make_date(publication_year, 1, 1) END AS new_year,
           coalesce(stated_date, new_year, DATE '1900-01-01') AS pub_date,
           CASE WHEN work_id IS NULL THEN 'missing_id'
                WHEN any_title IS NULL THEN 'missing_title'
                WHEN len([a FOR a IN authorships IF a IS NULL]) > 0 THEN 'null_authorship'
                WHEN len([a FOR a IN authorships IF len(a.institutions) > 0 AND a.institutions[1] IS NULL]) > 0
                    THEN 'null_institution'
                WHEN len([c FOR c IN concepts IF c IS NULL]) > 0 THEN 'null_concept'
                ELSE 'accepted' END AS verdict
    FROM ({source_query})),
accepted AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY batch_id, work_id) AS is_last_copy
    FROM judged WHERE verdict = 'accepted'),
bylines AS (
    SELECT batch_id, seq, pos::INT AS pos, work_id, pub_date, is_last_copy,
           {clean_id_sql("entry.author.id")} AS author_id, entry.author.display_name AS display_name,
           entry.institutions[1] AS institution, {clean_id_sql("entry.institutions[1].id")} AS institution_id
    FROM (SELECT *, unnest(authorships) AS entry, generate_subscripts(authorships, 1) - 1 AS pos FROM accepted)),
institutions AS (
    SELECT batch_id, seq, pos, work_id, institution_id, institution.display_name, institution.ror,
           nullif(left(institution.country_code, 2), '') AS country_code, institution.type
    FROM bylines WHERE institution_id IS NOT NULL),
page_authors AS (
    SELECT * FROM bylines WHERE author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id, batch_id ORDER BY seq, pos) = 1),
topics AS (
    SELECT batch_id, seq, pos::INT AS pos, work_id, is_last_copy, {clean_id_sql("entry.id")} AS concept_id,
           entry.display_name, entry.level
    FROM (SELECT *, unnest(concepts) AS entry, generate_subscripts(concepts, 1) - 1 AS pos FROM accepted)
    WHERE concept_id IS NOT NULL),
listed AS (
    SELECT DISTINCT batch_id, seq, fetched_at, is_last_copy, work_id AS citing_work_id,
           {clean_id_sql("entry")} AS cited_work_id
    FROM (SELECT *, unnest(referenced_works) AS entry FROM accepted) WHERE cited_work_id IS NOT NULL)"""


STAGED_RECORDS = build_staging_ctes()
STAGED_PAGES = f"""{DECODED_PAGES},
{build_staging_ctes("SELECT batch_id, item_no AS seq, fetched_at, record.* FROM decoded WHERE NOT malformed")}"""


def build_scd2_ctes(dim_table: str) -> str:
    """Build the SCD2 CTEs: current versions (``known``), new versions (``opened``) and the merged ``history``."""
    return f"""
known AS (
    SELECT * FROM {dim_table} WHERE is_current
    QUALIFY author_key = max(author_key) OVER (PARTITION BY author_id)),
compared AS (
    SELECT s.*, CASE WHEN row_number() OVER pages > 1
                     THEN s.institution_id IS DISTINCT FROM lag(s.institution_id) OVER pages
                     ELSE k.author_key IS NULL OR s.institution_id IS DISTINCT FROM k.institution_id END AS opens
    FROM page_authors s LEFT JOIN known k USING (author_id)
    WINDOW pages AS (PARTITION BY s.author_id ORDER BY batch_id)),
opened AS (
    SELECT *, (SELECT coalesce(max(author_key), 0) FROM {dim_table})
                  + row_number() OVER (ORDER BY batch_id, seq, pos) AS author_key,
           lead(pub_date) OVER (PARTITION BY author_id ORDER BY batch_id) AS end_date
    FROM compared WHERE opens),
closed AS (
    SELECT k.author_key, arg_min(pub_date, batch_id) AS closed_on
    FROM known k JOIN opened USING (author_id) GROUP BY ALL),
history AS (
    SELECT author_key, author_id, display_name, institution_id, start_date,
           coalesce(closed_on, end_date) AS end_date, is_current AND closed_on IS NULL AS is_current
    FROM {dim_table} LEFT JOIN closed USING (author_key)
    UNION ALL
    SELECT author_key, author_id, display_name, institution_id, pub_date, end_date, end_date IS NULL
    FROM opened)"""


QUARANTINE_WORKS = (
    f"WITH {STAGED_RECORDS} SELECT seq, batch_id, work_id, verdict FROM judged"
)

FILTER_VALID_WORKS = f"""
WITH {STAGED_RECORDS}
SELECT seq, batch_id, work_id, any_title AS title FROM judged WHERE verdict NOT LIKE 'missing%'"""

PROJECT_FACT_WORKS = f"""
WITH {STAGED_RECORDS}
SELECT seq, batch_id, work_id, left(any_title, 5000) AS title, publication_year,
       coalesce(cited_by_count, 0) AS cited_by_count, type
FROM accepted"""

LAST_WORK_PER_BATCH = f"WITH {STAGED_RECORDS} SELECT batch_id, work_id, seq FROM accepted WHERE is_last_copy"

RESOLVE_PUBLICATION_DATES = f"""
WITH {STAGED_RECORDS}
SELECT seq, pub_date, CASE WHEN stated_date IS NOT NULL THEN 'date' WHEN new_year IS NOT NULL THEN 'year'
                           ELSE 'default' END AS date_source
FROM judged"""

NORMALIZE_IDS = f"""
WITH raw AS (SELECT DISTINCT * FROM raw_works),
entries AS (SELECT unnest(authorships) AS entry FROM raw),
mentioned(entity_kind, raw_id) AS (
    SELECT 'work', id FROM raw
    UNION ALL SELECT 'author', entry.author.id FROM entries
    UNION ALL SELECT 'institution', unnest(entry.institutions).id FROM entries
    UNION ALL SELECT 'concept', unnest(concepts).id FROM raw
    UNION ALL SELECT 'reference', unnest(referenced_works) FROM raw)
SELECT entity_kind, {clean_id_sql("raw_id")} AS clean_id, count(*) AS mentions, count(DISTINCT raw_id) AS spellings
FROM mentioned WHERE raw_id IS NOT NULL GROUP BY ALL"""

EXTRACT_INSTITUTIONS = f"""
WITH {STAGED_RECORDS}
SELECT seq, institution_id, work_id, pos, display_name, ror, country_code, type FROM institutions
QUALIFY pos = min(pos) OVER (PARTITION BY seq, institution_id)"""

EXTRACT_AUTHORS = f"""
WITH {STAGED_RECORDS}
SELECT seq, author_id, batch_id, work_id, pos, display_name, institution_id, pub_date
FROM bylines WHERE author_id IS NOT NULL QUALIFY pos = min(pos) OVER (PARTITION BY seq, author_id)"""

EXTRACT_CONCEPTS = f"""
WITH {STAGED_RECORDS}
SELECT seq, concept_id, work_id, pos, display_name, level FROM topics
QUALIFY pos = min(pos) OVER (PARTITION BY seq, concept_id)"""

EXTRACT_REFERENCES = (
    f"WITH {STAGED_RECORDS} SELECT seq, cited_work_id, citing_work_id FROM listed"
)

FIRST_AUTHOR_PER_BATCH = f"""
WITH {STAGED_RECORDS}
SELECT author_id, batch_id, seq, pos, work_id, display_name, institution_id, pub_date FROM page_authors"""

LOOKUP_CURRENT_AUTHORS = f"""
WITH {STAGED_RECORDS}, {build_scd2_ctes("dim_authors")}
SELECT * FROM known WHERE author_id IN (SELECT author_id FROM page_authors)"""

ASSIGN_AUTHOR_KEYS = f"""
WITH {STAGED_RECORDS}, {build_scd2_ctes("dim_authors")}
SELECT author_key, author_id, batch_id, seq, pos FROM opened"""

SCD2_AUTHORS_BY_DATE = f"""
WITH {STAGED_RECORDS},
daily AS (
    SELECT * FROM bylines WHERE author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id, pub_date ORDER BY batch_id, seq, pos) = 1),
changes AS (
    SELECT * FROM daily WINDOW days AS (PARTITION BY author_id ORDER BY pub_date)
    QUALIFY row_number() OVER days = 1 OR institution_id IS DISTINCT FROM lag(institution_id) OVER days)
SELECT author_id, pub_date AS start_date, display_name, institution_id,
       lead(pub_date) OVER (PARTITION BY author_id ORDER BY pub_date) AS end_date, end_date IS NULL AS is_current
FROM changes"""

LIMIT_TO_TARGET = """
SELECT DISTINCT seq, batch_id, id FROM raw_works ORDER BY batch_id, seq LIMIT 1000"""
