"""DuckDB SQL reference queries that independently verify the data quality checks."""

from bibliomart.plans.sql import UPSERT_WORKS
from bibliomart.schemas import WAREHOUSE_TABLES, WORK_FIELDS
from bibliomart.sources.sql import DECODED_PAGES, READABLE_PAGES
from bibliomart.staging.sql import STAGED_RECORDS

_CONSTRAINT_COUNTS = [
    (spec.name, rule, column, violations_query)
    for spec in WAREHOUSE_TABLES
    for key in [",".join(spec.key)]
    for rule, column, violations_query in [
        (
            "primary_key",
            key,
            f"SELECT 1 FROM {spec.name} GROUP BY {key} HAVING count(*) > 1",
        ),
        *(
            (
                "foreign_key",
                name,
                f"FROM {spec.name} c ANTI JOIN {parent.name} p ON c.{name} = p.{parent.key[0]} "
                f"WHERE c.{name} IS NOT NULL",
            )
            for name, parent in spec.references.items()
        ),
        *(
            ("not_null", name, f"FROM {spec.name} WHERE {name} IS NULL")
            for name in spec.key + spec.required
        ),
        *(
            ("max_length", name, f"FROM {spec.name} WHERE length({name}) > {limit}")
            for name, limit in spec.max_lengths.items()
        ),
    ]
]

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, count(*) AS violations,
        if(violations = 0, 'PASS', 'FAIL') AS status FROM ({violations_query})"""
    for table, rule, column, violations_query in _CONSTRAINT_COUNTS
)

CHECK_SINGLE_CURRENT = """
SELECT author_id, count(*) FILTER (is_current) AS current_count FROM dim_authors
GROUP BY ALL HAVING current_count > 1"""

CHECK_TABLES_NONEMPTY = "\nUNION ALL ".join(
    f"""SELECT 'nonempty_{spec.name}' AS check_name, count(*) AS observed,
        if(observed > 0, 'PASS', 'FAIL') AS status FROM {spec.name}"""
    for spec in WAREHOUSE_TABLES
)

CHECK_TARGET_VOLUME = """
SELECT 'target_volume' AS check_name, count(*) AS observed, if(observed >= 500000, 'PASS', 'WARN') AS status,
       100 * observed / 500000 AS percent_of_target
FROM fact_works"""

CHECK_INSTITUTION_FK = """
SELECT 'institution_fk' AS check_name, count(institution_id) AS observed, if(observed = 0, 'PASS', 'FAIL') AS status
FROM dim_authors ANTI JOIN dim_institutions USING (institution_id)"""

VERIFICATION_REPORT = f"""
WITH checks AS (
    ({CHECK_TARGET_VOLUME}) UNION ALL BY NAME ({CHECK_TABLES_NONEMPTY}) UNION ALL BY NAME ({CHECK_INSTITUTION_FK})
    UNION ALL BY NAME
    SELECT 'single_current' AS check_name, count(*) AS observed, if(observed = 0, 'PASS', 'FAIL') AS status
    FROM ({CHECK_SINGLE_CURRENT}))
SELECT *, count(*) FILTER (status = 'PASS') OVER () AS checks_passed,
       count(*) FILTER (status = 'FAIL') OVER () AS checks_failed, checks_failed = 0 AS succeeded
FROM checks"""

CHECK_HISTORY_INTERVALS = """
WITH versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY author_id ORDER BY author_key) AS next_start FROM dim_authors)
SELECT author_key, 'inverted' AS problem, author_id FROM versions WHERE end_date < start_date
UNION ALL SELECT author_key, 'gap', author_id FROM versions WHERE end_date < next_start
UNION ALL SELECT author_key, 'overlap', author_id FROM versions WHERE coalesce(end_date, 'infinity') > next_start
UNION ALL SELECT author_key, 'flag_mismatch', author_id FROM versions WHERE is_current <> (end_date IS NULL)
UNION ALL SELECT author_key, 'stale_current', author_id FROM versions WHERE is_current AND next_start IS NOT NULL
UNION ALL SELECT author_key, 'no_current', author_id FROM versions WHERE NOT is_current AND next_start IS NULL"""

DUPLICATE_WORKS = r"""
WITH signed AS (
    SELECT work_id, author_id, trim(regexp_replace(lower(title), '[^\pL\p{Nd}]+', ' ', 'g')) AS title_key
    FROM fact_works JOIN bridge_work_authors USING (work_id) JOIN dim_authors USING (author_key))
SELECT a.work_id, min(b.work_id) AS duplicate_of FROM signed a JOIN signed b USING (title_key, author_id)
WHERE title_key <> '' AND b.work_id < a.work_id GROUP BY ALL"""

AUDIT_CURSOR_CHAINS = f"""
WITH {READABLE_PAGES},
linked AS (
    SELECT *, CASE WHEN json_array_length(page, '$.results') > 0
                   THEN nullif(page ->> '$.meta.next_cursor', '') END AS next_cursor
    FROM readable)
SELECT slice_name, count(*) AS pages, count(*) - count(page) AS unreadable_pages,
       count(next_cursor) FILTER (NOT EXISTS (
           FROM readable r WHERE r.slice_name = l.slice_name AND r.request_cursor = l.next_cursor)) AS broken_links,
       count(*) - count(DISTINCT request_cursor) AS refetched_pages, bool_or(request_cursor = '*') AS has_start,
       bool_or(page IS NOT NULL AND next_cursor IS NULL) AS has_end
FROM linked l GROUP BY slice_name"""

LOAD_PROGRESS = f"""
WITH {STAGED_RECORDS},
firsts AS (SELECT min(batch_id) AS batch_id FROM accepted ANTI JOIN fact_works USING (work_id) GROUP BY work_id),
pages AS (
    SELECT batch_id, count(*) AS fetched, count(*) FILTER (verdict <> 'accepted') AS skipped,
           fetched - skipped AS loaded, (SELECT count(*) FROM firsts f WHERE f.batch_id = j.batch_id) AS new_works,
           (SELECT count(*) FROM fact_works)
               + (SELECT count(*) FROM firsts f WHERE f.batch_id <= j.batch_id) AS total_works
    FROM judged j GROUP BY batch_id)
SELECT *, 100 * total_works / 500000 AS percent_of_target FROM pages"""

INSTITUTION_ATTRIBUTE_DRIFT = f"WITH {STAGED_RECORDS}" + "\nUNION ALL".join(
    f"""
    SELECT institution_id, '{name}' AS attribute, d.{name} AS stored_value,
           last(s.{name} ORDER BY batch_id, seq, pos) AS latest_value, count(*) AS sightings,
           count(*) FILTER (s.{name} IS DISTINCT FROM d.{name}) AS differing
    FROM institutions s JOIN dim_institutions d USING (institution_id) WHERE s.{name} IS NOT NULL
    GROUP BY ALL HAVING differing > 0"""
    for name in ("display_name", "ror", "country_code", "type")
)

UNRESOLVED_REFERENCES = f"""
WITH {STAGED_RECORDS}
SELECT cited_work_id, count(DISTINCT citing_work_id) AS citing_works, min(batch_id) AS first_batch_id FROM listed
WHERE cited_work_id NOT IN (SELECT work_id FROM fact_works UNION SELECT work_id FROM accepted) GROUP BY ALL"""

WORK_REVISIONS = f"""
SELECT work_id, s.cited_by_count AS stored_count, n.cited_by_count AS new_count, s.type AS stored_type,
       n.type AS new_type, new_count < stored_count AS count_fell
FROM ({UPSERT_WORKS}) n JOIN fact_works s USING (work_id)
WHERE new_count <> stored_count OR new_type IS DISTINCT FROM stored_type"""

PROFILE_PAGE_FIELDS = f"""
WITH {DECODED_PAGES},
present AS (SELECT batch_id, unnest(list_distinct(json_keys(element))) AS field FROM elements),
expected AS (SELECT unnest({list(WORK_FIELDS)}) AS field, true AS known)
SELECT field, coalesce(known, false) AS is_loaded, count(batch_id) AS records, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id
FROM present FULL JOIN expected USING (field) GROUP BY ALL"""
