"""DuckDB reference queries for independently verifying the page scan and the exports."""

from bibliomart.schemas import WAREHOUSE_TABLES

_JSON_TYPES = {
    "'BIGINT', 'UBIGINT'": ["publication_year", "cited_by_count", "concepts[*].level"],
    "'ARRAY'": [
        "authorships",
        "concepts",
        "referenced_works",
        "authorships[*].institutions",
    ],
    "'OBJECT'": [
        "authorships[*]",
        "authorships[*].author",
        "authorships[*].institutions[*]",
        "concepts[*]",
    ],
}
_TYPE_CHECK_PREDICATE = " AND ".join(
    f"list_has_all([{allowed_types}, 'NULL'], {type_expr if '*' in path else f'[{type_expr}]'})"
    for allowed_types, paths in _JSON_TYPES.items()
    for path in paths
    for type_expr in [f"json_type(element, '$.{path}')"]
)

# ``readable``: deduplicated pages, with ``page`` null unless the body is an object with a results array.
READABLE_PAGES = """
readable AS (
    SELECT DISTINCT batch_id, slice_name, request_cursor, fetched_at,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN body END END AS page
    FROM work_pages)"""

# ``decoded``: one row per element of each page, with ``record`` null if it is malformed.
DECODED_PAGES = f"""{READABLE_PAGES},
elements AS (
    SELECT batch_id, fetched_at, unnest(items) AS element, generate_subscripts(items, 1) - 1 AS item_no
    FROM (SELECT *, json_extract(page, '$.results[*]') AS items FROM readable)),
decoded AS (
    SELECT batch_id, fetched_at, item_no::INT AS item_no,
           NOT coalesce(json_type(element) = 'OBJECT' AND {_TYPE_CHECK_PREDICATE}, false) AS malformed,
           CASE WHEN NOT malformed THEN from_json(element, '{{
               "id": "VARCHAR", "title": "VARCHAR", "display_name": "VARCHAR", "publication_year": "INT",
               "publication_date": "VARCHAR", "cited_by_count": "INT", "type": "VARCHAR",
               "authorships": [{{"author": {{"id": "VARCHAR", "display_name": "VARCHAR"}},
                                "institutions": [{{"id": "VARCHAR", "display_name": "VARCHAR",
                                    "ror": "VARCHAR", "country_code": "VARCHAR", "type": "VARCHAR"}}]}}],
               "concepts": [{{"id": "VARCHAR", "display_name": "VARCHAR", "level": "INT"}}],
               "referenced_works": ["VARCHAR"]}}') END AS record
    FROM elements)"""

SCAN_WORK_PAGES = f"""
WITH {DECODED_PAGES}
SELECT batch_id, item_no, malformed, record.id, record.title, record.display_name, record.publication_year,
       record.publication_date, record.cited_by_count, record.type,
       len(record.authorships)::INT AS authorship_count, len(record.concepts)::INT AS concept_count,
       len(record.referenced_works)::INT AS reference_count
FROM decoded"""

EXPORT_WORK_DOCUMENTS = """
WITH versions AS (SELECT * FROM bridge_work_authors JOIN dim_authors USING (author_key))
SELECT w.*,
       coalesce((SELECT list_sort(list(DISTINCT author_id)) FROM versions v
                 WHERE v.work_id = w.work_id), []) AS author_ids,
       coalesce((SELECT list_sort(list(DISTINCT institution_id)) FROM versions v
                 WHERE v.work_id = w.work_id AND institution_id IS NOT NULL), []) AS institution_ids,
       coalesce((SELECT list_sort(list(DISTINCT concept_id)) FROM bridge_work_concepts b
                 JOIN dim_concepts USING (concept_id) WHERE b.work_id = w.work_id), []) AS concept_ids,
       coalesce((SELECT list_sort(list(DISTINCT cited_work_id)) FROM bridge_work_citations
                 JOIN fact_works t ON t.work_id = cited_work_id
                 WHERE citing_work_id = w.work_id), []) AS cited_work_ids
FROM fact_works w"""

EXPORT_JDBC = "\nUNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"}::BIGINT AS total_chars
        FROM {spec.name}"""
    for spec in WAREHOUSE_TABLES
    for column, data_type in spec.columns.items()
)
