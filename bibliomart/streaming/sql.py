"""DuckDB reference queries over full tables, used to independently verify the streaming jobs' final results."""

from bibliomart.analytics.sql import yearly_trends
from bibliomart.staging.sql import STAGED_PAGES, STAGED_RECORDS, build_scd2_ctes

STREAM_INGEST = f"WITH {STAGED_PAGES}, {build_scd2_ctes('(FROM dim_authors LIMIT 0)')} SELECT * FROM history"

STREAM_PUBLICATION_TRENDS = f"""
WITH {STAGED_RECORDS},
works AS (
    SELECT first(publication_year ORDER BY batch_id, seq) AS publication_year,
           last(coalesce(cited_by_count, 0) ORDER BY batch_id, seq) AS cited_by_count
    FROM accepted GROUP BY work_id)
{yearly_trends("works")}"""

STREAM_AFFILIATION_CHANGES = f"""
WITH {STAGED_RECORDS}, {build_scd2_ctes("dim_authors")}
SELECT author_id, batch_id,
       if(row_number() OVER pages = 1, k.institution_id, lag(o.institution_id) OVER pages) AS from_institution_id,
       o.institution_id AS to_institution_id, work_id, pub_date AS changed_on
FROM opened o LEFT JOIN known k USING (author_id) WINDOW pages AS (PARTITION BY author_id ORDER BY batch_id)
QUALIFY k.author_key IS NOT NULL OR row_number() OVER pages > 1"""

STREAM_RESOLVE_CITATIONS = f"""
WITH {STAGED_RECORDS},
arrivals AS (SELECT work_id AS cited_work_id, min(fetched_at) AS arrived_at FROM accepted GROUP BY ALL)
SELECT citing_work_id, cited_work_id, min(fetched_at) AT TIME ZONE 'UTC' AS referenced_at,
       greatest(min(fetched_at), arrived_at) AT TIME ZONE 'UTC' AS resolved_at
FROM listed JOIN arrivals USING (cited_work_id) GROUP BY citing_work_id, cited_work_id, arrived_at"""

STREAM_FETCH_HEALTH = """
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IN (500, 503)) AS server_errors, count(*) - count(http_status) AS no_response,
       count(*) FILTER (http_status NOT IN (200, 429, 500, 503)) AS fatal,
       count(*) FILTER (coalesce(http_status IN (429, 500, 503), true) AND attempt_no >= 7) AS exhausted,
       avg(elapsed_ms) FILTER (http_status = 200) AS mean_elapsed_ms
FROM (SELECT DISTINCT * FROM fetch_attempts) GROUP BY ALL"""
