"""Reference implementations of the analyses in simple DuckDB SQL, for cross-checking. These queries do not scale."""

from bibliomart.schemas import WAREHOUSE_TABLES

AUTHORSHIPS = """
authorships AS (
    SELECT DISTINCT author_id, work_id, publication_year, cited_by_count
    FROM bridge_work_authors JOIN dim_authors USING (author_key) JOIN fact_works USING (work_id))"""

CONCEPT_LINKS = """
links AS (
    SELECT DISTINCT * FROM bridge_work_concepts JOIN dim_concepts USING (concept_id) JOIN fact_works USING (work_id))"""

CITATION_EDGES = """
edges AS (
    SELECT citing_work_id AS citing, cited_work_id AS cited, a.publication_year AS citing_year,
           b.publication_year AS cited_year
    FROM bridge_work_citations JOIN fact_works a ON a.work_id = citing_work_id
    JOIN fact_works b ON b.work_id = cited_work_id WHERE citing_work_id <> cited_work_id)"""

REFERENCE_SETS = (
    f"edges AS (WITH {CITATION_EDGES} SELECT DISTINCT citing, cited FROM edges)"
)

TABLE_ROW_COUNTS = (
    " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
        for spec in WAREHOUSE_TABLES
    )
    + " ORDER BY row_count DESC, table_name"
)

UNCITED_WORKS = "SELECT count(*) AS uncited_works FROM fact_works WHERE coalesce(cited_by_count, 0) = 0"

WORKS_MISSING_TITLE = (
    "SELECT count(*) - count(nullif(title, '')) AS works_missing_title FROM fact_works"
)

UNAFFILIATED_AUTHORS = """
SELECT count(*) - count(institution_id) AS unaffiliated_authors FROM dim_authors WHERE is_current"""

WORKS_WITHOUT_AUTHORS = """
SELECT count(*) AS works_without_authors FROM fact_works ANTI JOIN bridge_work_authors USING (work_id)"""

WORKS_WITHOUT_CONCEPTS = """
SELECT count(*) AS works_without_concepts FROM fact_works ANTI JOIN bridge_work_concepts USING (work_id)"""

DATA_QUALITY_COUNTS = f"""
SELECT ({UNCITED_WORKS}) AS uncited_works, ({WORKS_MISSING_TITLE}) AS works_missing_title,
       ({UNAFFILIATED_AUTHORS}) AS unaffiliated_authors, ({WORKS_WITHOUT_AUTHORS}) AS works_without_authors,
       ({WORKS_WITHOUT_CONCEPTS}) AS works_without_concepts"""


def rounded_mean(total: str, count: str) -> str:
    """Build SQL for a mean rounded to two decimals (half away from zero) using integer arithmetic."""
    return f"(sign({total}) * ((200 * abs({total}) + {count}) // (2 * nullif({count}, 0))))::DOUBLE / 100"


def yearly_trends(works_table: str) -> str:
    return f"""
SELECT *, {rounded_mean("total_citations", "total_works")} AS avg_citations_per_work
FROM (SELECT publication_year, count(*) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
      FROM {works_table} GROUP BY ALL)
WHERE publication_year >= 2006 ORDER BY publication_year DESC"""


PUBLICATION_TRENDS = yearly_trends("fact_works")

TOP_CITED_WORKS = """
SELECT work_id, title[:80] AS title_preview, publication_year, type, cited_by_count FROM fact_works
ORDER BY cited_by_count DESC, work_id LIMIT 10"""

TOP_INBOUND_CITATIONS = """
SELECT work_id, title[:60] AS title_preview, count(*) AS inbound_citations
FROM bridge_work_citations JOIN fact_works ON work_id = cited_work_id
GROUP BY ALL ORDER BY inbound_citations DESC, work_id LIMIT 10"""

MOST_COAUTHORED_WORKS = """
SELECT work_id, title[:60] AS title_preview, publication_year, count(*) AS co_author_count
FROM bridge_work_authors JOIN fact_works USING (work_id)
GROUP BY ALL ORDER BY co_author_count DESC, work_id LIMIT 10"""

AVG_AUTHORS_PER_WORK = f"""
SELECT {rounded_mean("count(*)", "count(DISTINCT work_id)")} AS avg_authors_per_work FROM bridge_work_authors"""

NORMALIZED_CITATION_IMPACT = f"""
WITH {CONCEPT_LINKS}
SELECT work_id, concept_id AS field_id, publication_year, count(*) OVER cohort AS cohort_size,
       cited_by_count / nullif(avg(cited_by_count) OVER cohort, 0) AS impact,
       100 * (rank() OVER (cohort ORDER BY cited_by_count) - 1) / cohort_size AS percentile
FROM links WHERE level = 0 AND publication_year IS NOT NULL
WINDOW cohort AS (PARTITION BY concept_id, publication_year)"""

TOP_CONCEPTS = """
SELECT display_name, level, count(*) AS usage_count FROM dim_concepts JOIN bridge_work_concepts USING (concept_id)
GROUP BY ALL ORDER BY usage_count DESC, display_name, level LIMIT 20"""

CONCEPT_LEVEL_DISTRIBUTION = """
SELECT level, count(DISTINCT concept_id) AS unique_concepts, count(*) AS total_assignments
FROM dim_concepts JOIN bridge_work_concepts USING (concept_id) GROUP BY ALL ORDER BY level"""

CONCEPT_GROWTH = f"""
WITH {CONCEPT_LINKS},
usage AS (SELECT concept_id, publication_year, count(*) AS works FROM links GROUP BY ALL),
years AS (SELECT publication_year, count(*) AS all_works FROM fact_works GROUP BY ALL)
SELECT u.*, u.works / all_works AS share, coalesce(p.works, 0) AS previous_works,
       (u.works - p.works) / p.works AS growth
FROM usage u JOIN years USING (publication_year)
LEFT JOIN usage p ON p.concept_id = u.concept_id AND p.publication_year::BIGINT + 1 = u.publication_year"""

CONCEPT_COOCCURRENCE = f"""
WITH {CONCEPT_LINKS},
sized AS (SELECT work_id, concept_id, count(*) OVER (PARTITION BY concept_id) AS works FROM links)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS joint_works, a.works AS works_a,
       b.works AS works_b, count(*) * (SELECT count(DISTINCT work_id) FROM links) / (a.works * b.works) AS lift
FROM sized a JOIN sized b ON a.work_id = b.work_id AND a.concept_id < b.concept_id
GROUP BY a.concept_id, b.concept_id, a.works, b.works HAVING count(*) >= 2"""

TOP_WORKS_PER_CONCEPT = f"""
WITH {CONCEPT_LINKS}
SELECT concept_id, (row_number() OVER (PARTITION BY concept_id ORDER BY cited_by_count DESC, work_id))::INT AS place,
       work_id, title[:80] AS title_preview, cited_by_count
FROM links QUALIFY place <= 10"""

AUTHORS_WITH_HISTORY = """
FROM (SELECT author_id, count(*) AS total_versions FROM dim_authors GROUP BY ALL) WHERE total_versions > 1"""

AUTHOR_AFFILIATION_CHANGES = """
SELECT author_id, len(starts) AS version_count, starts[1] AS first_seen, starts[-1] AS latest_change
FROM (SELECT author_id, list(start_date ORDER BY start_date) AS starts FROM dim_authors GROUP BY ALL)
WHERE version_count > 1 ORDER BY version_count DESC, author_id LIMIT 10"""

AUTHOR_CAREER_PATHS = """
SELECT author_id, count(*) AS total_versions, count(DISTINCT institution_id) AS institutions,
       string_agg(coalesce(institution_id, '-'), '>' ORDER BY author_key) AS career,
       last(display_name ORDER BY author_key) AS latest_name
FROM dim_authors GROUP BY ALL HAVING total_versions > 1"""

WORKS_BY_AFFILIATION = """
SELECT DISTINCT author_id, institution_id, work_id, i.display_name AS institution_name, title, publication_year
FROM bridge_work_authors JOIN fact_works USING (work_id) JOIN dim_authors USING (author_key)
JOIN dim_institutions i USING (institution_id)"""

AUTHOR_IMPACT = f"""
WITH {AUTHORSHIPS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cited_by_count DESC) AS place FROM authorships)
SELECT author_id, count(work_id) AS works, coalesce(sum(cited_by_count), 0)::BIGINT AS citations,
       count(*) FILTER (cited_by_count >= place) AS h_index, count(*) FILTER (cited_by_count >= 10) AS i10_index,
       min(publication_year) AS first_year, max(publication_year) AS last_year
FROM (SELECT DISTINCT author_id FROM dim_authors) LEFT JOIN ranked USING (author_id) GROUP BY ALL"""

AUTHOR_SELF_CITATIONS = f"""
WITH {AUTHORSHIPS}
SELECT a.author_id, count(*) AS received, count(b.author_id) AS self_citations,
       self_citations / received AS self_share
FROM bridge_work_citations JOIN fact_works w ON w.work_id = citing_work_id
JOIN authorships a ON a.work_id = cited_work_id
LEFT JOIN authorships b ON b.work_id = citing_work_id AND b.author_id = a.author_id GROUP BY a.author_id"""

COAUTHOR_PAIRS = f"""
WITH {AUTHORSHIPS}
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS joint_works,
       min(a.publication_year) AS first_year, max(a.publication_year) AS last_year
FROM authorships a JOIN authorships b ON a.work_id = b.work_id AND a.author_id < b.author_id
GROUP BY ALL HAVING joint_works >= 2"""

TOP_INSTITUTIONS = """
SELECT i.display_name, country_code, type, count(*) AS author_count
FROM dim_institutions i JOIN dim_authors USING (institution_id) WHERE is_current
GROUP BY ALL ORDER BY author_count DESC, i.display_name, country_code, type LIMIT 10"""

INSTITUTIONS_BY_COUNTRY = """
SELECT country_code, count(country_code) AS institution_count FROM dim_institutions
GROUP BY ALL HAVING institution_count > 0 ORDER BY institution_count DESC, country_code LIMIT 20"""

AFFILIATION_FLOWS = """
WITH steps AS (
    SELECT author_id, institution_id AS to_institution_id,
           lag(institution_id) OVER (PARTITION BY author_id ORDER BY start_date, author_key) AS from_institution_id
    FROM dim_authors WHERE institution_id IS NOT NULL AND start_date <> DATE '1900-01-01')
SELECT from_institution_id, to_institution_id, count(*) AS moves, count(DISTINCT author_id) AS authors,
       a.country_code <> b.country_code AS cross_border
FROM steps LEFT JOIN dim_institutions a ON a.institution_id = from_institution_id
LEFT JOIN dim_institutions b ON b.institution_id = to_institution_id
WHERE from_institution_id <> to_institution_id GROUP BY ALL"""

INSTITUTION_HEADCOUNT_BY_YEAR = """
WITH census AS (
    SELECT author_id, census_year::INT AS census_year,
           last(institution_id ORDER BY start_date, author_key) AS institution_id
    FROM dim_authors JOIN range(2005, 2027) AS years(census_year) ON year(start_date) <= census_year GROUP BY ALL)
SELECT c.institution_id, c.census_year, count(*) AS headcount,
       count(*) FILTER (p.institution_id IS DISTINCT FROM c.institution_id) AS newcomers
FROM census c LEFT JOIN census p ON p.author_id = c.author_id AND p.census_year = c.census_year - 1
WHERE c.institution_id IS NOT NULL AND c.census_year >= 2006 GROUP BY ALL"""

INSTITUTION_YEAR_OUTPUT = """
WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY work_id) AS share,
           row_number() OVER (PARTITION BY work_id, institution_id) = 1 AS once
    FROM bridge_work_authors JOIN fact_works USING (work_id) JOIN dim_authors USING (author_key))
SELECT institution_id, publication_year, count(DISTINCT work_id) AS works,
       (sum(cited_by_count) FILTER (once))::BIGINT AS citations, sum(share) AS fractional_works,
       sum(share * cited_by_count) AS fractional_citations
FROM shares WHERE institution_id IS NOT NULL GROUP BY ALL"""

COUNTRY_COLLABORATION = """
WITH countries AS (
    SELECT work_id, country_code, count(*) OVER (PARTITION BY country_code) AS works
    FROM bridge_work_authors JOIN fact_works USING (work_id) JOIN dim_authors USING (author_key)
    JOIN dim_institutions USING (institution_id) GROUP BY work_id, country_code)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS joint_works, a.works AS works_a,
       b.works AS works_b, count(*) / sqrt(a.works * b.works) AS strength
FROM countries a JOIN countries b ON a.work_id = b.work_id AND a.country_code < b.country_code
GROUP BY a.country_code, b.country_code, a.works, b.works"""

CITATION_AGE_PROFILE = f"""
WITH {CITATION_EDGES},
aged AS (
    SELECT citing_year, CASE WHEN citing_year >= cited_year THEN citing_year - cited_year END AS age FROM edges
    WHERE citing_year BETWEEN 1 AND 9999 AND cited_year BETWEEN 1 AND 9999)
SELECT citing_year, count(age) AS citations, count(*) - count(age) AS forward_citations, avg(age) AS mean_age,
       quantile_disc(age, 0.5) AS median_age, avg((age <= 5)::INT) AS recent_share
FROM aged GROUP BY ALL"""

FIELD_CITATION_FLOWS = f"""
WITH {CITATION_EDGES}, {CONCEPT_LINKS},
fields AS (SELECT work_id, concept_id, count(*) OVER (PARTITION BY work_id) AS n FROM links WHERE level = 0),
parts AS (
    SELECT a.concept_id AS citing_field_id, b.concept_id AS cited_field_id, 1 / (a.n * b.n) AS part
    FROM edges JOIN fields a ON a.work_id = citing JOIN fields b ON b.work_id = cited)
SELECT citing_field_id, cited_field_id, count(*) AS citations, sum(part) AS weight,
       weight / sum(weight) OVER (PARTITION BY citing_field_id) AS share
FROM parts GROUP BY citing_field_id, cited_field_id"""

COCITATION_PAIRS = f"""
WITH {REFERENCE_SETS}, sized AS (SELECT citing, cited, count(*) OVER (PARTITION BY cited) AS citers FROM edges)
SELECT a.cited AS work_a, b.cited AS work_b, count(*) AS cocitations,
       count(*) / sqrt(a.citers * b.citers) AS similarity
FROM sized a JOIN sized b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.citers, b.citers HAVING cocitations >= 3"""

BIBLIOGRAPHIC_COUPLING = f"""
WITH {REFERENCE_SETS},
lists AS (SELECT citing, list(cited) AS cited FROM edges GROUP BY ALL),
twos AS (SELECT a.citing, a.cited AS one, b.cited AS other FROM edges a JOIN edges b USING (citing) WHERE one < other),
candidates AS (
    SELECT DISTINCT a.citing AS work_a, b.citing AS work_b FROM twos a JOIN twos b USING (one, other)
    WHERE work_a < work_b)
SELECT work_a, work_b, len(list_intersect(a.cited, b.cited)) AS shared_references,
       shared_references / list_unique(a.cited || b.cited) AS similarity
FROM candidates JOIN lists a ON a.citing = work_a JOIN lists b ON b.citing = work_b WHERE shared_references >= 3"""

DISRUPTION_INDEX = f"""
WITH {REFERENCE_SETS},
citers AS (
    SELECT cited AS work_id,
           EXISTS (FROM edges a JOIN edges b USING (cited)
                   WHERE a.citing = e.citing AND b.citing = e.cited) AS cites_a_source
    FROM edges e WHERE cited IN (SELECT citing FROM edges))
SELECT work_id, count(*) FILTER (NOT cites_a_source) AS disrupting,
       count(*) FILTER (cites_a_source) AS consolidating, (disrupting - consolidating) / count(*) AS disruption
FROM citers GROUP BY work_id"""

AFFILIATIONS_AS_OF = """
SELECT author_key, author_id, a.display_name, institution_id, start_date, i.display_name AS institution_name,
       country_code
FROM dim_authors a LEFT JOIN dim_institutions i USING (institution_id) WHERE start_date <= DATE '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY start_date DESC, author_key DESC) = 1"""

MISATTRIBUTED_WORKS = """
WITH periods AS (
    SELECT *, lead(start_date) OVER (PARTITION BY author_id ORDER BY start_date, author_key) - 1 AS last_day
    FROM dim_authors QUALIFY last_day IS NULL OR last_day >= start_date)
SELECT work_id, linked.author_key, linked.author_id, publication_year, linked.institution_id, institution_id_then
FROM bridge_work_authors JOIN fact_works USING (work_id) JOIN dim_authors linked USING (author_key),
LATERAL (
    SELECT last(p.institution_id ORDER BY p.start_date) AS institution_id_then,
           bool_and(p.institution_id IS DISTINCT FROM linked.institution_id) AS always_elsewhere
    FROM periods p WHERE p.author_id = linked.author_id
        AND publication_year BETWEEN year(p.start_date) AND coalesce(year(p.last_day), 9999))
WHERE publication_year BETWEEN 1 AND 9999 AND linked.institution_id IS NOT NULL AND always_elsewhere"""
