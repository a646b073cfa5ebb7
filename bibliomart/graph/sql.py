"""Recursive DuckDB reference queries that independently verify the exact graph analyses. They do not scale."""

from bibliomart.analytics.sql import AUTHORSHIPS, CITATION_EDGES, COAUTHOR_PAIRS

CITATION_PAGERANK = f"""
WITH RECURSIVE {CITATION_EDGES},
weighted AS MATERIALIZED (SELECT citing, cited, 1 / count(*) OVER (PARTITION BY citing) AS share FROM edges),
ranks(iteration, work_id, score) AS (
    SELECT 0, work_id, 1::DOUBLE FROM fact_works
    UNION ALL
    SELECT iteration + 1, work_id, 0.15 + 0.85 * (
               coalesce(inflow, 0)
               + coalesce(sum(score) FILTER (work_id NOT IN (SELECT citing FROM weighted)) OVER (), 0)
                   / count(*) OVER ())
    FROM ranks LEFT JOIN (
        SELECT cited AS work_id, sum(score * share) AS inflow FROM ranks JOIN weighted ON citing = work_id
        GROUP BY cited) USING (work_id)
    WHERE iteration < 20)
SELECT work_id, score FROM ranks WHERE iteration = 20"""

CITATION_GENERATIONS = f"""
WITH RECURSIVE {CITATION_EDGES},
traced(origin_id, work_id, generation) USING KEY (origin_id, work_id) AS (
    (SELECT work_id, work_id, 0 FROM fact_works ORDER BY cited_by_count DESC, work_id LIMIT 10)
    UNION ALL
    SELECT DISTINCT t.origin_id, citing, t.generation + 1 FROM traced t JOIN edges ON cited = t.work_id
    ANTI JOIN recurring.traced seen ON seen.origin_id = t.origin_id AND seen.work_id = citing)
SELECT * FROM traced"""

COAUTHOR_COMPONENTS = f"""
WITH RECURSIVE {AUTHORSHIPS},
labels(author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM dim_authors
    UNION ALL
    SELECT b.author_id, min(l.component_id) FROM labels l JOIN authorships a USING (author_id)
    JOIN authorships b USING (work_id) JOIN recurring.labels held ON held.author_id = b.author_id
    WHERE l.component_id < held.component_id GROUP BY b.author_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

COAUTHOR_CORE = f"""
WITH RECURSIVE partners AS MATERIALIZED (
    SELECT unnest([author_a, author_b]) AS author_id, unnest([author_b, author_a]) AS partner
    FROM ({COAUTHOR_PAIRS})),
peeled(pass, author_id, core_partners, all_partners) AS (
    SELECT 0, author_id, count(*), count(*) FROM partners GROUP BY author_id
    UNION ALL
    SELECT a.pass + 1, a.author_id, count(*), a.all_partners
    FROM peeled a JOIN partners p USING (author_id) JOIN peeled b ON b.author_id = p.partner
    WHERE a.core_partners >= 5 AND b.core_partners >= 5 AND (SELECT min(core_partners) FROM peeled) < 5
    GROUP BY a.pass, a.author_id, a.all_partners)
SELECT author_id, core_partners, all_partners FROM peeled
QUALIFY min(core_partners) OVER (PARTITION BY pass) >= 5"""
