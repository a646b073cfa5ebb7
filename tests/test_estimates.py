"""Test approximate aggregations against exact results computed by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from bibliomart.analytics import estimates
from bibliomart.analytics.sql import AUTHORSHIPS, CITATION_EDGES
from bibliomart.graph.influence import approx_citation_reach
from bibliomart.staging.sql import STAGED_RECORDS
from tests.building import record
from tests.comparing import connect_duckdb, collect_sorted_rows


def fraction_within_tolerance(
    estimated: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    return sum(
        abs(estimated[key] - expected) <= max(rel_tol * expected, abs_tol)
        for key, expected in exact.items()
    ) / len(exact)


def assert_frequent_entities(rows: list[tuple], exact: dict[tuple, int]) -> None:
    totals = Counter()
    estimated = {(kind, entity_id): mentions for kind, entity_id, mentions in rows}
    for (kind, _), mentions in exact.items():
        totals[kind] += mentions
    assert {
        key for key, mentions in exact.items() if mentions >= 0.001 * totals[key[0]]
    } <= set(estimated)
    for key, mentions in estimated.items():
        assert abs(mentions - exact[key]) <= 0.0005 * totals[key[0]] <= exact[key]


def test_authors_per_concept(spark, any_tables):
    counts = connect_duckdb(any_tables).sql(f"""WITH {AUTHORSHIPS}
        SELECT concept_id, publication_year, count(DISTINCT author_id)
        FROM authorships JOIN bridge_work_concepts USING (work_id) JOIN dim_concepts USING (concept_id)
        GROUP BY concept_id, ROLLUP (publication_year)
        HAVING publication_year IS NOT NULL OR grouping(publication_year) = 1""")
    exact = {row[:2]: row[2] for row in counts.fetchall()}
    rows = collect_sorted_rows(estimates.approx_authors_per_concept(spark, any_tables))
    estimated = {row[:2]: row[2] for row in rows}
    assert len(rows) == len(exact) and set(estimated) == set(exact)
    assert fraction_within_tolerance(estimated, exact, 0.05, 1) >= 0.95
    assert fraction_within_tolerance(estimated, exact, 0.2, 3) == 1


def test_citation_quantiles(spark, any_tables):
    query = "SELECT publication_year, list_sort(list(cited_by_count)) FROM fact_works GROUP BY ALL"
    exact = dict(connect_duckdb(any_tables).sql(query).fetchall())
    rows = collect_sorted_rows(estimates.approx_citation_quantiles(spark, any_tables))
    assert {row[:2] for row in rows} == {
        (year, len(counts)) for year, counts in exact.items()
    }
    for year, n_works, *values in rows:
        assert values == sorted(values) and set(values) <= set(exact[year])
        for quantile, value in zip(estimates.QUANTILES.values(), values, strict=True):
            assert bisect_left(exact[year], value) <= (quantile + 0.002) * n_works + 1
            assert bisect_right(exact[year], value) >= (quantile - 0.002) * n_works - 1


def test_frequent_entities(spark, any_tables):
    counts = connect_duckdb(any_tables).sql(f"""WITH {STAGED_RECORDS},
        mentions(kind, id, seq) AS (
            SELECT 'author', author_id, seq FROM bylines UNION SELECT 'institution', institution_id, seq FROM bylines
            UNION SELECT 'concept', concept_id, seq FROM topics
            UNION SELECT 'reference', cited_work_id, seq FROM listed)
        SELECT kind, id, count(*) FROM mentions WHERE id IS NOT NULL GROUP BY ALL""")
    exact = {row[:2]: row[2] for row in counts.fetchall()}
    assert_frequent_entities(
        collect_sorted_rows(estimates.approx_frequent_entities(spark, any_tables)),
        exact,
    )


def test_frequent_entities_when_cardinality_exceeds_sketch_capacity(spark, tables):
    def make_references(seq: int) -> list[str]:
        return [f"rare-{seq}-{n}" for n in range(100)] + [
            f"common-{n}" for n in range(1, 40) if seq % n == 0
        ]

    records = [
        record(0, seq, "W1", referenced_works=make_references(seq))
        for seq in range(3000)
    ]
    exact = Counter(
        ("reference", cited) for raw in records for cited in raw["referenced_works"]
    )
    assert_frequent_entities(
        collect_sorted_rows(
            estimates.approx_frequent_entities(spark, tables(raw_works=records))
        ),
        exact,
    )


def test_citation_reach(spark, any_tables):
    connection = connect_duckdb(any_tables)
    citing_works = defaultdict(set)
    for citing, cited in connection.sql(
        f"WITH {CITATION_EDGES} SELECT citing, cited FROM edges"
    ).fetchall():
        citing_works[cited].add(citing)

    def count_reachable(source: str) -> int:
        visited = {source}
        for _ in range(3):
            visited = visited.union(*(citing_works.get(work, ()) for work in visited))
        return len(visited) - 1

    rows = collect_sorted_rows(approx_citation_reach(spark, any_tables))
    assert [row[:1] for row in rows] == connection.sql(
        "SELECT work_id FROM fact_works ORDER BY 1"
    ).fetchall()
    for work, in_degree, estimate in rows:
        assert in_degree == len(citing_works.get(work, ())) and (
            estimate >= in_degree if in_degree else estimate == 0
        )
    estimated = {work: estimate for work, _, estimate in rows}
    exact = {work: count_reachable(work) for work in citing_works}
    assert fraction_within_tolerance(estimated, exact, 0.2, 2) >= 0.95
    assert fraction_within_tolerance(estimated, exact, 0.6, 5) == 1
