"""Tests that jobs read only the columns and rows they need, and that the plan check rejects unscalable plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bibliomart.analytics import estimates
from bibliomart.analytics.concepts import top_works_per_concept
from bibliomart.analytics.works import publication_trends, top_cited_works
from bibliomart.graph import collaboration, influence
from bibliomart.models import clusters, collaborators, identities, prediction
from bibliomart.plans.ingest import load_batch
from bibliomart.staging.entities import (
    extract_authors,
    extract_concepts,
    extract_institutions,
    extract_references,
)
from tests.building import body, page, record
from tests.comparing import assert_scalable

JOBS_WITHOUT_SQL = [
    estimates.approx_authors_per_concept,
    estimates.approx_citation_quantiles,
    estimates.approx_frequent_entities,
    influence.approx_citation_reach,
    collaboration.research_communities,
    clusters.cluster_authors_by_field,
    collaborators.recommend_collaborators,
    identities.resolve_author_identities,
    prediction.predict_citation_count,
    prediction.predict_work_type,
    prediction.tag_work_fields,
]


def test_unscalable_plans_are_detected(spark, plans_of):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.row_number().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(plans_of(unscalable_df))


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL, ids=lambda job: job.__name__)
def test_estimates_and_models_have_scalable_plans(spark, odd, plans_of, job):
    assert_scalable(plans_of(job(spark, odd)))


def test_publication_trends_pushes_down_year_filter_and_prunes_columns(
    spark, odd, plans_of
):
    plan = plans_of(publication_trends(spark, odd))
    assert "GreaterThanOrEqual(publication_year,2006)" in plan
    assert "ReadSchema: struct<publication_year:int,cited_by_count:int>" in plan


def test_rankings_apply_limit_before_shuffle(spark, odd, plans_of):
    assert "TakeOrderedAndProject" in plans_of(top_cited_works(spark, odd))
    assert re.search(
        r"WindowGroupLimit .* Partial", plans_of(top_works_per_concept(spark, odd))
    )


def test_references_are_staged_without_dates_or_payloads(spark, odd, plans_of):
    plan = plans_of(extract_references(spark, odd))
    assert "publication_date" not in plan and "to_json" not in plan


@pytest.mark.parametrize(
    "extract",
    [extract_authors, extract_concepts, extract_institutions, extract_references],
)
def test_array_transform_appears_once_in_extraction_plan(spark, odd, plans_of, extract):
    assert plans_of(extract(spark, odd)).count("transform(") == 1


def test_load_does_not_shuffle_stored_titles_with_auto_broadcast_disabled(
    spark, odd, configure, plans_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    lines = plans_of(load_batch(spark, odd)).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(lines)
        if re.search(r"FileScan .*title#.*fact_works.parquet", line)
    ]
    assert len(scan_indices) == 3, "to merge, to rewrite and to count"
    for i in scan_indices:
        consumer = next(
            line
            for line in reversed(lines[:i])
            if not re.search("Project|Filter", line)
        )
        assert "BroadcastHashJoin" in consumer
