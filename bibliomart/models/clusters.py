"""Author clustering based on the distribution of their works across fields."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.relations import FIELD_LEVEL, authorships, get_field_links
from bibliomart.operators.frames import create_literal_df
from bibliomart.operators.joins import salted_join
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

# A profile has one entry per field, so this bounds the size of each row and centroid.
MAX_FIELDS = 10_000


def cluster_authors_by_field(
    spark: SparkSession,
    source: Source,
    clusters: int = 16,
    seed: int = 7,
    max_passes: int = 10_000,
) -> DataFrame:
    """Return each author's k-means cluster and the squared distance from their profile to its centroid.

    Many authors share a profile, so the model is fitted on distinct profiles weighted by frequency.
    Training runs until the centroids converge and raises ``RuntimeError`` if it reaches ``max_passes``.
    """
    profiles, metrics = materialize_with_metrics(
        build_field_profiles(open_tables(spark, source)), authors=F.count("*")
    )
    if not metrics["authors"]:
        return create_literal_df(
            spark, [], "author_id string, cluster_no int, distance double"
        )
    features = array_to_vector(F.col("profile"))
    distinct_profiles = materialize(profiles.groupBy("profile").count()).withColumn(
        "features", features
    )
    kmeans = KMeans(
        k=clusters,
        weightCol="count",
        predictionCol="cluster_no",
        maxIter=max_passes,
        tol=1e-3,
        seed=seed,
    )
    model = kmeans.fit(distinct_profiles)
    if model.summary.numIter >= max_passes:
        raise RuntimeError(f"the clusters have not settled in {max_passes} passes")

    centroid = vector_to_array(
        Summarizer.mean(F.col("features"), F.col("count").cast("double"))
    )
    centroids = (
        model.transform(distinct_profiles)
        .groupBy("cluster_no")
        .agg(centroid.alias("mean"))
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    return (
        model.transform(profiles.withColumn("features", features))
        .join(F.broadcast(centroids), "cluster_no")
        .select("author_id", "cluster_no", _array_sum(squared_diffs).alias("distance"))
    )


def build_field_profiles(tables: Snapshot) -> DataFrame:
    """Build a ``profile`` of each author's share of works per field, omitting authors with no work in any field."""
    field_concepts = (
        tables["dim_concepts"]
        .filter(F.col("level") == FIELD_LEVEL)
        .select("concept_id")
    )
    fields = sorted(
        row.concept_id for row in field_concepts.limit(MAX_FIELDS + 1).collect()
    )
    if len(fields) > MAX_FIELDS:
        raise ValueError(
            f"a taxonomy with over {MAX_FIELDS} top-level fields is not supported"
        )
    counts = F.transform(
        F.lit(fields).cast("array<string>"),
        lambda field: F.coalesce(F.try_element_at("works", field), F.lit(0)),
    )
    return (
        salted_join(
            materialize(authorships(tables)), get_field_links(tables), "work_id"
        )
        .groupBy("author_id", "field_id")
        .count()
        .groupBy("author_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field_id", "count"))).alias(
                "works"
            ),
            F.sum("count").alias("total"),
        )
        .select(
            "author_id",
            F.transform(counts, lambda count: count / F.col("total")).alias("profile"),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
