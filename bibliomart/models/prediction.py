"""Models that predict a work's type, field and citation count, each evaluated on held-out works."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.relations import get_non_self_citations, get_field_links
from bibliomart.analytics.works import AS_OF_YEAR
from bibliomart.functions.text import null_if_empty, words
from bibliomart.models.evaluation import is_held_out, publish_predictions
from bibliomart.operators.frames import create_literal_df, union_all
from bibliomart.operators.joins import lookup_join, with_counts
from bibliomart.scratch import materialize, materialize_with_metrics, temporary_tables
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

# Class priors are broadcast to every task, so the number of classes is capped.
MAX_CLASSES = 1 << 14

# Smoothing pseudo-count per token, spread across all classes, so that rare tokens carry little weight.
PRIOR_OCCURRENCES = 20

# Maps each link count to its bridge table and the column that holds the work id.
_AUTHOR_AND_CITATION_LINKS = {
    "authors": ("bridge_work_authors", "work_id"),
    "references": ("bridge_work_citations", "citing_work_id"),
    "citers": ("bridge_work_citations", "cited_work_id"),
}
_ALL_LINKS = {
    **_AUTHOR_AND_CITATION_LINKS,
    "concepts": ("bridge_work_concepts", "work_id"),
}


def predict_work_type(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Predict every work's type from its title tokens and link counts, to impute missing types."""
    works = _with_link_counts(open_tables(spark, source), _AUTHOR_AND_CITATION_LINKS)
    count_tokens = F.array(
        *map(_count_bucket_token, (*_AUTHOR_AND_CITATION_LINKS, "cited_by_count"))
    )
    with temporary_tables():
        examples = materialize(
            works.select(
                "work_id",
                is_held_out().alias("held_out"),
                null_if_empty(F.col("type")).alias("label"),
                F.concat(words(F.col("title")), count_tokens).alias("tokens"),
            )
        )
        predicted, majority_label = _classify_naive_bayes(
            examples.filter(~F.col("held_out")).dropna(subset="label"), examples
        )

        def evaluate_accuracy(published: DataFrame) -> DataFrame:
            test_df = published.filter("held_out").join(
                examples.dropna(subset="label"), "work_id"
            )
            return _compute_hit_rates(
                test_df,
                F.col("label") == F.col("predicted_type"),
                F.col("label") == majority_label,
            )

        predictions = predicted.select(
            "work_id", "held_out", F.col("predicted").alias("predicted_type")
        )
        return publish_predictions(
            "work_types", predictions, evaluate_accuracy, destination
        )


def tag_work_fields(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Predict every work's field from its title and from the fields of training works linked by a citation."""
    tables = open_tables(spark, source)
    fields = get_field_links(tables).join(tables["fact_works"], "work_id", "left_semi")
    train_labels = fields.filter(~is_held_out()).toDF("work_id", "label")
    edges = get_non_self_citations(tables)
    neighbours = union_all(
        [edges.toDF("work_id", "neighbour"), edges.toDF("neighbour", "work_id")]
    )
    # Log-scale the repeats of each field token to keep the token list of a highly cited work short.
    field_tokens = F.array_repeat(
        F.concat(F.lit("near="), "label"), (F.log2("count") + 1).cast("int")
    )
    neighbour_tokens = (
        neighbours.join(train_labels.toDF("neighbour", "label"), "neighbour")
        .groupBy("work_id", "label")
        .count()
        .groupBy("work_id")
        .agg(F.flatten(F.collect_list(field_tokens)).alias("nearby"))
    )
    tokens = F.concat(words(F.col("title")), F.coalesce("nearby", F.array()))
    with temporary_tables():
        examples = materialize(
            tables["fact_works"]
            .join(neighbour_tokens, "work_id", "left")
            .select("work_id", tokens.alias("tokens"))
        )
        predicted, majority_label = _classify_naive_bayes(
            examples.join(train_labels, "work_id"), examples
        )

        def evaluate_hit_rate(published: DataFrame) -> DataFrame:
            test_df = published.filter("held_out").join(fields, "work_id")
            field = F.col("field_id")
            return _compute_hit_rates(
                test_df, field == F.col("predicted_field_id"), field == majority_label
            )

        predictions = predicted.select(
            "work_id",
            is_held_out().alias("held_out"),
            F.col("predicted").alias("predicted_field_id"),
        )
        return publish_predictions(
            "work_fields", predictions, evaluate_hit_rate, destination
        )


def predict_citation_count(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Estimate each work's log citation count from its link counts, age and type.

    A reported count far below its estimate is probably stale or was defaulted to zero.
    """
    works = _with_link_counts(open_tables(spark, source), _ALL_LINKS)
    age = F.least(
        F.greatest(AS_OF_YEAR - F.col("publication_year").cast("bigint"), F.lit(0)),
        F.lit(100),
    )
    features = {
        **{name: F.log1p(name) for name in _ALL_LINKS},
        "age": F.log1p(age),
        "undated": F.col("publication_year").isNull(),
        "uncited": F.col("citers") == 0,
    }
    features_df = works.select(
        "work_id",
        is_held_out().alias("held_out"),
        F.log1p(F.greatest("cited_by_count", F.lit(0))).alias("actual_log"),
        "type",
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    )
    actual = F.col("actual_log")
    held_out = F.col("held_out")
    with temporary_tables():
        examples, train_metrics = materialize_with_metrics(
            features_df, mean=F.avg(F.when(~held_out, actual))
        )
        if train_metrics["mean"] is None:
            predicted = examples.withColumn("prediction", F.lit(0.0))
        else:
            hashed = FeatureHasher(
                inputCols=["type"], outputCol="kind", numFeatures=64
            ).transform(examples)
            vectors = VectorAssembler(
                inputCols=[*features, "kind"], outputCol="features"
            ).transform(hashed)
            regression = LinearRegression(labelCol="actual_log", solver="normal")
            predicted = regression.fit(vectors.filter(~held_out)).transform(vectors)

        def evaluate_rmse(published: DataFrame) -> DataFrame:
            return published.filter(held_out).agg(
                F.count("*").alias("held_out_works"),
                F.sqrt(F.avg((F.col("predicted_log") - actual) ** 2)).alias("rmse"),
                F.sqrt(F.avg(((train_metrics["mean"] or 0.0) - actual) ** 2)).alias(
                    "baseline_rmse"
                ),
            )

        estimate = F.greatest(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
        predictions = predicted.select(
            "work_id", "held_out", "actual_log", estimate.alias("predicted_log")
        )
        return publish_predictions(
            "citation_counts", predictions, evaluate_rmse, destination
        )


def _with_link_counts(
    tables: Snapshot, links: Mapping[str, tuple[str, str]]
) -> DataFrame:
    link_dfs = {
        name: tables[bridge].select(F.col(key).alias("work_id"))
        for name, (bridge, key) in links.items()
    }
    return with_counts(tables["fact_works"], link_dfs, "work_id")


def _count_bucket_token(count: str) -> Column:
    """Encode a count column as a token, using log-scale buckets that grow by a factor of sqrt(2)."""
    bucket = F.floor(2 * F.log2(F.greatest(count, F.lit(0)).cast("double") + 1))
    return F.concat(F.lit(f"{count}="), bucket.cast("string"))


def _classify_naive_bayes(
    train_df: DataFrame, examples: DataFrame
) -> tuple[DataFrame, str | None]:
    """Predict ``label`` from ``tokens`` with naive Bayes. The model is a count table, so it keeps the full vocabulary.

    Returns ``examples`` with their ``predicted`` label, and the most frequent training label as a baseline.
    """
    class_counts = train_df.groupBy("label").agg(
        F.count("*").alias("works"), F.sum(F.size("tokens")).alias("tokens")
    )
    classes = class_counts.orderBy(F.desc("works"), "label").take(MAX_CLASSES + 1)
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"over {MAX_CLASSES} different labels are free text, not classes"
        )
    majority_label = classes[0].label if classes else None
    total_tokens = sum(row.tokens for row in classes)
    priors = F.broadcast(
        create_literal_df(
            train_df.sparkSession, classes, "label string, works long, tokens long"
        )
    )

    # Weights are relative to a class in which the token never occurs, which keeps the table sparse.
    token_counts = (
        train_df.select(F.explode("tokens").alias("token"), "label")
        .groupBy("token", "label")
        .count()
    )
    weight = F.log1p(
        F.col("count") * float(total_tokens) / (PRIOR_OCCURRENCES * F.col("tokens"))
    )
    weights = token_counts.join(priors, "label").groupBy("token")
    weights = weights.agg(
        F.collect_list(F.struct("label", weight.alias("weight"))).alias("weights")
    )

    # A class that matches none of a work's tokens can score highest only if it is the majority class.
    token_weights = lookup_join(
        examples.select("work_id", F.explode("tokens").alias("token")), weights, "token"
    )
    fallback = examples.select(
        "work_id",
        F.lit(majority_label).cast("string").alias("label"),
        F.lit(0.0).alias("weight"),
    )
    grouped = union_all(
        [token_weights.select("work_id", F.inline("weights")), fallback]
    ).groupBy("work_id", "label")
    scored = grouped.agg(F.sum("weight").alias("weight")).join(priors, "label")
    best_label = F.min_by(
        "label", F.struct(-F.round(F.col("weight") + F.ln("works"), 9), "label")
    )
    return (
        examples.join(
            scored.groupBy("work_id").agg(best_label.alias("predicted")),
            "work_id",
            "left",
        ),
        majority_label,
    )


def _compute_hit_rates(
    test_df: DataFrame, is_hit: Column, is_baseline_hit: Column
) -> DataFrame:
    """Compute model and baseline hit rates from one row per held-out work and true label (at most one hit per work)."""
    work_count = F.count_distinct("work_id")
    return test_df.agg(
        work_count.alias("held_out_works"),
        F.try_divide(F.count_if(is_hit), work_count).alias("hit_rate"),
        F.try_divide(F.count_if(is_baseline_hit), work_count).alias(
            "baseline_hit_rate"
        ),
    )
