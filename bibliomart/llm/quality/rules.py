"""Document quality rules with adaptive thresholds per language and source, using only built-in functions.

Signal distributions vary by language and source, so the signals have no fixed cutoffs. Each signal is
summarised per group by a KLL quantile sketch (Karnin, Lang and Liberty, 2016), and a document fails if it lies
far outside its group's interquartile range. Unlike a percentile cutoff, this rejects nothing in a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.quality.measures import METRIC_COLUMNS, with_quality_metrics
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
MIN_GROUP_SIZE = 50
FENCE_WIDTH = 3.0
SKETCH_SIZE = 2048

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualitySignal:
    """A signal defined by a SQL ``formula`` over the metrics. ``resolution`` is a floor on its interquartile range."""

    name: str
    formula: str
    resolution: float
    bounded_below: bool = False
    bounded_above: bool = True


QUALITY_SIGNALS = (
    QualitySignal(
        "log_words", "ln(n_words)", 0.5, bounded_below=True, bounded_above=False
    ),
    QualitySignal("word_length", "word_chars / n_words", 0.5, bounded_below=True),
    QualitySignal("symbols_per_word", "n_symbols / n_words", 0.04),
    QualitySignal("capital_share", "n_capitals / word_chars", 0.08),
    QualitySignal("duplicate_line_share", "n_dup_lines / n_lines", 0.1),
    QualitySignal("repeated_word_share", "n_repeat_words / n_words", 0.05),
)


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    min_group_size: int = MIN_GROUP_SIZE,
    fence_width: float = FENCE_WIDTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, quality metrics, ``base_failed`` flag, failed signals (``violates``) and ``kept`` flag.

    Regardless of group, a text fails the base rule if it has fewer than ten words or over 20% of its words are in
    repeated n-grams. Null or blank text has zero words, and long text is never truncated. Null is a valid group
    key. Thresholds are inclusive, so a group of identical values has no outliers. Duplicate rows are counted and
    returned separately. Other columns are ignored, and empty input produces an empty result.
    """
    input_df = docs.select(id_column, F.struct(*groups), text_column).toDF(
        "id", "group", "text"
    )
    metrics = materialize(with_quality_metrics(input_df).drop("text"))
    bounds = thresholds(
        materialize(build_signal_sketches(metrics)), min_group_size, fence_width
    )

    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    violations = F.array_compact(
        F.array(
            *(F.when(_is_outlier(signal), signal.name) for signal in QUALITY_SIGNALS)
        )
    )
    return lookup_join(metrics, materialize(bounds), "group", "left").select(
        F.col("id").alias(id_column),
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        violations.alias("violates"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of ``docs`` whose id passes ``evaluate_quality``. Rows with a null id are dropped."""
    passing_docs = evaluate_quality(docs, id_column=id_column, **options).filter("kept")
    return docs.join(passing_docs.select(id_column), id_column, "left_semi")


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Count the non-blank ``documents`` per ``group`` and build a quantile sketch of each signal over them.

    Sketches from multiple batches can be stored, unioned and passed to ``thresholds`` together.
    """
    sketches = (
        F.kll_sketch_agg_double(_signal_value(signal), SKETCH_SIZE).alias(signal.name)
        for signal in QUALITY_SIGNALS
    )
    return (
        metrics.filter(F.col("n_words") > 0)
        .groupBy("group")
        .agg(F.count("*").alias("documents"), *sketches)
    )


def thresholds(
    sketches: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
    fence_width: float = FENCE_WIDTH,
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` bounds per ``group``, ``fence_width`` IQRs beyond the quartiles.

    A group with fewer than ``min_group_size`` documents falls back to the merged sketches of all groups that
    differ only in their last field. For example, a small source uses the bounds of its whole language.
    """
    fields = sketches.schema["group"].dataType.names
    merge_aggs = [
        F.kll_merge_agg_double(signal.name, SKETCH_SIZE).alias(signal.name)
        for signal in QUALITY_SIGNALS
    ]
    bounds = F.struct(
        *(
            _outlier_bounds(signal, fence_width).alias(signal.name)
            for signal in QUALITY_SIGNALS
        )
    )

    groups = sketches.select("group").distinct()
    bounds_columns = []
    for depth in range(len(fields), 0, -1):
        rollup_key = F.struct(
            *(F.col("group")[field].alias(field) for field in fields[:depth])
        ).alias("pool")
        rollups = sketches.groupBy(rollup_key).agg(
            F.sum("documents").alias("documents"), *merge_aggs
        )
        bounds_columns.append(f"fences_{depth}")
        eligible_rollups = rollups.filter(
            F.col("documents") >= (min_group_size if depth > 1 else 0)
        )
        rollup_bounds = eligible_rollups.select(
            "pool", bounds.alias(bounds_columns[-1])
        )
        groups = lookup_join(
            groups.select("*", rollup_key), rollup_bounds, "pool", "left"
        ).drop("pool")
    return groups.select("group", F.coalesce(*bounds_columns).alias("fences")).select(
        "group", "fences.*"
    )


def _signal_value(signal: QualitySignal) -> Column:
    return F.when(F.col("n_words") > 0, F.expr(signal.formula))


def _outlier_bounds(signal: QualitySignal, fence_width: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(rank))
        for rank in (0.25, 0.75)
    )
    margin = fence_width * F.greatest(q3 - q1, F.lit(signal.resolution))
    low = q1 - margin if signal.bounded_below else F.lit(float("-inf"))
    high = q3 + margin if signal.bounded_above else F.lit(float("inf"))
    return F.struct(low.alias("low"), high.alias("high"))


def _is_outlier(signal: QualitySignal) -> Column:
    return ~_signal_value(signal).between(
        F.col(signal.name)["low"], F.col(signal.name)["high"]
    )
