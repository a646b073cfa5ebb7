"""Size-bounded stratified sampling of labelled text for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.batches import sanitize_text

MAX_LABELS = 256


def sample_excerpts_by_label(
    df: DataFrame, text_column: str, label_column: str, max_rows: int, max_chars: int
) -> dict[str, list[str]]:
    """Return a random sample of text excerpts per label, with labels cast to strings and sorted.

    To bound the data collected to the driver, ``max_rows`` is split evenly across labels and each excerpt has at
    most ``max_chars`` characters from a random offset. Sampling is deterministic given the texts and labels.
    Rows with a null label or empty text are skipped, and duplicate texts count once.
    """
    labelled = df.select(
        F.col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    labelled = labelled.filter(F.col("label").isNotNull() & (F.col("text") != ""))
    text_hash = F.xxhash64("text")
    label_counts = (
        labelled.groupBy("label")
        .agg(F.approx_count_distinct(text_hash))
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_column} has more than {MAX_LABELS} values")
    if not label_counts:
        return {}

    quota = max(max_rows // len(label_counts), 1)
    # Oversample slightly so that the quota is met despite variance in the sample size.
    target_size = 1.2 * quota + 10
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in label_counts
            for value in (label, target_size / count)
        )
    )
    sampled = labelled.filter(
        F.pmod(text_hash, 1 << 40) / (1 << 40) < fractions[F.col("label")]
    )
    start = (
        F.pmod(
            F.xxhash64(text_hash),
            F.greatest(F.length("text") - max_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    excerpt = F.struct(
        text_hash.alias("ticket"), F.substring("text", start, max_chars).alias("text")
    )
    excerpts_by_label = sampled.groupBy("label").agg(
        F.slice(F.sort_array(F.collect_set(excerpt)), 1, quota)["text"]
    )
    return dict(sorted(map(tuple, excerpts_by_label.collect())))
