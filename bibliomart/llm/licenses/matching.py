"""Cosine similarity between sparse TF-IDF vectors, computed by joining on terms."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliomart.operators.numbering import with_row_number
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.session import get_shuffle_partitions

# An index with this many postings takes tens of megabytes. Larger indexes use a shuffle join.
MAX_BROADCAST_POSTINGS = 1_000_000

# Maximum number of template terms to inline in a query plan. Above this limit, passages are not prefiltered.
MAX_SCREEN_TERMS = 250_000

# Rounding tolerance: a similarity this close below the threshold may still match once rounded.
_EPSILON = 1e-6

# Sentinel template ID used to compute a passage's squared norm in the same aggregation as its template dot products.
_SELF_TEMPLATE_ID = 0


class Prefilter(NamedTuple):
    """Shuffle-free predicates that check whether a text, or a part of it, could match a template."""

    may_match: Callable[[Column], Column]
    may_contain: Callable[[Column], Column]


def find_closest_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``license`` of the template most similar to the ``text`` of each distinct ``passage``.

    ``similarity`` is the cosine similarity and ``evidence`` is the dot product, which grows with the amount of
    shared text. Terms are weighted by IDF across licences, so unseen terms get the highest weight. Ties resolve
    to the licence that sorts last. Passages that share no terms with any template are omitted.

    Passage aggregations all group by passage, so they need no further shuffle after the initial repartition.
    """
    num_licenses = templates.select("license").distinct().count()
    numbered_df = with_row_number(
        templates.select("license", "text").distinct(),
        ["license", "text"],
        "template",
        _SELF_TEMPLATE_ID,
    )
    vectors = materialize(_build_template_vectors(numbered_df, num_licenses))
    norms = vectors.groupBy("template", "license").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )

    partitioned_df = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "passage"
    )
    terms = _compute_term_frequencies(partitioned_df, "passage").join(
        _build_inverted_index(vectors, norms), "term", "left"
    )
    weight = F.col("frequency") * F.coalesce("rarity", F.ln(F.lit(num_licenses + 1)))
    self_posting = F.struct(
        F.lit(_SELF_TEMPLATE_ID).cast("long").alias("template"), weight.alias("share")
    )
    postings = F.coalesce(
        F.concat("postings", F.array(self_posting)), F.array(self_posting)
    )
    exploded_df = terms.select("passage", weight.alias("weight"), F.inline(postings))
    dot_products = exploded_df.groupBy("passage", "template").agg(
        F.round(F.sum(F.expr("weight * share")), 9).alias("product")
    )

    is_self = F.col("template") == _SELF_TEMPLATE_ID
    best_matches = dot_products.groupBy("passage").agg(
        F.sqrt(F.max(F.when(is_self, F.col("product")))).alias("length"),
        F.max(F.when(~is_self, F.struct("product", "template"))).alias("best"),
    )
    return (
        best_matches.select("passage", "length", "best.*")
        .join(norms, "template")
        .selectExpr(
            "passage",
            "license",
            "round(product / length, 6) AS similarity",
            "round(product * norm, 6) AS evidence",
        )
    )


def build_similarity_prefilter(
    templates: DataFrame, min_similarity: float
) -> Prefilter:
    """Build a prefilter that never rejects a text whose cosine similarity to a template reaches ``min_similarity``.

    A matching text must contain a keyword. Its similarity is also bounded by the fraction of its norm that comes from
    terms in the template vocabulary. Unknown terms have the highest IDF, so assuming uniform IDF can only raise this
    bound. So can counting each unknown term once and averaging the known term counts, as squared sublinear TF is concave.
    """
    min_squared_similarity = max(min_similarity - _EPSILON, 0) ** 2
    term_rows = (
        _select_keywords(templates, min_squared_similarity)
        .limit(MAX_SCREEN_TERMS + 1)
        .collect()
    )
    if len(term_rows) > MAX_SCREEN_TERMS:
        return Prefilter(F.isnotnull, F.isnotnull)
    is_known = _build_membership_predicate(row.term for row in term_rows)
    is_keyword = _build_membership_predicate(row.key for row in term_rows if row.key)

    def has_keyword(words: Column) -> Column:
        return F.call_function("exists", words, is_keyword)

    def bound_meets_threshold(terms: Column, known_terms: Column) -> Column:
        num_known = F.size(F.array_distinct(known_terms))
        known_squared_norm = (
            num_known * (1 + F.ln(F.size(known_terms) / num_known)) ** 2
        )
        num_unknown = F.size(F.array_distinct(terms)) - num_known
        return F.when(
            F.size(known_terms) > 0,
            known_squared_norm * (1 - min_squared_similarity)
            >= num_unknown * min_squared_similarity,
        ).otherwise(False)

    def has_sufficient_overlap(terms: Column) -> Column:
        return _bind_once(
            F.call_function("filter", terms, is_known),
            lambda known_terms: bound_meets_threshold(terms, known_terms),
        )

    def may_match(text: Column) -> Column:
        return _bind_once(
            _tokenize(text),
            lambda words: has_keyword(words)
            & _bind_once(_extract_terms(words), has_sufficient_overlap),
        )

    return Prefilter(may_match, lambda text: has_keyword(_tokenize(text)))


def _select_keywords(templates: DataFrame, min_squared_similarity: float) -> DataFrame:
    """Return each ``term`` with one of its words as ``key``, or null if no template needs it for prefiltering.

    Terms without a keyword make up less than ``min_squared_similarity`` of any template's squared norm, so a text with
    no keyword cannot match. Any term order is correct, but skipping short, common words first is the most selective.
    """
    num_licenses = templates.select("license").distinct().count()
    hashed_df = (
        templates.select("license", "text")
        .distinct()
        .withColumn("template", F.sha2("text", 256))
    )
    vectors = materialize(_build_template_vectors(hashed_df, num_licenses))
    word_ranks = vectors.selectExpr(
        "term AS word", "rarity * length(term) AS rank"
    ).distinct()
    ranked_df = vectors.withColumn("word", F.explode(F.split("term", " "))).join(
        word_ranks, "word"
    )
    top_words = ranked_df.groupBy("template", "license", "term", "weight").agg(
        F.max(F.struct("rank", "word")).alias("lead")
    )
    sum_of_squares = F.sum(F.col("weight") ** 2)
    template_window = Window.partitionBy("template", "license")
    is_required = sum_of_squares.over(
        template_window.orderBy("lead")
    ) >= min_squared_similarity * sum_of_squares.over(template_window)
    return (
        top_words.withColumn("key", F.when(is_required, F.col("lead.word")))
        .groupBy("term")
        .agg(F.max("key").alias("key"))
    )


def _build_membership_predicate(terms: Iterable[str]) -> Column:
    """Build a SQL ``IN`` lambda. Terms contain only letters, digits, dots and spaces, so they need no escaping."""
    return F.expr("term -> term IN ('{}')".format("', '".join(sorted(set(terms)))))


def _bind_once(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Apply ``predicate`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return F.exists(F.array(value), predicate)


def _build_template_vectors(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Compute the TF-IDF ``weight`` and IDF (``rarity``) of each ``term`` in each ``template``."""
    terms = _compute_term_frequencies(templates, "template", "license")
    idf = terms.groupBy("term").agg(
        F.ln((num_licenses + 1) / F.size(F.collect_set("license"))).alias("rarity")
    )
    return terms.join(idf, "term").withColumn(
        "weight", F.col("frequency") * F.col("rarity")
    )


def _build_inverted_index(vectors: DataFrame, norms: DataFrame) -> DataFrame:
    """Map each ``term`` to its IDF (``rarity``) and ``postings``, its L2-normalised weight (``share``) per template."""
    posting = F.struct("template", (F.col("weight") / F.col("norm")).alias("share"))
    posting_lists = (
        vectors.join(norms, "template")
        .groupBy("term", "rarity")
        .agg(F.collect_list(posting).alias("postings"))
    )
    index, metrics = materialize_with_metrics(
        posting_lists, postings=F.coalesce(F.sum(F.size("postings")), F.lit(0))
    )
    return (
        F.broadcast(index) if metrics["postings"] <= MAX_BROADCAST_POSTINGS else index
    )


def _compute_term_frequencies(df: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear ``frequency``, 1 + ln(count), of each ``term`` per ``key``."""
    tokenized_df = df.select(*key, _tokenize(F.col("text")).alias("words"))
    terms = tokenized_df.select(
        *key, F.explode(_extract_terms(F.col("words"))).alias("term")
    )
    return terms.groupBy(*key, "term").agg((1 + F.ln(F.count("*"))).alias("frequency"))


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words and version numbers, normalising "licence" to "license" and "2.0" to "2"."""
    normalized = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        r"(?<=\d)\.0\b",
        "",
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _extract_terms(words: Column) -> Column:
    """Return the unigrams and bigrams of ``words``."""
    bigrams = F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )
    return F.concat(words, bigrams)
