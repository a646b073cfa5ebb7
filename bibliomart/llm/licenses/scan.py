"""The licence of every file, from its own notice or from the nearest licence file above it.

Built-in functions only. The texts are scanned once and never shuffled, and a notice that a million files share
is compared with the templates once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.batches import sanitize_text
from bibliomart.llm.licenses.matching import (
    Prefilter,
    find_closest_templates,
    build_similarity_prefilter,
)
from bibliomart.llm.licenses.templates import PROPRIETARY_LICENSE, builtin_templates
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import materialize

MIN_SIMILARITY = 0.55

# The SPDX term for a licence that is there but was not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)

# Words that mark a text as legal. They do not decide whether it is compared with the templates.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|warrant|redistribut|public\W+domain|cc0"
)

# A paragraph ends at a line without letters or digits. A line too long to be wrapped text is one by itself.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_LONG_LINE_PATTERN = r"(?m)^.{161,}$"
_SENTENCE_END_PATTERN = r"(?<=[.!?])[^\p{L}\p{N}]{0,12}\s(?=\p{Lu})"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """The id and ``path`` of each file, its ``license``, the ``similarity`` to its template and its ``origin``.

    The origin is ``file`` for a notice anywhere in the file's own text; of several, the one that shares most
    wording with its template wins. Otherwise it is ``directory``, and ``license_path`` names the licence file of
    the nearest directory above that has one. A licence file that matches no template counts as ``NOASSERTION``
    and hides those further up. Of several in a directory, the best match counts, then the last path.
    Without any licence these columns are null. ``templates`` has the columns ``license`` and ``text``.

    A null text has no notice, and a file with a null path inherits nothing. A text of any length is scanned
    whole. A repeated row comes out repeated, ids may be null, other columns are ignored, and an empty table
    gives an empty result.
    """
    templates = (
        builtin_templates(files.sparkSession)
        if templates is None
        else templates.dropna(subset="license")
    )
    named = files.select(id_column, path_column, sanitize_text(text_column)).toDF(
        "id", "path", "text"
    )
    scanned = materialize(
        _with_passages(named, build_similarity_prefilter(templates, min_similarity))
    )

    own = lookup_join(
        scanned.drop("passages"),
        _match_notices(scanned, templates, min_similarity),
        "notice",
        "left",
    )
    stated = F.coalesce("license", F.when(F.col("is_license_file"), UNKNOWN_LICENSE))
    finding = F.struct(
        "evidence",
        F.col("path").alias("license_path"),
        stated.alias("license"),
        "similarity",
    )
    own = materialize(
        own.select(
            "id",
            "path",
            "is_license_file",
            F.when(stated.isNotNull(), finding).alias("own"),
        )
    )

    placed = own.withColumn("directory", _parent_directory(F.col("path")))
    resolved = lookup_join(
        placed, _resolve_inherited_licenses(placed), "directory", "left"
    )
    chosen = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "file").when(
        chosen.isNotNull(), "directory"
    )
    details = (
        chosen[name].alias(name) for name in ("license", "similarity", "license_path")
    )
    return resolved.select(
        F.col("id").alias(id_column), "path", *details, origin.alias("origin")
    )


def _with_passages(files: DataFrame, screen: Prefilter) -> DataFrame:
    """Replace each text by the ``passages`` that may state a licence, and their digest, the ``notice``.

    These are first the whole of a licence file, then all paragraphs, sentences and lines that may match a
    template. As a notice can span paragraphs, those that may match are also taken together, as are the legal ones.
    """
    text = F.col("text")
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    paragraphs = F.split(
        F.regexp_replace(text, _LONG_LINE_PATTERN, "\n$0\n"), _PARAGRAPH_END_PATTERN
    )
    marked = files.withColumns(
        {"is_license_file": is_license_file, "paragraphs": paragraphs}
    )
    marked = marked.withColumn("possible", F.filter("paragraphs", screen.may_contain))
    marked = marked.withColumn("likely", F.filter("possible", screen.may_match))

    parts = (
        F.split(_join_paragraphs("possible"), rf"{end}|{_SENTENCE_END_PATTERN}")
        for end in (r"\n\n", r"\n")
    )
    legal = _join_paragraphs(
        F.filter(
            "paragraphs", lambda paragraph: paragraph.rlike(_LEGAL_KEYWORD_PATTERN)
        )
    )
    others = F.filter(
        F.array_except(F.concat(F.array(legal), *parts), "possible"), screen.may_match
    )
    wholes = F.array(
        F.when(F.col("is_license_file"), text),
        F.when(F.size("likely") > 1, _join_paragraphs("likely")),
    )
    passages = F.array_distinct(F.concat(F.array_compact(wholes), "likely", others))
    split = marked.select("id", "path", "is_license_file", passages.alias("passages"))
    digest = F.unhex(
        F.sha2(
            F.concat_ws("\0", F.col("is_license_file").cast("string"), "passages"), 256
        )
    )
    return split.withColumn("notice", F.when(F.size("passages") > 0, digest))


def _join_paragraphs(paragraphs: Column | str) -> Column:
    return F.array_join(paragraphs, "\n\n")


def _match_notices(
    scanned: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """For each ``notice``, the match of the passage that has the most evidence among those similar enough.

    "All rights reserved" heads many a notice that goes on to grant some, so it counts only where it stands alone.
    One word, with or without numbers, resembles a short name by chance: "Version 1.0", or the German "Mit". It counts
    only if it is a legal word, the whole of a template or the whole of a licence file.
    """
    listed = scanned.select(
        "notice", "is_license_file", F.posexplode("passages").alias("place", "text")
    )
    is_whole = F.col("is_license_file") & (F.col("place") == 0)
    parts = listed.select("notice", "text", is_whole.alias("is_whole")).distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    is_telling = (
        F.col("is_whole")
        | F.col("text").rlike(_LEGAL_KEYWORD_PATTERN)
        | (F.size(words) > 1)
    )
    parts = materialize(
        parts.withColumns(
            {"passage": F.unhex(F.sha2("text", 256)), "is_telling": is_telling}
        )
    )
    matches = find_closest_templates(
        parts.select("passage", "text").distinct(), templates
    )
    similar = matches.filter(F.col("similarity") >= min_similarity)
    matched = lookup_join(
        parts.select("notice", "passage", "is_telling"), similar, "passage"
    )
    matched = matched.filter(F.col("is_telling") | (F.col("similarity") == 1))
    grants = (F.col("license") != PROPRIETARY_LICENSE).alias("grants")
    best = matched.groupBy("notice").agg(
        F.max(F.struct(grants, "evidence", "license", "similarity")).alias("best")
    )
    return materialize(best.select("notice", "best.*").drop("grants"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """For each ``directory`` that holds a file, the finding of the nearest licence file in or above it."""
    license_files = files.filter("is_license_file").withColumnRenamed(
        "directory", "ancestor"
    )
    declared = license_files.groupBy("ancestor").agg(F.max("own").alias("own"))
    directories = files.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(F.split("directory", "/"))))
    )
    ancestry = depths.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    return (
        lookup_join(ancestry, declared, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("own", "depth").alias("inherited"))
    )


def _parent_directory(path: Column) -> Column:
    """The root is the empty string, and every other directory has one slash before each of its parts."""
    rooted = F.regexp_replace(F.concat(F.lit("/"), path), r"/(\.?/)+", "/")
    return F.regexp_replace(rooted, r"/[^/]*\z", "")
