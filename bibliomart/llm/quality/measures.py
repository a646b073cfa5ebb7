"""Counts that betray junk, as built-in expressions over a whole text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.batches import sanitize_text, make_temp_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def with_quality_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``COUNTS``, replacing columns of those names. All are 0 for a null text.

    Words are separated by ASCII white space, and ``word_chars`` is their length in code points. ``n_lines``
    counts the lines with a word, and ``n_dup_lines`` those of them that equal an earlier one.
    ``n_repeat_words`` is the number of words in any run of five that the text has more than once.
    """
    text = sanitize_text(text_column)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def word_counts(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_words(words),
        )

    def line_counts(filled: Column) -> Column:
        return F.array(
            F.size(filled), F.size(filled) - F.size(F.array_distinct(filled))
        )

    of_words = make_temp_column_name(docs, "of_words")
    of_lines = make_temp_column_name(docs, "of_lines")
    split = docs.withColumns(
        {
            of_words: _bind_once(
                F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), word_counts
            ),
            of_lines: _bind_once(lines, line_counts),
        }
    )
    counts = {
        "n_words": F.col(of_words)[0],
        "word_chars": F.col(of_words)[1],
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.col(of_lines)[0],
        "n_dup_lines": F.col(of_lines)[1],
        "n_repeat_words": F.col(of_words)[2],
    }
    return split.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop(of_words, of_lines)


def _count_repeated_words(words: Column) -> Column:
    """Most texts are cleared by the hashes of their windows alone. In the others the words are compared."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*_run(words, start)))

    def window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_run(words, start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def equals_a_neighbour(entry: Column, place: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, place - 1)["words"], F.get(ordered, place + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, equals_a_neighbour)["start"])

    def covered(repeated: Column) -> Column:
        gains = F.transform(
            repeated,
            lambda start, n: F.least(
                start - F.get(repeated, n - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            _bind_once(
                _bind_once(F.sort_array(F.transform(starts, window)), repeated_starts),
                covered,
            )
        )
    )


def _run(words: Column, start: Column) -> list[Column]:
    """The words of the window that begins at ``start``."""
    return [words[start + step] for step in range(REPEAT_WINDOW)]


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
