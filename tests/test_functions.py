from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibliomart.functions.dates import UNKNOWN_DATE, date_source, publication_date
from bibliomart.functions.ids import ID_PREFIX, clean_id
from bibliomart.functions.numbers import rounded_mean
from bibliomart.functions.text import match_key, words
from bibliomart.operators.frames import create_literal_df


def evaluate(spark, column_fn, values: list[str | None]) -> list:
    df = create_literal_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_clean_id_strips_whitespace_and_url_prefix(spark):
    cases = {
        f"{ID_PREFIX}W7": "W7",
        f" {ID_PREFIX}works/W7　": "W7",
        "\tW7\n": "W7",
        "w 7": "w 7",
        "​W7": "​W7",
        "http://catalog.example/W7": "http://catalog.example/W7",
        f"{ID_PREFIX}W7/": None,
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, clean_id, list(cases)) == list(cases.values())


def test_clean_id_trims_only_surrounding_unicode_whitespace(spark):
    padded = [
        f"{chr(code_point)}W7{chr(code_point)}" for code_point in range(0x3100)
    ] + ["W" + " " * 200_000 + "7 "]
    assert evaluate(spark, clean_id, padded) == [raw.strip() for raw in padded]


def test_clean_id_accepts_custom_prefix(spark):
    cleaned = evaluate(
        spark, lambda raw: clean_id(raw, "urn:x/"), ["urn:x/W1", f"{ID_PREFIX}W1"]
    )
    assert cleaned == ["W1", f"{ID_PREFIX}W1"]


STRING_FRAGMENTS = st.sampled_from(
    [ID_PREFIX, "/", " ", "\n", "\x85", " ", "W", "7", "é", "𝒳", "~"]
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(STRING_FRAGMENTS, max_size=6).map("".join), min_size=30, max_size=60
    )
)
def test_clean_id_matches_python_reference(spark, raw_ids):
    trimmed = [raw.strip() for raw in raw_ids]
    expected = [
        (text.rpartition("/")[2] if text.startswith(ID_PREFIX) else text) or None
        for text in trimmed
    ]
    assert evaluate(spark, clean_id, raw_ids) == expected


def test_publication_date_falls_back_to_year_then_default(spark):
    cases = {
        ("2020-03-04T10:00", 1999): (date(2020, 3, 4), "date"),
        ("2020-3-4", None): (date(2020, 3, 4), "date"),
        ("2020-3-4T10:00", 2019): (date(2019, 1, 1), "year"),
        ("2021-02-30", 2019): (date(2019, 1, 1), "year"),
        ("2020", 1): (date(1, 1, 1), "year"),
        ("0000-01-01", 0): (UNKNOWN_DATE, "default"),
        (None, 10000): (UNKNOWN_DATE, "default"),
        (None, None): (UNKNOWN_DATE, "default"),
    }
    text, year = F.col("text"), F.col("year")
    df = create_literal_df(spark, cases, "text string, year int")
    assert df.select(
        publication_date(text, year), date_source(text, year)
    ).collect() == list(cases.values())


def test_means_are_exact_to_two_decimals(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (496, 100_000): 0.0,
        (2**62, 2**61): 2.0,
        (0, 0): None,
    }
    df = create_literal_df(spark, cases, "total bigint, count bigint")
    means = df.select(rounded_mean(F.col("total"), F.col("count"))).collect()
    assert [row[0] for row in means] == list(cases.values())


def test_titles_are_normalized_and_tokenized(spark):
    titles = [" On--Tides, 2! ", "ÉMIGRÉ²", "?!"]
    assert evaluate(spark, match_key, titles) == ["on tides 2", "émigré", ""]
    assert evaluate(spark, words, titles) == [["on", "tides", "2"], ["émigré"], []]
