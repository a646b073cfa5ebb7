"""Publication date parsing, with fallbacks for the many records with missing or invalid dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE = date(1900, 1, 1)

# A plain cast would also accept year-only strings, surrounding whitespace and year zero.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def stated_date(raw_date: Column) -> Column:
    """Parse the first ten characters as a date, returning null if invalid."""
    date_part = F.substring(raw_date, 1, 10)
    return F.when(date_part.rlike(_DATE_PATTERN), date_part.try_cast("date"))


def is_calendar_year(year: Column) -> Column:
    return year.between(1, 9999)


def publication_date(raw_date: Column, year: Column) -> Column:
    """Return the parsed date, falling back to January 1 of ``year`` and then to ``UNKNOWN_DATE``."""
    year_start = F.when(is_calendar_year(year), F.make_date(year, F.lit(1), F.lit(1)))
    return F.coalesce(stated_date(raw_date), year_start, F.lit(UNKNOWN_DATE))


def date_source(raw_date: Column, year: Column) -> Column:
    """Return the source used by ``publication_date``: 'date', 'year' or 'default'."""
    return (
        F.when(stated_date(raw_date).isNotNull(), "date")
        .when(is_calendar_year(year), "year")
        .otherwise("default")
    )
