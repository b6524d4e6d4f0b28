"""Column expressions for movie titles, usually formatted as `Name (1999)`, and release years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"\(([0-9]{4})\)"

# Sentinels that replace a null year in lower-bound and upper-bound comparisons, respectively.
UNKNOWN_YEAR_LOW, UNKNOWN_YEAR_HIGH = 0, 9999


def extract_trailing_year(title: Column | str) -> Column:
    """Extract the parenthesized year at the end of the title, or null. Used for serving."""
    return F.regexp_extract(title, _YEAR_PATTERN + r"\z", 1).try_cast("int")


def first_year(title: Column | str) -> Column:
    """Extract the first parenthesized year anywhere in the title, or null. Used for exploration."""
    return F.regexp_extract(title, _YEAR_PATTERN, 1).try_cast("int")


def clean_title(title: Column | str) -> Column:
    """Strip the ` (YYYY)` suffix from the title; return an empty string if there is no suffix."""
    return F.regexp_extract(title, r"\A([^\n]*)\s" + _YEAR_PATTERN + r"\z", 1)


def display_title(title: Column, movie_id: Column) -> Column:
    """Return the title, falling back to `Movie <id>` if it is null or empty."""
    return F.when(title != "", title).otherwise(
        F.concat(F.lit("Movie "), movie_id.cast("string"))
    )


def decade(year: Column) -> Column:
    """Round `year` down to the start of its decade."""
    return year - F.pmod(year, 10)


def is_in_year_range(year: Column, year_from: Column, year_to: Column) -> Column:
    """Check `year` against optional inclusive bounds; a null year fails any realistic bound."""
    meets_min = year_from.isNull() | (
        F.coalesce(year, F.lit(UNKNOWN_YEAR_LOW)) >= year_from
    )
    meets_max = year_to.isNull() | (
        F.coalesce(year, F.lit(UNKNOWN_YEAR_HIGH)) <= year_to
    )
    return meets_min & meets_max
