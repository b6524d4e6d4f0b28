"""Column expressions for delimited strings, natural sorting and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def split_trimmed(text: Column | str, separator: str = ",") -> Column:
    """Split `text` on the `separator` regex, trim spaces and drop empty tokens."""
    tokens = F.split(F.coalesce(text, F.lit("")), separator)
    return F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def natural_sort_keys(text: Column) -> list[Column]:
    """Return sort keys for digit-only strings in numeric order, then the rest lexicographically.

    Numeric strings are compared by significant digit count and then digit by digit, so values
    of any length sort without overflow.
    """
    trimmed = F.trim(text)
    digits = F.when(trimmed.rlike(r"\A[0-9]+\z"), F.ltrim(trimmed, F.lit("0")))
    return [F.length(digits).asc_nulls_last(), digits, trimmed, text]


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double; return null for anything else, even `NaN` or `1e3`."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
