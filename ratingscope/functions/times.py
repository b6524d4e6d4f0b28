"""Time expressions. They all work in UTC, whatever the session's time zone is."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def as_utc(moment: datetime) -> datetime:
    """`moment` in UTC; one without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """The UTC date of a time in epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return epoch_seconds_to_date(F.unix_seconds(timestamp))


def date_to_epoch_seconds(day: Column | str) -> Column:
    """Epoch seconds at the UTC midnight that starts `day`."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`; anything else is null.

    The offset is applied by hand because a cast refuses offsets beyond 18 hours.
    """
    local = F.regexp_extract(
        text, rf"\A({_LOCAL_TIME_PATTERN})(?:Z|{_UTC_OFFSET_PATTERN})?\z", 1
    )
    sign = F.substring(text, -6, 1)
    hours = F.substring(text, -6, 3).try_cast("int")
    minutes = F.concat(sign, F.substring(text, -2, 2)).try_cast("int")
    offset = F.when(sign.isin("+", "-"), hours * 60 + minutes).otherwise(0)
    return F.timestamp_add(
        "MINUTE", -offset, F.concat(local, F.lit("Z")).try_cast("timestamp")
    )


def doublings(age_seconds: Column, half_life_days: float) -> Column:
    """The binary logarithm of `decay`, which stays finite however wrong a clock was."""
    return -F.coalesce(age_seconds / SECONDS_PER_DAY, F.lit(0.0)) / half_life_days


def decay(age_seconds: Column, half_life_days: float) -> Column:
    """The weight left at an age: 1 when new or of unknown age, above 1 for future times."""
    return F.pow(2.0, doublings(age_seconds, half_life_days))
