"""Helpers for dates of varying precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_year(date: Column | str) -> Column:
    """Parse the year from a date string such as ``1992`` or ``1980-05-17``.

    The year is the first four characters if all are ASCII digits. Anything else, such as
    ``????-03``, ``199`` or `` 1990``, returns null.
    """
    return F.when(
        F.rlike(date, F.lit("^[0-9]{4}")), F.substring(date, 1, 4).cast("int")
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
