"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime or an ISO date or timestamp string."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def epoch() -> Column:
    """Return 1970-01-01 00:00 as a ``timestamp_ntz`` literal."""
    return timestamp_literal("1970-01-01")


def day_literal(day: date | None) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000 caused by typos."""
    return F.lit(day and day.isoformat()).cast("date")


def to_epoch_seconds(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole epoch seconds, unaffected by daylight saving."""
    return F.unix_timestamp(column)


def truncate_to_day(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to a date.

    This runs for every reading and is several times faster than a cast, which converts each
    value via a calendar object.
    """
    return F.date_from_unix_date(
        F.floor(to_epoch_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def explode_range(first: int, last: int) -> Column:
    """Generate one row per integer from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(1)))
