"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.schema import Resource

DAY_SECONDS = 86_400

# Source systems use the Unix epoch as a sentinel for unknown timestamps.
UNKNOWN_TIME_SQL = "TIMESTAMP '1970-01-01 00:00:00Z'"


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def epoch_day(column: str) -> Column:
    """Convert a timestamp column to days since 1970-01-01."""
    return F.expr(f"CAST(floor(unix_seconds({column}) / {DAY_SECONDS}) AS INT)")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(epoch_day(column))


def utc_year(column: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return F.year(utc_date(column))


def is_known_time(column: str) -> Column:
    """Check whether a timestamp is later than the epoch sentinel used for unknown values."""
    return F.expr(f"{column} > {UNKNOWN_TIME_SQL}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def age_in_years(birthdate_col: str, as_of: date) -> Column:
    """Compute age in years on ``as_of``. In non-leap years, 29 February birthdays fall on 1 March."""
    before_birthday = f"month({birthdate_col}) * 100 + day({birthdate_col}) > {as_of.month * 100 + as_of.day}"
    return F.expr(
        f"{as_of.year} - year({birthdate_col}) - CAST({before_birthday} AS INT)"
    )


def as_timestamp_sql(resource: Resource, column: str | None) -> str:
    """Return SQL that reads a resource's date or timestamp column as a timestamp, or null if ``column`` is None."""
    if column is None:
        return "CAST(NULL AS TIMESTAMP)"
    if resource.type_of(column) == "date":
        return f"timestamp_seconds(unix_date({column}) * {DAY_SECONDS}L)"
    return column
