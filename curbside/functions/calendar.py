"""Wall-clock time arithmetic. Trip timestamps are timezone-naive, and the session time zone is never used."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr, lit

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock minutes between two timestamp columns at microsecond precision, ignoring DST."""
    return expr(f"cast(cast({end_col} - {start_col} AS decimal(20,6)) AS double) / 60")


def hour_start(column: str) -> Column:
    """Truncate a timestamp column to the hour. `date_trunc` would shift timestamps that fall in a DST gap."""
    return expr(
        f"cast(cast({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or timestamp column."""
    return expr(f"trunc(cast({column} AS date), 'month')")


def weekday_from_sunday(column: str) -> Column:
    """Return the day of week for reports (Sunday = 0 to Saturday = 6). Models use `weekday` (Monday = 0)."""
    return dayofweek(column) - 1


def month_range(first_month: str, last_month: str) -> list[str]:
    """List the months from `first_month` to `last_month` inclusive, formatted as 'YYYY-MM'."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    ordinals = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}" for ordinal in ordinals]
