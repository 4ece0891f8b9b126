"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from macroloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
# Fixed-width buckets are aligned to this Monday, so that 7-day buckets are calendar weeks.
BUCKET_ORIGIN = date(2000, 1, 3)


def age_in_days(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the number of days from `date_col` to `as_of`; negative for dates after `as_of`."""
    return datediff(lit(as_of), date_col)


def year_earlier(date_col: ColumnOrName) -> Column:
    """Return the same date one calendar year earlier; 29 February maps to the 28th."""
    return add_months(date_col, -12)


def bucket_start(date_col: ColumnOrName, width: str | int) -> Column:
    """Return the start date of the time bucket containing `date_col`.

    `width` is 'week', 'month', 'quarter', 'year' or a number of days.
    """
    if width in ("week", "month", "quarter", "year"):
        return trunc(date_col, width)
    if isinstance(width, int) and width > 0:
        return date_sub(date_col, pmod(datediff(date_col, lit(BUCKET_ORIGIN)), width))
    raise ValueError(f"unsupported bucket width: {width!r}")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the month index since the start of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def utc_day(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date with optional zero padding; null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a UTC timestamp; null if invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))
