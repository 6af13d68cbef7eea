"""Date helpers for column expressions and job parameters."""

import calendar
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    last_day,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    unix_seconds,
)

# Default lower bound for searches, since the provider publishes no older data.
SEARCH_START = date(2017, 1, 1)


def as_date(value: date | str) -> date:
    """Accept a date or parse a ``yyyy-MM-dd`` string. Raise ``ValueError`` for anything else."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(value)):
        raise ValueError(f"Write dates as yyyy-MM-dd, not as {value!r}")
    return date.fromisoformat(value)


def validate_date_range(start: date | str, end: date | str) -> tuple[date, date]:
    """Parse and validate an inclusive date range."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}")
    return start, end


def expand_to_full_months(start: date, end: date) -> tuple[date, date]:
    """Expand a date range to calendar month boundaries."""
    return start.replace(day=1), end.replace(
        day=calendar.monthrange(end.year, end.month)[1]
    )


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each calendar month that overlaps the range."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def paid_in_year(year: int) -> Column:
    """Build a year filter as a date range, which Parquet predicate pushdown requires."""
    if not date.min.year <= year <= date.max.year:
        return lit(False)
    return expr(f"paid_on BETWEEN DATE '{year:04}-01-01' AND DATE '{year:04}-12-31'")


def is_date_in(column: str, dates: Iterable[date | str]) -> Column:
    """Build an ``IN`` filter from date literals, so it is pushed down to the Parquet scan."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def chunk_bounds(
    date_col: Column | str, start: date, end: date
) -> tuple[Column, Column]:
    """Return a date's month bounds, clipped to the range, as ``chunk_from`` and ``chunk_to``."""
    return (
        greatest(trunc(date_col, "month"), lit(start)).alias("chunk_from"),
        least(last_day(date_col), lit(end)).alias("chunk_to"),
    )


def window_label(start: Column | str, end: Column | str) -> Column:
    """The name of a window, such as ``20240201_20240229``."""
    return concat_ws("_", date_format(start, "yyyyMMdd"), date_format(end, "yyyyMMdd"))


def parse_window_label(label: Column | str) -> tuple[Column, Column]:
    """Parse a window label into its start and end dates. Invalid labels yield null."""
    bounds = (regexp_extract(label, r"\A(\d{8})_(\d{8})\z", group) for group in (1, 2))
    return tuple(
        regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
        for digits in bounds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
