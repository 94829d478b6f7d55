"""Date and time expressions. Source timestamps have no time zone, and none is applied here."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    lpad,
    month,
    substring,
    trunc,
    year,
)

from blotter.functions.columns import ColumnOrName, as_column

# Spark's dayofweek values for the weekend.
SUNDAY, SATURDAY = 1, 7


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def in_half_open_range(moment: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in ``[start, end)``, so adjacent ranges do not overlap."""
    moment = as_column(moment)
    return (moment >= timestamp_ntz_literal(start)) & (
        moment < timestamp_ntz_literal(end)
    )


def extract_date(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def period_start(moment: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``month``, ``quarter`` or ``year``."""
    if grain not in ("day", "month", "quarter", "year"):
        raise ValueError(f"unknown grain: {grain}")
    return (
        extract_date(moment) if grain == "day" else trunc(extract_date(moment), grain)
    )


def date_key(moment: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` string. Arithmetic is much cheaper than a formatter."""
    day = extract_date(moment)
    numeric_key = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return lpad(numeric_key.cast("string"), 8, "0")


def extract_year(moment: ColumnOrName) -> Column:
    return year(extract_date(moment)).cast("long")


def year_from_date_key(date_id: ColumnOrName) -> Column:
    return substring(date_id, 1, 4).cast("long")


def month_of_key(date_id: ColumnOrName) -> Column:
    """Return a date key's year and month as an integer, such as 201901."""
    return substring(date_id, 1, 6).cast("int")


def sunday_week_of_year(day: ColumnOrName) -> Column:
    """Return the Sunday-based week of the year; days before the first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def is_weekday(day: ColumnOrName) -> Column:
    return ~dayofweek(day).isin(SUNDAY, SATURDAY)
