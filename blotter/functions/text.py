"""Strict parsing of numbers and dates from strings, and formatting for display.

Each parser returns null unless the whole string matches the expected pattern. Spark's casts alone
are more lenient: they accept signs, exponents, padding and dates without a time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, format_string, lit, when

from blotter.functions.columns import ColumnOrName, as_column


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_year(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, r"\d{4}", "long")


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal number with an optional fractional part."""
    return _cast_if_matches(text, r"\d+(\.\d+)?", "double")


def parse_year_month(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM`` as the first day of that month."""
    return _cast_if_matches(text, r"\d{4}-\d{2}", "date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as ``TIMESTAMP_NTZ``, returning null for invalid dates."""
    return _cast_if_matches(
        text, r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "timestamp_ntz"
    )


def flag_as_text(flag: ColumnOrName) -> Column:
    """Format a flag as ``true`` or ``false``, for reporting tools that have no boolean type."""
    return as_column(flag).cast("string")


def two_decimals(number: ColumnOrName) -> Column:
    """Format a number like ``1,234.50``, rounding half to even."""
    return format_number(number, 2)


def format_area_label(area_type: str, code: ColumnOrName) -> Column:
    """Format an area's display label, such as ``District: 7``."""
    return format_string("%s: %.0f", lit(area_type), as_column(code).cast("double"))
