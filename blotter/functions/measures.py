"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, rint, try_divide, when

from blotter.functions.columns import ColumnOrName, as_column


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def round_hundredths(number: ColumnOrName) -> Column:
    """Round half to even on the binary value, unlike ``bround``, which uses the decimal string."""
    return rint(as_column(number) * 100) / 100


def total(count: ColumnOrName) -> Column:
    """Sum counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(count), lit(0))


def count_true(flag: ColumnOrName) -> Column:
    return count_if(flag)


def count_false(flag: ColumnOrName) -> Column:
    return count_if(~as_column(flag))


def percentage_true(flag: ColumnOrName) -> Column:
    """Return the percentage of non-null flags that are true."""
    return percentage(count_true(flag), F.count(flag))


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def only_value(value: ColumnOrName) -> Column:
    """Return the group's single distinct value as a string, or ``*`` if it has several."""
    return when(varies(value), "*").otherwise(F.min(value).cast("string"))


def arrest_count_aggs() -> list[Column]:
    """Aggregate incident rows into ``incident_count`` and ``arrest_count``."""
    return [
        F.count("*").alias("incident_count"),
        count_true("arrest").alias("arrest_count"),
    ]


def sum_counts(*count_columns: str) -> list[Column]:
    """Roll up counts pre-aggregated at a finer grain, keeping their column names."""
    return [F.sum(name).alias(name) for name in count_columns]


def percentage_arrested() -> Column:
    """Compute the arrest percentage from the two columns produced by ``arrest_count_aggs``."""
    return percentage("arrest_count", "incident_count").alias("percentage_arrested")
