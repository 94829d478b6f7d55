"""Data profiling jobs for the extracts, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.dates import extract_year
from blotter.operators.profiling import profile, profile_by_period
from blotter.operators.sketches import approximate_profile
from blotter.period import WAREHOUSE_PERIOD
from blotter.sources.extracts import INDICATORS, Extracts


def profile_incidents(
    spark: SparkSession, source_dir: str, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Profile each incident column's type, size, completeness, cardinality and numeric statistics.

    All statistics are exact. They show what cleaning will drop and how large the dimensions will be.
    """
    return profile(Extracts(spark, source_dir)["incidents"], exclude)


def profile_incidents_approx(
    spark: SparkSession, source_dir: str, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Profile very large extracts in one pass, with approximate cardinalities and quartiles."""
    return approximate_profile(Extracts(spark, source_dir)["incidents"], exclude)


def profile_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the graduation, unemployment and weather values.

    Returns one row per source and value column, to help detect missing values and incorrect units.
    """
    extracts = Extracts(spark, source_dir)
    return extracts.profile(*INDICATORS)


def profile_drift_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the incident columns by year to detect drift in completeness or values."""
    incidents = Extracts(spark, source_dir)["incidents"].withColumn(
        "year", extract_year("occurred_at")
    )
    return profile_by_period(incidents, "year", WAREHOUSE_PERIOD.years)
