"""Jobs that clean the extracts and profile their missing values and duplicates."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from blotter.functions.columns import replace_nan_with_null
from blotter.functions.measures import percentage, total
from blotter.operators.cleaning import (
    cleaning_report,
    deduplicate_rows,
    drop_incomplete,
    missing_pattern,
    find_duplicate_candidates,
)
from blotter.sources.extracts import EXTRACTS, Extracts
from blotter.sources.incidents import (
    EXTRACTED_COLUMNS,
    SELECTIVE_COLUMNS,
    read_clean_incidents,
)
from blotter.storage.scratch import stage, staging_scope

log = logging.getLogger(__name__)


def clean_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the extracted incidents that have no missing values.

    Duplicate rows are counted in the log but kept, since they may be separate incidents.
    """
    extract = Extracts(spark, source_dir)["incidents"]
    with staging_scope():
        report = cleaning_report(extract, screen_by=SELECTIVE_COLUMNS).first()
    log.info("cleaned the incidents: %s", report.asDict())
    return drop_incomplete(extract)


def clean_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing values, dropped rows and surplus duplicates for each of the four extracts.

    Incident duplicates are matched on the full row. Indicator duplicates are matched on year,
    month or day, and produce several rows for one day in the downstream fact table.
    """
    return Extracts(spark, source_dir).cleaning_report(*EXTRACTS)


def dedupe_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the clean incidents, keeping the first row of each duplicate group."""
    incidents = read_clean_incidents(spark, source_dir).select(
        "unique_key", *EXTRACTED_COLUMNS
    )
    deduped = stage(deduplicate_rows(incidents, "unique_key"))
    log.info(
        "removed %d repeated incidents",
        deduped.agg(total(col("copies") - 1)).first()[0],
    )
    return deduped.drop("copies")


def duplicate_incident_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of incidents that match on all extracted columns, and count their distinct cases.

    A single case number suggests a duplicate entry, while several suggest separate incidents with
    identical attributes. This helps decide whether to deduplicate.
    """
    incidents = read_clean_incidents(spark, source_dir)
    candidates = find_duplicate_candidates(
        incidents, EXTRACTED_COLUMNS, spread_by=["unique_key"]
    )
    groups = candidates.groupBy(*EXTRACTED_COLUMNS).agg(
        F.min("unique_key").alias("first_key"),
        F.max("unique_key").alias("last_key"),
        count("*").alias("row_count"),
        count_distinct("case_number").alias("distinct_cases"),
    )
    return groups.filter(col("row_count") > 1).select(
        "first_key",
        "last_key",
        "occurred_at",
        "block",
        "primary_type",
        "row_count",
        (col("row_count") - 1).alias("surplus_rows"),
        "distinct_cases",
    )


def missing_value_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incidents by offence type and set of missing columns, to show what cleaning drops."""
    patterns = (
        replace_nan_with_null(Extracts(spark, source_dir)["incidents"])
        .groupBy(
            "primary_type", missing_pattern(EXTRACTED_COLUMNS).alias("missing_columns")
        )
        .agg(count("*").alias("incident_count"))
    )
    type_total = F.sum("incident_count").over(Window.partitionBy("primary_type"))
    return patterns.withColumn("pct_of_type", percentage("incident_count", type_total))
