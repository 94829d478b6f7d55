"""Impute an incident's missing location fields from known locations on the same block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    getbit,
    isnull,
    lit,
    struct,
    when,
)

from blotter.functions.measures import percentage
from blotter.operators.cleaning import is_complete
from blotter.operators.joins import lookup_join
from blotter.sources.incidents import EXTRACTED_COLUMNS, LOCATION_COLUMNS
from blotter.storage.scratch import stage

ESTIMATE_COLUMNS = ("location_id", *LOCATION_COLUMNS, "candidate_count", "support_pct")

_NON_LOCATION_COLUMNS = [
    name for name in EXTRACTED_COLUMNS if name not in LOCATION_COLUMNS
]
# ``gaps`` is a bitmask of the missing location columns.
_MATCH_KEY = ["gaps", *(f"known_{name}" for name in LOCATION_COLUMNS)]


def recover_locations(incomplete_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each staged, incomplete incident and impute its location if possible.

    A candidate is a row of ``locations_df`` that matches all of the incident's known location
    fields. The one with the highest ``count`` is selected, with ties broken by the smallest id.
    Incidents that are not ``recovered`` keep their original values.
    """
    missing_mask = sum(
        (~is_complete(incomplete_df, [name])).cast("int") * 2**bit
        for bit, name in enumerate(LOCATION_COLUMNS)
    )
    skip_reason = when(
        ~is_complete(incomplete_df, _NON_LOCATION_COLUMNS), "other_missing"
    ).when(isnull("block"), "no_block")
    keyed_incidents_df = _with_match_key(
        incomplete_df.withColumn("gaps", when(skip_reason.isNull(), missing_mask))
    )
    joined_df = lookup_join(
        keyed_incidents_df,
        stage(_select_best_candidates(keyed_incidents_df, locations_df)),
        _MATCH_KEY,
        ["unique_key"],
    )
    match_status = when(isnull("location_id"), "no_match").otherwise("recovered")
    best_columns = {name: f"best_{name}" for name in LOCATION_COLUMNS}
    return (
        joined_df.withColumn("status", coalesce(skip_reason, match_status))
        .withColumns(
            {name: coalesce(estimate, name) for name, estimate in best_columns.items()}
        )
        .drop(*_MATCH_KEY, *best_columns.values())
    )


def _select_best_candidates(
    keyed_incidents_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return the best candidate location for each match key.

    Joining incidents directly to their candidates would be quadratic on a high-volume block.
    Instead, each location is replicated once per missing-column pattern on its block.
    """
    patterns_df = stage(
        keyed_incidents_df.filter("gaps IS NOT NULL").select("block", "gaps").distinct()
    )
    candidates_df = lookup_join(
        locations_df, patterns_df, ["block"], ["location_id"]
    ).filter("gaps IS NOT NULL")
    sort_key = struct(
        (-col("count")).alias("rank"), "location_id", "count", *LOCATION_COLUMNS
    )
    best_df = (
        _with_match_key(candidates_df)
        .groupBy(*_MATCH_KEY)
        .agg(
            F.min(sort_key).alias("best"),
            count("*").alias("candidate_count"),
            F.sum("count").alias("weight"),
        )
    )
    return best_df.select(
        *_MATCH_KEY,
        "best.location_id",
        *(col("best")[name].alias(f"best_{name}") for name in LOCATION_COLUMNS),
        "candidate_count",
        percentage(col("best.count"), "weight").alias("support_pct"),
    )


def _with_match_key(df: DataFrame) -> DataFrame:
    """Add join key columns, with a placeholder for each missing field to allow an equi-join."""

    def mask_column(bit: int, name: str) -> Column:
        placeholder = lit(0).cast(df.schema[name].dataType)
        return when(getbit("gaps", lit(bit)) == 0, col(name)).otherwise(placeholder)

    return df.withColumns(
        {
            f"known_{name}": mask_column(bit, name)
            for bit, name in enumerate(LOCATION_COLUMNS)
        }
    )
