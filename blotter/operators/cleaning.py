"""Drop incomplete rows and count duplicates. Null and NaN are missing; empty strings are not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from blotter.functions.columns import get_float_columns, replace_nan_with_null, quoted
from blotter.functions.measures import total
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import stage


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null predicate that is true where none of ``columns`` is missing."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"NOT isnan({quoted(name)})"
        for name in get_float_columns(df)
        if name in columns
    ]
    return expr(" AND ".join(conditions))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``. Duplicates are preserved."""
    return df.filter(is_complete(df, columns or df.columns))


def deduplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the smallest id and adding a ``copies`` count."""
    value_columns = [quoted(name) for name in df.columns if name != id_column]
    deduplicated_df = df.groupBy(*value_columns).agg(
        F.min(id_column).alias(id_column), count("*").alias("copies")
    )
    return deduplicated_df.select(id_column, *value_columns, "copies")


def find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    Counting hashes shuffles eight bytes per row and leaves few full rows to compare exactly.
    """
    return (
        _flag_duplicate_candidates(df, columns, spread_by)
        .filter("_is_suspect")
        .drop("_is_suspect")
    )


def cleaning_report(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    screen_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return a single-row summary of the effect of ``drop_incomplete`` on ``df``.

    ``null_cells`` counts cells, so one dropped row may add several. ``surplus_duplicates`` counts
    retained rows beyond the first per key; the key is the full row unless ``keys`` is given.

    Full rows are shuffled only if they share a hash with another row. This needs an extra pass,
    which reads less if ``screen_by`` names a few columns that distinguish most rows. Counts are
    exact.
    """
    normalized_df = replace_nan_with_null(df)
    key = struct(*map(quoted, keys or df.columns))
    if not keys:
        # Salt by input partition id, since nothing else distinguishes exact duplicates.
        with_partition_df = normalized_df.withColumn("_part", spark_partition_id())
        normalized_df = _flag_duplicate_candidates(
            with_partition_df, screen_by or df.columns, ["_part"]
        )
        key = when(col("_is_suspect"), key)
    null_count_sql = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    counts_df = normalized_df.groupBy(
        key.alias("_key"), expr(null_count_sql).alias("_missing")
    ).count()
    row_count = col("count")
    complete = col("_missing") == 0
    return counts_df.agg(
        total(row_count).alias("rows_in"),
        total(row_count * col("_missing")).alias("null_cells"),
        total(when(~complete, row_count)).alias("rows_dropped"),
        total(when(complete & isnotnull("_key"), row_count - 1)).alias(
            "surplus_duplicates"
        ),
        total(when(complete, row_count)).alias("rows_out"),
    )


def missing_pattern(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in a row, or ``none``."""
    names = concat_ws(",", *(when(isnull(quoted(name)), name) for name in columns))
    return coalesce(nullif(names, lit("")), lit("none"))


def _flag_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    hashed_df = df.withColumn("_hash", xxhash64(*map(quoted, columns)))
    duplicate_hashes_df = stage(
        hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    )
    flags_df = duplicate_hashes_df.select("_hash", lit(True).alias("_is_suspect"))
    return lookup_join(
        hashed_df, flags_df, ["_hash"], spread_by, key_counts=duplicate_hashes_df
    ).drop("_hash")
