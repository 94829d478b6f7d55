"""Skew-resistant joins for data where a few hot keys account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)

from blotter.functions.columns import quoted, is_variable_length

# Session config key and default for the maximum measured, uncompressed size of a broadcast.
BROADCAST_LIMIT_CONF_KEY = "spark.blotter.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
# Size of the broadcast row that stores one 64-bit cell in ``split_by_bloom_filter``.
BLOOM_CELL_BYTES = 32

# Sampling only affects how rows are distributed across tasks, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_ROWS = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, broadcasting it if small enough and using ``salted_join`` otherwise.

    Unless ``table_bytes`` is given, measuring ``lookup_df`` takes an extra scan, so it should be
    stored or staged.
    """
    spark = df.sparkSession
    size_bytes = measure_size_bytes(lookup_df) if table_bytes is None else table_bytes
    if size_bytes <= _get_broadcast_limit(spark):
        return _left_join(df, broadcast(lookup_df), keys)
    # A shuffle hash join avoids sorting, but only a sort-merge join can spill a lookup partition.
    fits_per_task = size_bytes / _get_shuffle_partitions(spark) <= _get_broadcast_limit(
        spark
    )
    lookup_df = lookup_df.hint("shuffle_hash" if fits_per_task else "merge")
    return salted_join(df, lookup_df, keys, spread_by, key_counts)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, otherwise a sort-merge join, which can spill.

    Intended for joins without hot keys. Without the hint, Spark would still broadcast a large
    table whose files compress well.
    """
    return broadcast(df) if fits_in_broadcast(df) else df.hint("merge")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup_df`` and non-matches.

    The lookup keys are hashed into a Bloom filter that fits in a broadcast regardless of key count.
    False positives increase as the filter fills up, but there are no false negatives.
    """
    n_cells = max(_get_broadcast_limit(df.sparkSession) // BLOOM_CELL_BYTES, 1)
    key_hash = expr(_key_hash(keys))
    cell = pmod(shiftright(key_hash, 6), lit(n_cells))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    # Align the key types, since equal values of different types hash differently.
    aligned_df = lookup_df.withColumns(
        {k: col(quoted(k)).try_cast(df.schema[k].dataType) for k in keys}
    )
    bloom_df = aligned_df.groupBy(cell.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (cell == col("_cell")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    candidates_df, unmatched_df = (
        df.join(broadcast(bloom_df), might_match, how) for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def anti_join_parts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Anti-join ``df`` against the stored ``lookup_df`` and return the result in parts.

    The first part is not shuffled. If there are too many keys to broadcast, only the candidate
    rows from ``split_by_bloom_filter`` are shuffled.
    """
    lookup_df = lookup_df.select(*map(quoted, keys))
    if fits_in_broadcast(lookup_df):
        return [df.join(broadcast(lookup_df), list(keys), "anti")]
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    return [
        unmatched_df,
        candidates_df.join(lookup_df.hint("merge"), list(keys), "anti"),
    ]


def fits_in_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    return measure_size_bytes(df, row_count) <= _get_broadcast_limit(df.sparkSession)


def measure_size_bytes(df: DataFrame, row_count: int | None = None) -> int:
    """Return the in-memory size of a flat DataFrame, which compressed files greatly understate."""
    fixed_width = 8 * (len(df.columns) + 1)
    varlen_columns = [
        quoted(field.name) for field in df.schema if is_variable_length(field.dataType)
    ]
    if row_count is not None and not varlen_columns:
        return row_count * fixed_width
    row_size_sql = " + ".join(
        [
            f"{fixed_width}L",
            *(f"nvl(octet_length({name}), 0)" for name in varlen_columns),
        ]
    )
    return df.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting the hot keys of ``df`` to spread them across tasks.

    Rows with a hot key are assigned a salt by hashing ``spread_by``, and matching ``lookup_df``
    rows are replicated for every salt. Unlike a random salt, a hash sends a row to the same
    partition when a task is retried. The join keys must have the same types on both sides.

    Hot keys are detected by sampling ``df``, unless ``key_counts`` provides each key's ``count``.
    """
    if key_counts is None:
        key_counts = _sample_key_counts(df, keys)
    n_salts = _shares(key_counts, _key_hash(keys))
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _left_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """The rows whose keys occur more than once, in one shuffle that splits hot keys over tasks."""
    n_salts = _shares(_sample_key_counts(df, keys), _key_hash(keys))
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
    rows_per_salt = F.count("*").over(Window.partitionBy(*map(quoted, keys), "_salt"))
    # A hot key is known to be duplicated, even if one of its salt buckets has a single row.
    counted_df = salted_df.withColumn("_in_share", rows_per_salt)
    return counted_df.filter((col("_in_share") > 1) | (n_salts > 1)).drop(
        "_salt", "_in_share"
    )


def _sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*map(quoted, keys)).count()
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _shares(key_counts: DataFrame, key_hash: str) -> Column:
    """Return the number of salt buckets per key, so none exceeds a quarter of a task's rows."""
    n_slots = 4 * _get_shuffle_partitions(key_counts.sparkSession)
    n_salts = ceil(col("count") * n_slots / key_counts.agg(F.sum("count")).scalar())
    # Fewer than ``n_slots`` keys can each exceed 1 / n_slots of the rows, which bounds the collect.
    hot_keys_df = key_counts.filter((col("count") >= MIN_HOT_KEY_ROWS) & (n_salts > 1))
    salt_counts = dict(hot_keys_df.select(expr(key_hash), n_salts).collect())
    if not salt_counts:
        return lit(1)
    hashes = ", ".join(f"{key}L" for key in salt_counts)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    return expr(
        f"if({key_hash} IN ({hashes}), nvl(map({map_entries})[{key_hash}], 1), 1)"
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join on ``keys``, preserving the left side's column order."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} = {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), expr(condition), "left"
    )
    return joined_df.drop(*key_aliases.values())
