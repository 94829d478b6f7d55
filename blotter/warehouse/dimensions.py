"""The date dimension, and the offence code and location dimensions derived from incidents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    grouping,
    isnull,
    month,
    quarter,
    when,
)

from blotter.functions.dates import (
    date_key,
    is_weekday,
    sunday_week_of_year,
    extract_year,
)
from blotter.operators.joins import fits_in_broadcast, lookup_join, measure_size_bytes
from blotter.operators.numbering import add_sequential_ids
from blotter.operators.timeseries import build_date_spine
from blotter.period import CALENDAR_PERIOD, Period
from blotter.sources.incidents import CODE_COLUMNS, LOCATION_COLUMNS
from blotter.warehouse.schema import CODE_DIM, LOCATION_DIM

FIRST_ID = 1000
MAX_HASHES = 3


def calendar(spark: SparkSession, period: Period = CALENDAR_PERIOD) -> DataFrame:
    """Build the date dimension with one row per day.

    By warehouse convention, ``year_day`` is the day of the month, fiscal periods match calendar
    periods, weeks start on Sunday, and ``week_day`` starts at "0" for Sunday.
    """
    date_col = col("full_date")
    return build_date_spine(spark, period).select(
        date_key(date_col).alias("date_id"),
        date_col,
        extract_year(date_col).alias("year"),
        sunday_week_of_year(date_col).alias("year_week"),
        dayofmonth(date_col).cast("long").alias("year_day"),
        extract_year(date_col).alias("fiscal_year"),
        quarter(date_col).cast("string").alias("fiscal_qtr"),
        month(date_col).cast("long").alias("month"),
        date_format(date_col, "MMMM").alias("month_name"),
        (dayofweek(date_col) - 1).cast("string").alias("week_day"),
        date_format(date_col, "EEEE").alias("day_name"),
        is_weekday(date_col).cast("long").alias("day_is_weekday"),
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each distinct natural key to a gap-free surrogate id.

    In addition to ``columns``, a newly built dimension includes each member's hash and source row
    ``count``. These are not persisted, but let ``KeyIndex`` avoid recomputing them.
    """

    name: str
    id_column: str
    natural_key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.id_column, *self.natural_key]

    def build(self, df: DataFrame) -> DataFrame:
        """Build the dimension, assigning ids in order of each member's minimum ``unique_key``."""
        members_df = self._members(df, F.min("unique_key").alias("first_seen"))
        return add_sequential_ids(members_df, ["first_seen"], self.id_column, FIRST_ID)

    def build_in_key_order(self, df: DataFrame) -> DataFrame:
        """Assign ids in natural key order, so they depend only on the set of members."""
        return add_sequential_ids(
            self._members(df), self.natural_key, self.id_column, FIRST_ID
        )

    def extend(
        self,
        stored_df: DataFrame,
        batch_df: DataFrame,
        order_column: str,
        last_id: int | None = None,
    ) -> DataFrame:
        """Return the batch's members with their existing ids, or new ids flagged by ``is_new``.

        ``batch_df`` must hold complete rows. New ids continue after ``last_id``, the maximum
        stored id, in order of each member's minimum ``order_column``.
        """
        last_id = last_id or stored_df.agg(F.max(self.id_column)).first()[0]
        existing_df = stored_df.select(
            col(self.id_column).alias("old_id"), *self.natural_key
        )
        batch_hashes_df = batch_df.select(self.hash(0).alias("wanted"))
        if fits_in_broadcast(batch_hashes_df, batch_df.count()):
            # Prefilter to a small batch's members to avoid shuffling the whole dimension.
            existing_df = existing_df.join(
                broadcast(batch_hashes_df), self.hash(0) == col("wanted"), "left_semi"
            )
        members_df = self._members(batch_df, F.min(order_column).alias("first_seen"))
        members_df = members_df.join(existing_df, list(self.natural_key), "left")

        # Nulls sort first, so members without an existing id get consecutive ids from next_id.
        next_id = FIRST_ID if last_id is None else last_id + 1
        numbered_df = add_sequential_ids(
            members_df, ["old_id", "first_seen"], "new_id", next_id
        )
        return numbered_df.withColumns(
            {self.id_column: coalesce("old_id", "new_id"), "is_new": isnull("old_id")}
        )

    def hash(self, seed: int) -> Column:
        """Hash the natural key to 64 bits, adding null flags because ``xxhash64`` skips nulls."""
        hash_inputs = [
            *self.natural_key,
            *(f"isnull({name})" for name in self.natural_key),
        ]
        return expr(f"xxhash64({seed}, {', '.join(hash_inputs)})")

    def _members(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        members_df = df.groupBy(*self.natural_key).agg(
            count("*").alias("count"), *extra_aggs
        )
        return members_df.withColumn("hash_0", self.hash(0))


class KeyIndex:
    """Surrogate id lookup that joins on a hash of the natural key to reduce data transfer.

    Member hashes are checked for uniqueness, so the lookup is exact for keys in the dimension.
    On a collision, which is expected with billions of members, another 64-bit hash is added.
    """

    def __init__(self, dimension: Dimension, members_df: DataFrame):
        self._dimension = dimension
        self._hashes: dict[str, Column] = {}
        for seed in range(MAX_HASHES):
            hash_column = f"hash_{seed}"
            self._hashes[hash_column] = dimension.hash(seed)
            if hash_column not in members_df.columns:
                members_df = members_df.withColumn(
                    hash_column, self._hashes[hash_column]
                )
            row_count, distinct_count = members_df.agg(
                count("*"), count_distinct(*self._hashes)
            ).first()
            if row_count == distinct_count:
                self._members, self._size = members_df, row_count
                return
        raise ValueError(f"{dimension.name} holds a member more than once")

    def swap_key(self, df: DataFrame) -> DataFrame:
        """Replace each incident's natural key with its surrogate id, using null-safe matching."""
        dimension = self._dimension
        join_keys = list(self._hashes)
        lookup_df = self._members.select(*join_keys, dimension.id_column)
        df = df.withColumns(self._hashes).drop(*dimension.natural_key)
        counts_df = self._members if "count" in self._members.columns else None
        joined_df = lookup_join(
            df,
            lookup_df,
            join_keys,
            ["unique_key"],
            counts_df,
            measure_size_bytes(lookup_df, self._size),
        )
        required_id_expr = f"nvl({dimension.id_column}, raise_error('{dimension.name} lacks a member'))"
        return joined_df.withColumn(dimension.id_column, expr(required_id_expr)).drop(
            *join_keys
        )


CODE_DIMENSION = Dimension(CODE_DIM, "code_id", CODE_COLUMNS)
LOCATION_DIMENSION = Dimension(LOCATION_DIM, "location_id", LOCATION_COLUMNS)
INCIDENT_DIMENSIONS = (CODE_DIMENSION, LOCATION_DIMENSION)


def build_incident_dimensions(incidents_df: DataFrame) -> dict[str, DataFrame]:
    """Build both dimensions as ``Dimension.build`` would, using one scan and one sort."""
    grouping_sets = [dimension.natural_key for dimension in INCIDENT_DIMENSIONS]
    members_df = incidents_df.groupingSets(
        grouping_sets, *CODE_COLUMNS, *LOCATION_COLUMNS
    ).agg(
        (grouping(CODE_COLUMNS[0]) == 1).alias("is_location"),
        count("*").alias("count"),
        F.min("unique_key").alias("first_seen"),
    )
    key_hash = when(col("is_location"), LOCATION_DIMENSION.hash(0)).otherwise(
        CODE_DIMENSION.hash(0)
    )
    hashed_df = members_df.withColumn("hash_0", key_hash)
    numbered_df = add_sequential_ids(
        hashed_df, ["is_location", "first_seen"], "number", FIRST_ID
    )

    def select_dimension(
        dimension: Dimension, df: DataFrame, id_offset: int
    ) -> DataFrame:
        surrogate_id = (col("number") - id_offset).alias(dimension.id_column)
        return df.select(surrogate_id, *dimension.natural_key, "count", "hash_0")

    codes_df = select_dimension(
        CODE_DIMENSION, numbered_df.filter("NOT is_location"), 0
    )
    locations_df = select_dimension(
        LOCATION_DIMENSION, numbered_df.filter("is_location"), codes_df.count()
    )
    return {CODE_DIM: codes_df, LOCATION_DIM: locations_df}
