"""Column and UDF helpers for adding results to a DataFrame without affecting its other columns."""

import uuid
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blotter.functions.columns import with_pushdown_barrier, quoted

# Keep batches small: each running task holds several off-heap copies of a batch of texts.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"
# Results can be much larger than the input texts, so return them to Spark in small batches.
OUTPUT_BATCH_ROWS = 256


def named(column: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quoted(column))


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def group_key(*columns: str) -> Column:
    """Build a non-null composite string key, so that null values form their own group."""
    return to_json(array(*(named(column).cast("string") for column in columns)))


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = spare_name("result")
    with_struct = df.select("*", with_pushdown_barrier(struct).alias(temp_col))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def make_row_udf(
    make_row_fn: Callable[[], Callable[..., Any]], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``make_row_fn`` once per task and applies its result per row.

    Sets a low byte limit for Arrow batches on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            results = (
                row_fn(*(value.as_py() for value in row))
                for row in zip(*batch.flatten())
            )
            for _ in range(0, len(batch), OUTPUT_BATCH_ROWS):
                yield pa.array(list(islice(results, OUTPUT_BATCH_ROWS)), arrow_type)

    udf = arrow_udf(process_batches, spark_type)
    return lambda *columns: udf(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )
