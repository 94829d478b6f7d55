"""Helpers for column references and data type checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import BinaryType, DataType, DoubleType, FloatType, StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive column's result.

    Spark otherwise pushes each filter below the projection, with its own copy of the expression.
    """
    return explode(array(column))


def is_variable_length(data_type: DataType) -> bool:
    return isinstance(data_type, StringType | BinaryType)


def get_float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Both mean "missing" here, but Spark counts and sorts NaN as a value."""
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in get_float_columns(df)}
    )
