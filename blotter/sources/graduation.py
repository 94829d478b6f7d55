"""Parsing of graduation spreadsheets, ingested as grids of text cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    first,
    get,
    lit,
    posexplode,
    transform,
    trim,
    when,
)

from blotter.functions.text import parse_plain_decimal, parse_year

CITY_SHEET = "citywide-4yr"
# Zero-based positions of the graduation rates for all students, excluding the header row.
YEAR_ROW = 1
RATE_ROW = 2
RATE_COLUMNS = range(11, 20)


def parse_sheet_rates(sheets: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet and rate column. Unparseable years and rates become null.

    ``year_uses`` is the number of rate columns in the sheet that have the same year.
    """
    cells = array(*(f"c{position}" for position in RATE_COLUMNS))

    def get_row_cells(row_no: int) -> Column:
        return first(when(col("row_no") == row_no, cells), ignorenulls=True)

    parsed_sheets = sheets.groupBy("sheet_id").agg(
        transform(get_row_cells(YEAR_ROW), lambda cell: parse_year(trim(cell))).alias(
            "years"
        ),
        transform(
            get_row_cells(RATE_ROW), lambda cell: parse_plain_decimal(trim(cell))
        ).alias("rates"),
    )
    exploded = parsed_sheets.select(
        "*", posexplode(lit(list(RATE_COLUMNS))).alias("at", "sheet_column")
    )
    year = get("years", "at")
    return exploded.select(
        "sheet_id",
        col("sheet_column").cast("long"),
        year.alias("year"),
        get("rates", "at").alias("grad_rate"),
        array_size(F.filter("years", lambda other_year: other_year == year)).alias(
            "year_uses"
        ),
    )


def graduation_extract(sheets: DataFrame, sheet_id: str = CITY_SHEET) -> DataFrame:
    """Extract ``year`` and ``grad_rate`` from one sheet, skipping columns without a valid year."""
    row_filter = (col("sheet_id") == sheet_id) & col("row_no").isin(YEAR_ROW, RATE_ROW)
    return (
        parse_sheet_rates(sheets.filter(row_filter))
        .select("year", "grad_rate")
        .dropna(subset="year")
    )
