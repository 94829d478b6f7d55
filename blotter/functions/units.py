"""Unit conversions for raw weather readings."""

from pyspark.sql import Column

from blotter.functions.columns import ColumnOrName, as_column

# Raw precipitation units per inch.
UNITS_PER_INCH = {"mm": 25.4, "tenth_mm": 254.0}


def tenths_celsius_to_fahrenheit(reading: ColumnOrName) -> Column:
    return as_column(reading) / 10.0 * 1.8 + 32


def precipitation_to_inches(reading: ColumnOrName, raw_unit: str = "mm") -> Column:
    """Convert a precipitation reading to inches.

    By convention, the warehouse treats raw readings as millimetres. This overstates them tenfold
    for a feed that sends tenths of a millimetre; pass ``tenth_mm`` to convert those correctly.
    """
    return as_column(reading) / UNITS_PER_INCH[raw_unit]
