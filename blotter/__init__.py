"""A PySpark warehouse of city incidents and the indicators that may explain them."""

__version__ = "0.1.0"
