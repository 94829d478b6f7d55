"""Array expressions whose cost is roughly linear in text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would run per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``. Unlike ``sequence``, this never counts down."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (running sum, max, etc.) of an integer array in log2(n) passes."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        num_levels = ceil(log2(greatest(size(items), lit(1))))
        return aggregate(index_range(0, num_levels), items, scan_level)

    return let(values.cast("array<int>"), scan)
