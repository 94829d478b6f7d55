"""The binomial distribution as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from blotter.llm.expressions import index_range

MAX_EXACT_FACTORIAL = 20


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Compute P(X <= successes) for X ~ Binomial(trials, p) by summing the PMF.

    Terms more than twelve standard deviations from the largest are negligible in double precision
    and are skipped, so the cost grows with the square root of ``trials``.
    """
    mean = floor(trials * p)
    radius = ceil(12 * sqrt(trials * p * (1 - p))) + 40
    min_k = greatest(least(successes, mean) - radius, lit(0))
    max_k = least(successes, mean + radius)

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(log_coefficient + k * math.log(p) + (trials - k) * math.log1p(-p))

    total = aggregate(
        index_range(min_k, max_k + 1), lit(0.0), lambda acc, k: acc + pmf(k)
    )
    return least(total, lit(1.0))


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(n <= MAX_EXACT_FACTORIAL, log(factorial(n.cast("int")))).otherwise(
        stirling
    )
