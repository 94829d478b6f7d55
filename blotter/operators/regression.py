"""Least-squares fits for any number of groups, from sums that combine on the map side."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from blotter.functions.columns import ColumnOrName, as_column
from blotter.functions.measures import varies
from blotter.operators.joins import lookup_join

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-10


class LineFit:
    """Aggregates for the linear regression of ``y`` on ``x``, over rows where both are non-null.

    The slope and intercept are null if ``x`` is constant, and the correlation if ``x`` or ``y`` is.
    """

    def __init__(self, x: ColumnOrName, y: ColumnOrName):
        x = as_column(x).cast("double")
        y = as_column(y).cast("double")
        x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
        stddev_product = stddev_pop(x) * stddev_pop(y)
        self.point_count = count(x)
        self.slope = when(varies(x), regr_slope(y, x))
        self.intercept = when(varies(x), regr_intercept(y, x))
        self.correlation = when(
            varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product)
        )


def fit_time_trend(
    df: DataFrame, keys: Sequence[str], date_column: str, value_column: str
) -> DataFrame:
    """Fit a linear trend to ``value_column`` per key, with time in days since 1970-01-01."""
    fit = LineFit(unix_date(date_column), value_column)
    return df.groupBy(*keys).agg(
        fit.point_count.alias("point_count"),
        fit.slope.alias("slope_per_day"),
        fit.intercept.alias("intercept"),
        (fit.correlation**2).alias("r_squared"),
    )


def sparse_line_fit(
    x: Column, y: ColumnOrName, grid: Sequence[int]
) -> dict[str, Column]:
    """Return aggregates for a linear fit of counts on an integer ``x`` grid; missing rows mean 0.

    The sums over the grid are constants, so the zero rows never have to be generated.
    """
    if len(grid) < 2:
        raise ValueError("a line needs at least two points")
    n, mean_x = len(grid), sum(grid) / len(grid)
    y = as_column(y).cast("double")
    sxx = sum((point - mean_x) ** 2 for point in grid)
    sxy = F.sum((x.cast("long") * n - sum(grid)) * y) / n
    slope = sxy / sxx
    return {
        "slope": slope,
        "intercept": F.sum(y) / n - slope * mean_x,
        "r_squared": slope * sxy / _sparse_sum_of_squares(y, n),
    }


def fit_shared_design(
    counts: DataFrame,
    keys: Sequence[str],
    count_column: str,
    design: DataFrame,
    on: str,
) -> DataFrame:
    """Regress every key's counts on the same predictors, with an intercept.

    ``design`` is a stored or staged table with one complete row per observation ``on``; its other
    columns are the predictors. ``counts`` has at most one row per key and observation, and none
    where the count is 0. The result has the keys, ``observations`` and the ``total`` count, then
    ``r_squared``, ``intercept`` and a slope named after each predictor, which are null if there is
    no unique solution.

    The predictors' covariance matrix is the same for all keys and is inverted once. Each key then
    needs only a weighted sum of its counts.
    """
    predictors = [name for name in design.columns if name != on]
    n, means, gram_inverse = _invert_gram_matrix(design, predictors)
    observed = lookup_join(counts, design, [on], spread_by=keys).dropna(
        subset=predictors
    )
    y = col(count_column).cast("double")
    sums = observed.groupBy(*keys).agg(
        F.sum(count_column).alias("total"),
        _sparse_sum_of_squares(y, n).alias("variation"),
        *(F.sum(y * (col(p) - mean)).alias(p) for p, mean in zip(predictors, means)),
    )
    if gram_inverse is None:
        fit = dict.fromkeys(
            ["r_squared", "intercept", *predictors], lit(None).cast("double")
        )
    else:
        cross_products = [col(name) for name in predictors]
        slopes = [_dot(cross_products, weights) for weights in gram_inverse.tolist()]
        fit = {
            "r_squared": _dot(slopes, cross_products) / col("variation"),
            "intercept": try_divide("total", lit(n)) - _dot(slopes, means),
            **dict(zip(predictors, slopes)),
        }
    observations = lit(n).cast("long").alias("observations")
    fit_columns = (value.alias(name) for name, value in fit.items())
    return sums.select(*keys, observations, "total", *fit_columns)


def _invert_gram_matrix(
    design: DataFrame, predictors: Sequence[str]
) -> tuple[int, list[float], np.ndarray | None]:
    """Return the row count, predictor means and inverse centred Gram matrix (None if singular)."""
    n, means, has_variance, covariances = design.agg(
        count("*"),
        array(*map(avg, predictors)),
        array(*map(varies, predictors)),
        array(*(covar_pop(a, b) for a in predictors for b in predictors)),
    ).first()
    if not all(has_variance):
        return n, means, None
    covariance = np.reshape(covariances, (len(predictors), -1))
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    correlation = covariance / scale
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < RANK_TOLERANCE
    ):
        return n, means, None
    return n, means, np.linalg.inv(correlation) / scale / n


def _sparse_sum_of_squares(y: Column, n: int) -> Column:
    """Return the total sum of squares of ``n`` counts, implicit zeros included; null if constant."""
    has_variance = varies(y) | (count(y) < n)
    return when(has_variance, F.sum(y * y) - F.sum(y) ** 2 / n)


def _dot(columns: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    return sum(column * weight for column, weight in zip(columns, weights))
