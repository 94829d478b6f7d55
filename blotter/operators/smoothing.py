"""Forecast next year's count for many series at once, using exponential smoothing."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BACKTEST_YEARS = 3
DECAYS = (0.05, 0.3, 0.5, 0.7, 0.9)


@dataclass(frozen=True)
class ExponentialSmoother:
    """A level or linear trend fitted to past years, discounted by a factor of ``decay`` per year."""

    decay: float
    with_trend: bool

    def weights(self, num_years: int) -> np.ndarray:
        """Return the forecast weight of each past year, oldest first."""
        age = np.arange(num_years, 0, -1)
        sqrt_weights = np.sqrt(self.decay**age)
        design = np.vander(
            age, 2 if self.with_trend and num_years > 2 else 1, increasing=True
        )
        return np.linalg.pinv(design * sqrt_weights[:, None])[0] * sqrt_weights

    def forecast(self, history: Sequence[str]) -> Column:
        """Forecast the next count from the yearly count columns in ``history``, floored at 0."""
        weights = self.weights(len(history)).tolist()
        terms = (f"{weight!r}D * {column}" for weight, column in zip(weights, history))
        return expr(f"greatest({' + '.join(terms)}, 0D)")


SMOOTHERS = [
    ExponentialSmoother(decay, with_trend)
    for with_trend in (False, True)
    for decay in DECAYS
]


def choose_smoother(series: DataFrame, history: Sequence[str]) -> ExponentialSmoother:
    """Return the smoother with the lowest backtest error on the last few years, across all series.

    Forecasts are linear in the counts, so the counts' Gram matrix is enough to compute every
    smoother's squared error. It is aggregated in one pass and collected as a single row.
    """
    num_years = len(history)
    upper_indices = np.triu_indices(num_years)
    sum_exprs = (
        f"sum(double({history[i]}) * {history[j]})" for i, j in zip(*upper_indices)
    )
    gram = np.zeros((num_years, num_years))
    gram[upper_indices] = [
        value or 0.0 for value in series.selectExpr(*sum_exprs).first()
    ]
    gram += np.triu(gram, 1).T

    def squared_error(smoother: ExponentialSmoother) -> float:
        train_sizes = range(max(num_years - BACKTEST_YEARS, 1), num_years)
        residual_weights = (
            np.append(smoother.weights(size), -1.0) for size in train_sizes
        )
        return sum(w @ gram[: len(w), : len(w)] @ w for w in residual_weights)

    return min(SMOOTHERS, key=squared_error)
