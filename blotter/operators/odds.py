"""Predict the probability of a binary outcome from categorical factors, using only counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from blotter.functions.measures import sum_counts, total
from blotter.operators.joins import lookup_join, measure_size_bytes
from blotter.session import map_concurrently
from blotter.storage.scratch import stage

# The pseudo-count, in rows, that smooths each group's rate towards the overall rate.
GROUP_PRIOR = 4.0
# The ridge penalty on a factor level's shift, which shrinks rare levels towards zero.
SHIFT_PENALTY = 25.0
MIN_CELL_EVIDENCE = 500.0
MAX_LOG_ODDS = 15.0


class LogOddsModel:
    """Models log odds from a smoothed rate for the row's group, plus a shift for each other factor.

    A shift is one penalised Newton step from the group rates, so training takes a small, fixed
    number of aggregations and does not iterate. Unseen groups get the overall rate and unseen
    levels a zero shift. The model's tables stay distributed, since a factor may be free text.
    """

    def __init__(
        self,
        rows: DataFrame,
        label_column: str,
        group_keys: Sequence[str],
        factors: Sequence[str],
        cell_weight_cap: float = MIN_CELL_EVIDENCE,
    ):
        """Train on ``rows`` and store each group's ``trials``, ``hits`` and ``rate`` in ``groups``.

        Rows that match on every factor may be duplicates, so their combined weight stays below
        ``cell_weight_cap`` rows. Pass infinity to give every row full weight.
        """
        self._group, self._factors = group_keys, factors
        count_aggs = [count("*").alias("trials"), count_if(label_column).alias("hits")]
        cells = stage(rows.groupBy(*group_keys, *factors).agg(*count_aggs))
        cells = cells.withColumn("weight", 1 / (1 + col("trials") / cell_weight_cap))

        hits = _decimal_sum("weight * hits")
        trials = _decimal_sum("weight * trials")
        self._overall = cells.agg((hits + 1) / (trials + 2)).first()[0]
        rate = (hits + GROUP_PRIOR * self._overall) / (trials + GROUP_PRIOR)
        groups = cells.groupBy(*group_keys).agg(
            *sum_counts("trials", "hits"), rate.alias("rate")
        )
        self.groups = stage(groups)
        self._rates = self.groups.select(*group_keys, "rate")

        gradient = _decimal_sum("weight * (hits - trials * rate)")
        fisher_information = _decimal_sum("weight * trials * rate * (1 - rate)")
        levels = [col(factor).cast("string").alias(factor) for factor in factors]
        self._shifts = stage(
            lookup_join(cells, self._rates, group_keys, spread_by=factors)
            .unpivot(["weight", "trials", "hits", "rate"], levels, "factor", "level")
            .groupBy("factor", "level")
            .agg((gradient / (fisher_information + SHIFT_PENALTY)).alias("shift"))
        )

    def score(
        self, rows: DataFrame, id_column: str, probability_column: str
    ) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, as ``probability_column``."""
        scored = lookup_join(rows, self._rates, self._group, [id_column]).fillna(
            self._overall, "rate"
        )
        scored = scored.withColumn("odds", expr("ln(rate / (1 - rate))"))
        sizes = map_concurrently(
            rows.sparkSession, lambda f: measure_size_bytes(self._of(f)), self._factors
        )
        for factor, size_bytes in sizes.items():
            level = col(factor).cast("string")
            # If a factor is too large to broadcast, detect its hot keys without rerunning the joins.
            level_counts = rows.groupBy(level.alias("level")).count()
            scored = scored.withColumn("level", level)
            scored = lookup_join(
                scored,
                self._of(factor),
                ["level"],
                [id_column],
                level_counts,
                size_bytes,
            )
            scored = scored.withColumn("odds", expr("odds + nvl(shift, 0)")).drop(
                "shift"
            )
        log_odds = greatest(least("odds", lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
        return scored.select(
            *rows.columns, (1 / (1 + exp(-log_odds))).alias(probability_column)
        )

    def _of(self, factor: str) -> DataFrame:
        return self._shifts.filter(col("factor") == factor).drop("factor")


def laplace_rate() -> Column:
    """Aggregate ``hits`` and ``trials`` into a Laplace-smoothed rate, strictly between 0 and 1."""
    return (total("hits") + 1) / (total("trials") + 2)


def log_loss(label_column: str, probability_column: str) -> Column:
    """Return the mean negative log-likelihood of the observed labels."""
    probability = col(probability_column)
    return -avg(log(when(col(label_column), probability).otherwise(1 - probability)))


def _decimal_sum(expression: str) -> Column:
    """Sum as decimals so that the total is order-independent and training is deterministic."""
    return total(expr(expression).cast("decimal(28, 9)")).cast("double")
