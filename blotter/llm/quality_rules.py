"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled documents are split in two. A fifth is used to build increasingly strict candidate
cutoff sets. The rest is a holdout that tests every candidate in every stratum with an exact
binomial test, following "Learn then Test" (Angelopoulos et al., 2021). Documents are processed
with built-in DataFrame functions only.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from blotter.llm.binomial import binomial_cdf
from blotter.llm.labels import NUM_FOLDS, get_consistent_labels
from blotter.llm.rows import add_struct_fields, group_key, named, spare_name
from blotter.llm.text_signals import add_text_signals
from blotter.operators.joins import fits_in_broadcast, lookup_join
from blotter.storage.scratch import stage

GRID_STEPS = 24

# Per candidate: how many bad documents a cutoff must reject to offset one false rejection.
FALSE_REJECTION_COSTS = (1024, 64, 16, 4, 1)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when ``value``, a SQL expression over text signals, exceeds a cutoff."""

    name: str
    value: str
    lenient: float
    strict: float

    @property
    def grid(self) -> list[float]:
        """The cutoffs to choose from, evenly spaced on a log scale from lenient to strict."""
        ratio = self.strict / self.lenient
        return [
            self.lenient * ratio ** (step / (GRID_STEPS - 1))
            for step in range(GRID_STEPS)
        ]


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 4.0, 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.25),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 30.0, 8.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.95, 0.3),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.95, 0.15),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Add the text signals, ``failed_rules`` and the ``kept`` flag to every document.

    With probability ``confidence``, jointly across all strata, the rules reject at most
    ``max_false_rejection`` of the good documents that pass the base checks. This assumes the
    labelled documents are a random sample of their stratum.

    In a stratum with too few labels to establish the bound, only the base checks apply. Null is
    a separate stratum. Null and empty texts fail the base checks, long texts are not truncated,
    and a value equal to its cutoff passes. Duplicate rows are each evaluated but count once for
    calibration. Empty input gives empty output, and existing output columns are overwritten.
    """
    valid_labels = stage(get_consistent_labels(labels, id_column, label_column))
    texts = docs.select(
        named(id_column).alias("id"),
        group_key(*strata).alias("stratum"),
        named(text_column).alias("text"),
    )
    # Avoid shuffling text: broadcast the labels if they fit, otherwise drop it before the join.
    if fits_in_broadcast(valid_labels):
        labelled = add_text_signals(texts.join(broadcast(valid_labels), "id")).drop(
            "text"
        )
    else:
        labelled = add_text_signals(texts).drop("text").join(valid_labels, "id")
    cutoffs = calibrate_cutoffs(labelled, rules, max_false_rejection, confidence)
    return _apply_cutoffs(
        add_text_signals(docs, text_column), cutoffs, strata, rules, id_column
    )


def calibrate_cutoffs(
    labelled: DataFrame,
    rules: Sequence[QualityRule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Calibrate cutoffs per stratum from rows with text signals and ``id, stratum, label``.

    The result has one column per rule, null where the rule is disabled, and the test statistics
    ``n_good``, ``good_rejected``, ``bad_rejected`` and ``p_value``. Strata where no candidate
    passes the test are omitted.

    The significance level is divided among the strata (Bonferroni correction). Within a stratum
    the candidates, indexed by ``rung``, are nested, so their p-values never decrease. This is
    fixed-sequence testing and needs no further correction. The passing candidate with the fewest
    holdout errors is selected, with ties going to the most lenient.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    values = array(*(expr(rule.value).cast("double") for rule in rules)).alias("values")
    samples = stage(
        labelled.filter("NOT base_failed")
        .select("id", "stratum", "label", values)
        .distinct()
    )
    is_train = pmod(xxhash64("id"), lit(NUM_FOLDS)) == 0
    candidates = _build_cutoff_candidates(samples.filter(is_train), rules)

    holdout = samples.filter(~is_train).select(
        "*", posexplode(candidates).alias("rung", "cutoffs")
    )
    is_rejected = array_contains(
        zip_with("values", "cutoffs", lambda v, cutoff: v > cutoff), True
    )
    is_good = col("label") == 1
    counts = stage(
        holdout.groupBy("stratum", "rung").agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    alpha = (1 - confidence) / max(counts.filter("rung = 0").count(), 1)
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection)
    passing = add_struct_fields(counts, struct(p_value.alias("p_value"))).filter(
        col("p_value") <= alpha
    )
    by_error = Window.partitionBy("stratum").orderBy(
        expr("good_rejected - bad_rejected"), "rung"
    )
    best = (
        passing.withColumn("place", row_number().over(by_error))
        .filter("place = 1")
        .drop("place")
    )
    return stage(
        best.withColumns(
            {r.name: candidates[col("rung")][i] for i, r in enumerate(rules)}
        )
    )


def _build_cutoff_candidates(
    train_df: DataFrame, rules: Sequence[QualityRule]
) -> Column:
    """Build a literal array of candidates, each an array with one cutoff (or null) per rule."""
    grids = array(*(lit(rule.grid) for rule in rules))
    num_exceeded = zip_with(
        "values", grids, lambda v, grid: size(F.filter(grid, lambda c: v > c))
    )
    # Safe to collect: one row per rule, grid step and label, regardless of the document count.
    histogram = (
        train_df.select("label", posexplode(num_exceeded).alias("rule", "exceeded"))
        .groupBy("rule", "exceeded", "label")
        .agg(count("*").alias("documents"))
        .collect()
    )

    def count_rejected(rule_index: int, label: int) -> list[int]:
        bins = [
            row for row in histogram if (row.rule, row.label) == (rule_index, label)
        ]
        steps = range(GRID_STEPS)
        return [
            sum(b.documents for b in bins if b.exceeded >= GRID_STEPS - s)
            for s in steps
        ]

    rule_cutoffs = [
        _select_rule_cutoffs(rule.grid, count_rejected(i, 1), count_rejected(i, 0))
        for i, rule in enumerate(rules)
    ]
    return array(
        *(
            lit(list(candidate)).cast("array<double>")
            for candidate in zip(*rule_cutoffs)
        )
    )


def _select_rule_cutoffs(
    grid: list[float], good_rejected: list[int], bad_rejected: list[int]
) -> list[float | None]:
    """Select a rule's cutoff for each candidate, never more lenient than the previous one.

    When several grid steps tie for the highest gain, the middle one is used.
    """
    step, cutoffs = -1, []
    for cost in FALSE_REJECTION_COSTS:
        gains = [
            num_bad - cost * num_good
            for num_good, num_bad in zip(good_rejected, bad_rejected)
        ]
        if max(gains) > 0:
            best_steps = [i for i, gain in enumerate(gains) if gain == max(gains)]
            step = max(step, best_steps[len(best_steps) // 2])
        cutoffs.append(grid[step] if step >= 0 else None)
    return cutoffs


def _apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str],
    rules: Sequence[QualityRule],
    id_column: str,
) -> DataFrame:
    stratum_col = spare_name("stratum")
    salt_col = spare_name("salt")
    cutoff_cols = {rule: spare_name("cutoff") for rule in rules}
    lookup = cutoffs.select(
        col("stratum").alias(stratum_col),
        *(named(r.name).alias(name) for r, name in cutoff_cols.items()),
    )
    keyed = signals.withColumns(
        {stratum_col: group_key(*strata), salt_col: xxhash64(named(id_column))}
    )
    violations = (
        when(expr(r.value) > col(name), r.name) for r, name in cutoff_cols.items()
    )
    failed = array_compact(array(*violations))
    result_cols = {
        "failed_rules": failed,
        "kept": ~col("base_failed") & (size(failed) == 0),
    }
    evaluated = lookup_join(keyed, lookup, [stratum_col], [salt_col]).withColumns(
        result_cols
    )
    return evaluated.drop(stratum_col, salt_col, *cutoff_cols.values())
