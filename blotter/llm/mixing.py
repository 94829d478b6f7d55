"""Temperature sampling to rebalance the sources of a corpus within a token budget."""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from blotter.llm.draws import stage_with_hash_key
from blotter.llm.rows import group_key, named
from blotter.operators.joins import broadcast_if_small, lookup_join
from blotter.storage.scratch import stage

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("weight", "epoch", "block", "position")
BISECTION_ITERATIONS = 50

# Pre-aggregate blocks by the top bits of their sort key, so no task sorts all blocks of a source.
BUCKET_BITS = 10


def mix_sources(
    docs: DataFrame,
    *,
    target_evenness: float = 0.98,
    max_epochs: float = 4.0,
    budget_share: float = 1.0,
    block_tokens: int = 2**16,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Build the training mix, with one row for each time a document is sampled.

    ``compute_source_weights`` assigns each source a token budget. Its documents are hashed into
    blocks of about ``block_tokens``, and each ``epoch`` takes the blocks in a new random order
    until the budget is exhausted. The last block is truncated at a document boundary, so a source
    deviates from its budget by at most half a document. Adds the source's ``weight``, plus
    ``epoch``, ``block`` and ``position``, the block's relative offset (0 to 1) in a training order
    that interleaves all sources evenly.

    Null is treated as a separate source. Documents with a null or zero token count, such as empty
    texts, are excluded; long documents are never split. Duplicate rows count as separate documents,
    and large groups of them are spread across all blocks. Ordering and tie-breaking depend on
    hashes of the ids and ``seed``, not on partitioning. Empty input returns an empty DataFrame, and
    existing columns with the same name as an output column are overwritten.
    """
    projected = docs.select(
        struct(*map(named, docs.drop(*RESULT_COLUMNS).columns)).alias("row"),
        group_key(source_column).alias("source"),
        named(tokens_column).cast("long").alias("tokens"),
        named(id_column).alias("id"),
    )
    keyed_docs = stage_with_hash_key(
        projected.filter("tokens > 0"), xxhash64("id", lit(seed))
    )
    source_weights = compute_source_weights(
        keyed_docs, target_evenness, max_epochs, budget_share
    )

    block_counts = source_weights.select(
        "source", ceil(col("source_tokens") / block_tokens).alias("blocks")
    )
    docs_with_blocks = lookup_join(
        keyed_docs, block_counts, ["source"], ["draw"]
    ).withColumn("block", pmod("draw", "blocks"))
    plan = stage(_permute_blocks(docs_with_blocks, source_weights, seed))

    def join_docs(blocks: DataFrame) -> DataFrame:
        return docs_with_blocks.join(broadcast_if_small(blocks), ["source", "block"])

    fits_budget = col("allowance") >= col("block_tokens")
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64("draw", "epoch"), "tokens"
    )
    doc_midpoint = _exclusive_running_sum("tokens", block_window) + col("tokens") / 2
    partial_block_docs = (
        join_docs(plan.filter(~fits_budget))
        .withColumn("middle", doc_midpoint)
        .filter("middle <= allowance")
    )
    return (
        join_docs(plan.filter(fits_budget))
        .unionByName(partial_block_docs.drop("middle"))
        .select("row.*", *RESULT_COLUMNS)
    )


def compute_source_weights(
    docs: DataFrame, target_evenness: float, max_epochs: float, budget_share: float
) -> DataFrame:
    """Compute ``source_tokens``, ``weight`` and ``budget`` per source from ``source, tokens`` rows.

    Weights are token shares raised to a common exponent and normalised: 1 keeps the original mix,
    and 0 weights all sources equally. The exponent is the largest for which the entropy of the
    weights reaches ``target_evenness`` of its maximum, increased if necessary so that no source is
    repeated more than ``max_epochs`` times. The budgets sum to ``budget_share`` of all tokens.
    """
    if not (0 <= target_evenness <= 1 and 0 < budget_share <= max_epochs):
        raise ValueError(
            "need 0 <= target_evenness <= 1 and 0 < budget_share <= max_epochs"
        )
    source_totals = stage(
        docs.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    )
    # Equal-sized sources get equal weights, and n tokens give fewer than sqrt(2n) distinct sizes.
    histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = choose_exponent(
        sizes, counts, target_evenness, max_epochs / budget_share
    )
    log.info("mixing %d sources with exponent %.4f", counts.sum(), exponent)
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(counts @ sizes**exponent))
    )
    budget = F.round(weight * float(budget_share * (counts @ sizes))).cast("long")
    max_budget = floor(col("source_tokens") * max_epochs)
    return source_totals.withColumns(
        {"weight": weight, "budget": least(budget, max_budget)}
    )


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, target_evenness: float, max_boost: float
) -> float:
    """Choose the exponent for a histogram of source sizes, capping upsampling at ``max_boost``."""
    if len(sizes) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_evenness * np.log(counts.sum())

    def is_within_max_boost(exponent: float) -> bool:
        return (compute_weights(exponent) / compute_weights(1.0)).max() <= max_boost

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_boost),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where ``predicate`` becomes true; return 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _permute_blocks(
    docs_with_blocks: DataFrame, source_weights: DataFrame, seed: int
) -> DataFrame:
    """Return each epoch's sampled blocks, with the budget left before each as ``allowance``."""
    blocks = stage(
        docs_with_blocks.groupBy("source", "block").agg(
            F.sum("tokens").alias("block_tokens")
        )
    )
    epochs = sequence(lit(0), floor(col("budget") / col("source_tokens")))
    epoch_blocks = (
        lookup_join(blocks, source_weights, ["source"], ["block"])
        .withColumn("epoch", explode(epochs))
        .withColumn("place", xxhash64("source", "block", "epoch", lit(seed)))
        .withColumn("shelf", shiftright("place", 64 - BUCKET_BITS))
    )
    bucket_keys = ["source", "epoch", "shelf"]
    bucket_start = _exclusive_running_sum(
        "tokens", Window.partitionBy("source", "epoch").orderBy("shelf")
    )
    bucket_totals = epoch_blocks.groupBy(*bucket_keys).agg(
        F.sum("block_tokens").alias("tokens")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_keys, bucket_start.alias("shelf_start")
    )

    offset_in_bucket = _exclusive_running_sum(
        "block_tokens", Window.partitionBy(*bucket_keys).orderBy("place", "block")
    )
    tokens_spent = (
        col("epoch") * col("source_tokens") + col("shelf_start") + offset_in_bucket
    )
    sampled_blocks = (
        epoch_blocks.join(bucket_offsets, bucket_keys)
        .withColumn("spent", tokens_spent)
        .filter("spent < budget")
    )
    return sampled_blocks.selectExpr(
        "source",
        "block",
        "epoch",
        "weight",
        "block_tokens",
        "budget - spent AS allowance",
        "spent / budget AS position",
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
