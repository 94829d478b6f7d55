from collections import Counter

import numpy as np
import pytest

from blotter.llm.jobs import mixing_schedule
from blotter.llm.mixing import choose_exponent, mix_sources
from blotter.llm.token_counts import count_tokens
from tests.llm.support import assert_columns_preserved, records
from tests.support import tuples

MAX_DOC_LENGTH = 100


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 14000 THEN 'hot' WHEN id < 18000 THEN 'warm' WHEN id < 19500 THEN '' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        f"1 + pmod(hash(id), {MAX_DOC_LENGTH}) AS n_tokens",
    )


def normalized_entropy(weights: np.ndarray) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_exponent_meets_target_entropy_unless_capped_by_max_boost():
    sizes = np.array([10.0, 200.0, 5000.0])
    counts = np.array([3.0, 2.0, 1.0])

    def compute_weights(target_entropy: float, max_boost: float) -> np.ndarray:
        raw_weights = np.repeat(sizes, [3, 2, 1]) ** choose_exponent(
            sizes, counts, target_entropy, max_boost
        )
        return raw_weights / raw_weights.sum()

    assert normalized_entropy(compute_weights(0.9, 1000)) == pytest.approx(0.9)
    assert compute_weights(0.9, 4)[0] == pytest.approx(4 * 10 / 5430)
    assert (
        compute_weights(0.1, 4)[0]
        == compute_weights(0.9, 1)[0]
        == pytest.approx(10 / 5430)
    )
    assert compute_weights(1, 1000) == pytest.approx(np.full(6, 1 / 6), abs=1e-6)


@pytest.mark.parametrize("limit", ["33554432", "-1"])
def test_fills_each_source_budget_with_full_epochs_first(skewed, configure, limit):
    configure("spark.blotter.maxBroadcastBytes", limit)
    docs_pdf = skewed.toPandas().fillna("none")
    mix_pdf = (
        mix_sources(skewed, target_evenness=0.9, max_epochs=9, block_tokens=200)
        .toPandas()
        .fillna("none")
    )
    weights = mix_pdf.groupby("source").weight.first()
    input_tokens = docs_pdf.groupby("source").n_tokens.sum()
    assert normalized_entropy(weights) == pytest.approx(
        0.9
    ) and weights.sum() == pytest.approx(1)
    assert np.ptp(np.diff(np.log(weights)) / np.diff(np.log(input_tokens))) < 1e-9
    sampled_tokens = mix_pdf.groupby("source").n_tokens.sum()
    assert (
        sampled_tokens - weights * input_tokens.sum()
    ).abs().max() <= MAX_DOC_LENGTH / 2 + 1

    assert not mix_pdf.duplicated(["doc_id", "epoch"]).any()
    sample_counts = docs_pdf.doc_id.map(Counter(mix_pdf.doc_id)).groupby(
        docs_pdf.source
    )
    assert (
        sample_counts.max() - sample_counts.min() == 1
    ).all() and sample_counts.min()["none"] >= 3
    first_half_tokens = mix_pdf[mix_pdf.position < 0.5].groupby("source").n_tokens.sum()
    assert list(first_half_tokens / sampled_tokens) == pytest.approx(
        [0.5] * 4, abs=0.01
    )


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    def sample_doc_ids(num_partitions: int, seed: int) -> list[tuple]:
        df = skewed.repartition(num_partitions)
        return tuples(
            mix_sources(df, budget_share=0.5, max_epochs=1, seed=seed).select("doc_id")
        )

    baseline = sample_doc_ids(1, 0)
    assert baseline == sample_doc_ids(9, 0) != sample_doc_ids(1, 1)
    assert len(set(baseline)) == len(baseline) and {
        (n,) for n in range(19_500, 20_000)
    } <= set(baseline)


def test_null_ids_do_not_skew_blocks(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id > 999, id, NULL) doc_id", "'' source", "1 n_tokens"
    )
    block_sizes = Counter(
        row["block"] for row in records(mix_sources(docs_df, block_tokens=100))
    )
    assert block_sizes.total() == 3000 and max(block_sizes.values()) < 150


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = records(mix_sources(count_tokens(odd_docs), max_epochs=1))
    assert [row["doc_id"] for row in rows] == [*range(2, 8), 20, 20, 21, 21, None]
    assert_columns_preserved(rows, {"n_tokens", "weight", "epoch", "block"})
    assert records(mix_sources(count_tokens(no_docs))) == []


def test_rejects_budget_exceeding_max_epochs(skewed):
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(skewed, budget_share=3, max_epochs=2)


def test_job_token_total_matches_corpus(spark, small_corpus):
    total_tokens = (
        count_tokens(spark.read.parquet(f"{small_corpus}/documents.parquet"))
        .toPandas()
        .n_tokens.sum()
    )
    mix_pdf = mixing_schedule(spark, small_corpus).toPandas()
    assert mix_pdf.n_tokens.sum() == pytest.approx(total_tokens, rel=0.02)
    assert normalized_entropy(mix_pdf.groupby("source").weight.first()) >= 0.98 - 1e-9
