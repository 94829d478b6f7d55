"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is seeded with a few English insults. Other terms, in any language, are learned from
labelled data.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline_outer,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from blotter.frames import repartition_if_few_files
from blotter.functions.measures import sum_counts
from blotter.llm.labels import sample_training_data
from blotter.llm.rows import add_struct_fields, make_row_udf, text_of
from blotter.llm.term_spotting import WORD_PATTERN, ContextWeights, TermMatcher, folded
from blotter.storage.scratch import stage, staging_scope

# Common English insults, treated as toxic unless the training labels indicate otherwise.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot imbecile jackass loser moron nitwit "
    "scum scumbag stupid".split()
)

# Prior hit weights indexed by edit distance, and the prior's strength as a document pseudocount.
PRIOR_WEIGHTS = (1.0, 0.7, 0.4)
PRIOR_DOCUMENTS = 2

# A word is added to the lexicon if most documents containing it are toxic and it passes a G-test.
MIN_PRECISION = 0.5
MIN_G_STATISTIC = 15.0

# Prior intercept and slopes of the log odds on log(1 + evidence) and log(1 + length).
PRIOR_COEFFICIENTS = (-2.0, 5.0, -0.3)

_HIT_SCHEMA = "term string, distance int, start long, end long, context double"
_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "documents": pa.int64(), "toxic": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights by edit distance, and logistic coefficients that map evidence to a score."""

    weights: dict[str, tuple[float, ...]]
    coefficients: tuple[float, float, float] = PRIOR_COEFFICIENTS
    context: ContextWeights = ContextWeights()

    @classmethod
    def from_terms(cls, terms: Iterable[str] = SEED_TERMS) -> "ToxicityModel":
        """Build a model from ``terms`` using the prior weights, without training."""
        return cls(dict.fromkeys(map(folded, terms), PRIOR_WEIGHTS))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 30_000,
    max_terms: int = 2000,
    seed_terms: Sequence[str] = SEED_TERMS,
    context: ContextWeights = ContextWeights(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn up to ``max_terms`` terms and their weights from ``max_training_rows`` labelled texts.

    Each term gets one weight per edit distance, so fuzzy matches count when they are misspellings
    and are down-weighted when they are ordinary words. Null and conflicting labels are ignored,
    and texts are deduplicated. Without labels, the model contains only ``seed_terms``.
    """
    seeds = [folded(term) for term in seed_terms]
    with staging_scope():
        sample_df = sample_training_data(
            docs, labels, label_column, max_training_rows, id_column, text_column
        )
        n_toxic, n_docs = sample_df.agg(count_if(col("label") == 1), count("*")).first()
        base_rate = (n_toxic + 1) / (n_docs + 2)
        terms = sorted(
            {
                *seeds,
                *_select_discriminative_words(
                    repartition_if_few_files(sample_df), base_rate, max_terms
                ),
            }
        )
        match_udf = make_row_udf(
            lambda: TermMatcher(terms, context).hits, f"array<struct<{_HIT_SCHEMA}>>"
        )
        hits_df = stage(
            repartition_if_few_files(sample_df).select(
                xxhash64("text", "label").alias("document"),
                "label",
                F.length("text").alias("length"),
                inline_outer(match_udf(col("text"))),
            )
        )
        weights, coefficients = _fit_term_weights(hits_df, terms, seeds, base_rate)
    return ToxicityModel(weights, coefficients, context)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the lexicon ``hits`` in each full text, their summed ``evidence``, and a ``score``.

    Each hit has a term, edit distance, span in code points, context factor and weight. The score
    ranges from 0 to 1 and depends only on the text, so duplicate rows score the same. Null or empty
    texts have no hits. Empty input gives empty output, and existing columns with an output
    column's name are replaced.
    """
    weights, context = model.weights, model.context

    def make_evidence_fn():
        matcher = TermMatcher(weights, context)

        def compute_evidence(text: str) -> tuple:
            hits = [
                (*hit, weights[hit.term][hit.distance] * hit.context)
                for hit in matcher.hits(text)
            ]
            return hits, sum(hit[-1] for hit in hits)

        return compute_evidence

    evidence_udf = make_row_udf(
        make_evidence_fn,
        f"struct<hits array<struct<{_HIT_SCHEMA}, weight double>>, evidence double>",
    )
    evidence_df = add_struct_fields(docs, evidence_udf(text_of(text_column)))
    features = _build_features(col("evidence"), F.length(text_of(text_column)))
    log_odds = sum(
        feature * coefficient
        for feature, coefficient in zip(features, model.coefficients)
    )
    return add_struct_fields(
        evidence_df, struct((1 / (1 + exp(-log_odds))).alias("score"))
    )


def _build_features(evidence: Column, length: Column) -> list[Column]:
    return [lit(1.0), log1p(evidence), log1p(length)]


def _select_discriminative_words(
    sample_df: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                words = set(WORD_PATTERN.findall(folded(text.as_py())))
                doc_freq.update(words)
                toxic_doc_freq.update(words if label else ())
            toxic_counts = [toxic_doc_freq[word] for word in doc_freq]
            yield pa.record_batch(
                [list(doc_freq), list(doc_freq.values()), toxic_counts],
                _WORD_COUNTS_SCHEMA,
            )

    def g_test_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (n_docs * rate))
        ).otherwise(0.0)

    partial_counts_df = sample_df.mapInArrow(
        count_words, "word string, documents long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("word").agg(*sum_counts("documents", "toxic"))
    n_docs = col("documents")
    n_toxic = col("toxic")
    g_statistic = g_test_term(n_toxic, base_rate) + g_test_term(
        n_docs - n_toxic, 1 - base_rate
    )
    high_precision_df = counts_df.filter(
        n_toxic > max(MIN_PRECISION, base_rate) * n_docs
    )
    significant_df = high_precision_df.filter(g_statistic >= MIN_G_STATISTIC)
    top_words_df = significant_df.orderBy(g_statistic.desc(), "word").limit(max_terms)
    return [row.word for row in top_words_df.collect()]


def _fit_term_weights(
    hits_df: DataFrame, terms: list[str], seeds: list[str], base_rate: float
) -> tuple[dict[str, tuple[float, ...]], tuple[float, float, float]]:
    """Fit the term weights and the coefficients that map weighted hits to a probability."""
    hit_key = ["term", "distance"]
    doc_hits_df = hits_df.groupBy("document", "label", "length", *hit_key).agg(
        F.sum("context").alias("hits")
    )
    grouped_hits = doc_hits_df.filter("term IS NOT NULL").groupBy(*hit_key)
    counts_df = stage(
        grouped_hits.agg(count("*").alias("documents"), F.sum("label").alias("toxic"))
    )

    def compute_weight(n_docs: Column, n_toxic: Column) -> Column:
        """Weight a (term, distance) pair by how far its toxic rate exceeds the base rate."""
        # Exact matches of learned terms have a zero prior, so only labels can give them weight.
        has_prior = col("term").isin(seeds) | (col("distance") > 0)
        prior = when(has_prior, lit(list(PRIOR_WEIGHTS))[col("distance")]).otherwise(
            0.0
        )
        excess = (n_toxic - base_rate * n_docs) / (1 - base_rate)
        smoothed = (excess + PRIOR_DOCUMENTS * prior) / (n_docs + PRIOR_DOCUMENTS)
        return greatest(smoothed, lit(0.0)) ** 2

    weights = {term: list(PRIOR_WEIGHTS) for term in terms}
    for row in counts_df.withColumn(
        "weight", compute_weight(col("documents"), col("toxic"))
    ).collect():
        weights[row.term][row.distance] = row.weight

    # Leave-one-out weights keep a document's own label from leaking into its evidence. The
    # broadcast has at most three rows per term, and one example is collected per sampled text.
    leave_one_out_weight = compute_weight(
        col("documents") - 1, col("toxic") - col("label")
    )
    evidence = F.round(coalesce(F.sum(col("hits") * leave_one_out_weight), lit(0.0)), 6)
    examples = (
        doc_hits_df.join(broadcast(counts_df), hit_key, "left")
        .groupBy("document", "label", "length")
        .agg(evidence.alias("evidence"))
        .select(
            "document",
            "label",
            array(*_build_features(col("evidence"), col("length"))).alias("features"),
        )
        .toArrow()
        .sort_by("document")
    )
    features = np.array(examples["features"].to_pylist()).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    coefficients = _fit_logistic(features, examples["label"].to_numpy())
    return {term: tuple(values) for term, values in weights.items()}, coefficients


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps and a unit-variance Gaussian prior."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probs - labels) + coefficients - prior
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / np.abs(features @ step).max(initial=1)
    return tuple(coefficients.tolist())
