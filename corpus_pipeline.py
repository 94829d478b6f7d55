"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output, and is written to Parquet before the next one starts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from blotter.llm.corpus import read_documents, read_labels
from blotter.llm.mixing import mix_sources
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.packing import tokenize_and_chunk, pack_chunks
from blotter.llm.quality_rules import apply_quality_rules
from blotter.llm.secret_scans import redact_secrets, scan_secrets
from blotter.llm.token_counts import count_tokens
from blotter.storage.scratch import stage_result

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Fraction of the cleaned corpus's tokens to include in the training mix.
BUDGET_SHARE = 0.8


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, such as those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    evaluated_df = apply_quality_rules(
        docs.select(*COLUMNS), read_labels(spark, corpus_dir)
    )
    return evaluated_df.filter("kept").select(*COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS)).select(*COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]`` and recompute ``n_chars``; other rows are unchanged."""
    redacted_df = redact_secrets(scan_secrets(docs.select(*COLUMNS)))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Balance sources as far as the token budget allows, sampling without replacement.

    A null source is treated as its own source.
    """
    token_counts_df = count_tokens(docs.select(*COLUMNS))
    return mix_sources(token_counts_df, budget_share=BUDGET_SHARE, max_epochs=1).select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences. Empty text yields only the end token."""
    return pack_chunks(tokenize_and_chunk(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scans", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir``.

    Every stage processes the full text, ignores columns outside the documents schema, and returns
    an empty DataFrame for empty input.
    """
    docs = read_documents(spark, corpus_dir)
    for _, transform in STAGES:
        docs = stage_result(partial(transform, spark, docs, corpus_dir))
    return docs
