"""Jobs that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from blotter.llm.corpus import read_documents, read_labels, read_pages
from blotter.llm.fingerprints import build_lexicon, fingerprint_documents
from blotter.llm.html_extraction import extract_main_text
from blotter.llm.labels import is_held_out
from blotter.llm.mixing import mix_sources
from blotter.llm.near_duplicates import cluster_near_duplicates
from blotter.llm.packing import tokenize_and_chunk, pack_chunks
from blotter.llm.quality_classifier import score_quality, train_quality_model
from blotter.llm.quality_rules import apply_quality_rules
from blotter.llm.secret_scans import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from blotter.llm.token_counts import attribute_tokens, count_tokens, line_sections
from blotter.llm.toxicity import score_toxicity, train_toxicity_model

# Dropping a good document costs more than keeping a poor one, so the quality threshold is low.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes its language's certified rules."""
    evaluated = apply_quality_rules(
        read_documents(spark, corpus_dir), read_labels(spark, corpus_dir)
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign document chunks to 2048-token sequences, with a checksum of each chunk's token ids."""
    chunks = tokenize_and_chunk(read_documents(spark, corpus_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's quality probability with a model trained without held-out labels."""
    docs = read_documents(spark, corpus_dir)
    model = train_quality_model(
        docs, read_labels(spark, corpus_dir).filter(~is_held_out())
    )
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding menus, ads and comments."""
    return extract_main_text(read_pages(spark, corpus_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's I-Match signature and fingerprint using the corpus's own lexicon."""
    docs = read_documents(spark, corpus_dir)
    return fingerprint_documents(docs, build_lexicon(docs))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, without exposing their values.

    Matches of known patterns are also counted by kind and hashed, so two scans can be compared
    regardless of their entropy settings.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return scan_secrets(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def mixing_schedule(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a training schedule that rebalances sources, with the corpus size as token budget."""
    with_token_counts = count_tokens(read_documents(spark, corpus_dir))
    return mix_sources(with_token_counts.select("doc_id", "source", "n_tokens"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs = read_documents(spark, corpus_dir)
    model = train_toxicity_model(
        docs, read_labels(spark, corpus_dir).filter(~is_held_out())
    )
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "evidence"
    )


def line_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's tokens: total, first line, remaining lines and per line."""
    attributed = attribute_tokens(read_documents(spark, corpus_dir), line_sections())
    line_tokens = col("sections.tokens").cast("array<long>")
    return attributed.select(
        "doc_id",
        "n_tokens",
        line_tokens[0].alias("lead_tokens"),
        (col("n_tokens") - line_tokens[0]).alias("body_tokens"),
        "n_crossing",
        col("sections.end").alias("line_ends"),
        line_tokens.alias("line_tokens"),
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_documents(spark, corpus_dir))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        quality_verdicts,
        quality_scores,
        toxicity_scores,
        secret_findings,
        document_fingerprints,
        duplicate_classes,
        line_token_counts,
        mixing_schedule,
        packing_plan,
    )
}
