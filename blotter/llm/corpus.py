"""Readers for the tables in a corpus directory, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long, toxic long"
PAGES_SCHEMA = "page_id long, url string, html string"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{corpus_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``quality`` is 1 if good, ``toxic`` is 1 if toxic."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{corpus_dir}/labels.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{corpus_dir}/pages.parquet")
