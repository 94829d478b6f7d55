"""Holdout splitting and sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, crc32, xxhash64

from blotter.llm.rows import named, text_of
from blotter.storage.scratch import stage

NUM_FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% of the corpus held out for model evaluation."""
    return crc32(named(id_column).cast("string").cast("binary")) % NUM_FOLDS == 0


def get_consistent_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one ``(id, label)`` per document, dropping nulls and ids with conflicting labels."""
    binary_label = (named(label_column).cast("int") != 0).cast("int")
    non_null_labels = labels.select(
        named(id_column).alias("id"), binary_label.alias("label")
    ).dropna()
    label_ranges = non_null_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and stage the distinct ``(text, label)`` rows.

    Documents are sampled by a hash of their id, so the result does not depend on partitioning.
    Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    texts = docs.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    )
    matched_labels = get_consistent_labels(labels, id_column, label_column).join(
        texts.select("id"), "id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    return stage(
        texts.join(broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
