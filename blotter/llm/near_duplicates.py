"""Clustering and deduplication of documents that differ by only a few edits.

Two texts are *candidates* if their Order MinHash sketches match in any slot, and are *linked*
if a banded alignment of their words then confirms their similarity. Clusters are the connected
components of the link graph. Texts with identical word sequences are deduplicated into one node
before the link search.
"""

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from blotter.llm.components import rename
from blotter.llm.hashing import hash_words
from blotter.llm.link_search import (
    SimilarityConfig,
    SimilarPairSearch,
    word_parity_bitset,
)
from blotter.llm.rows import add_struct_fields, named, make_row_udf, spare_name, text_of
from blotter.operators.joins import broadcast_if_small, lookup_join
from blotter.storage.scratch import stage, stage_result


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``class_size`` and ``kept`` flag.

    Each cluster is identified by its lowest id, and only that row is marked as kept; ties between
    duplicate rows or ids are broken by a hash of the text. Null ids sort last. Null and empty texts
    form one cluster. Long texts are sketched and aligned without truncation. Empty input returns an
    empty DataFrame, and other columns are ignored.
    """
    clusters = _assign_clusters(docs, config, id_column, text_column)
    return clusters.select(col("id").alias(id_column), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all columns."""
    key_column = spare_name("key")
    keyed_docs = docs.withColumn(key_column, _row_key(id_column, text_column))

    def find_keys_with_dropped_rows() -> DataFrame:
        duplicates = _assign_clusters(docs, config, id_column, text_column).filter(
            "class_size > 1"
        )
        keep_flags = duplicates.groupBy(col("row_key").alias(key_column)).agg(
            bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
        )
        return keep_flags.filter("NOT all_stay")

    dropped_keys = stage_result(find_keys_with_dropped_rows)
    deduplicated = keyed_docs.join(
        broadcast_if_small(dropped_keys.select(key_column)), key_column, "anti"
    )
    # Rows with the same id and text share a key, so the anti join may drop a row that must be kept.
    keys_to_restore = dropped_keys.filter("one_stays").select(key_column)
    if not keys_to_restore.isEmpty():
        restored = keyed_docs.join(
            broadcast_if_small(keys_to_restore), key_column, "semi"
        ).dropDuplicates([key_column])
        deduplicated = deduplicated.union(restored)
    return deduplicated.drop(key_column)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key from the text hash and id to distinguish rows with null or duplicate ids."""
    return concat_ws(
        " ", F.hex(xxhash64(text_of(text_column))), named(id_column).cast("string")
    )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        named(id_column).alias("id"),
        _row_key(id_column, text_column).alias("row_key"),
        text_of(text_column).alias("text"),
    )
    sketches = stage(
        _compute_sketches(texts, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "row_key", "row")
    digest_groups = stage(
        sketches.groupBy("digest").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    # Sketches are large, so filter out the extra exact duplicates in place to avoid shuffling them.
    duplicate_digests = digest_groups.filter("copies > 1").selectExpr(
        "digest", "first.row AS original"
    )
    nodes = lookup_join(sketches, duplicate_digests, ["digest"], ["row"]).filter(
        "nvl(row = original, true)"
    )
    components = SimilarPairSearch(
        nodes.withColumnRenamed("row", "node"), texts, config
    ).components()

    members = rename(
        digest_groups.selectExpr("*", "first.row AS component"), "component", components
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("first").id.alias("class_id"),
        F.min("first").row.alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    duplicate_clusters = stage(cluster_stats.filter("class_size > 1"))
    digest_clusters = lookup_join(
        members.select("digest", "component"),
        duplicate_clusters,
        ["component"],
        ["digest"],
    )
    assignments = lookup_join(
        sketches.drop("sketch"),
        stage(digest_clusters.filter("class_size > 1")),
        ["digest"],
        ["row"],
    )
    return assignments.selectExpr(
        "id",
        "row_key",
        "if(leader IS NULL, id, class_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
        "nvl(row = leader, true) AS kept",
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_features(text: str) -> tuple:
        word_hashes = hash_words(text.lower())
        digest = xxhash.xxh3_128_digest(word_hashes.tobytes())
        return (
            digest,
            len(word_hashes),
            len(text.encode()),
            word_parity_bitset(word_hashes),
            config.slots(word_hashes),
        )

    schema = "digest binary, n_words long, n_bytes long, parities array<long>, sketch array<long>"
    return add_struct_fields(
        texts, make_row_udf(lambda: compute_features, schema)(col("text"))
    ).drop("text")
