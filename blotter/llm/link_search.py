"""Find connected components of similar texts without enumerating all pairs in a duplicate cluster.

1. Each text is assigned to one LSH bucket per sketch slot, and texts that share a bucket are
   candidates. Candidates are pruned before alignment only by exact bounds on the edit distance.
2. Each text is compared with one pivot per bucket, which connects most of a cluster in one pass.
3. In buckets that still contain several components, all cross-component pairs are checked against
   the bounds, which does not require the texts. Bucket size is not capped.
4. Texts are partitioned into a few blocks, and each text is replicated once to every block where it
   may still have a link, regardless of how many buckets or candidates are involved. Each pair of
   blocks forms a tile, which returns only the links that merge components. No link that could
   change a component is missed.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
)

from blotter.llm import tiles
from blotter.llm.alignment import are_similar
from blotter.llm.components import connected_components, rename
from blotter.llm.order_minhash import OrderMinHash
from blotter.llm.rows import make_row_udf
from blotter.operators.joins import (
    lookup_join,
    salted_join,
    split_by_bloom_filter,
    find_duplicate_key_rows,
)
from blotter.storage.scratch import stage

# Target number of texts per side of a bucket tile, whose bounds are checked by a single task.
TILE = 4096
# Approximate size limit for a tile, since a task loads the whole tile into memory.
TILE_BYTES = 32 * 2**20
# A few edits can change every shingle of a text this short, so its unigrams are sketched too.
SHORT_TEXT_WORDS = 40
# Min and max size of ``word_parity_bitset``. More bits prune more pairs without changing results.
PARITY_LONGS, MAX_PARITY_LONGS = 16, 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    ``similarity`` is one minus the ratio of the edit distance over lower-cased words to the longer
    text's length. The default sketches are tuned for 0.8. At exactly that similarity, random edits
    preserve half of the three-word shingles, and the false negative rate (no matching slot) is
    about 1 in 100,000. Evenly spaced edits, the worst case, preserve two fifths and raise it to
    1 in 500. A lower ``similarity`` requires shorter shingles or more slots.
    """

    similarity: float = 0.8
    sketch: OrderMinHash = OrderMinHash(shingle=3, slots=96)
    short_sketch: OrderMinHash = OrderMinHash(shingle=1, picks=3, slots=64)

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("need 0 < similarity <= 1")

    def slots(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute all sketch slots for a text. The extra slots for short texts come last."""
        sketchers = [self.sketch] + [self.short_sketch] * (
            len(word_hashes) <= SHORT_TEXT_WORDS
        )
        return np.concatenate([sketcher.sketch(word_hashes) for sketcher in sketchers])


def word_parity_bitset(word_hashes: np.ndarray) -> np.ndarray:
    """Build a parity bitset in which each occurrence of a word hash flips one bit.

    A substitution flips at most two bits, and an insertion or deletion flips one. The Hamming
    distance between two bitsets plus the difference in word count is therefore at most twice the
    edit distance.

    A fixed-size bitset could not distinguish long texts, so the size doubles until there are two
    bits per word. XORing its halves gives the half-size bitset, so any two sizes can be compared.
    """
    n_bits = 64 * PARITY_LONGS
    while n_bits < min(2 * len(word_hashes), 64 * MAX_PARITY_LONGS):
        n_bits *= 2
    flip_counts = np.bincount(
        (tiles.hash_word_occurrences(word_hashes) % n_bits).astype(np.int64),
        minlength=n_bits,
    )
    return np.packbits(flip_counts % 2).view(np.int64)


class SimilarPairSearch:
    """Similarity search over ``nodes`` with ``node, row_key, n_words, n_bytes, parities, sketch``.

    ``texts`` must contain the text for every ``row_key``.
    """

    def __init__(self, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig):
        self._nodes = nodes
        self._texts = texts
        self._likeness = config
        # Use just enough tiles per side to occupy all cores; each extra one replicates rows again.
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        self._busy_side = min(
            2 ** math.ceil(math.log2(2 * parallelism) / 2), tiles.NUM_BLOCKS
        )

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every node with at least one link."""
        pivot_components = connected_components(
            self._confirmed(self._pivot_candidates())
        )
        unresolved_nodes = self._open_nodes(pivot_components)
        if unresolved_nodes.isEmpty():
            return pivot_components
        merged = connected_components(self._bridges(unresolved_nodes))
        # A component's id is one of its node ids, so that node gets the same label in both tables.
        return stage(
            rename(pivot_components, "component", merged).union(merged).distinct()
        )

    @cached_property
    def _suspects(self) -> DataFrame:
        """Nodes with at least one candidate match, along with their shared buckets."""
        entries = self._nodes.select("node", explode("sketch").alias("bucket"))
        collisions = stage(find_duplicate_key_rows(entries, ["bucket"], ["node"]))
        bucket_sizes = stage(collisions.groupBy("bucket").count())
        node_buckets = (
            salted_join(collisions, bucket_sizes, ["bucket"], ["node"], bucket_sizes)
            .groupBy("node")
            .agg(
                collect_list("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
            )
        )
        nodes = self._nodes.select("node", "row_key", "n_words", "n_bytes", "parities")
        return stage(nodes.join(node_buckets, "node"))

    def _texts_for(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Return one ``text`` per ``row_key`` in the staged ``rows``.

        The result may include a few other keys because of Bloom filter false positives.
        """
        key_column = f"{prefix}row_key"
        text_column = f"{prefix}text"
        probable_matches, _ = split_by_bloom_filter(
            self._texts.select("row_key", "text").toDF(key_column, text_column),
            rows,
            [key_column],
        )
        return probable_matches.dropDuplicates([key_column])

    def _pivot_candidates(self) -> DataFrame:
        """Pair each node with the pivot (highest-centrality node) of each of its buckets."""
        entries = self._suspects.select(
            "node", "n_words", "centrality", explode("buckets").alias("bucket")
        )
        most_central = F.max(struct("centrality", "node", "n_words")).alias("pivot")
        pivots = stage(
            entries.groupBy("bucket")
            .agg(most_central, F.count("*").alias("count"))
            .selectExpr(
                "bucket", "count", "pivot.node other", "pivot.n_words other_n_words"
            )
        )
        members = entries.selectExpr("bucket", "node one", "n_words one_n_words")
        with_pivots = lookup_join(
            members, pivots.drop("count"), ["bucket"], ["one"], key_counts=pivots
        )
        with_pivots = with_pivots.filter(expr("one != other") & self._lengths_allow())
        pairs = stage(with_pivots.select("one", "other").distinct())
        node_attributes = self._suspects.select(
            "node", "row_key", "n_words", "parities"
        )
        candidates = _join_node_attributes(pairs, node_attributes).filter(
            self._parities_allow()
        )
        return stage(candidates.select("one", "other", "one_row_key", "other_row_key"))

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        similarity = self._likeness.similarity

        def is_similar_pair(left: str, right: str) -> bool:
            return are_similar(
                tiles.split_words(left), tiles.split_words(right), similarity
            )

        is_match = make_row_udf(lambda: is_similar_pair, "boolean")(
            col("one_text"), col("other_text")
        )
        with_texts = salted_join(
            pairs.join(self._texts_for(pairs, "one_"), "one_row_key"),
            self._texts_for(pairs, "other_"),
            ["other_row_key"],
            ["one"],
            pairs.groupBy("other_row_key").count(),
        )
        return stage(with_texts.filter(is_match).select("one", "other"))

    def _open_nodes(self, components: DataFrame) -> DataFrame:
        """Return nodes that may link to another component, with candidate buckets and blocks."""
        similarity = self._likeness.similarity

        def find_candidates(rows: pa.Table) -> pa.Table:
            return tiles.find_candidate_nodes(rows, similarity)

        assigned_nodes = rename(
            self._suspects.selectExpr("*", "node AS component"), "component", components
        ).withColumn("block", pmod(F.hash("node"), lit(tiles.NUM_BLOCKS)))
        candidates = (
            self._bucket_tiles(assigned_nodes)
            .groupBy("lot")
            .applyInArrow(find_candidates, tiles.CANDIDATES_SCHEMA)
        )
        block_masks = (bit_or(col("blocks")[i]) for i in range(tiles.NUM_BLOCKS // 64))
        per_node = candidates.groupBy("node").agg(
            expr("collect_set(if(is_main, bucket, NULL)) AS main_in"),
            expr("collect_set(if(is_main, NULL, bucket)) AS outsider_in"),
            array(*block_masks).alias("bits"),
        )
        is_bit_set = "bit_get(bits[int(n div 64)], n % 64) = 1"
        block_ids = expr(
            f"filter(sequence(0, {tiles.NUM_BLOCKS - 1}), n -> {is_bit_set})"
        )
        per_node = per_node.withColumn("other_blocks", block_ids).drop("bits")
        return stage(
            assigned_nodes.drop("buckets", "centrality").join(per_node, "node")
        )

    def _bucket_tiles(self, assigned_nodes: DataFrame) -> DataFrame:
        """Build tiles pairing nodes outside a bucket's largest component with the whole bucket.

        Most tiles are tiny, so they are processed in batches keyed by ``lot``.
        """

        def compute_tiles_per_side(count: Column) -> Column:
            parallel_splits = least(ceil(count / TILE), lit(self._busy_side))
            return greatest(
                parallel_splits, ceil(2 * count * expr("bytes / count") / TILE_BYTES)
            )

        entries = assigned_nodes.selectExpr(
            "node",
            "component",
            "8 * size(parities) + 48 AS bytes",
            "explode(buckets) AS bucket",
        )
        unresolved_buckets = stage(
            entries.groupBy("bucket", "component")
            .agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))
            .groupBy("bucket")
            .agg(
                F.sum("size").alias("count"),
                F.sum("bytes").alias("bytes"),
                F.max(struct("size", "component")).alias("main"),
            )
            .filter("count > main.size")
            .withColumns(
                {
                    "down": compute_tiles_per_side(expr("count - main.size")),
                    "wide": compute_tiles_per_side(col("count")),
                }
            )
            .withColumn("main", col("main.component"))
        )
        total_bytes = (
            unresolved_buckets.selectExpr("sum(bytes * (2 * down - 1))").first()[0] or 0
        )
        n_batches = max(
            math.ceil(16 * total_bytes / TILE_BYTES), 64 * self._busy_side**2
        )

        grids = unresolved_buckets.select("bucket", "main", "down", "wide")
        with_grids = lookup_join(
            entries.drop("bytes"), grids, ["bucket"], ["node"], unresolved_buckets
        )
        # Every node is a comparison target in one column of its bucket's grid. Nodes outside the
        # largest component also act as probes in one row.
        row = "pmod(xxhash64(node), down)"
        column = "pmod(xxhash64(node), wide)"
        target_tiles = f"sequence({column}, down * wide - 1, wide)"
        probe_tiles = f"sequence({row} * wide, {row} * wide + wide - 1)"
        node_tiles = f"if(component = main, {target_tiles}, array_union({target_tiles}, {probe_tiles}))"
        return (
            with_grids.filter("main IS NOT NULL")
            .join(assigned_nodes.select("node", "block", "n_words", "parities"), "node")
            .withColumn("tile", explode(expr(node_tiles)))
            .selectExpr(
                *(
                    "bucket",
                    "tile",
                    "node",
                    "component",
                    "block",
                    "n_words",
                    "parities",
                ),
                "component = main AS is_main",
                f"component != main AND tile div wide = {row} AS asks",
                f"tile % wide = {column} AS is_asked",
                f"pmod(xxhash64(bucket, tile), {n_batches}) AS lot",
            )
        )

    def _text_tiles(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Replicate each node per ``other_block``, with as few blocks as cores and memory allow."""

        def coalesce_blocks(n_blocks: int) -> DataFrame:
            other_blocks = array_distinct(
                transform("other_blocks", lambda block: block % n_blocks)
            )
            return unresolved_nodes.withColumns(
                {"block": col("block") % n_blocks, "other_blocks": other_blocks}
            )

        def estimate_tile_bytes(n_blocks: int) -> float:
            row_bytes = (
                "n_bytes + 8 * (size(parities) + size(main_in) + size(outsider_in))"
            )
            total_bytes = (
                coalesce_blocks(n_blocks)
                .selectExpr(f"sum(({row_bytes}) * size(other_blocks))")
                .first()[0]
            )
            return 2 * total_bytes / n_blocks**2

        n_blocks = self._busy_side
        while (
            n_blocks < tiles.NUM_BLOCKS and estimate_tile_bytes(n_blocks) > TILE_BYTES
        ):
            n_blocks *= 2
        replicated = coalesce_blocks(n_blocks).withColumn(
            "other_block", explode("other_blocks")
        )
        return replicated.drop("other_blocks")

    def _bridges(self, unresolved_nodes: DataFrame) -> DataFrame:
        similarity = self._likeness.similarity

        def find_links(tile: pa.Table) -> pa.Table:
            return tiles.find_spanning_links(tile, similarity)

        block_columns = ("block", "other_block")
        return stage(
            self._text_tiles(unresolved_nodes)
            .join(self._texts_for(unresolved_nodes), "row_key")
            .drop("row_key", "node", "n_bytes")
            .withColumns(
                {
                    "tile_row": least(*block_columns),
                    "tile_column": greatest(*block_columns),
                }
            )
            .groupBy("tile_row", "tile_column")
            .applyInArrow(find_links, tiles.LINKS_SCHEMA)
        )

    def _allowed_edits(self) -> Column:
        return (1 - self._likeness.similarity) * greatest(
            "one_n_words", "other_n_words"
        ) + 1e-6

    def _lengths_allow(self) -> Column:
        return expr("abs(one_n_words - other_n_words)") <= self._allowed_edits()

    def _parities_allow(self) -> Column:
        """Check that the parity lower bound on the edit distance is within the allowed edits."""
        width = "least(size(one_parities), size(other_parities))"
        left, right = (
            f"aggregate(sequence(i, size({column}) - 1, {width}), 0L, (x, j) -> x ^ {column}[j])"
            for column in ("one_parities", "other_parities")
        )
        hamming_distance = f"aggregate(sequence(0, {width} - 1), 0, (n, i) -> n + bit_count({left} ^ {right}))"
        return (
            expr(f"{hamming_distance} + abs(one_n_words - other_n_words)")
            <= 2 * self._allowed_edits()
        )


def _join_node_attributes(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join the columns of ``table`` to both nodes of each pair, as ``one_...`` and ``other_...``.

    A node has few pivots, but a pivot may have any number of nodes, so the pivot join is salted.
    """

    def prefix_columns(side: str) -> DataFrame:
        return table.toDF(
            *(side if name == "node" else f"{side}_{name}" for name in table.columns)
        )

    with_left_attributes = pairs.join(prefix_columns("one"), "one")
    return salted_join(
        with_left_attributes,
        prefix_columns("other"),
        ["other"],
        ["one"],
        pairs.groupBy("other").count(),
    )
