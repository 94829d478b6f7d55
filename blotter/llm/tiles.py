"""Per-task similarity search over the texts that ``link_search`` has partitioned into tiles."""

from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from blotter.llm.alignment import are_similar
from blotter.llm.hashing import hash_words
from blotter.llm.order_minhash import OrderMinHash

# Each node is assigned to one of this many blocks. Any smaller power of two merges some of them.
NUM_BLOCKS = 1024
# Size of the hash table used to count shared words. A collision only costs an extra alignment.
WORD_CELLS = 2**18

CANDIDATES_SCHEMA = "node long, bucket long, is_main boolean, blocks array<long>"
LINKS_SCHEMA = "one long, other long"


def split_words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def hash_word_occurrences(word_hashes: np.ndarray) -> np.ndarray:
    """Combine each word hash with the number of earlier occurrences of that word."""
    return OrderMinHash(shingle=1).labelled_kmers(word_hashes)[: len(word_hashes)]


def find_candidate_nodes(tiles: pa.Table, similarity: float) -> pa.Table:
    """Return nodes that may have a link in their bucket, with a bitmap of candidate blocks."""
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("bucket", "tile", "n_words")]
    )
    bucket, tile, node, component, block, is_query, is_target, is_main = (
        tiles[name].to_numpy()
        for name in (
            "bucket",
            "tile",
            "node",
            "component",
            "block",
            "asks",
            "is_asked",
            "is_main",
        )
    )
    is_tile_start = np.r_[False, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    bounds = _SimilarityBounds(tiles, similarity, np.cumsum(is_tile_start))

    block_bitmaps = np.zeros((len(tiles), NUM_BLOCKS // 8), np.uint8)
    for query in np.flatnonzero(is_query & (bounds.stop - bounds.start > 1)).tolist():
        window = bounds.near(query)
        is_eligible = is_target[window] & (component[window] != component[query])
        candidates = bounds.passing(
            query, is_eligible & (is_main[window] | (node[window] > node[query]))
        )
        if len(candidates):
            block_bitmaps[candidates, block[query] // 8] |= 1 << int(block[query] % 8)
            has_candidate = np.bincount(block[candidates], minlength=NUM_BLOCKS) > 0
            block_bitmaps[query] |= np.packbits(has_candidate, bitorder="little")
    matched_rows = np.flatnonzero(block_bitmaps.any(axis=1))
    bitmap_column = pa.array(
        list(block_bitmaps[matched_rows].view("<i8")), pa.list_(pa.int64())
    )
    return (
        tiles.select(["node", "bucket", "is_main"])
        .take(matched_rows)
        .append_column("blocks", bitmap_column)
    )


def find_spanning_links(tile: pa.Table, similarity: float) -> pa.Table:
    """Return a spanning forest of the tile's similarity links between components."""
    tile = tile.sort_by("n_words")
    component, block, other_block, n_words = (
        tile[name].to_numpy()
        for name in ("component", "block", "other_block", "n_words")
    )
    texts = tile["text"]
    outsider_buckets = tile["outsider_in"].combine_chunks()
    get_outsider_rows = _members(outsider_buckets)
    get_main_rows = _members(tile["main_in"].combine_chunks())
    bounds = _SimilarityBounds(tile, similarity)
    has_word = np.zeros(WORD_CELLS, bool)
    get_words = lru_cache(2)(lambda row: split_words(texts[row].as_py()))

    @cache
    def get_word_slots(row: int) -> np.ndarray:
        occurrences = hash_word_occurrences(hash_words(texts[row].as_py().lower()))
        return (occurrences % WORD_CELLS).astype(np.int32)

    root, links = component.copy(), []
    for query in np.flatnonzero(outsider_buckets.value_lengths()).tolist():
        buckets = outsider_buckets[query].values.to_numpy()
        window = bounds.near(query)
        shares_bucket = np.zeros(len(tile), bool)
        shares_bucket[get_outsider_rows(buckets)] = True
        # Compare each pair of outsiders only once, with the earlier row as the query.
        shares_bucket[:query] = False
        shares_bucket[get_main_rows(buckets)] = True
        is_eligible = (
            shares_bucket[window]
            & (block[window] == other_block[query])
            & (root[window] != root[query])
        )
        candidates = bounds.passing(query, is_eligible)
        if not len(candidates):
            continue
        min_overlaps = (
            similarity * np.maximum(n_words[candidates], n_words[query]) - 1e-6
        )
        has_word[get_word_slots(query)] = True
        for candidate, min_overlap in zip(candidates.tolist(), min_overlaps.tolist()):
            if (
                root[query] != root[candidate]
                and np.count_nonzero(has_word.take(get_word_slots(candidate)))
                >= min_overlap
                and are_similar(get_words(query), get_words(candidate), similarity)
            ):
                links.append({"one": component[query], "other": component[candidate]})
                root[root == root[query]] = root[candidate]
        has_word[get_word_slots(query)] = False
    return pa.Table.from_pylist(
        links, pa.schema({"one": pa.int64(), "other": pa.int64()})
    )


class _SimilarityBounds:
    """Exact similarity bounds from lengths and word parities, for rows sorted by tile and length."""

    def __init__(
        self, rows: pa.Table, similarity: float, tile_numbers: np.ndarray | int = 0
    ):
        self._similarity = similarity
        self._n_words = rows["n_words"].to_numpy()
        self._parities = rows["parities"].combine_chunks()
        self._folds = {}
        self._widths = self._parities.value_lengths().to_numpy()
        longest = self._n_words.max()
        min_words = np.ceil(similarity * self._n_words - 1e-6).astype(np.int64)
        max_words = np.minimum((self._n_words + 1e-6) / similarity, longest).astype(
            np.int64
        )
        tile_offset = tile_numbers * (longest + 1)
        self.start = np.searchsorted(
            tile_offset + self._n_words, tile_offset + min_words
        )
        self.stop = np.searchsorted(
            tile_offset + self._n_words, tile_offset + max_words, "right"
        )

    def near(self, query: int) -> slice:
        """Return the slice of rows in the query's tile that pass the length filter."""
        return slice(self.start[query], self.stop[query])

    def passing(self, query: int, mask: np.ndarray) -> np.ndarray:
        """Return the ``near`` rows selected by ``mask`` that also pass the parity filter."""
        candidates = self.start[query] + np.flatnonzero(mask)
        if not len(candidates):
            return candidates
        parities, index = self._folded(self._widths[min(query, candidates[0])])
        hamming = np.bitwise_count(
            parities[index[candidates]] ^ parities[index[query]]
        ).sum(axis=1)
        query_length = self._n_words[query]
        candidate_lengths = self._n_words[candidates]
        max_edits = (1 - self._similarity) * np.maximum(
            query_length, candidate_lengths
        ) + 1e-6
        return candidates[
            hamming + np.abs(query_length - candidate_lengths) <= 2 * max_edits
        ]

    def _folded(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold all parity vectors of at least ``width`` longs down to that width.

        Return the folded vectors and each row's index into them.
        """
        if width not in self._folds:
            index = np.cumsum(self._widths >= width) - 1
            folded = np.empty((index[-1] + 1, width), np.int64)
            for source_width in np.unique(self._widths[self._widths >= width]):
                rows = np.flatnonzero(self._widths == source_width)
                longs = self._parities.take(rows).flatten().to_numpy()
                folded[index[rows]] = np.bitwise_xor.reduce(
                    longs.reshape(len(rows), -1, width), 1
                )
            self._folds[width] = folded.view(np.uint64), index
        return self._folds[width]


def _members(buckets: pa.ListArray) -> Callable[[np.ndarray], np.ndarray]:
    """Build an inverted index from buckets to rows and return its lookup function."""
    bucket_ids = buckets.flatten().to_numpy()
    order = np.argsort(bucket_ids)
    bucket_ids, rows = (
        bucket_ids[order],
        buckets.value_parent_indices().to_numpy()[order],
    )

    def lookup_rows(keys: np.ndarray) -> np.ndarray:
        spans = zip(
            bucket_ids.searchsorted(keys), bucket_ids.searchsorted(keys, "right")
        )
        return np.concatenate([rows[start:stop] for start, stop in spans])

    return lookup_rows
