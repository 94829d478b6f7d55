import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData

from blotter.llm import link_search
from blotter.llm.alignment import are_similar, banded_edit_distance
from blotter.llm.components import connected_components
from blotter.llm.hashing import hash_words
from blotter.llm.jobs import duplicate_classes
from blotter.llm.link_search import (
    SimilarityConfig,
    SimilarPairSearch,
    word_parity_bitset,
)
from blotter.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from blotter.llm.order_minhash import OrderMinHash
from tests.llm.support import (
    assert_columns_preserved,
    edit_distance,
    replace_random_words,
    generate_text,
    records,
    read_texts_by_id,
    make_texts_df,
)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_class_ids(result_df) -> dict[int, int]:
    rows = records(result_df)
    sizes = Counter(row["class_id"] for row in rows)
    for row in rows:
        assert row["class_size"] == sizes[row["class_id"]]
        assert row["kept"] == (row["doc_id"] == row["class_id"])
    return {row["doc_id"]: row["class_id"] for row in rows}


def sketch_similarity(
    left: str, right: str, minhash: OrderMinHash = OrderMinHash(slots=2000)
) -> float:
    return np.mean(
        minhash.sketch(hash_words(left)) == minhash.sketch(hash_words(right))
    )


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(1)
    for _ in range(1500):
        left = rng.choices("abc", k=rng.randrange(40))
        right = [c for c in left[rng.randrange(8) :] if rng.random() < 0.9]
        right += rng.choices("abc", k=rng.randrange(10))
        distance = edit_distance(left, right)
        max_length = max(len(left), len(right))
        band_margin = (distance - abs(len(left) - len(right))) // 2
        for stripe_size in (1, 3, 64):
            assert (
                banded_edit_distance(left, right, band_margin, stripe_size) == distance
            )
            assert banded_edit_distance(right, left, 0, stripe_size) >= distance
        assert are_similar(left, right, 0.8) == (5 * distance <= max_length)
        assert are_similar(left, right, 0.5) == (2 * distance <= max_length)


def test_band_widens_for_shifted_passage():
    words = generate_text(1, 10_000).split()
    assert are_similar(words, ["new"] * 1000 + words[:-1000], 0.8)
    assert not are_similar(words, ["new"] * 1001 + words[:-1001], 0.8)


def test_sketch_is_sensitive_to_edits_order_and_repetition():
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    assert sketch_similarity(f"{first} {second}", first) == pytest.approx(
        0.25, abs=0.04
    )
    assert sketch_similarity(f"{first} {second}", f"{second} {first}") == pytest.approx(
        0.5, abs=0.05
    )
    assert sketch_similarity(f"{first} {first}", first) == pytest.approx(0.25, abs=0.04)
    assert (
        sketch_similarity(first, second) == 0 and sketch_similarity(first, first) == 1
    )


@pytest.mark.parametrize("limit", ["33554432", "-1"])
def test_connected_components_on_chain_star_and_random_graphs(spark, configure, limit):
    configure("spark.blotter.maxBroadcastBytes", limit)
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 3000)]
        + [(-1, -1)]
    )
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(200)]
    members = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "one long, other long")
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)
    actual = [(node, min(group)) for group in members.values() for node in group]
    assert sorted(actual) == sorted(
        reference_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items()
    )


def test_clusters_near_duplicates_but_not_partial_overlaps(spark):
    base = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 20_000)
    base_words = base.split()
    duplicates = [
        base,
        base.upper().replace(" ", "  "),
        replace_random_words(base, 4, 1),
        f"Intro. {base} The end.",
    ]
    non_duplicates = [
        " ".join(base_words[150:] + base_words[:150]),
        " ".join(base_words[:200]),
    ]
    non_duplicates += [f"{passage} {generate_text(n, 40)}" for n in range(10, 40)]
    long_texts = [
        long_text,
        replace_random_words(long_text, 300, 2),
        f"{' '.join(long_text.split()[:14_000])} {generate_text(4, 6000)}",
    ]
    class_ids = get_class_ids(
        cluster_near_duplicates(
            make_texts_df(spark, duplicates + non_duplicates + long_texts)
        )
    )
    assert list(class_ids.values()) == [0] * 4 + list(range(4, 36)) + [36, 36, 38]


@pytest.mark.parametrize("limit", ["33554432", "-1"])
def test_no_pairs_are_missed_in_large_buckets(spark, configure, monkeypatch, limit):
    """Texts diverge by incremental edits, so many are candidates but only near neighbors match."""
    configure("spark.blotter.maxBroadcastBytes", limit)
    monkeypatch.setattr(link_search, "TILE", 16)
    rng = random.Random(3)
    texts = [generate_text(1, 100)]
    for seed in range(150):
        texts.append(replace_random_words(rng.choice(texts), rng.randrange(4), seed))
    config = SimilarityConfig(similarity=0.98)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if sum(x != y for x, y in zip(texts[a].split(), texts[b].split())) <= 2
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 10 < len(set(expected.values())) < 100
    assert (
        get_class_ids(cluster_near_duplicates(make_texts_df(spark, texts), config))
        == expected
    )


def test_word_parity_gives_lower_bound_on_edit_distance():
    rng = random.Random(4)
    for _ in range(1500):
        left, right = (rng.choices("abcde", k=rng.randrange(12)) for _ in range(2))
        left_bits, right_bits = (
            word_parity_bitset(hash_words(" ".join(words))) for words in (left, right)
        )
        hamming_distance = np.bitwise_count(
            (left_bits ^ right_bits).view(np.uint64)
        ).sum()
        assert hamming_distance + abs(len(left) - len(right)) <= 2 * edit_distance(
            left, right
        )


@pytest.mark.parametrize("pivots", ["true", "false"])
def test_clusters_match_brute_force_for_scattered_edits(spark, monkeypatch, pivots):
    """The edits are synthetic. With pivots disabled, the tiled search must find every pair."""
    pivot_candidates = SimilarPairSearch._pivot_candidates
    monkeypatch.setattr(
        SimilarPairSearch,
        "_pivot_candidates",
        lambda search: pivot_candidates(search).filter(pivots),
    )
    texts = []
    for length in (5, 6, 10, 15, 25, 40, 45, 50, 80, 120):
        text = generate_text(length, length)
        indexed_words = list(enumerate(text.split()))
        texts += [
            text,
            replace_random_words(text, length // 5, 1),
            replace_random_words(text, length // 5 + 1, 2),
        ]
        texts.append(
            " ".join("other" if i % 5 == 2 else word for i, word in indexed_words)
        )
        texts.append(" ".join(word for i, word in indexed_words if i % 5 != 3))
    words = [text.split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert len(set(expected.values())) == 20
    assert (
        get_class_ids(cluster_near_duplicates(make_texts_df(spark, texts))) == expected
    )


def test_large_cluster_needs_few_alignments_per_document(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = SimilarPairSearch._confirmed

    def spy_confirmed(search, candidates):
        candidate_counts.append(candidates.count())
        return original_confirmed(search, candidates)

    monkeypatch.setattr(SimilarPairSearch, "_confirmed", spy_confirmed)
    texts = [
        replace_random_words(generate_text(1, 150), 2, seed) for seed in range(1500)
    ] + [generate_text(2)] * 1500
    class_ids = get_class_ids(cluster_near_duplicates(make_texts_df(spark, texts)))
    assert (
        Counter(class_ids.values()) == {0: 1500, 1500: 1500}
        and sum(candidate_counts) < 10 * 1500
    )


@pytest.mark.parametrize("tile_bytes", [2**25, 2**14])
def test_text_is_not_replicated_per_shared_bucket(spark, monkeypatch, tile_bytes):
    """The synthetic texts share a passage that puts them just below the similarity threshold."""
    monkeypatch.setattr(link_search, "TILE_BYTES", tile_bytes, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    text_row_counts = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped_data, function, schema):
        if "text" in grouped_data._df.columns:
            text_row_counts.append(grouped_data._df.count())
        return original_apply(grouped_data, function, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    suffixes = [
        [f"own{doc_id}x{position}" for position in range(21)] for doc_id in range(100)
    ]
    for doc_id in range(0, 20, 2):
        suffixes[doc_id + 1][0] = suffixes[doc_id][0]
    texts = [" ".join([generate_text(1, 79), *suffix]) for suffix in suffixes]
    class_ids = get_class_ids(cluster_near_duplicates(make_texts_df(spark, texts)))
    assert class_ids == {
        doc_id: doc_id - doc_id % 2 * (doc_id < 20) for doc_id in range(100)
    }
    assert 0 < sum(text_row_counts) <= (4 if tile_bytes == 2**25 else 32) * len(texts)


def test_word_parity_distinguishes_long_texts():
    left_bits, right_bits = (
        word_parity_bitset(hash_words(generate_text(seed, 5000))) for seed in (1, 2)
    )
    assert (
        np.bitwise_count((left_bits ^ right_bits).view(np.uint64)).sum()
        > 2 * 0.2 * 5000
    )


@pytest.mark.parametrize("pivots", ["true", "false"])
def test_no_pairs_are_missed_across_parity_bitset_sizes(spark, monkeypatch, pivots):
    pivot_candidates = SimilarPairSearch._pivot_candidates
    monkeypatch.setattr(
        SimilarPairSearch,
        "_pivot_candidates",
        lambda search: pivot_candidates(search).filter(pivots),
    )
    lengths = {1: (600, 480), 2: (600, 479), 3: (1250, 1000), 4: (513, 512)}
    texts = [
        generate_text(seed, length) for seed, pair in lengths.items() for length in pair
    ]
    class_ids = get_class_ids(cluster_near_duplicates(make_texts_df(spark, texts)))
    assert list(class_ids.values()) == [0, 0, 2, 3, 4, 4, 6, 6]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated = records(drop_near_duplicates(odd_docs))
    assert [row["doc_id"] for row in deduplicated] == [
        0,
        *range(3, 8),
        20,
        21,
        21,
        None,
    ]
    assert_columns_preserved(deduplicated, set())
    assert records(cluster_near_duplicates(no_docs)) == []


def test_job_finds_all_pairs_with_high_shingle_jaccard_similarity(spark, small_corpus):
    words = {
        doc_id: text.lower().split()
        for doc_id, text in read_texts_by_id(small_corpus).items()
    }
    shingles = {
        doc_id: set(zip(*(w[i:] for i in range(5)))) or {tuple(w)}
        for doc_id, w in words.items()
    }
    class_ids = get_class_ids(duplicate_classes(spark, small_corpus))
    similar_pairs, related_pairs = [], []
    for a, b in combinations(words, 2):
        overlap = len(shingles[a] & shingles[b])
        jaccard = overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        similar_pairs += [(a, b)] * (jaccard >= 0.8)
        related_pairs += [(a, b)] * (jaccard >= 0.3)
    assert len(similar_pairs) > 100 and all(
        class_ids[a] == class_ids[b] for a, b in similar_pairs
    )
    related_components = reference_connected_components(words, related_pairs)
    assert all(
        related_components[doc_id] == related_components[class_id]
        for doc_id, class_id in class_ids.items()
    )
