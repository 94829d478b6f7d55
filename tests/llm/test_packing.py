import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm.differencing import (
    partition_balanced,
    partition_with_capacity,
    fill_windows,
)
from blotter.llm.jobs import packing_plan
from blotter.llm.packing import (
    WINDOW_BITS,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.llm.support import (
    assert_columns_preserved,
    make_edge_case_documents,
    records,
    read_texts_by_id,
    with_conflicting_columns,
)


def reference_karmarkar_karp(lengths: list[int], num_bins: int) -> list[int]:
    partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


@pytest.mark.parametrize("count", [1, 2, 3, 7, 25])
def test_partition_balanced_matches_karmarkar_karp(count):
    for seed in range(20):
        lengths = random.Random(seed).sample(range(1, 10**9), 60)
        totals = np.bincount(partition_balanced(np.array(lengths), count), lengths)
        assert sorted(totals) == reference_karmarkar_karp(lengths, count)


def test_window_count_increases_until_all_chunks_fit():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition_with_capacity(lengths, 16), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_with_capacity(lengths, 15), lengths)) == [
        8,
        11,
        11,
    ]
    assert sorted(fill_windows(np.full(9, 6), 10)) == list(range(9))


def test_windows_respect_capacity_and_have_contiguous_ids():
    for seed in range(50):
        lengths = np.random.default_rng(seed).integers(1, 101, 1 + 7 * seed)
        totals = np.bincount(fill_windows(lengths, 100), lengths)
        assert 0 < totals.min() and totals.max() <= 100


def test_edge_case_rows_round_trip_through_packing(odd_docs, tokenizer):
    packed_df = pack_chunks(
        tokenize_and_chunk(odd_docs, capacity=512), capacity=512, group_size=50
    )
    chunks = records(packed_df, "start")
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df, capacity=512), None)
    }
    assert sorted(sequence_lengths(chunks)) == sorted(
        row["n_tokens"] for row in sequences.values()
    )

    actual = Counter()
    for chunk in chunks:
        token_ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")
        chunk_token_ids = token_ids[chunk["offset"] : chunk["offset"] + chunk["length"]]
        actual[
            chunk["doc_id"],
            chunk["start"],
            chunk["doc_tokens"],
            *chunk_token_ids.tolist(),
        ] += 1
    expected = Counter()
    for row in make_edge_case_documents():
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), 512):
            expected[
                row["doc_id"], start, len(token_ids), *token_ids[start : start + 512]
            ] += 1
    assert actual == expected


def test_pads_sequence_unless_length_is_power_of_two(spark):
    packed_df = spark.range(3, 5).selectExpr(
        "id AS sequence_id",
        "0 AS offset",
        "id AS length",
        "unhex(repeat('07000000', id)) AS ids",
    )
    rows = records(assemble_sequences(packed_df, capacity=6, pad_id=9), "sequence_id")
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == [
        [7, 7, 7, 9, 9, 9],
        [7] * 4,
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = with_conflicting_columns(spark.range(900).toDF("number")).drop("length")
    chunks_df = chunks_df.selectExpr("*", "number % 3 * 300 + 100 AS length")
    single_partition_rows, multi_partition_rows = (
        records(pack_chunks(chunks_df.repartition(n), group_size=100), "number")
        for n in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and max(sequence_lengths(single_partition_rows)) <= 2048
    )
    assert_columns_preserved(single_partition_rows, {"length", "offset"})


def test_duplicate_chunks_do_not_skew_groups(spark):
    chunks_df = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS doc_id", "700 AS length"
    )
    packed = records(pack_chunks(chunks_df, group_size=100))
    group_sizes = Counter(chunk["sequence_id"] >> WINDOW_BITS for chunk in packed)
    assert (
        sum(sequence_lengths(packed)) == 3000 * 700 and max(group_sizes.values()) < 150
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark, no_docs):
    assert records(pack_chunks(tokenize_and_chunk(no_docs))) == []
    with pytest.raises(Exception, match="between 1 and 2048"):
        pack_chunks(spark.range(2049, 2050).toDF("length")).collect()


def test_job_packs_every_token_once_with_little_padding(spark, small_corpus, tokenizer):
    chunks = records(packing_plan(spark, small_corpus), "start")
    texts = read_texts_by_id(small_corpus)
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_token_counts = Counter()
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_token_counts[chunk["doc_id"]],
            len(token_ids),
        )
        chunk_token_ids = np.array(
            token_ids[chunk["start"] : chunk["start"] + chunk["length"]], "<u4"
        )
        assert chunk["ids_crc32"] == zlib.crc32(chunk_token_ids.tobytes())
        packed_token_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
