"""Pack tokenised documents into fixed-capacity training sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from blotter.llm.differencing import fill_windows
from blotter.llm.draws import stage_with_hash_key
from blotter.llm.encoding import broadcast_encoder
from blotter.llm.rows import named, make_row_udf, text_of

DEFAULT_CAPACITY = 2048
EOS_TOKEN_ID = 1
TOKEN_ID_DTYPE = "<u4"

# A sequence id stores the window index in this many low bits, and the group id in the high bits.
WINDOW_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Each chunk has the document id, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields one chunk containing ``eos_id``. Duplicate rows are chunked independently, null ids are
    preserved, and other columns are ignored.
    """
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def make_chunker():
        encoder = load_encoder()

        def chunk_text(text: str) -> list[tuple]:
            ids = np.append(encoder.ids(text), eos_id).astype(TOKEN_ID_DTYPE)
            chunks = (
                (start, ids[start : start + capacity])
                for start in range(0, len(ids), capacity)
            )
            return [
                (start, len(chunk), len(ids), chunk.tobytes())
                for start, chunk in chunks
            ]

        return chunk_text

    chunk_udf = make_row_udf(
        make_chunker,
        "array<struct<start long, length long, doc_tokens long, ids binary>>",
    )
    return docs.select(named(id_column), inline_outer(chunk_udf(text_of(text_column))))


def pack_chunks(
    chunks: DataFrame, *, capacity: int = DEFAULT_CAPACITY, group_size: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a ``length`` from 1 to ``capacity``.

    Chunks are hash-partitioned on all columns into groups of about ``group_size``, regardless of
    source or text, and each group is bin-packed by multiway differencing. Offsets in a sequence
    start at 0 and leave no gaps. Sequence ids are unique but not consecutive.

    The hash breaks ties between equal lengths, so the result does not depend on input partitioning.
    Duplicate chunks are all packed, and heavily duplicated ones are spread across all groups. Empty
    input gives empty output, and existing output columns are overwritten. All columns go through
    one shuffle, so drop ``ids`` first if only the packing plan is needed.
    """
    structs = chunks.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    staged = stage_with_hash_key(structs, xxhash64("piece"))
    num_groups = max(-(-staged.count() // group_size), 1)
    bucketed = staged.withColumn("group", pmod("draw", lit(num_groups)))

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("draw")["piece"].combine_chunks()
        lengths = ordered.field("length").fill_null(0).to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"the length of a piece must lie between 1 and {capacity}")
        windows = _assign_windows(lengths, capacity)
        sequence_ids = (group["group"][0].as_py() << WINDOW_BITS) + windows
        return pa.table(
            {
                "piece": ordered,
                "sequence_id": sequence_ids,
                "offset": _compute_offsets(windows, lengths),
            }
        )

    position_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    packed = bucketed.groupBy("group").applyInArrow(
        pack_group, StructType([staged.schema["piece"], *position_fields])
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, *, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def _assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each full chunk its own window, and pack the rest by multiway differencing."""
    is_full = lengths == capacity
    windows = np.cumsum(is_full) - 1
    if not is_full.all():
        windows[~is_full] = is_full.sum() + fill_windows(lengths[~is_full], capacity)
    return windows


def _compute_offsets(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(windows[order], windows[order])]
    )
    return offsets
