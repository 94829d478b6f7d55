"""Small-file compaction for table partitions that have too many files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from blotter.storage.incremental import (
    Folders,
    IncrementalTables,
    collect_partition_values,
)
from blotter.storage.scratch import stage

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(folders: Folders, partition_by: str) -> DataFrame:
    """Return a snapshot of each partition's file count (``files``) and total size (``bytes``)."""
    grouped_files = folders.files().groupBy(partition_by)
    return stage(
        grouped_files.agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact_partitions(
    store: IncrementalTables,
    name: str,
    partition_by: str,
    sort_by: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with more files than their size requires; return the prior file stats.

    The new files are committed atomically, and only if their checksums match the originals. Until
    then the table is unchanged, so an interrupted compaction is safe to rerun.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    stats_before = get_partition_file_stats(store.folders(name), partition_by)
    target_counts = stats_before.withColumn(
        "_needed", ceil(col("bytes") / target_bytes)
    )
    fragmented = target_counts.filter("files > _needed").select(partition_by, "_needed")
    partitions = collect_partition_values(fragmented, partition_by)
    if partitions:
        original = store.read(name, partitions)
        # Salting by file position spreads duplicate rows and is deterministic across task retries.
        salted = original.withColumn(
            "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        compacted = (
            salted.join(broadcast(fragmented), partition_by)
            .repartition(partition_by, pmod("_place", "_needed"))
            .select(*original.columns)
            .sortWithinPartitions(partition_by, sort_by)
        )
        with store.update() as update:
            written = update.replace_partitions(
                name, compacted, partition_by, partitions
            ).rows()
            if _checksums(written, partition_by) != _checksums(original, partition_by):
                raise RuntimeError(
                    f"the merged files of {name} differ, so the old ones stay"
                )
    log.info("compacted %d partitions of %s", len(partitions), name)
    store.remove_own_superseded(name)
    return stats_before


def _checksums(rows: DataFrame, partition_by: str) -> set[tuple]:
    """Return each partition's row count and sum of row hashes, including duplicates."""
    digest = F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
    return set(rows.groupBy(partition_by).agg(count("*"), digest).collect())
