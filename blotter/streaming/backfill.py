"""Backfill a streaming job from an existing landing table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.frames import stack
from blotter.sources.landing import read_source, source_path
from blotter.storage.files import Journal, SharedPath, fingerprint_files
from blotter.streaming.feed import BYTES_PER_BATCH, MicroBatchJob

DEFAULT_BATCHES = 3
# Limit rows per split file so that a batch has enough files to use many cores.
ROWS_PER_FILE = 200_000

_FILE_PATH_COLUMN = "_metadata.file_path"


def backfill(
    job: MicroBatchJob,
    source_dir: str,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a job's landing table in roughly ``batches`` micro-batches and return its result.

    A large source needs more batches, as each is capped at ``max_batch_bytes``. Files are read in
    place, and later runs process only new files. Spark cannot spread one file across batches,
    so the first run splits any file that exceeds the batch size.
    An interrupted backfill resumes from its checkpoint when rerun.
    """
    source = SharedPath(job.spark, source_path(source_dir, job.source))
    split_dir = job.store.path / "pieces"

    def get_batch_bytes(folder: SharedPath) -> int:
        # Halve the limit because a batch may read from both the source and the split files.
        return max(
            min(math.ceil(folder.data_bytes() / batches), max_batch_bytes // 2), 1
        )

    journal = Journal(job.spark, f"{job.store.root}/_backfill")
    if not journal.latest:
        max_file_bytes = get_batch_bytes(source) if source.is_folder() else 0
        # Safe to collect: each of these files exceeds the batch size, which bounds their number.
        oversized = source.data_files().filter(col("length") > max_file_bytes)
        oversized_paths = [
            path for path, in oversized.select(_FILE_PATH_COLUMN).collect()
        ]
        if oversized_paths:
            _split_into_files(
                read_source(job.spark, source_dir, job.source).filter(
                    _is_from_files(oversized_paths)
                ),
                batches,
                split_dir,
            )
        journal.record(
            source=source.location,
            cut=oversized_paths,
            digest=fingerprint_files(oversized),
        )

    # The stream tracks progress by file, so another copy of the same rows would be double-counted.
    oversized_paths = journal.latest["cut"]
    is_unchanged = (
        fingerprint_files(source.data_files().filter(_is_from_files(oversized_paths)))
        == journal.latest["digest"]
    )
    if journal.latest["source"] != source.location or not is_unchanged:
        raise ValueError(
            f"{job.store.root} was filled from other files: {journal.latest}"
        )

    streams = (
        [job.arrivals(split_dir.location, get_batch_bytes(split_dir))]
        if oversized_paths
        else []
    )
    if source.is_folder():
        streams.append(
            job.arrivals(source.location, get_batch_bytes(source)).filter(
                ~_is_from_files(oversized_paths)
            )
        )
    job.catch_up(stack(streams))
    return job.result()


def _is_from_files(paths: list[str]) -> Column:
    return col(_FILE_PATH_COLUMN).isin(paths)


def _split_into_files(df: DataFrame, num_splits: int, folder: SharedPath) -> None:
    rows_per_file = min(max(math.ceil(df.count() / num_splits), 1), ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder.location, mode="overwrite"
    )
