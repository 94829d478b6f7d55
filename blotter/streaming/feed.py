"""Base class for streaming jobs that process incoming files exactly once.

Rows can arrive years late and must still be counted, so no watermark could safely evict state.
State that grows with the data is therefore stored in Parquet tables instead of executor memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.frames import create_literal_df
from blotter.session import clone_session
from blotter.sources.landing import SCHEMAS
from blotter.storage.incremental import IncrementalTables, Update
from blotter.storage.scratch import new_folder

# By default, Spark skips late files that are more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"
BYTES_PER_BATCH = 64 * 2**30
# Number of folders that state is sharded into by key. A batch reads only the shards for its keys.
NUM_SHARDS = 16


class MicroBatchJob(ABC):
    """Applies micro-batches from one ``source`` to the tables in ``out_dir``.

    A batch's writes are committed atomically with its batch ID. When Spark replays a batch after
    a failure, it is either reprocessed from the previous state or skipped if already committed.
    """

    source: str
    output_mode = "append"
    stream_settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, **settings: float
    ):
        """Open the job's state, which depends on ``settings``. They cannot change between runs."""
        self.spark = spark
        self.store = IncrementalTables(spark, out_dir or new_folder(spark, "stream"))
        self._settings = settings
        if (stored_settings := self.store.notes.get("settings", settings)) != settings:
            raise ValueError(
                f"the state in {self.store.root} was built with {stored_settings}"
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query plan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, update: Update) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def arrivals(
        self, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the Parquet files under a folder. Each batch has at least one whole file."""
        reader = self._stream_session.readStream.schema(SCHEMAS[self.source])
        reader = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
        )
        return reader.parquet(folder, recursiveFileLookup=True)

    def start(
        self, source: str | DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Stream a folder or its ``arrivals`` every ``interval``, or until caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(self.arrivals(source) if isinstance(source, str) else source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: str | DataFrame) -> None:
        """Process files added since the last run and stop. Create the tables even with no input."""
        self.start(source).awaitTermination()
        if not self.store.journal.latest:
            empty_df = create_literal_df(self.spark, [], SCHEMAS[self.source])
            with self.store.update(settings=self._settings) as update:
                self.apply(self.transform(empty_df), update)

    @cached_property
    def _stream_session(self) -> SparkSession:
        return clone_session(self.spark, self.stream_settings)

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.notes.get("batch_id", -1):
            with self.store.update(
                batch_id=batch_id, settings=self._settings
            ) as update:
                self.apply(batch, update)
        else:
            # Spark advances the state of a streaming aggregation only if the batch is computed.
            batch.write.format("noop").mode("append").save()
