"""File operations that the DataFrame API lacks, built on the session's Hadoop client."""

import json
import uuid
from collections.abc import Collection
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class SharedPath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def data_files(self) -> DataFrame:
        """Recursively list each data file's ``path``, ``length`` and ``modificationTime``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self.location).drop("content")

    def data_bytes(self) -> int:
        return self.data_files().agg(F.sum("length")).first()[0] or 0

    def stamp(self) -> str:
        """Return a path fingerprint that changes when files are added, removed or rewritten."""
        return f"{self.location}: {fingerprint_files(self.data_files())}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self.location)


def fingerprint_files(files: DataFrame) -> str:
    """Hash the paths, sizes and modification times in ``data_files`` to a compact fingerprint."""
    count, digest = files.agg(
        F.count("*"), F.hex(bit_xor(xxhash64(*files.columns)))
    ).first()
    return f"{count} files, digest {digest}"


class ScratchPath(SharedPath):
    """A folder with a unique random name. This library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the folder or, if ``keep`` is non-empty, only the entries not listed in it."""
        to_delete = (
            [self / name for name in self.children() if name not in keep]
            if keep
            else [self]
        )
        for path in to_delete:
            self._system.delete(path._path, True)


class Journal:
    """A commit log of numbered JSON records that tracks writes to a folder of tables.

    The journal is read once, when it is opened. If another writer has committed since, ``record``
    fails instead of overwriting that commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = SharedPath(spark, f"{root}/_journal")
        names = [name for name in self._folder.children() if name.endswith(".json")]
        self.number = int(names[-1].removesuffix(".json")) if names else 0
        self.latest = (
            json.loads((self._folder / names[-1]).read_text()) if names else {}
        )

    def record(self, **facts: Any) -> None:
        entry = {
            **facts,
            "recorded_at": datetime.now(UTC).isoformat(timespec="seconds"),
        }
        (self._folder / f"{self.number + 1:010d}.json").create_text(
            json.dumps(entry, indent=1)
        )
        self.number += 1
        self.latest = entry
