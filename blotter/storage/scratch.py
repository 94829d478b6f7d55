"""Staging tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.storage.files import ScratchPath

_staged_in_scope: ContextVar[list[ScratchPath] | None] = ContextVar(
    "staged", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then uses the folder that the environment
    variable ``BLOTTER_LOCAL_DIR`` names, or else its ``spark.sql.warehouse.dir``.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = (
        root
        or os.environ.get("BLOTTER_LOCAL_DIR")
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{root}/blotter-{context.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for a job with no configured output location."""
    return ScratchPath(spark, _get_scratch_root(spark), prefix).location


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back.

    Unlike a cache, the table survives executor loss. It also gives the optimizer an accurate size.
    """
    return _stage(rows, _staged_in_scope.get())


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    scope = _staged_in_scope.get()
    with staging_scope():
        return _stage(compute(), scope)


def _stage(rows: DataFrame, scope: list[ScratchPath] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = ScratchPath(spark, _get_scratch_root(spark), "staged")
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged in this block on exit. Results must be written out before then."""
    staged_folders: list[ScratchPath] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()
