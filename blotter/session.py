"""Helpers for configuring Spark sessions and running independent actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
V = TypeVar("V")

# These settings do not affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A single build exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing the fact table's month partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the call site of every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless specified."""
    builder = SparkSession.builder.appName("blotter")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with ``spark``'s config plus overrides, isolated from concurrent jobs."""
    cloned = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - cloned.conf.getAll.items():
        cloned.conf.set(key, value)
    return cloned


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session, so the settings apply only to its actions."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use cores a large one leaves idle.

    Results are returned in input order. Exceptions are raised only after all actions finish, so
    no write is left running in the background.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
