"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and memory use: results are the same in any session.
# `STARTUP_SETTINGS` must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit.

    The cluster configuration and `settings` both take precedence over `DEFAULT_SETTINGS`.
    """
    builder = SparkSession.builder.appName("reelscore")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if _has_too_many_partitions(spark):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _has_too_many_partitions(spark: SparkSession) -> bool:
    """Return whether this is a local session using Spark's default of 200 shuffle partitions."""
    is_local = spark.sparkContext.master.startswith("local")
    return is_local and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


@contextmanager
def suitable_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in a local session with no explicit count."""
    if not _has_too_many_partitions(spark):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each action's shuffle files as soon as the action completes.

    Otherwise a long job's shuffle files accumulate until garbage collection triggers their
    cleanup. An explicit session setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each action separately: each thread needs a copy of the caller's local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_sequentially(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions sequentially, so only one action's shuffle files are on disk at a time."""
    with transient_shuffles(spark):
        return [action() for action in actions]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
