"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the plan short, can be read column by column and
has a real size, by which joins choose their strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscore.sources.folders import resolve_path

_application_folders: dict[tuple[str, str], str] = {}
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[set[str]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create the scratch directory shared by all sessions, deleted on application exit."""
    key = spark.sparkContext.applicationId, get_checkpoint_root(spark).rstrip("/")
    if key not in _application_folders:
        app_dir = f"{key[1]}/reelscore-{uuid.uuid4().hex}"
        file_system, path = resolve_path(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders.setdefault(key, app_dir)
    return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up on application exit."""
    return f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using `schema` if given."""
    scratch_dir = new_scratch_path(rows.sparkSession)
    _scratch_scope.get(set()).add(scratch_dir)
    rows.write.parquet(scratch_dir)
    materialized_df = rows.sparkSession.read.schema(schema or rows.schema).parquet(
        scratch_dir
    )
    _written[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that are no longer needed.

    Any other DataFrame is rejected, so only directories written by this application are deleted.
    """
    for df in dfs:
        if df not in _written:
            raise ValueError(
                "only a table that materialize returned can be released, and once"
            )
        file_system, path = resolve_path(df.sparkSession, _written.pop(df))
        file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Unlike `materialize`, this preserves partitioning."""
    rows.persist()
    try:
        # Populate the cache eagerly; downstream plans only reuse its partitioning once loaded.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized within the block on exit, even if it raises.

    Yields a function that retains a table by transferring it to the enclosing scope.
    """
    parent_dirs = _scratch_scope.get(set())
    scratch_dirs = set()

    def retain(df: DataFrame) -> DataFrame:
        scratch_dirs.remove(_written[df])
        parent_dirs.add(_written[df])
        return df

    token = _scratch_scope.set(scratch_dirs)
    try:
        yield retain
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = resolve_path(spark, scratch_dir)
            file_system.delete(path, True)
