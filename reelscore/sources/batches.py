"""Append-only tables that are written in numbered batches and tolerate batch replays."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscore.sources.folders import list_names, path_exists, resolve_path
from reelscore.sources.store import TableStore
from reelscore.sources.tables import create_local_df

BATCH_PREFIX = "batch_id="
WEEK_COLUMN = "week_start"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by `batch_id`, with idempotent batch writes.

    Each batch is written to a hidden staging directory and then renamed. Like streaming
    checkpoints, this requires a file system with atomic renames.
    """

    store: TableStore
    name: str
    schema: StructType

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        spark = self.store.spark
        root = self.store.path(self.name)
        batch_dir = f"{root}/{BATCH_PREFIX}{batch_id}"
        if path_exists(spark, batch_dir):
            # A replayed batch must still be computed so that the stream updates its state.
            df.write.save(format="noop", mode="append")
        else:
            staging_dir = f"{root}/_{uuid.uuid4().hex}"
            df.write.parquet(staging_dir)
            (file_system, source), (_, target) = resolve_path(
                spark, staging_dir
            ), resolve_path(spark, batch_dir)
            if not file_system.rename(source, target):
                raise OSError(f"cannot rename {staging_dir} to {batch_dir}")
        return (
            spark.read.schema(self.schema).parquet(batch_dir).select(self.schema.names)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        spark = self.store.spark
        schema = _with_batch_id_field(self.schema)
        if self.last_batch_id() is None:
            return create_local_df(spark, [], schema.toDDL())
        return (
            spark.read.schema(schema)
            .parquet(self.store.path(self.name))
            .select(schema.names)
        )

    def newest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, by `batch_id`."""
        return get_latest_records(self.read(), keys)

    def last_batch_id(self) -> int | None:
        """Return the highest committed batch ID, or None if there are no batches."""
        names = list_names(self.store.spark, self.store.path(self.name))
        batch_ids = (
            name.removeprefix(BATCH_PREFIX)
            for name in names
            if name.startswith(BATCH_PREFIX)
        )
        return max(map(int, batch_ids), default=None)


@dataclass(frozen=True)
class WeeklyLog:
    """A Parquet table partitioned by the `week_start` column of `schema`, for lookback queries.

    Reads scan only the requested partitions, so their cost does not grow with the history. A
    replayed batch is appended again, so readers must tolerate exact duplicates.
    """

    store: TableStore
    name: str
    schema: StructType

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        batch_df.hint("rebalance", WEEK_COLUMN).write.parquet(
            self.store.path(self.name), "append", WEEK_COLUMN
        )

    def read(self, weeks: Iterable[str]) -> DataFrame:
        """Read the weeks starting on the given ISO dates, including the `batch_id` column."""
        spark = self.store.spark
        root = self.store.path(self.name)
        schema = _with_batch_id_field(self.schema)
        partitions = {f"{WEEK_COLUMN}={week}" for week in weeks}.intersection(
            list_names(spark, root)
        )
        if not partitions:
            return create_local_df(spark, [], schema.toDDL())
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(f"{root}/{name}" for name in sorted(partitions))
        ).select(schema.names)


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest `batch_id` for each key, dropping that column."""
    columns = df.drop("batch_id").columns
    value_struct = F.struct(*(name for name in columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(value_struct, "batch_id").alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(columns)


def _with_batch_id_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("batch_id", "long")
