"""Skew-aware joins from a large table to a lookup table with one or a few rows per key.

A single popular movie or very active user can account for a large share of all ratings, and a
plain shuffle join would send all of those rows to one task.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.session import get_shuffle_partitions
from reelscore.sources.scratch import cached, materialize

PROFILE_FRACTION = 0.01
# Target partition size when rows are shuffled for aggregation by key.
ROWS_PER_TASK = 1_000_000
# A hash table cannot spill, so a shuffled hash join needs a build side this small per partition and
# this many times smaller than the probe side, since Spark coalesces partitions by their joint size.
HASHED_BYTES_PER_PARTITION = 8 * 1024**2
HASHED_SIZE_RATIO = 4
QUANTILE_ERROR = 0.001
BYTE_UNITS = ("", "k", "m", "g", "t", "p")

# Iterative fits join the same DataFrame many times, and should sample it only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def is_broadcastable(table: DataFrame) -> bool:
    """Whether the optimizer sizes the table within `spark.sql.autoBroadcastJoinThreshold`.

    Spark has no public call for that size. Where it cannot be had, the table counts as large.
    """
    return _estimated_bytes(table) <= _broadcast_threshold(table.sparkSession)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** BYTE_UNITS.index(unit)


def _estimated_bytes(table: DataFrame) -> float:
    try:
        return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        return math.inf


def measured(table: DataFrame) -> DataFrame:
    """Materialize the table to get accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate from the size of its input, so the actual size may be far smaller.
    """
    return table if is_broadcastable(table) else materialize(table)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a broadcastable table to one partition, so aggregating it needs no shuffle."""
    return table.coalesce(1) if is_broadcastable(table) else table


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each key that would fill over half an average shuffle partition.

    This keeps the number of hot keys below twice the number of partitions.
    """
    hashes_by_keys = _hot_key_cache.setdefault(rows, {})
    if tuple(keys) not in hashes_by_keys:
        sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(
            PROFILE_FRACTION, seed=0
        )
        counts = sample.groupBy("hash").agg(F.count("*").alias("n"))
        avg_partition_size = counts.agg(
            F.sum("n") / get_shuffle_partitions(rows.sparkSession)
        ).scalar()
        hot_keys = counts.filter(
            F.col("n") > F.greatest(avg_partition_size / 2, F.lit(1))
        )
        hashes_by_keys[tuple(keys)] = sorted(
            key_hash for key_hash, _ in hot_keys.collect()
        )
    return hashes_by_keys[tuple(keys)]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    profile: DataFrame | None = None,
    unsorted: bool = False,
) -> DataFrame:
    """Join `table` to `rows`: `how` is `left`, `inner`, `left_semi` or `left_anti`.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, with
    hot keys salted across all partitions and the table's rows for those keys replicated. The
    result is the same either way.

    Hot keys are detected in a sample of `profile`, which defaults to `rows`. Pass a DataFrame with
    a similar key distribution when `rows` is expensive to compute or is a stream, which cannot be
    sampled. With `null_safe`, null keys match each other. With `unsorted`, a shuffled hash join is
    used where it is safe, so that no task buffers or spills rows for a sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(table):
        return _join(rows, F.broadcast(table), keys, how, null_safe)

    profile = rows if profile is None else profile
    if unsorted and not profile.isStreaming and _can_use_hash_join(table, profile):
        table = table.hint("shuffle_hash")
    hot_hashes = [] if profile.isStreaming else find_hot_key_hashes(profile, keys)
    if not hot_hashes:
        return _join(rows, table, keys, how, null_safe)

    max_salt = F.when(
        _is_hot(keys, hot_hashes), get_shuffle_partitions(rows.sparkSession) - 1
    ).otherwise(0)
    # Align the key types, since equal values of different numeric types hash differently.
    table = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return _join(
        _add_salt(rows, keys, hot_hashes), replicated, [*keys, "_salt"], how, null_safe
    ).drop("_salt")


def lookup_with_partial_broadcast(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count: str,
    *,
    null_safe: bool = False,
    profile: DataFrame | None = None,
    unsorted: bool = False,
) -> DataFrame:
    """Run a left `lookup` against a table whose `count` column holds each key's frequency.

    If the table is too large to broadcast, the most frequent keys that fit within the threshold
    are broadcast and only the remaining rows are shuffled. `rows` is then scanned twice, so it
    should be cheap to compute and must be deterministic.
    """
    profile = rows if profile is None else profile
    options = {"null_safe": null_safe, "profile": profile, "unsorted": unsorted}
    is_frequent = None if rows.isStreaming else _frequent_key_filter(table, count)
    if is_frequent is None:
        return lookup(rows, table, key, **options)
    frequent_df = F.broadcast(table.filter(is_frequent))
    matched_df, unmatched_df = (
        _join(rows, frequent_df, [key], how, null_safe)
        for how in ("inner", "left_anti")
    )
    return matched_df.unionByName(
        lookup(unmatched_df, table.filter(~is_frequent), key, **options)
    )


def _frequent_key_filter(table: DataFrame, count: str) -> Column | None:
    """Build a filter for the top keys that fit in a broadcast; None if all or almost none fit."""
    if is_broadcastable(table):
        return None
    broadcast_fraction = (
        _broadcast_threshold(table.sparkSession) / _estimated_bytes(table)
        - QUANTILE_ERROR
    )
    if broadcast_fraction <= 0:
        return None
    counts = table.select(F.zeroifnull(count).alias("n"))
    cutoffs = counts.approxQuantile("n", [1 - broadcast_fraction], QUANTILE_ERROR)
    # Exclude keys tied at the cutoff, since their number is unbounded.
    return F.zeroifnull(count) > cutoffs[0] if cutoffs else None


def _can_use_hash_join(table: DataFrame, rows: DataFrame) -> bool:
    table_bytes = _estimated_bytes(table)
    n_partitions = get_shuffle_partitions(table.sparkSession)
    is_small = table_bytes <= HASHED_BYTES_PER_PARTITION * n_partitions
    return is_small and table_bytes * HASHED_SIZE_RATIO <= _estimated_bytes(rows)


def colocate(
    rows: DataFrame, key: str, profile: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Repartition by `key`, salting the keys that are hot in `profile` across partitions.

    If an approximate row count is given as `n_rows`, the number of partitions scales with it.
    """
    hot_hashes = find_hot_key_hashes(profile, [key])
    return _repartition_by_key(rows, key, hot_hashes, n_rows).drop("_lane")


@dataclass(frozen=True)
class ColocatedRows:
    """`rows` partitioned by `key`, with the keys whose hash is in `hot` salted across partitions."""

    rows: DataFrame
    key: str
    hot: list[int]

    def attach(
        self, rows: DataFrame, source: DataFrame, aggregate: Column, how: str
    ) -> DataFrame:
        """Aggregate `source` by key and join it to `rows`, without a shuffle or materialization.

        Both must be derived from `self.rows` by adding columns or filtering rows. Only the few hot
        keys are aggregated across partitions and broadcast.
        """
        if not self.hot:
            return rows.join(
                source.groupBy(self.key).agg(aggregate).hint("merge"), self.key, how
            )
        is_hot = _is_hot([self.key], self.hot)
        keys = [self.key, "_lane"]
        non_hot_agg = source.filter(~is_hot).groupBy(*keys).agg(aggregate).hint("merge")
        hot_agg = F.broadcast(source.filter(is_hot).groupBy(self.key).agg(aggregate))
        joined = rows.filter(~is_hot).join(non_hot_agg, keys, how)
        return joined.unionByName(rows.filter(is_hot).join(hot_agg, self.key, how))


@contextmanager
def colocated(
    rows: DataFrame, key: str, profile: DataFrame, n_rows: int
) -> Iterator[ColocatedRows]:
    """Repartition as `colocate` does, and cache the result for reuse within the `with` block."""
    hot_hashes = find_hot_key_hashes(profile, [key])
    with cached(_repartition_by_key(rows, key, hot_hashes, n_rows)) as cached_df:
        yield ColocatedRows(cached_df, key, hot_hashes)


def _repartition_by_key(
    rows: DataFrame, key: str, hot_hashes: list[int], n_rows: int | None
) -> DataFrame:
    """Repartition by `key` and, if any key is hot, by a salt column named `_lane`."""
    keys = [key]
    if hot_hashes:
        rows = _add_salt(rows, keys, hot_hashes).withColumnRenamed("_salt", "_lane")
        keys = [key, "_lane"]
    if n_rows is None:
        return rows.repartition(*keys)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)


def _is_hot(keys: Sequence[str], hot_hashes: list[int]) -> Column:
    return F.xxhash64(*keys).isin(hot_hashes)


def _add_salt(rows: DataFrame, keys: Sequence[str], hot_hashes: list[int]) -> DataFrame:
    """Add a `_salt` column, which is 0 unless the row's key is hot.

    Salting by input partition also spreads identical rows and, unlike a random or positional
    salt, stays deterministic when a lost task is recomputed.
    """
    salt = F.spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        "_salt", F.when(_is_hot(keys, hot_hashes), salt).otherwise(0)
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    """Equi-join on `keys`, keeping the columns of `rows` first and in their original order."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
