"""Reproducible holdout splits, stratified by rating with an exact sample size per stratum.

Rows are sampled in the order of a seeded hash of their user and movie, so a split depends on the
data and the seed, not on the partitioning. No full sort is needed: once each stratum's cutoff row
is found, every row is labelled by comparison with it, without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.cold_start import flag_new_keys, filter_known_keys
from reelscore.operators.selection import (
    QUARTILES,
    RankedKey,
    RankSelection,
    quantile_ranks,
    select_ranks_from_counts,
    select_ranks,
    select_ranks_by_group,
)
from reelscore.operators.totals import filter_rated
from reelscore.session import get_shuffle_partitions
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import ID_COLUMNS

# The study's two holdouts: validation is split from all ratings, then test from the remainder.
VALIDATION_SHARE = 0.1
VALIDATION_SEED = 1
TEST_SHARE = 0.2
TEST_SEED = 157

# Length in hex digits of the hash prefix stored with each row. Hashing is the most expensive step,
# so only the rows that share a prefix with their stratum's cutoff row are rehashed.
BUCKET_DIGITS = 3
MAX_JOINT_COUNT_ROWS = 128 * 16**BUCKET_DIGITS
DUPLICATES_PER_TASK = 100_000


@dataclass(frozen=True)
class Holdout:
    """Rated rows split into a holdout set (`held`) and the remainder (`rest`).

    A holdout row is a cold-start row if its user or movie is missing from `rest`, so a model
    fitted on `rest` cannot score it.
    """

    rest: DataFrame
    held: DataFrame

    def scorable(self) -> DataFrame:
        """Return the holdout rows, excluding cold-start rows."""
        return filter_known_keys(self.held, self.rest)

    def cold(self) -> DataFrame:
        """Return the cold-start rows of the holdout set."""
        return self._flagged.where("new_user OR new_movie").select(*self.held.columns)

    def with_cold_returned(self) -> "Holdout":
        """Return a new split with the cold-start rows moved from `held` to `rest`."""
        scorable_df = self._flagged.where("NOT (new_user OR new_movie)").select(
            *self.held.columns
        )
        return Holdout(self.rest.unionByName(self.cold()), scorable_df)

    @cached_property
    def _flagged(self) -> DataFrame:
        return materialize(flag_new_keys(self.held, self.rest))


def pair_hash(seed: int) -> Column:
    """Return the hex MD5 of `seed:user_id:movie_id`, which is reproducible outside Spark."""
    return F.md5(F.concat_ws(":", F.lit(seed), *ID_COLUMNS))


def assign_fold(seed: int, n_folds: int) -> Column:
    """Assign a fold from 0 to `n_folds - 1`, the same for all rows of a user-movie pair."""
    return (
        F.conv(F.substring(pair_hash(seed), 1, 8), 16, 10).cast("bigint") % n_folds
    ).cast("int")


def split_holdout(
    ratings: DataFrame, share: float, seed: int, tie_break: Sequence[str] = ()
) -> Holdout:
    """Split the ratings into a holdout set and the remainder using `label_holdout`."""
    labelled = label_holdout(ratings, share, seed, tie_break).drop("stratum")
    return Holdout(
        rest=labelled.where("NOT is_held").drop("is_held"),
        held=labelled.where("is_held").drop("is_held"),
    )


def split_dev_validation(
    ratings: DataFrame, share: float = VALIDATION_SHARE, seed: int = VALIDATION_SEED
) -> Holdout:
    """Split into dev and validation sets, moving cold-start rows back to dev."""
    return split_holdout(ratings, share, seed).with_cold_returned()


def split_train_test(ratings: DataFrame) -> Holdout:
    """Apply the standard train/test split. The scorable holdout rows form the test set."""
    return split_holdout(ratings, TEST_SHARE, TEST_SEED)


def label_holdout(
    ratings: DataFrame, share: float, seed: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add `stratum` and `is_held` to the rated rows, holding out `ceil(share * size)` per stratum.

    Strata are right-closed rating quartile ranges. Rows of a user-movie pair are sampled
    consecutively, ordered by rating, then `tie_break`, then the remaining columns, nulls first.
    """
    return _label_stratified(filter_rated(ratings), share, pair_hash(seed), tie_break)


def label_random_rows(ratings: DataFrame, share: float, seed: int) -> DataFrame:
    """Like `label_holdout`, but hash each row individually, including exact duplicates."""
    indexed = _add_duplicate_index(filter_rated(ratings))
    sample_hash = F.md5(F.concat_ws(":", F.lit(seed), *indexed.columns))
    return _label_stratified(indexed, share, sample_hash).drop("_copy")


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Number identical rows with a 0-based `_copy` index, spreading large groups across tasks."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    chunks = row_counts.withColumn(
        "_first", F.expr(f"explode(sequence(0, _n - 1, {DUPLICATES_PER_TASK}L))")
    )
    overflow_chunks = chunks.where("_first > 0").repartition(
        get_shuffle_partitions(df.sparkSession), "_first"
    )
    duplicate_index = F.expr(
        f"explode(sequence(_first, least(_first + {DUPLICATES_PER_TASK}, _n) - 1)) AS _copy"
    )
    return (
        chunks.where("_first = 0")
        .union(overflow_chunks)
        .select(*df.columns, duplicate_index)
    )


def _label_stratified(
    ratings: DataFrame, share: float, sample_hash: Column, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Hold out the first `share` of each stratum, ordered by the hex string `sample_hash`."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    # Use exact arithmetic: in floating point, 0.07 of 100 rows would round up to 8.
    exact_share = Fraction(str(share))

    bucket = F.conv(F.substring(sample_hash, 1, BUCKET_DIGITS), 16, 10).cast("int")
    df = materialize(ratings.withColumn("_bucket", bucket))
    breaks, bucket_counts = _breaks_and_bucket_counts(df)
    stratum = sum(((F.col("rating") > edge).cast("int") for edge in breaks), F.lit(0))
    df = df.withColumn("stratum", stratum)

    sort_cols = list(dict.fromkeys(["rating", *tie_break, *ratings.columns]))
    selections = select_ranks_by_group(
        df.withColumn("_draw", sample_hash),
        "stratum",
        ["_draw", *sort_cols],
        F.col("_bucket"),
        lambda size: [math.ceil(exact_share * size) - 1],
        bucket_counts,
    )
    cutoffs = {
        stratum: cutoff
        for stratum, selection in selections.items()
        for cutoff in selection.at_rank.values()
    }
    return _label_by_cutoffs(df, sample_hash, sort_cols, cutoffs).select(
        *ratings.columns, "stratum", "is_held"
    )


def _breaks_and_bucket_counts(df: DataFrame) -> tuple[list[float], list[tuple] | None]:
    """Return the distinct quartiles above the minimum rating, and `(stratum, bucket, n)` counts.

    For a discrete star scale, one small aggregation yields both. For high-cardinality ratings,
    the counts are None.
    """
    rank_selector = quantile_ranks((0, *QUARTILES))
    joint_counts = (
        df.groupBy("rating", "_bucket")
        .count()
        .limit(MAX_JOINT_COUNT_ROWS + 1)
        .toArrow()
    )
    if len(joint_counts) > MAX_JOINT_COUNT_ROWS:
        return _quartile_breaks(select_ranks(df, ["rating"], rank_selector)), None
    joint_counts = joint_counts.to_pandas()
    breaks = _quartile_breaks(
        select_ranks_from_counts(
            joint_counts.groupby("rating")["count"].sum().items(), rank_selector
        )
    )
    bucket_counts = joint_counts.groupby(
        [np.searchsorted(breaks, joint_counts.rating), "_bucket"]
    )["count"].sum()
    return breaks, [(*key, n) for key, n in bucket_counts.items()]


def _quartile_breaks(selection: RankSelection) -> list[float]:
    if not selection.size:
        return []
    return sorted(set(map(selection.quantile, QUARTILES)) - {selection.quantile(0)})


def _label_by_cutoffs(
    df: DataFrame,
    sample_hash: Column,
    sort_cols: list[str],
    cutoffs: dict[int, RankedKey],
) -> DataFrame:
    """Hold out each stratum's rows up to and including its cutoff `(sample_hash, *sort_cols)`."""
    if not cutoffs:
        return df.withColumn("is_held", F.lit(False))
    row_struct = F.struct(*sort_cols)
    cutoff_buckets = []
    cutoff_keys = []
    regenerated_dfs = []
    for stratum, cutoff in cutoffs.items():
        cutoff_hash, *values = cutoff.key
        cutoff_values = [
            F.lit(value).cast(df.schema[name].dataType).alias(name)
            for name, value in zip(sort_cols, values)
        ]
        cutoff_buckets += [F.lit(stratum), F.lit(int(cutoff_hash[:BUCKET_DIGITS], 16))]
        cutoff_keys += [F.lit(stratum), F.struct(F.lit(cutoff_hash), *cutoff_values)]
        if cutoff.index + 1 < cutoff.copies:
            # The cutoff falls among exact duplicates, which no comparison can distinguish. Drop
            # them and regenerate them from a range, which spreads any number of them across tasks.
            df = df.where(row_struct != F.struct(*cutoff_values))
            duplicates = _partitioned_range(df.sparkSession, cutoff.copies)
            labels = F.lit(stratum).alias("stratum"), (
                duplicates.id <= cutoff.index
            ).alias("is_held")
            regenerated_dfs.append(duplicates.select(*cutoff_values, *labels))

    bucket = F.col("_bucket")
    cutoff_bucket = F.create_map(*cutoff_buckets)[F.col("stratum")]
    is_within_cutoff = (
        F.struct(sample_hash, *sort_cols)
        <= F.create_map(*cutoff_keys)[F.col("stratum")]
    )
    is_held = F.when(bucket == cutoff_bucket, is_within_cutoff).otherwise(
        bucket < cutoff_bucket
    )
    labelled = df.withColumn("is_held", is_held).drop("_bucket")
    if regenerated_dfs:
        # Materialize, or constant folding of the literal ids turns later joins into nested loops.
        labelled = labelled.unionByName(
            materialize(reduce(DataFrame.union, regenerated_dfs))
        )
    return labelled


def _partitioned_range(spark: SparkSession, n: int) -> DataFrame:
    n_partitions = min(
        math.ceil(n / DUPLICATES_PER_TASK), get_shuffle_partitions(spark)
    )
    return spark.range(n, numPartitions=n_partitions)
