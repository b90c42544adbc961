"""Top-k queries, row numbers and running totals that never sort a large table in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.operators.lookup import is_broadcastable, lookup, measured
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import create_local_df

Order = Sequence[Column | str]
TIE_DECIMALS = 9


def round_for_ranking(score_col: str) -> Column:
    """Round a score for ranking, so that floating-point noise does not break true ties."""
    return F.round(score_col, TIE_DECIMALS)


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(df: DataFrame, group: str, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with their `position`.

    Spark limits every group to `k` rows per task before the shuffle, so large groups stay cheap.
    """
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_k_with_ties(
    df: DataFrame, value_col: str, k: int, group: str | None = None
) -> DataFrame:
    """Return each group's top `k` rows by `value_col`, including ties, with their rank as `place`.

    The number of ties is unbounded, so instead of using a rank window, each row is compared with
    its group's `k` largest values.
    """
    top_values = F.collect_list(value_col).alias("_leaders")
    if group is None:
        top_values_df = df.orderBy(F.desc(value_col)).limit(k).agg(top_values)
        with_top_values = df.withColumn("_leaders", top_values_df.scalar())
    else:
        top_values_df = (
            top_k_per_group(df, group, [F.desc(value_col)], k)
            .groupBy(group)
            .agg(top_values)
        )
        with_top_values = lookup(df, measured(top_values_df), group, null_safe=True)
    rank = 1 + F.size(F.filter("_leaders", lambda x: x > F.col(value_col)))
    ranked = with_top_values.filter(
        F.col(value_col) >= F.array_min("_leaders")
    ).withColumn("place", rank)
    return ranked.drop("_leaders")


def with_position(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based row number as a bigint `position` column."""
    return with_running_total(df, order, F.lit(1), "position")


def with_running_total(
    df: DataFrame, order: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer `weight`, up to and including each row.

    A large table is range-partitioned. Each partition computes its own cumulative sum, offset by
    the total of the preceding partitions.
    """
    df = measured(df)
    window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if is_broadcastable(df):
        return df.withColumn(output_col, F.sum(weight).over(window))

    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    )
    offset_rows = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets = create_local_df(
        df.sparkSession, offset_rows, "_range int, _offset bigint"
    )
    running_total = F.col("_offset") + F.sum(weight).over(window.partitionBy("_range"))
    return (
        lookup(partitioned, offsets, "_range")
        .withColumn(output_col, running_total)
        .drop("_range", "_offset")
    )
