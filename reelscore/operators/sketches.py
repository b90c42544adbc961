"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.selection import QUARTILES
from reelscore.operators.totals import aggregate_into_rows
from reelscore.session import get_shuffle_partitions

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles to within `rank_error`, as `(column_name, probability, n, estimate)`."""
    # Merging partial sketches can increase the error, so target a quarter of `rank_error`.
    accuracy = math.ceil(4 / rank_error)

    def approx_quantiles(name: str) -> Column:
        return F.percentile_approx(F.col(name).cast("double"), probabilities, accuracy)

    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(probability).alias("probability"),
            F.count(name).alias("n"),
            approx_quantiles(name)[index].alias("estimate"),
        )
        for name in columns
        for index, probability in enumerate(probabilities)
    ]
    return aggregate_into_rows(_limit_partitions(df), estimates)


def sketch_users_and_movies(ratings: DataFrame, period: Column) -> DataFrame:
    """Return `(period, n_rows, approx_users, approx_movies)` per period, plus an `all` row.

    The overall distinct counts come from merging the per-period sketches, avoiding a second pass.
    """
    by_period = _limit_partitions(ratings).groupBy(period.alias("period"))
    sketches = by_period.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        F.hll_sketch_agg("movie_id", HLL_PRECISION).alias("movies"),
    )
    with_overall = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    default_overall = ratings.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS n_rows"
    )
    return (
        with_overall.unionByName(default_overall, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users", True)).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("movies", True)).alias(
                "approx_movies"
            ),
        )
    )


def sketch_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return every key with more than `share` of the rows, and none with less than `share / 2`.

    The error in `approx_n` is at most `share / 4` times the row count.
    """
    # A frequent-items sketch with m counters overcounts by at most 3.5 / m of the rows.
    n_counters = math.ceil(16 / share)
    sketch = _limit_partitions(df).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"approx_top_k({key}, {math.ceil(2 / share)}, {n_counters})").alias(
            "leaders"
        ),
    )
    top_keys = sketch.select("n_rows", F.inline("leaders").alias(key, "approx_n"))
    return top_keys.filter(F.col("approx_n") >= 0.75 * share * F.col("n_rows")).drop(
        "n_rows"
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, since each task produces a sketch to merge."""
    spark = df.sparkSession
    return df.coalesce(
        2 * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )
