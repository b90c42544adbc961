"""Sketch-based approximations for when exact aggregations are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.dates import utc_year
from reelscore.operators.sketches import (
    sketch_heavy_hitters,
    sketch_quantiles,
    sketch_users_and_movies,
)
from reelscore.sources.tables import RATING_COLUMNS, read_table


def approx_column_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of the four `ratings` columns in a single pass."""
    ratings = read_table(spark, data_dir, "ratings")
    return sketch_quantiles(ratings, RATING_COLUMNS, rank_error=rank_error)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts, per rating year and overall."""
    period = F.coalesce(utc_year(F.col("ts")).cast("string"), F.lit("unknown"))
    return sketch_users_and_movies(read_table(spark, data_dir, "ratings"), period)


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters (movies with over `share` of all rows) without counting every movie."""
    return sketch_heavy_hitters(
        read_table(spark, data_dir, "ratings"), "movie_id", share
    )
