"""Counts and sums of ratings.

Totals are additive, so aggregates by a movie attribute (year, age or genre) are rolled up from one
row per movie rather than computed from every rating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.lookup import coalesce_if_small


def filter_rated(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating."""
    return df.filter(F.col("rating").isNotNull())


def rating_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count `n_rows`, non-null rating count `n` and rating sum `total` per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n"),
        F.sum("rating").alias("total"),
    )


def movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's totals with its catalogue columns, which are null for unlisted movies."""
    return rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")


def mean_rating() -> Column:
    """Return the `mean_rating` expression `total / n`, which is null if there are no ratings."""
    return F.try_divide("total", "n").alias("mean_rating")


def rollup_means(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to `n` and `mean_rating` per coarser key, dropping keys with no ratings."""
    rolled_up = totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return rolled_up.filter("n > 0").select("*", mean_rating()).drop("total")


def overall_mean(totals: DataFrame) -> tuple[int, float | None]:
    """Return the overall rating count and mean from `totals`."""
    n, total = coalesce_if_small(totals).agg(F.sum("n"), F.sum("total")).first()
    return (n, total / n) if n else (0, None)


def aggregate_into_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute same-schema structs of aggregates in one pass, and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("results")).select(F.inline("results"))
