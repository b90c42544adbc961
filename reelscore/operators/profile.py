"""Build the tables for the exploratory report.

Most functions take `totals`: one row per movie with its rating totals, raw `title` and `genres`,
as returned by `reelscore.operators.totals.movie_totals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.catalogue import BASE_YEAR, movie_age
from reelscore.operators.distributions import box_statistics, histogram
from reelscore.operators.features import (
    explode_by_genre,
    filter_released_since,
    with_rating_year,
    with_release_year,
    with_title_features,
)
from reelscore.operators.ranking import (
    round_for_ranking,
    top_k,
    top_k_with_ties,
    with_position,
)
from reelscore.operators.totals import (
    mean_rating,
    rollup_means,
    filter_rated,
    rating_totals,
)
from reelscore.operators.trends import BAND, local_trend, spline_trend
from reelscore.sources.tables import RATING_COLUMNS

# Default sizes and cutoffs for the report.
PREVIEW_ROWS = 6
TOP_MOVIES = 10
RATING_BIN_WIDTH = 0.25
FIRST_RATE_YEAR = 1990


def preview(ratings: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows ordered by user, movie, rating, timestamp and any remaining columns."""
    return top_k(
        ratings, list(dict.fromkeys([*RATING_COLUMNS, *ratings.columns])), n_rows
    )


def get_top_titles(totals: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """Return the `k` most rated movies, including ties, then merge those with the same title."""
    top_movies = top_k_with_ties(totals, "n_rows", k)
    titles = top_movies.groupBy("title").agg(F.sum("n_rows").alias("n_reviews"))
    ranked = with_position(titles, [F.desc("n_reviews"), F.asc_nulls_last("title")])
    return ranked.select(F.col("position").cast("int"), "title", "n_reviews")


def rating_rates(
    totals: DataFrame, first_year: int = FIRST_RATE_YEAR, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return each recent movie's mean rating and ratings per year of age (null at age 0)."""
    recent_movies = filter_released_since(
        with_title_features(totals.filter("n > 0"), base_year), first_year
    )
    rate = F.try_divide("n", "movie_age").alias("rate")
    return recent_movies.select(
        "movie_id", "n", "movie_age", "title", mean_rating(), rate
    )


def release_year_means(totals: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the rating count and mean per release year and corresponding movie age."""
    return rollup_means(
        with_title_features(totals, base_year), "release_year", "movie_age"
    )


def rating_year_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean per rating year."""
    totals = rating_totals(with_rating_year(filter_rated(ratings)), "rating_year")
    return totals.select("rating_year", "n", mean_rating())


def genre_means(totals: DataFrame) -> DataFrame:
    """Rank genres by ascending mean rating. A rating counts fully for each of its genres."""
    means = rollup_means(explode_by_genre(totals), "genre")
    ranked = with_position(
        means, [round_for_ranking("mean_rating"), F.asc_nulls_last("genre")]
    )
    return ranked.select(F.col("position").cast("int"), *means.columns)


def log_count_histogram(totals: DataFrame) -> DataFrame:
    """Return a 30-bin log-scale histogram of row counts per movie or user."""
    return histogram(totals, F.col("n_rows"), log_scale=True)


def mean_rating_histogram(totals: DataFrame) -> DataFrame:
    """Return a 30-bin histogram of mean ratings per movie or user."""
    return histogram(totals, mean_rating())


def rating_value_histogram(ratings: DataFrame, bin_type: str = "bigint") -> DataFrame:
    """Return a histogram of rating values in quarter-star bins."""
    return histogram(
        ratings, F.col("rating"), width=RATING_BIN_WIDTH, bin_type=bin_type
    )


def popularity_box_stats(totals: DataFrame) -> DataFrame:
    """Return box plot statistics of the row count per movie, for each release year."""
    box_stats = box_statistics(with_release_year(totals), "release_year", "n_rows")
    return box_stats.withColumnRenamed("size", "n_movies")


def release_year_curve(means: DataFrame) -> DataFrame:
    """Smooth `release_year_means`. The curve over movie age is the same with the x-axis reversed."""
    curve = local_trend(means, "release_year", "mean_rating")
    age = movie_age(F.col("release_year")).alias("movie_age")
    return curve.select("grid_index", "release_year", age, "fit", "se")


def rating_year_curve(means: DataFrame) -> DataFrame:
    """Smooth `rating_year_means`."""
    return local_trend(means, "rating_year", "mean_rating").drop(*BAND)


def rating_rate_curve(rates: DataFrame) -> DataFrame:
    """Fit a spline of mean rating against `rate` from `rating_rates`, with one point per movie."""
    return spline_trend(rates, "rate", "mean_rating").drop(*BAND)
