"""Chart data for the report: histograms, box plots and trend curves."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.models.diagnostics import EFFECT_BINS, bin_effects
from reelscore.models.effects import MOVIE_USER_YEAR_KEYS, fit_effects
from reelscore.operators import profile
from reelscore.operators.features import get_release_years
from reelscore.operators.totals import movie_totals, rating_totals
from reelscore.queries import sql_parts as sql
from reelscore.sources.tables import read_table, read_tables


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin movies by row count on a log scale."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.log_count_histogram(rating_totals(ratings, "movie_id"))


MOVIE_POPULARITY_HISTOGRAM_SQL = sql.histogram(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY movie_id",
    "(high - low) / 29",
    "pow(10, {})",
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users by row count on a log scale."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.log_count_histogram(rating_totals(ratings, "user_id"))


USER_ACTIVITY_HISTOGRAM_SQL = sql.histogram(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY user_id",
    "(high - low) / 29",
    "pow(10, {})",
)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ratings by value."""
    return profile.rating_value_histogram(read_table(spark, data_dir, "ratings"))


RATING_HISTOGRAM_SQL = sql.histogram(
    "SELECT rating AS x FROM ratings WHERE rating IS NOT NULL",
    "0.25",
    bin_type="BIGINT",
)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users by mean rating."""
    return profile.mean_rating_histogram(
        rating_totals(read_table(spark, data_dir, "ratings"), "user_id")
    )


USER_MEAN_HISTOGRAM_SQL = sql.histogram(
    "SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY user_id",
    "(high - low) / 29",
)


def effect_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = EFFECT_BINS
) -> DataFrame:
    """Bin the unpenalised movie, user and year effects, with separate bin edges for each."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return bin_effects(
        fit_effects(ratings, MOVIE_USER_YEAR_KEYS, 0.0, get_release_years(movies)), bins
    )


EFFECT_HISTOGRAMS_SQL = f"""
WITH {sql.BASE_CTE}, {sql.effects("fit", "rated", "rated", MOVIE_USER_YEAR_KEYS, "[0]")}
{sql.effect_histograms("fit")}
"""


def popularity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-movie rating counts by release year."""
    totals = movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    return profile.popularity_box_stats(totals)


POPULARITY_BOXPLOT_SQL = f"""
WITH {sql.BASE_CTE},
boxed AS (
    SELECT *, quantile_cont(n, 0.25) OVER by_year AS q1,
           quantile_cont(n, 0.5) OVER by_year AS median,
           quantile_cont(n, 0.75) OVER by_year AS q3,
           n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT release_year, count(*) AS n FROM base GROUP BY movie_id, release_year)
    WINDOW by_year AS (PARTITION BY release_year))
SELECT release_year, count(*) AS n_movies, min(n) FILTER (inside) AS whisker_low, q1, median, q3,
       max(n) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed GROUP BY ALL
"""


def release_year_and_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean rating by release year and, equivalently, movie age."""
    totals = movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    return profile.release_year_curve(profile.release_year_means(totals))


def rating_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean rating by rating year."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.rating_year_curve(profile.rating_year_means(ratings))


def rating_rate_trend(
    spark: SparkSession, data_dir: str, *, first_year: int = profile.FIRST_RATE_YEAR
) -> DataFrame:
    """Fit a smoothed trend of mean rating against ratings per year for recent movies."""
    totals = movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    return profile.rating_rate_curve(profile.rating_rates(totals, first_year))
