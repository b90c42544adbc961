"""Row-level tables of ratings enriched with movie attributes and derived features."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.catalogue import BASE_YEAR
from reelscore.operators.features import (
    explode_by_genre,
    enrich_with_movies,
    with_features,
)
from reelscore.queries import sql_parts as sql
from reelscore.sources.tables import read_tables


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ratings to movies to add the title and genres."""
    return enrich_with_movies(*read_tables(spark, data_dir, "ratings", "movies"))


ENRICH_RATINGS_SQL = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"


def rating_features(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add the cleaned title, release year, movie age and rating year to each rating."""
    return with_features(*read_tables(spark, data_dir, "ratings", "movies"), base_year)


RATING_FEATURES_SQL = f"""
WITH {sql.BASE_CTE}
SELECT user_id, movie_id, rating, ts, clean_title AS title, genres, release_year,
       2020 - release_year AS movie_age, rating_year
FROM base
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per element of its movie's genre list."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return explode_by_genre(enrich_with_movies(ratings, movies.drop("title")))


EXPLODE_GENRES_SQL = f"""
SELECT user_id, movie_id, rating, ts, {sql.UNNEST_GENRES} AS genre
FROM ratings LEFT JOIN movies USING (movie_id)
"""
