"""Build the base table of ratings with titles and genres, and derive features from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.catalogue import (
    BASE_YEAR,
    clean_title,
    split_genres,
    movie_age,
    release_year,
)
from reelscore.functions.dates import utc_year
from reelscore.operators.lookup import lookup


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalogue to the ratings; its columns are null for unlisted movies."""
    return lookup(ratings, movies, "movie_id")


def with_release_year(df: DataFrame) -> DataFrame:
    """Add `release_year`, parsed from the raw `title`."""
    return df.withColumn("release_year", release_year(F.col("title")))


def with_title_features(df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Split the raw `title` into a clean `title` and `release_year`, and add `movie_age`."""
    title = clean_title(F.col("title"))
    age = movie_age(F.col("release_year"), base_year)
    return with_release_year(df).withColumns({"title": title, "movie_age": age})


def with_rating_year(df: DataFrame) -> DataFrame:
    """Add `rating_year`, the UTC year of `ts`."""
    return df.withColumn("rating_year", utc_year(F.col("ts")))


def with_features(
    df: DataFrame, movies: DataFrame | None = None, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add all features to the base table, or to raw ratings if `movies` is given.

    With `movies`, each title is parsed once before the join rather than once per rating.
    """
    if movies is None:
        return with_rating_year(with_title_features(df, base_year))
    return with_rating_year(
        enrich_with_movies(df, with_title_features(movies, base_year))
    )


def get_release_years(movies: DataFrame) -> DataFrame:
    """Return `(movie_id, release_year)` for each movie in the catalogue."""
    return with_release_year(movies).select("movie_id", "release_year")


def select_movie_attributes(
    movies: DataFrame, columns: Sequence[str]
) -> DataFrame | None:
    """Select `movie_id` plus `release_year` and/or `genres` as requested; None if neither is."""
    attributes = [name for name in ("release_year", "genres") if name in columns]
    return (
        with_release_year(movies).select("movie_id", *attributes)
        if attributes
        else None
    )


def clean_titles(movies: DataFrame) -> DataFrame:
    """Return `(movie_id, title)` with the release year stripped from each title."""
    return movies.select("movie_id", clean_title(F.col("title")).alias("title"))


def filter_released_since(df: DataFrame, first_year: int) -> DataFrame:
    """Keep rows whose `release_year` is non-null and at least `first_year`."""
    return df.filter(F.col("release_year") >= first_year)


def explode_by_genre(df: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre`. Null `genres` yields one row with a null genre."""
    return df.withColumn("genre", F.explode_outer(split_genres(F.col("genres")))).drop(
        "genres"
    )
