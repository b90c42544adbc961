"""Holdout split queries and cold-start handling for unseen users and movies.

`shares` and `seeds` each have one value for the validation split and one for the test split.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.catalogue import BASE_YEAR
from reelscore.operators.cold_start import flag_new_keys, filter_known_keys
from reelscore.operators.features import enrich_with_movies, with_features
from reelscore.operators.splits import (
    TEST_SEED,
    TEST_SHARE,
    VALIDATION_SEED,
    VALIDATION_SHARE,
    split_holdout,
    label_random_rows,
)
from reelscore.operators.summary import count_users_and_movies
from reelscore.operators.totals import filter_rated
from reelscore.plans.study import SEEDS, SHARES, split_for_study
from reelscore.queries import sql_parts as sql
from reelscore.sources.scratch import scratch_scope
from reelscore.sources.store import TableStore
from reelscore.sources.tables import read_table, read_tables


def _union_splits(tables: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (df.withColumn("split", F.lit(name)) for name, df in tables.items())
    return reduce(DataFrame.unionByName, labeled_dfs)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = VALIDATION_SHARE,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Flag a reproducible random fraction of each rating stratum as holdout rows."""
    return label_random_rows(read_table(spark, data_dir, "ratings"), share, seed)


STRATIFIED_SPLIT_SQL = f"""
WITH {sql.RATED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) - 1 AS nth FROM rated),
{sql.holdout_cte("tenth", "numbered", 10, 1, "user_id, movie_id, rating, ts, nth")}
SELECT * EXCLUDE (is_known, nth) FROM tenth
"""


def validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = VALIDATION_SHARE,
    seed: int = VALIDATION_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write the dev and validation sets. Cold-start holdout rows go to dev, flagged `returned`."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")

    def enrich_and_flag(df: DataFrame, returned: bool = False) -> DataFrame:
        return enrich_with_movies(df, movies).withColumn("returned", F.lit(returned))

    with scratch_scope(spark):
        split = split_holdout(ratings, share, seed)
        tables = {
            "dev": enrich_and_flag(split.rest).union(
                enrich_and_flag(split.cold(), returned=True)
            ),
            "validation": enrich_and_flag(split.with_cold_returned().held),
        }
        published_df = _union_splits(TableStore(spark, output).publish_all(tables))
    return published_df.select(*ratings.columns, "title", "genres", "split", "returned")


VALIDATION_SPLIT_SQL = f"""
WITH {sql.BASE_CTE}, {sql.holdout_cte("tenth", "rated", 10, 1)}
SELECT user_id, movie_id, rating, ts, title, genres,
       if(is_held AND is_known, 'validation', 'dev') AS split, is_held AND NOT is_known AS returned
FROM tenth
"""


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = TEST_SHARE,
    seed: int = TEST_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write the train and test sets. Cold-start holdout rows cannot be scored and are dropped."""
    with scratch_scope(spark):
        split = split_holdout(read_table(spark, data_dir, "ratings"), share, seed)
        tables = {"train": split.rest, "test": split.scorable()}
        return _union_splits(TableStore(spark, output).publish_all(tables))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.RATED_CTE}, {sql.train_and_test_cte()}
SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test
"""


def modelling_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[float] = SHARES,
    seeds: Sequence[int] = SEEDS,
    base_year: int = BASE_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write dev, validation, train and test with all features, and return the last three."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    with scratch_scope(spark):
        tables = split_for_study(ratings, shares, seeds).publish(
            TableStore(spark, output), lambda df: with_features(df, movies, base_year)
        )
    return _union_splits(
        {name: tables[name] for name in ("train", "test", "validation")}
    )


MODELLING_TABLES_SQL = f"""
WITH {sql.BASE_CTE}, {sql.DEV_AND_VALIDATION_CTE}, {sql.train_and_test_cte("dev")}
SELECT user_id, movie_id, rating, ts, clean_title AS title, genres, release_year,
       2020 - release_year AS movie_age, rating_year, split
FROM (SELECT *, 'train' AS split FROM train
      UNION ALL SELECT *, 'test' FROM test
      UNION ALL SELECT *, 'validation' FROM validation)
"""


def split_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[float] = SHARES,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Return each split's row, user and movie counts and mean rating, to check its coverage."""
    ratings = read_table(spark, data_dir, "ratings").drop("ts")
    splits = split_for_study(ratings, shares, seeds).parts()
    return _union_splits(
        {name: count_users_and_movies(df) for name, df in splits.items()}
    )


SPLIT_SUMMARY_SQL = f"""
WITH {sql.RATED_CTE}, {sql.DEV_AND_VALIDATION_CTE}, {sql.train_and_test_cte("dev")}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating, split
FROM (SELECT *, 'dev' AS split FROM dev UNION ALL SELECT *, 'validation' FROM validation
      UNION ALL SELECT *, 'train' FROM train UNION ALL SELECT *, 'test' FROM test)
GROUP BY split
"""


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose user and movie both have a historical rating."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    return filter_known_keys(feed.drop("received_at"), filter_rated(ratings))


KEEP_KNOWN_KEYS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT * EXCLUDE (received_at) FROM rating_feed
WHERE user_id IN (SELECT user_id FROM rated) AND movie_id IN (SELECT movie_id FROM rated)
"""


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose user or movie has no historical rating."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    return flag_new_keys(feed.drop("received_at"), filter_rated(ratings)).filter(
        "new_user OR new_movie"
    )


COLD_START_ROWS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT * FROM (
    SELECT * EXCLUDE (received_at), user_id NOT IN (SELECT user_id FROM rated) AS new_user,
           movie_id NOT IN (SELECT movie_id FROM rated) AS new_movie
    FROM rating_feed)
WHERE new_user OR new_movie
"""
