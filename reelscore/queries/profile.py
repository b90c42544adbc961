"""Summary statistics and rankings of the rating history."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.catalogue import BASE_YEAR
from reelscore.operators import profile
from reelscore.operators.audit import audit_ratings
from reelscore.operators.features import (
    clean_titles,
    enrich_with_movies,
    get_release_years,
)
from reelscore.operators.ranking import top_k_with_ties
from reelscore.operators.splits import (
    VALIDATION_SEED,
    VALIDATION_SHARE,
    split_dev_validation,
)
from reelscore.operators.summary import (
    count_nulls,
    count_users_and_movies,
    describe_shape,
    summarize_columns,
)
from reelscore.operators.totals import mean_rating, movie_totals, rating_totals
from reelscore.plans.exploration import explore
from reelscore.queries import sql_parts as sql
from reelscore.sources.scratch import materialize
from reelscore.sources.store import TableStore
from reelscore.sources.tables import read_table, read_tables


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings with their titles and genres."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    head_df = profile.preview(ratings)
    return head_df.join(movies, "movie_id", "left").select(
        *head_df.columns, "title", "genres"
    )


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rating NULLS FIRST, ts NULLS FIRST)
            AS INTEGER) AS position, *
FROM ratings LEFT JOIN movies USING (movie_id) QUALIFY position <= 6
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base table's schema and row count."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    base_schema = ratings.unionByName(movies, allowMissingColumns=True).schema
    return describe_shape(ratings, base_schema)


TABLE_SHAPE_SQL = """
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
       unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
       (SELECT count(*) FROM ratings LEFT JOIN movies USING (movie_id)) AS n_rows
"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each column of the base table, with exact quartiles for numeric columns."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    text_stats = count_nulls(
        movie_totals(ratings, movies).select("title", "genres", "n_rows"), "n_rows"
    )
    return summarize_columns(ratings).unionByName(text_stats, allowMissingColumns=True)


COLUMN_SUMMARY_SQL = """
WITH cells AS (
    SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
           unnest([false, false, rating IS NULL, ts IS NULL, title IS NULL, genres IS NULL])
               AS is_null,
           unnest(CAST([user_id, movie_id, rating, ts] AS DOUBLE[])) AS x
    FROM ratings LEFT JOIN movies USING (movie_id))
SELECT column_name, count(*) AS n, count(*) FILTER (is_null) AS n_null, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY column_name
"""


def distinct_counts_and_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, exact distinct user and movie counts, and the mean rating."""
    return count_users_and_movies(read_table(spark, data_dir, "ratings"))


DISTINCT_COUNTS_AND_MEAN_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ratings
"""


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and release year for each movie."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    totals = movie_totals(ratings, get_release_years(movies))
    return totals.selectExpr("movie_id", "n_rows AS n", "release_year")


RATINGS_PER_MOVIE_SQL = f"""
WITH {sql.BASE_CTE} SELECT movie_id, count(*) AS n, release_year FROM base GROUP BY ALL
"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean rating for each user."""
    totals = rating_totals(read_table(spark, data_dir, "ratings"), "user_id")
    return totals.select("user_id", totals.n_rows.alias("n"), mean_rating())


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings GROUP BY user_id
"""


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movies in the rating history with their cleaned titles."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return (
        ratings.select("movie_id")
        .distinct()
        .join(clean_titles(movies), "movie_id", "left")
    )


DISTINCT_TITLES_SQL = (
    f"WITH {sql.BASE_CTE} SELECT DISTINCT movie_id, clean_title AS title FROM base"
)


def top_movies_with_ties(
    spark: SparkSession, data_dir: str, *, k: int = profile.TOP_MOVIES
) -> DataFrame:
    """Return the `k` most rated movies, including any ties at the cutoff."""
    counts = read_table(spark, data_dir, "ratings").groupBy("movie_id").count()
    return top_k_with_ties(counts.toDF("movie_id", "n"), "n", k)


TOP_MOVIES_WITH_TIES_SQL = """
SELECT movie_id, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS place
FROM ratings GROUP BY movie_id QUALIFY place <= 10
"""


def most_rated_titles(
    spark: SparkSession, data_dir: str, *, k: int = profile.TOP_MOVIES
) -> DataFrame:
    """Rank the titles of the most rated movies."""
    return profile.get_top_titles(
        movie_totals(*read_tables(spark, data_dir, "ratings", "movies")), k
    )


MOST_RATED_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(n) DESC, title NULLS LAST) AS INTEGER) AS position,
       title, CAST(sum(n) AS BIGINT) AS n_reviews
FROM ({TOP_MOVIES_WITH_TIES_SQL}) LEFT JOIN movies USING (movie_id) GROUP BY title
"""


def movie_rating_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = profile.FIRST_RATE_YEAR,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute ratings per year since release and the mean rating for each recent movie."""
    totals = movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    return profile.rating_rates(totals, first_year, base_year)


MOVIE_RATING_RATE_SQL = f"""
WITH {sql.BASE_CTE}
SELECT movie_id, count(*) AS n, 2020 - release_year AS movie_age, clean_title AS title,
       avg(rating) AS mean_rating, count(*) / nullif(2020 - release_year, 0) AS rate
FROM rated WHERE release_year >= 1990 GROUP BY movie_id, release_year, clean_title
"""


def mean_by_release_year_and_age(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute the mean rating by release year and movie age."""
    totals = movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    return profile.release_year_means(totals, base_year)


MEAN_BY_RELEASE_YEAR_AND_AGE_SQL = f"""
WITH {sql.BASE_CTE}
SELECT release_year, 2020 - release_year AS movie_age, count(*) AS n, avg(rating) AS mean_rating
FROM rated GROUP BY release_year
"""


def mean_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by rating year."""
    return profile.rating_year_means(read_table(spark, data_dir, "ratings"))


MEAN_BY_RATING_YEAR_SQL = f"""
WITH {sql.RATED_CTE}
SELECT {sql.UTC_YEAR} AS rating_year, count(*) AS n, avg(rating) AS mean_rating
FROM rated GROUP BY ALL
"""


def genres_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating in ascending order."""
    return profile.genre_means(
        movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))
    )


GENRES_BY_MEAN_SQL = f"""
WITH {sql.BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(avg(rating), 9), genre NULLS LAST) AS INTEGER)
           AS position,
       genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT rating, {sql.UNNEST_GENRES} AS genre FROM rated) GROUP BY genre
"""


def rating_quality_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a data quality audit of nulls, duplicates, invalid ratings and unmatched movies."""
    audit = audit_ratings(*read_tables(spark, data_dir, "ratings", "movies"))
    return TableStore(spark, output).publish("audit", audit)


RATING_QUALITY_AUDIT_SQL = f"""
WITH {sql.BASE_CTE},
counts AS (
    SELECT count(*) AS n,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2))
               AS off_scale,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
           count(*) FILTER (movie_id IN (SELECT movie_id FROM movies) AND release_year IS NULL)
               AS no_release_year,
           count(*) FILTER (rating_year < release_year) AS rated_before_release
    FROM base)
SELECT check_name, n_rows, n_rows / nullif(n, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME check_name VALUE n_rows)
"""


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = VALIDATION_SHARE,
    seed: int = VALIDATION_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write all exploratory report tables from the dev split, to avoid leaking validation data."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    dev = split_dev_validation(ratings, share, seed).rest
    return explore(
        materialize(enrich_with_movies(dev, movies)), TableStore(spark, output)
    )


EXPLORATION_REPORT_SQL = f"""
WITH {sql.BASE_CTE}, {sql.DEV_AND_VALIDATION_CTE}
SELECT section, label, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT 'all' AS section, 'all' AS label, rating FROM dev
      UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR), rating FROM dev
      UNION ALL SELECT 'movie_age', CAST(2020 - release_year AS VARCHAR), rating FROM dev
      UNION ALL SELECT 'rating_year', CAST(rating_year AS VARCHAR), rating FROM dev
      UNION ALL SELECT 'genre', {sql.UNNEST_GENRES}, rating FROM dev)
GROUP BY section, label
"""
