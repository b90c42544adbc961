"""Incremental updates of stored tables and models from new ratings and catalogue entries."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.models.effects import DEFAULT_PENALTY, MOVIE_USER_YEAR_KEYS, fit_effects
from reelscore.operators.events import rated_events
from reelscore.operators.features import get_release_years
from reelscore.operators.totals import filter_rated
from reelscore.plans.serving import EVALUATION_DAYS, promote_if_better
from reelscore.plans.upserts import (
    MovieCatalogue,
    CurrentRatings,
    IncrementalMovieEffects,
)
from reelscore.queries import sql_parts as sql
from reelscore.sources.store import TableStore
from reelscore.sources.tables import read_table, read_tables


def merge_rating_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of the current rating for each user and movie."""
    current_ratings = CurrentRatings(TableStore(spark, output))
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    current_ratings.apply(read_table(spark, data_dir, "rating_feed"))
    return current_ratings.read()


MERGE_RATING_FEED_SQL = """
SELECT user_id, movie_id, rating, ts, origin
FROM (SELECT *, 'history' AS origin FROM ratings
      UNION ALL BY NAME SELECT *, 'feed' AS origin FROM rating_feed)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, origin, event_id DESC, rating DESC
) = 1
"""


def merge_movie_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming movie lines into the stored catalogue and return each movie's outcome."""
    catalogue = MovieCatalogue(TableStore(spark, output))
    catalogue.start_from(read_table(spark, data_dir, "movies"))
    return catalogue.apply(read_table(spark, data_dir, "movie_lines"))


MERGE_MOVIE_LINES_SQL = f"""
WITH {sql.PARSED_MOVIES_CTE},
winners AS (
    SELECT * FROM parsed_movies WHERE movie_id IS NOT NULL AND title <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT movie_id, coalesce(w.title, m.title) AS title, coalesce(w.genres, m.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN w.movie_id IS NULL OR (w.title = m.title AND w.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM movies m FULL JOIN winners w USING (movie_id)
"""


def refresh_movie_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = DEFAULT_PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update stored movie effects from the feed. The result matches a full refit."""
    effects = IncrementalMovieEffects(TableStore(spark, output))
    effects.start_from(read_table(spark, data_dir, "ratings"))
    effects.apply(read_table(spark, data_dir, "rating_feed"))
    return effects.changes(penalty)


REFRESH_MOVIE_EFFECTS_SQL = f"""
WITH {sql.RATED_CTE}, {sql.DEDUPLICATED_EVENTS_CTE},
together AS (SELECT movie_id, rating FROM rated UNION ALL SELECT movie_id, rating FROM events_once),
{sql.effects("earlier", "rated", "rated", ["movie_id"])},
{sql.effects("later", "together", "together", ["movie_id"])}
SELECT movie_id, coalesce(earlier_1.n, 0) AS n_before, earlier_1.effect AS effect_before,
       later_1.n AS n_after, later_1.effect AS effect_after
FROM later_1 LEFT JOIN earlier_1 USING (movie_id)
"""


def fold_in_new_users(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit effects for the feed's new users, holding the historical mean and movie effects fixed."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    user_effects = fit_effects(ratings, ["movie_id"], penalty).next_effects(
        rated_events(feed), "user_id"
    )
    new_users = user_effects.join(
        filter_rated(ratings).select("user_id").distinct(), "user_id", "left_anti"
    )
    return new_users.withColumnRenamed("effect", "user_effect")


FOLD_IN_NEW_USERS_SQL = f"""
WITH {sql.RATED_CTE}, {sql.DEDUPLICATED_EVENTS_CTE}, {sql.effects("fit", "rated", "events_once", ["movie_id"])}
SELECT user_id, count(*) AS n, sum(rating - mu - coalesce(e1, 0)) / (count(*) + 5) AS user_effect
FROM fit WHERE user_id NOT IN (SELECT user_id FROM rated) GROUP BY user_id
"""


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = DEFAULT_PENALTY,
    trial_days: int = EVALUATION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Retrain with the feed and promote the model only if it lowers RMSE on the latest days."""
    ratings, feed, movies = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies"
    )
    store = TableStore(spark, output)
    return promote_if_better(
        ratings, feed, get_release_years(movies), store, penalty, trial_days
    )


def _model_evaluation_sql(model_name: str) -> str:
    return f"""SELECT '{model_name}' AS model, (SELECT count(*) FROM {model_name}_rows) AS n_fitted,
           count(*) AS n_trial, count(*) FILTER (e1 IS NULL OR e2 IS NULL) AS n_cold,
           {sql.rmse("mu + coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0)")} AS rmse
    FROM {model_name}_fit"""


RETRAIN_AND_PROMOTE_SQL = f"""
WITH {sql.BASE_CTE}, {sql.DEDUPLICATED_EVENTS_CTE},
dated AS (
    SELECT *, received_at > max(received_at) OVER () - INTERVAL 168 HOUR AS in_trial
    FROM events_once LEFT JOIN catalogue USING (movie_id)),
trial AS (SELECT * FROM dated WHERE in_trial),
current_rows AS (SELECT user_id, movie_id, rating, release_year FROM rated),
candidate_rows AS (
    FROM current_rows
    UNION ALL SELECT user_id, movie_id, rating, release_year FROM dated WHERE NOT in_trial),
{sql.effects("current_fit", "current_rows", "trial", MOVIE_USER_YEAR_KEYS)},
{sql.effects("candidate_fit", "candidate_rows", "trial", MOVIE_USER_YEAR_KEYS)}
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS FIRST, model DESC) = 1 AS is_live
FROM ({_model_evaluation_sql("current")} UNION ALL {_model_evaluation_sql("candidate")})
"""
