"""Structured Streaming jobs that read from the tables in the data directory.

Each job processes the available data and returns its output table. Rerunning with the same `output`
resumes from the checkpoint. With an `interval`, the job keeps running instead. Late data is never
dropped. With `keep_versions`, a run deletes a table version it wrote once that many newer versions
exist.
"""

from pyspark.sql import DataFrame, SparkSession

from reelscore.models.effects import (
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_KEYS,
    EffectModel,
    fit_effects,
)
from reelscore.operators.features import get_release_years
from reelscore.queries import sql_parts as sql
from reelscore.sources.lines import stream_text_lines
from reelscore.sources.store import TableStore
from reelscore.sources.tables import read_table, read_tables, stream_table
from reelscore.streaming import activity, serving
from reelscore.streaming.ingest import ingest_rating_lines
from reelscore.streaming.output import StreamOutput


def stream_ingest_rating_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming rating lines to a table, reading the text files in `folder` if given."""
    if folder:
        lines = stream_text_lines(spark, folder)
    else:
        lines = stream_table(spark, data_dir, "rating_lines")
    return ingest_rating_lines(
        lines, StreamOutput(TableStore(spark, output), interval)
    ).finish()


STREAM_INGEST_RATING_LINES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE} SELECT * EXCLUDE (status) FROM parsed_ratings WHERE status = 'ok'
"""


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest rating for each user and movie."""
    feed = stream_table(spark, data_dir, "rating_feed")
    sink = StreamOutput(TableStore(spark, output), interval)
    return activity.track_latest_ratings(feed, sink).finish()


STREAM_LATEST_RATINGS_SQL = f"""
WITH {sql.DEDUPLICATED_EVENTS_CTE}
SELECT user_id, movie_id, event_id, rating, ts, count(*) OVER pair AS n_events
FROM events_once WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    keep_versions: int = 0,
) -> DataFrame:
    """Maintain each movie's rating count, mean rating and regularised effect over the feed."""
    feed = stream_table(spark, data_dir, "rating_feed")
    sink = StreamOutput(TableStore(spark, output, keep_versions), interval)
    return activity.track_movie_effects(feed, sink).finish()


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {sql.DEDUPLICATED_EVENTS_CTE}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM events_once)) / (count(*) + 5) AS movie_effect
FROM events_once GROUP BY movie_id
"""


def stream_daily_genre_means(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    keep_versions: int = 0,
) -> DataFrame:
    """Maintain the rating count and mean rating per day and genre."""
    feed = stream_table(spark, data_dir, "rating_feed")
    movies, feed_snapshot = read_tables(spark, data_dir, "movies", "rating_feed")
    sink = StreamOutput(TableStore(spark, output, keep_versions), interval)
    return activity.track_daily_genre_means(feed, movies, sink, feed_snapshot).finish()


STREAM_DAILY_GENRE_MEANS_SQL = f"""
WITH {sql.DEDUPLICATED_EVENTS_CTE}
SELECT rating_date, genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT {sql.UTC_DATE} AS rating_date, {sql.UNNEST_GENRES} AS genre, rating
      FROM events_once LEFT JOIN movies USING (movie_id) WHERE ts IS NOT NULL)
GROUP BY rating_date, genre
"""


def stream_weekly_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    keep_versions: int = 0,
) -> DataFrame:
    """Maintain each week's top ten movies by rating count, excluding stale events."""
    feed = stream_table(spark, data_dir, "rating_feed")
    sink = StreamOutput(TableStore(spark, output, keep_versions), interval)
    return activity.track_weekly_chart(feed, sink).finish()


STREAM_WEEKLY_TOP_MOVIES_SQL = f"""
WITH {sql.DEDUPLICATED_EVENTS_CTE}
SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY n DESC) AS INTEGER) AS place
FROM (SELECT CAST(date_trunc('week', {sql.UTC_DATE}) AS DATE) AS week_start, movie_id, count(*) AS n
      FROM events_once WHERE epoch_us(received_at) <= (ts + 7 * 86400) * 1000000 GROUP BY ALL)
QUALIFY place <= 10
"""


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score requests with the `model` saved under `output`, fitting one first if none exists."""
    sink = StreamOutput(TableStore(spark, output), interval)

    def fit_model() -> EffectModel:
        ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
        return fit_effects(
            ratings, MOVIE_USER_YEAR_KEYS, movie_attributes=get_release_years(movies)
        )

    model = EffectModel.load_or_fit(sink.store.section("model"), fit_model)
    requests = stream_table(spark, data_dir, "score_requests")
    requests_snapshot = read_table(spark, data_dir, "score_requests")
    return serving.serve_predictions(requests, model, sink, requests_snapshot).finish()


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {sql.BASE_CTE},
asked AS (SELECT * FROM score_requests LEFT JOIN catalogue USING (movie_id)),
{sql.effects("fit", "rated", "asked", MOVIE_USER_YEAR_KEYS)}
SELECT request_id, user_id, movie_id, list_sum([mu, e1, e2, e3]) AS prediction,
       e1 IS NULL OR e2 IS NULL AS is_cold
FROM fit
"""


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    keep_versions: int = 0,
) -> DataFrame:
    """Track the daily RMSE of the `model` saved under `output`, fitting one if none exists."""
    sink = StreamOutput(TableStore(spark, output, keep_versions), interval)
    model = EffectModel.load_or_fit(
        sink.store.section("model"),
        lambda: fit_effects(read_table(spark, data_dir, "ratings"), MOVIE_USER_KEYS),
    )
    feed = stream_table(spark, data_dir, "rating_feed")
    feed_snapshot = read_table(spark, data_dir, "rating_feed")
    return serving.track_daily_error(feed, model, sink, feed_snapshot).finish()


STREAM_DAILY_RMSE_SQL = f"""
WITH {sql.RATED_CTE}, {sql.DEDUPLICATED_EVENTS_CTE}, {sql.effects("fit", "rated", "events_once", MOVIE_USER_KEYS)}
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date,
       count(e1 + e2) AS n_scored, count(*) - count(e1 + e2) AS n_cold,
       {sql.rmse("mu + e1 + e2")} AS rmse,
       {sql.rmse("if(e1 + e2 IS NULL, NULL, mu)")} AS baseline_rmse
FROM fit GROUP BY ALL
"""


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each request to the ratings for the same user and movie in the following 24 hours."""
    requests = stream_table(spark, data_dir, "score_requests")
    feed = stream_table(spark, data_dir, "rating_feed")
    sink = StreamOutput(TableStore(spark, output), interval)
    return serving.match_outcomes(requests, feed, sink).finish()


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {sql.DEDUPLICATED_EVENTS_CTE}
SELECT request_id, event_id, user_id, movie_id, rating, e.ts - r.ts AS wait_seconds
FROM score_requests r JOIN events_once e USING (user_id, movie_id)
WHERE e.ts - r.ts BETWEEN 0 AND 86400
"""
