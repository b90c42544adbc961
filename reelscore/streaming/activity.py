"""Streaming aggregations over the rating event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.dates import utc_date, utc_week_start
from reelscore.models.effects import DEFAULT_PENALTY, effect_from_totals
from reelscore.operators.events import is_stale, latest_per_pair, rated_events
from reelscore.operators.features import explode_by_genre
from reelscore.operators.lookup import lookup
from reelscore.operators.ranking import top_k_with_ties
from reelscore.operators.totals import mean_rating, overall_mean, rating_totals
from reelscore.operators.upsert import upsert
from reelscore.sources.batches import BatchTable, WeeklyLog, get_latest_records
from reelscore.sources.scratch import materialize, scratch_scope
from reelscore.sources.store import TableStore
from reelscore.sources.tables import ID_COLUMNS
from reelscore.streaming.output import RunningJob, StreamOutput


def track_latest_ratings(feed_df: DataFrame, output: StreamOutput) -> RunningJob:
    """Maintain `latest_ratings`: the latest event and the event count per user and movie.

    The table is too large to rewrite, so each micro-batch appends its changed rows and readers
    deduplicate to the latest record per key.
    """
    updates_df = latest_per_pair(rated_events(feed_df))
    table = BatchTable(output.store, "latest_ratings", updates_df.schema)
    query = output.each_batch(table.name, updates_df, table.add)
    return RunningJob([query], lambda: table.newest(ID_COLUMNS))


def track_movie_effects(
    feed_df: DataFrame, output: StreamOutput, penalty: float = DEFAULT_PENALTY
) -> RunningJob:
    """Maintain `movie_totals`, from which `read_movie_effects` computes the current effects.

    Totals are stored because they change only for the movies in a micro-batch, whereas every event
    changes the global mean and therefore every effect.
    """
    totals_df = rating_totals(rated_events(feed_df), "movie_id").drop("n_rows")
    job = output.upsert("movie_totals", totals_df, ["movie_id"])
    return RunningJob(job.queries, lambda: read_movie_effects(output.store, penalty))


def read_movie_effects(
    store: TableStore, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each movie's rating count, mean and regularized effect as of the last micro-batch."""
    totals_df = store.read("movie_totals")
    _, global_mean = overall_mean(totals_df)
    effect = effect_from_totals(global_mean, penalty).alias("movie_effect")
    return totals_df.select("movie_id", "n", mean_rating(), effect)


def track_daily_genre_means(
    feed_df: DataFrame,
    movies_df: DataFrame,
    output: StreamOutput,
    profile: DataFrame | None = None,
) -> RunningJob:
    """Maintain `daily_genre_means`, aggregated by genre and UTC event date.

    `profile` is a static sample of typical events, used to detect skewed keys in the movie join.
    """
    events_df = rated_events(feed_df.filter("ts IS NOT NULL"))
    joined = lookup(
        events_df, movies_df.select("movie_id", "genres"), "movie_id", profile=profile
    )
    grouped = explode_by_genre(joined).groupBy(
        utc_date(F.col("ts")).alias("rating_date"), "genre"
    )
    means_df = grouped.agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )
    return output.upsert("daily_genre_means", means_df, ["rating_date", "genre"])


def track_weekly_chart(
    feed_df: DataFrame, output: StreamOutput, k: int = 10
) -> RunningJob:
    """Maintain `weekly_chart`: the top `k` movies by rating count per week, including ties.

    Stale events are routed to `stale_events`. Staleness is based on event time and ingestion time
    rather than a watermark, so it is independent of other events. Only the weeks affected by a
    micro-batch are read and re-ranked.
    """
    on_time_df = rated_events(feed_df.filter(~is_stale()))
    grouped = on_time_df.groupBy(
        utc_week_start(F.col("ts")).alias("week_start"), "movie_id"
    )
    updates_df = grouped.agg(F.count("*").alias("n"))
    counts_log = WeeklyLog(output.store, "weekly_counts", updates_df.schema)

    def rerank_affected_weeks(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.store.spark):
            batch_df = materialize(batch_df)
            counts_log.add(batch_df, batch_id)
            (weeks,) = batch_df.selectExpr("collect_set(string(week_start))").first()
            counts_df = get_latest_records(
                counts_log.read(weeks), ["week_start", "movie_id"]
            )
            chart_df = top_k_with_ties(counts_df, "n", k, group="week_start")
            upsert(output.store, "weekly_chart", chart_df, ["week_start"])

    chart_query = output.each_batch(counts_log.name, updates_df, rerank_affected_weeks)
    stale_job = output.append("stale_events", rated_events(feed_df.filter(is_stale())))
    return RunningJob(
        [chart_query, *stale_job.queries], lambda: output.store.read("weekly_chart")
    )
