"""Streaming model serving and performance monitoring.

The optional `profile` argument is a static sample of typical rows from the stream, used to detect
skewed user and movie keys in joins with the model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.dates import SECONDS_PER_DAY, utc_date, utc_week_start
from reelscore.models.effects import EffectModel
from reelscore.models.metrics import is_cold, rmse
from reelscore.operators.events import rated_events
from reelscore.operators.features import with_rating_year
from reelscore.operators.lookup import lookup
from reelscore.operators.totals import filter_rated
from reelscore.sources.batches import BatchTable, WeeklyLog
from reelscore.sources.scratch import materialize, scratch_scope
from reelscore.sources.tables import ID_COLUMNS, RATING_COLUMNS
from reelscore.streaming.output import RunningJob, StreamOutput


def serve_predictions(
    requests: DataFrame,
    model: EffectModel,
    output: StreamOutput,
    profile: DataFrame | None = None,
) -> RunningJob:
    """Append a prediction for each request to `answers`, treating unknown effects as zero."""
    scored_df = model.predict(
        with_rating_year(requests), unseen="zero", profile=profile
    )
    result = scored_df.select(
        "request_id", *ID_COLUMNS, "prediction", is_cold().alias("is_cold")
    )
    return output.append("answers", result)


def track_daily_error(
    feed_df: DataFrame,
    model: EffectModel,
    output: StreamOutput,
    profile: DataFrame | None = None,
) -> RunningJob:
    """Maintain `daily_error`: model RMSE and global-mean baseline RMSE per UTC ingestion date.

    Cold-start events (unknown user or movie) are counted separately and excluded from both metrics.
    """
    scored = model.predict(
        with_rating_year(rated_events(feed_df)), unseen="zero", profile=profile
    )
    received_date = utc_date(F.unix_seconds("received_at")).alias("received_date")
    metrics_df = scored.groupBy(received_date).agg(
        F.count_if(~is_cold()).alias("n_scored"),
        F.count_if(is_cold()).alias("n_cold"),
        rmse(F.when(~is_cold(), F.col("prediction"))).alias("rmse"),
        rmse(F.when(~is_cold(), model.prediction(n_effects=0))).alias("baseline_rmse"),
    )
    return output.upsert("daily_error", metrics_df, ["received_date"])


def match_outcomes(
    requests: DataFrame,
    feed_df: DataFrame,
    output: StreamOutput,
    max_wait_seconds: int = SECONDS_PER_DAY,
) -> RunningJob:
    """Join requests to subsequent ratings of the same user and movie, and append to `outcomes`.

    A rating matches if it occurs within `max_wait_seconds` after the request. Either side can
    arrive arbitrarily late, so both are stored in a table partitioned by week rather than in
    streaming state. A micro-batch lists and reads only the partitions in its join window. Each
    match is emitted by the first micro-batch in which both rows are available, so duplicates and
    replays add no rows.
    """
    ids = ["request_id", "event_id"]
    valid_requests = requests.filter("user_id IS NOT NULL").select(
        "request_id", *ID_COLUMNS, "ts"
    )
    events = (
        filter_rated(feed_df)
        .filter("ts IS NOT NULL")
        .select("event_id", *RATING_COLUMNS)
    )
    combined_df = valid_requests.unionByName(events, allowMissingColumns=True)
    combined_df = combined_df.withColumn("week_start", utc_week_start(F.col("ts")))
    history = WeeklyLog(output.store, "requests_and_events", combined_df.schema)
    output_schema = combined_df.selectExpr(
        *ids, *ID_COLUMNS, "rating", "ts AS wait_seconds"
    ).schema
    outcomes = BatchTable(output.store, "outcomes", output_schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.store.spark):
            deduped = materialize(batch_df.dropDuplicates(ids))
            candidates_df = _filter_to_join_window(history, deduped, max_wait_seconds)
            existing_df = candidates_df.filter(F.col("batch_id") < batch_id).drop(
                "batch_id"
            )
            seen = existing_df.select(F.struct(*ids).alias("_ids"))
            new_df = materialize(
                deduped.join(seen, F.struct(*ids) == F.col("_ids"), "left_anti")
            )
            all_requests, _ = _split_requests_and_events(
                existing_df.union(new_df), max_wait_seconds
            )
            _, existing_events = _split_requests_and_events(
                existing_df, max_wait_seconds
            )
            new_requests, new_events = _split_requests_and_events(
                new_df, max_wait_seconds
            )
            join_keys = [*ID_COLUMNS, "period"]
            matched_df = (
                lookup(all_requests, new_events, join_keys, "inner")
                .unionByName(lookup(existing_events, new_requests, join_keys, "inner"))
                .withColumn("wait_seconds", F.col("ts") - F.col("asked_ts"))
                .filter(F.col("wait_seconds").between(0, max_wait_seconds))
            )
            outcomes.add(matched_df.select(output_schema.names).distinct(), batch_id)
            history.add(new_df, batch_id)

    query = output.each_batch(history.name, combined_df, join_batch)
    return RunningJob([query], lambda: outcomes.read().drop("batch_id"))


def _filter_to_join_window(
    history: WeeklyLog, batch_df: DataFrame, max_wait_seconds: int
) -> DataFrame:
    """Read history in the batch's join window, using partition pruning and predicate pushdown."""
    start = F.col("ts") - max_wait_seconds
    end = F.col("ts") + max_wait_seconds
    week = F.explode(
        F.sequence(*map(utc_week_start, (start, end)), F.expr("INTERVAL 7 DAYS"))
    )
    agg_exprs = F.collect_set(F.col("week").cast("string")), F.min(start), F.max(end)
    weeks, min_ts, max_ts = batch_df.withColumn("week", week).agg(*agg_exprs).first()
    return history.read(weeks).filter(F.col("ts").between(min_ts, max_ts))


def _split_requests_and_events(
    df: DataFrame, max_wait_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into requests and events, adding a `period` time bucket as a join key.

    Buckets are `max_wait_seconds` wide, so a request can only match in its own bucket or the next.
    Joining on the bucket as well avoids a Cartesian product within a hot user-movie key.
    """
    period = F.floor(F.col("ts") / max(max_wait_seconds, 1))
    requests = df.filter("request_id IS NOT NULL").select(
        "request_id",
        *ID_COLUMNS,
        F.col("ts").alias("asked_ts"),
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    events = (
        df.filter("event_id IS NOT NULL")
        .drop("request_id")
        .withColumn("period", period)
    )
    return requests, events
