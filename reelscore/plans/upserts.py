"""Incremental table updates that tolerate duplicate and out-of-order batches.

Every step is idempotent, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.models.effects import DEFAULT_PENALTY, effect_from_totals
from reelscore.operators.events import latest_per_pair, rated_events
from reelscore.operators.totals import overall_mean, filter_rated, rating_totals
from reelscore.operators.upsert import upsert
from reelscore.sources.batches import BatchTable
from reelscore.sources.lines import parse_movie_lines
from reelscore.sources.scratch import materialize, scratch_scope
from reelscore.sources.store import TableStore
from reelscore.sources.tables import ID_COLUMNS, RATING_COLUMNS


class CurrentRatings:
    """Maintains the latest rating per (user, movie) pair in the `current_ratings` table."""

    def __init__(self, store: TableStore):
        self.store = store

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table with the history's latest ratings, unless it already exists."""
        if not self.store.exists("current_ratings"):
            ratings = filter_rated(history).withColumn(
                "event_id", F.lit(None).cast("bigint")
            )
            self.store.publish(
                "current_ratings", latest_per_pair(ratings).drop("n_events")
            )

    def apply(self, feed: DataFrame) -> None:
        """Upsert the latest rating per pair, comparing feed events with the stored ratings."""
        with scratch_scope(self.store.spark):
            events = materialize(latest_per_pair(filter_rated(feed)).drop("n_events"))
            stored = self.store.read("current_ratings").join(
                events, list(ID_COLUMNS), "left_semi"
            )
            latest = latest_per_pair(events.unionByName(stored)).drop("n_events")
            upsert(self.store, "current_ratings", latest, ID_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current ratings with an `origin` column of `history` or `feed`."""
        origin = F.when(F.isnull("event_id"), "history").otherwise("feed")
        return self.store.read("current_ratings").select(
            *RATING_COLUMNS, origin.alias("origin")
        )


class MovieCatalogue:
    """Maintains the `catalogue` table. Batches insert and update rows but never delete them.

    Each row stores its source `line_id`, so an older batch cannot overwrite a newer one.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def start_from(self, movies: DataFrame) -> None:
        """Initialise the table from `movies`, unless it already exists."""
        if not self.store.exists("catalogue"):
            self.store.publish(
                "catalogue", movies.selectExpr("*", "bigint(NULL) AS line_id")
            )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Upsert each movie's latest line by `line_id`; return the catalogue with an `outcome`.

        Lines missing an id or a title are written to `rejected_movie_lines`.
        """
        parsed = parse_movie_lines(lines)
        is_valid = F.isnotnull("movie_id") & (F.col("title") != "")
        self.store.publish(
            "rejected_movie_lines", parsed.filter(~is_valid).select(*lines.columns)
        )

        attrs = F.struct("title", "genres")
        incoming = (
            parsed.filter(is_valid)
            .groupBy("movie_id")
            .agg(
                F.max_by(attrs, "line_id").alias("new"),
                F.max("line_id").alias("new_line_id"),
            )
        )
        stored = self.store.read("catalogue").select(
            "movie_id", attrs.alias("old"), "line_id"
        )
        outcome = F.when(F.isnull("old"), "inserted").when(
            F.expr("new <> old"), "updated"
        )
        changes = materialize(
            incoming.join(stored, "movie_id", "left")
            .filter("line_id IS NULL OR line_id < new_line_id")
            .withColumn("outcome", outcome)
            .selectExpr("movie_id", "new.*", "new_line_id AS line_id", "outcome")
        )
        merged = upsert(self.store, "catalogue", changes.drop("outcome"), ["movie_id"])
        outcomes = merged.join(
            changes.select("movie_id", "outcome"), "movie_id", "left"
        )
        return outcomes.drop("line_id").fillna("unchanged", "outcome")


class IncrementalMovieEffects:
    """Updates movie effects from new events without rescanning the history.

    The state is each movie's rating count and sum, plus a log of applied events with one batch per
    refresh. The totals record their last `refresh` as a checkpoint, so the next run applies any
    batches left pending by an interruption.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def start_from(self, history: DataFrame) -> None:
        """Initialise the state with the history's totals, unless it already exists."""
        if not self.store.exists("history_totals"):
            totals = rating_totals(filter_rated(history), "movie_id").drop("n_rows")
            self.store.publish("history_totals", totals.withColumn("refresh", F.lit(0)))

    def apply(self, feed: DataFrame) -> None:
        """Add new events to the totals, skipping any `event_id` that was already applied."""
        totals = self._current_totals()
        (checkpoint,) = totals.agg(F.zeroifnull(F.max("refresh"))).first()
        events = rated_events(feed).select("event_id", "movie_id", "rating")
        event_log = BatchTable(self.store, "applied_events", events.schema)
        new_events = events.join(event_log.read(), "event_id", "left_anti")
        event_log.add(new_events, (event_log.last_batch_id() or 0) + 1)

        pending = (
            event_log.read()
            .filter(f"batch_id > {checkpoint}")
            .withColumnRenamed("batch_id", "refresh")
        )
        increments = rating_totals(pending, "movie_id", "refresh").drop("n_rows")
        updated = (
            totals.unionByName(increments)
            .groupBy("movie_id")
            .agg(F.sum("n"), F.sum("total"), F.max("refresh"))
        )
        self.store.publish(
            "current_totals", updated.toDF("movie_id", "n", "total", "refresh")
        )

    def changes(self, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Return each movie's count and effect, history-only (`before`) and current (`after`)."""

        def compute_effects(totals: DataFrame, suffix: str) -> DataFrame:
            _, mean = overall_mean(totals)
            effect = effect_from_totals(mean, penalty).alias(f"effect_{suffix}")
            return totals.select("movie_id", F.col("n").alias(f"n_{suffix}"), effect)

        before = compute_effects(self.store.read("history_totals"), "before")
        after = compute_effects(self._current_totals(), "after")
        return before.join(after, "movie_id", "right").fillna(0, "n_before")

    def _current_totals(self) -> DataFrame:
        is_refreshed = self.store.exists("current_totals")
        return self.store.read("current_totals" if is_refreshed else "history_totals")
