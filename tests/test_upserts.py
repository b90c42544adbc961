"""Tests that upserts into stored tables are idempotent and handle out-of-order batches."""

import pytest

from reelscore.plans.upserts import (
    MovieCatalogue,
    CurrentRatings,
    IncrementalMovieEffects,
)
from reelscore.queries import upkeep
from reelscore.sources.tables import SCHEMAS, create_local_df, read_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted


def fail_on_read(df):
    return df.filter("assert_true(movie_id IS NULL) IS NULL")


def test_rating_upserts_handle_overlapping_out_of_order_batches(spark, odd_dir, store):
    history, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    current_ratings = CurrentRatings(store)
    current_ratings.start_from(history)
    current_ratings.start_from(fail_on_read(history))
    for batch_filter in ["event_id >= 100", "event_id < 150", "event_id % 2 = 0"]:
        current_ratings.apply(feed.filter(batch_filter))
    assert_matches_sql(current_ratings.read(), upkeep.MERGE_RATING_FEED_SQL, odd_dir)


def test_catalogue_upsert_is_idempotent(spark, odd_dir, store):
    movies, lines = read_tables(spark, odd_dir, "movies", "movie_lines")
    catalogue = MovieCatalogue(store)
    catalogue.start_from(movies)
    first = catalogue.apply(lines)
    second = catalogue.apply(lines)
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))
    assert collect_sorted(second.select("outcome").distinct()) == [("unchanged",)]
    rejected = [
        line
        for (line,) in collect_sorted(store.read("rejected_movie_lines").select("line"))
    ]
    assert rejected == ["", "1::::A", "44", "id::title::genres"]


def test_stale_catalogue_update_does_not_overwrite_newer_record(spark, store):
    def upsert_title(line_id, title):
        lines = create_local_df(
            spark, [(line_id, "m.dat", f"1::{title}::A")], SCHEMAS["movie_lines"]
        )
        return collect_sorted(catalogue.apply(lines))

    catalogue = MovieCatalogue(store)
    catalogue.start_from(create_local_df(spark, [(1, "Kept", "A")], SCHEMAS["movies"]))
    assert (
        upsert_title(5, "Kept")
        == upsert_title(4, "Late")
        == [(1, "Kept", "A", "unchanged")]
    )
    assert upsert_title(6, "Newer") == [(1, "Newer", "A", "updated")]


def test_incremental_effects_match_full_refit_after_replays_and_interruption(
    spark, odd_dir, store, monkeypatch
):
    history, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    effects = IncrementalMovieEffects(store)
    effects.start_from(history)
    effects.apply(feed.filter("event_id < 80"))

    def fail_on_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "publish", fail_on_publish)
        effects.apply(feed.filter("event_id < 160"))

    effects.start_from(fail_on_read(history))
    effects.apply(feed.filter("event_id >= 120"))
    effects.apply(feed)
    assert_matches_sql(effects.changes(), upkeep.REFRESH_MOVIE_EFFECTS_SQL, odd_dir)
