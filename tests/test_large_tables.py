"""Tests for shuffle volume, storage and correctness of fits on tables too large to broadcast."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from reelscore.models.backtest import backtest_by_year
from reelscore.models.effects import MOVIE_USER_YEAR_KEYS, fit_effects
from reelscore.operators import lookup
from reelscore.sources.scratch import materialize
from tests import brute_force
from tests.support import NO_BROADCAST, assert_same_rows, physical_plan, settings

N_RATINGS, N_USERS, N_MOVIES = 40_000, 4_000, 60
N_HITS, N_RARE = 8, 21_000
CELL_SCHEMA = "user_id bigint, movie_id bigint, value double"
SMALL_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


@pytest.fixture(scope="module")
def rated():
    """Generate unsorted synthetic ratings, skewed so that about 20% belong to one user."""
    rng = np.random.default_rng(8)
    movie_ids = rng.integers(N_MOVIES, size=N_RATINGS)
    columns = {
        "user_id": rng.integers(N_USERS, size=N_RATINGS)
        * (rng.random(N_RATINGS) > 0.2),
        "movie_id": movie_ids,
        "rating": rng.integers(1, 11, N_RATINGS) / 2,
        "ts": rng.integers(10**9, 12 * 10**8, N_RATINGS),
        "release_year": 1990 + movie_ids % 7,
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def ratings(spark, rated, tmp_path_factory):
    ratings_dir = tmp_path_factory.mktemp("ratings")
    for part in range(4):
        rated[part::4].to_parquet(ratings_dir / f"{part}.parquet", index=False)
    return spark.read.parquet(str(ratings_dir))


@pytest.fixture(scope="module")
def cells(ratings):
    means = ratings.groupBy("user_id", "movie_id").avg("rating")
    return materialize(
        means.selectExpr("user_id", "movie_id", "`avg(rating)` - 2.75 AS value")
    )


@pytest.fixture(scope="module")
def mostly_hits(ratings):
    """Return the ratings with about 5% reassigned to a long tail of rarely rated movies."""
    movie_id_expr = (
        f"if(ts % 20 = 0, movie_id + {N_MOVIES} * (ts % 997), movie_id) AS movie_id"
    )
    return materialize(
        ratings.selectExpr(movie_id_expr, *ratings.drop("movie_id").columns)
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Record the physical plan and size in bytes of each scratch table the test writes."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        size = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
        writes.append((physical_plan(writer._df), size))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return writes


@pytest.fixture
def shuffle_bytes(spark):
    """Return a function that sums the current on-disk size of the test's shuffle files."""
    dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_file_sizes():
        sizes = {}
        for file in (
            file for path in dirs for file in Path(path).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    baseline = get_file_sizes()
    return lambda: sum(
        size for file, size in get_file_sizes().items() if file not in baseline
    )


def make_long_tail_matrix(user=0, extra_sum_sq=0.0):
    """Build a synthetic user-movie matrix of popular movies and a long tail of rare ones.

    Each popular movie has its own disjoint set of 20 raters, and each rare movie has one rater.
    The sum of squares over rare movies is about `extra_sum_sq` higher for `user` than for others.
    """
    rng = np.random.default_rng(10)
    users = np.arange(20 * N_HITS)
    matrix = np.zeros((len(users) + 1, N_HITS + N_RARE))
    matrix[users, users // 20] = rng.choice([-0.1, 0.1], len(users))
    matrix[users[::20], range(N_HITS)] = np.sqrt([400, 100, 90, 20, 15, 10, 5, 2])
    rare_movies = np.arange(N_HITS, N_HITS + N_RARE)
    raters = rare_movies % len(matrix)
    squares = 1e-3 + extra_sum_sq * (raters == user) / np.sum(raters == user)
    matrix[raters, rare_movies] = rng.choice([-1, 1], N_RARE) * np.sqrt(squares)
    return matrix


def test_backtest_does_not_shuffle_by_user_and_year(spark, ratings):
    with settings(spark, NO_BROADCAST):
        plan = physical_plan(backtest_by_year(ratings.where("user_id > 0")))
        actual = backtest_by_year(ratings).collect()
    exchanges = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning(user_id" in line
    ]
    assert exchanges and not any("test_year" in line for line in exchanges)
    assert_same_rows(actual, backtest_by_year(ratings))


def test_aggregation_partitions_scale_with_row_count(
    ratings, nothing_fits, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 500)
    unskewed_df = ratings.where("user_id > 0")
    model = fit_effects(unskewed_df, ["movie_id"])
    user_effects = model.next_effects(unskewed_df, "user_id")
    _, map_side_plan = physical_plan(user_effects).split(
        "Exchange hashpartitioning(user_id"
    )
    assert "Aggregate" not in map_side_plan and "Sort" not in map_side_plan
    assert user_effects.rdd.getNumPartitions() >= model.n / 500


def test_user_and_year_effects_share_shuffles(
    ratings, rated, nothing_fits, shuffle_bytes
):
    model = fit_effects(ratings, MOVIE_USER_YEAR_KEYS)
    assert shuffle_bytes() < 32 * N_RATINGS
    expected = brute_force.prediction_errors(rated, rated, MOVIE_USER_YEAR_KEYS, 5)
    actual = model.residuals(ratings).select("residual").toPandas().residual
    assert np.allclose(np.sort(actual), np.sort(expected), rtol=0, atol=1e-9)


@pytest.mark.parametrize("null_safe", [False, True])
def test_partial_broadcast_matches_plain_lookup(spark, null_safe):
    # Every key has two rows. Null is a frequent key, and most keys have a tied or null count.
    n_expr = "CASE WHEN id % 2000 < 20 THEN 50 WHEN id % 2000 < 1500 THEN 1 END AS n"
    table = materialize(
        spark.range(4_000).selectExpr("nullif(id % 2000, 0) AS key", "id", n_expr)
    )
    df = spark.range(5_000).selectExpr(
        "int(nullif(if(id < 2500, id, id % 20), 0)) AS key"
    )
    with settings(spark, SMALL_BROADCAST):
        assert table.where(lookup._frequent_key_filter(table, "n")).count() == 40
        actual = lookup.lookup_with_partial_broadcast(
            df, table, "key", "n", null_safe=null_safe
        ).collect()
    assert_same_rows(actual, lookup.lookup(df, table, "key", null_safe=null_safe))


def test_fit_shuffles_popular_movie_ratings_only_by_user(
    spark, mostly_hits, shuffle_bytes
):
    years = spark.range(0, 4 * N_MOVIES, 2).selectExpr(
        "id AS movie_id", "id % 7 AS release_year"
    )
    fit_args = mostly_hits.drop("release_year"), MOVIE_USER_YEAR_KEYS, 5.0, years
    with settings(spark, SMALL_BROADCAST):
        model = fit_effects(*fit_args)
    assert shuffle_bytes() < 22 * N_RATINGS
    assert_same_rows(model.stacked(), fit_effects(*fit_args).stacked())
