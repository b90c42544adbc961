"""Tests for summaries, histograms, box plot statistics, trend curves and sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelscore.operators.sketches import sketch_heavy_hitters, sketch_users_and_movies
from reelscore.queries import distributions, estimates, profile
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_rating_rate_accepts_custom_first_year(spark, odd_dir):
    rates = profile.movie_rating_rate(spark, odd_dir, first_year=1995)
    assert_matches_sql(
        rates, profile.MOVIE_RATING_RATE_SQL.replace("1990", "1995"), odd_dir
    )


def query_points(sql, x_col, data_dir):
    _, rows = run_sql(
        f"SELECT {x_col}, mean_rating FROM ({sql}) WHERE {x_col} IS NOT NULL", data_dir
    )
    return np.array(rows, dtype=float).T


def direct_spline_trend(xs, ys):
    knots = xs.min() + np.ptp(xs) / 7 * np.arange(-3, 11)

    def eval_basis(x, index, degree):
        if degree == 0:
            return ((knots[index] <= x) & (x < knots[index + 1])).astype(float)
        left_term = (x - knots[index]) * eval_basis(x, index, degree - 1)
        right_term = (knots[index + degree + 1] - x) * eval_basis(
            x, index + 1, degree - 1
        )
        return (left_term + right_term) / (knots[degree] - knots[0])

    grid = np.linspace(xs.min(), xs.max(), 80)
    design, grid_design = (
        np.array([eval_basis(x, i, 3) for i in range(10)]).T for x in (xs, grid)
    )
    second_diff = np.diff(np.eye(10), 2, axis=0)
    fits = []
    for log_penalty in range(-3, 7):
        inverse = np.linalg.inv(
            design.T @ design + 10.0**log_penalty * second_diff.T @ second_diff
        )
        hat = design @ inverse @ design.T
        rss = np.sum((ys - hat @ ys) ** 2)
        dof = len(xs) - np.trace(hat)
        std_errors = np.sqrt(np.diag(grid_design @ inverse @ grid_design.T) * rss / dof)
        fits.append(
            (
                rss / dof**2,
                log_penalty,
                grid_design @ inverse @ design.T @ ys,
                std_errors,
            )
        )
    return zip(range(80), grid, *min(fits)[2:])


def test_rating_rate_trend_matches_reference_spline(spark, data_dir):
    points = query_points(profile.MOVIE_RATING_RATE_SQL, "rate", data_dir)
    curve = distributions.rating_rate_trend(spark, data_dir)
    assert_same_rows(curve, direct_spline_trend(*points), 1e-6)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    actual = estimates.approx_column_quartiles(spark, data_dir).collect()
    assert len(actual) == 12
    for column, probability, n, estimate in actual:
        values = ratings[column].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= (probability + 0.001) * n + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * n - 1


def test_approx_distinct_counts_are_within_tolerance_per_period(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    periods = pd.to_datetime(ratings.ts, unit="s").dt.strftime("%Y").fillna("unknown")
    expected = {"all": ratings, **dict(list(ratings.groupby(periods)))}
    actual = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(expected)
    for period, n_rows, *approx_counts in actual:
        assert n_rows == len(expected[period])
        exact_counts = expected[period][["user_id", "movie_id"]].nunique().tolist()
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_merged_sketches_count_returning_users_once(spark):
    df = spark.range(400_000).selectExpr("id % 200000 AS user_id", "id AS movie_id")
    counts = sketch_users_and_movies(df, F.expr("string(movie_id DIV 200000)"))
    overall = counts.where("period = 'all'").first()
    assert overall[1:] == pytest.approx((400_000, 200_000, 400_000), rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n = 400_000
    key = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 990 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 END"
    df = spark.range(n).selectExpr(f"coalesce({key}, id) AS key")
    actual = dict(sketch_heavy_hitters(df, "key", 0.001).collect())
    assert actual == pytest.approx({-1: n / 3, -2: n / 990}, abs=0.0005 * n)


def test_approx_most_rated_movies_are_within_error_margin(spark, data_dir):
    counts = pd.read_parquet(f"{data_dir}/ratings.parquet").movie_id.value_counts()
    actual = dict(estimates.approx_most_rated_movies(spark, data_dir).collect())
    margin = 0.0005 * counts.sum()
    assert set(counts[counts > 2 * margin].index) <= set(actual)
    assert set(actual) <= set(counts[counts >= margin].index)
    assert actual == pytest.approx(counts[list(actual)].to_dict(), abs=margin)
