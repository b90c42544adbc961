"""Tests for fitting, tuning and scoring the additive model."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelscore.models.effects import (
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_KEYS,
    EffectModel,
    fit_effects,
)
from reelscore.models.metrics import bootstrap_rmse, evaluate_predictions
from reelscore.operators.splits import Holdout
from reelscore.queries.evaluation import rmse_bootstrap_interval
from reelscore.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, make_ratings_df, collect_sorted

TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 1),
    (2, 10, 4),
    (2, 30, 2),
    (3, 20, 3.5),
    (3, 30, 1),
    (3, 40, 4.5),
]
TEST = [(1, 40, 3.5), (2, 20, 3), (3, 10, 4)]


@pytest.fixture
def split(spark):
    return Holdout(make_ratings_df(spark, TRAIN), make_ratings_df(spark, TEST))


@pytest.fixture
def years(spark):
    """Return release years. Movies 30 (null year) and 40 (not listed) share one year effect."""
    rows = [(10, 1995), (20, 1995), (30, None), (50, 1995)]
    return create_local_df(spark, rows, "movie_id bigint, release_year int")


def collect_predictions(model, df, **options):
    return [
        p
        for _, p in collect_sorted(
            model.predict(df, **options).select("user_id", "prediction")
        )
    ]


@pytest.mark.parametrize(
    ("keys", "penalty", "expected"),
    [
        ((), 0, [3, 3, 3]),
        (("movie_id",), 0, [4.5, 3.25, 4.5]),
        (MOVIE_USER_KEYS, 0, [4.472222, 3.333333, 4.472222]),
        (("user_id", "movie_id"), 0, [4.5, 3.25, 4.5]),
        (MOVIE_USER_KEYS, 1, [3.770833, 3.25, 4.083333]),
        (MOVIE_USER_YEAR_KEYS, 1, [3.616667, 3.441667, 4.275]),
    ],
)
def test_effects_are_fitted_in_order(split, years, keys, penalty, expected):
    model = fit_effects(split.rest, keys, penalty, years)
    assert collect_predictions(model, split.held) == pytest.approx(expected, abs=1e-6)


def test_unseen_keys_follow_null_zero_or_drop_strategy(spark, split, years):
    model = fit_effects(split.rest, MOVIE_USER_YEAR_KEYS, 1, years)
    df = make_ratings_df(spark, [(1, 50, None), (9, 10, None)])
    assert collect_predictions(model, df) == [None, None]
    assert collect_predictions(model, df, unseen="zero") == pytest.approx(
        [3.2125, 4.191667], abs=1e-6
    )
    assert collect_predictions(model, df, unseen="drop") == []


def test_predict_accepts_prejoined_movie_attributes(split, years):
    model = fit_effects(split.rest, MOVIE_USER_YEAR_KEYS, 1, years)
    enriched_df = split.held.join(years, "movie_id", "left")
    assert collect_predictions(model, enriched_df) == collect_predictions(
        model, split.held
    )


def test_failed_save_preserves_previous_model(split, years, store):
    model = fit_effects(split.rest, MOVIE_USER_YEAR_KEYS, 1, years)
    model.save(store)
    new_model = fit_effects(split.rest, MOVIE_USER_KEYS, 9)
    new_model.tables["user_id"] = new_model.tables["user_id"].filter(
        "assert_true(n < 0) IS NULL"
    )
    with pytest.raises(PySparkException):
        new_model.save(store)
    loaded = EffectModel.load(store)
    assert (loaded.mean, loaded.n, loaded.penalty) == (3, 8, 1)
    assert_same_rows(loaded.predict(split.held), model.predict(split.held))


def test_null_prediction_makes_overall_rmse_null(spark):
    df = create_local_df(spark, [(1, 2), (3, None)], "rating double, prediction double")
    assert collect_sorted(evaluate_predictions(df)) == [
        ("all", 2, 1, None),
        ("known", 1, 0, 1),
    ]


def test_bootstrap_interval_matches_normal_approximation(spark, sample_dir):
    train, test, _ = brute_force.split(brute_force.read_rated(sample_dir), 5, 157)
    errors = brute_force.prediction_errors(train, test, MOVIE_USER_KEYS, 5)
    rmse = brute_force.rmse(errors)
    std_error = (errors**2).std() / (2 * rmse * np.sqrt(len(test)))
    actual = rmse_bootstrap_interval(spark, sample_dir).first()
    assert actual[:2] == pytest.approx((len(test), rmse))
    expected_bounds = (rmse - 1.96 * std_error, rmse + 1.96 * std_error)
    assert actual[2:] == pytest.approx(expected_bounds, abs=0.6 * std_error)


def test_bootstrap_resamples_duplicates_independently_and_ignores_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id",
        "1 AS movie_id",
        "3D AS rating",
        "3D + id % 2 AS prediction",
    )
    interval = bootstrap_rmse(df)
    assert_same_rows(bootstrap_rmse(df.repartition(3)), interval)
    _, rmse, low, high = interval.first()
    assert high - low == pytest.approx(
        2 * 1.96 * 0.5 / (2 * rmse * np.sqrt(20_000)), rel=0.2
    )
