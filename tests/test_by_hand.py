"""Job tests on tables small enough to compute the expected results by hand."""

from math import sqrt

import pytest

from reelscore.queries import evaluation, ingest, profile, splits, upkeep
from tests.support import (
    assert_same_rows,
    to_utc_datetime,
    collect_sorted,
    write_data_dir,
)

YEAR_1971 = 365 * 86_400


@pytest.fixture(scope="module")
def square(tmp_path_factory):
    """Write a 2x2 user-movie dataset with each rating repeated five times.

    The global mean is 3, with movie effects of +/-1.5 and user effects of +/-0.5. Each stratum is
    one user-movie pair, so any split holds out one row per pair and trains on four. A penalty `p`
    then leaves the fraction `p / (8 + p)` of either effect unexplained. The pairs fall into four
    different cross-validation folds.
    """
    ratings = [(1, 1, 1.0, 0), (2, 1, 2.0, 0), (1, 8, 4.0, 0), (2, 8, 5.0, 0)] * 5
    return write_data_dir(tmp_path_factory.mktemp("square"), ratings=ratings)


def make_events(*rows):
    return [(*row, 0, to_utc_datetime(0)) for row in rows]


def test_split_summary(spark, square):
    sizes = {"dev": 16, "validation": 4, "train": 12, "test": 4}
    expected = [(n, 2, 2, 3.0, name) for name, n in sizes.items()]
    assert_same_rows(splits.split_summary(spark, square), expected)


def test_separate_penalty_grid(spark, square):
    grid = evaluation.separate_penalty_grid(spark, square)
    expected = [
        (0.0, 0.0, 0.0, True),
        (0.0, 8.0, 0.25, False),
        (2.0, 0.0, 0.3, False),
        (2.0, 8.0, sqrt(0.1525), False),
    ]
    assert_same_rows(
        grid.filter("movie_penalty < 3 AND user_penalty IN (0, 8)"), expected
    )


def test_penalty_sweep_accepts_custom_penalties(spark, square):
    curve = evaluation.penalty_sweep_movie_user(spark, square, penalties=[2, 8], seed=3)
    assert_same_rows(
        curve.select("penalty", "rmse"), [(2.0, sqrt(0.1)), (8.0, sqrt(0.625))]
    )


def test_error_by_movie_support(spark, square):
    errors = evaluation.error_by_movie_support(spark, square, penalty=8)
    assert_same_rows(errors, [(1, 4, 0.0, sqrt(0.625))])


def test_effect_gain_intervals(spark, square):
    # The movie effect lowers RMSE from 1.5811 to 0.5 and each squared error by 3.75 or 0.75.
    expected = [
        (1, "movie", 1.08114, 0.26554, 1.89674),
        (2, "user", 0.5, 0.5, 0.5),
        (3, "release_year", 0.0, None, None),
    ]
    assert_same_rows(
        evaluation.effect_gain_intervals(spark, square, penalty=0), expected, 1e-5
    )


def test_prediction_calibration(spark, square):
    expected = [
        (2.0, 1, 2.0, 1.0, 1.0, 1.0),
        (2.5, 1, 2.5, 2.0, 0.5, 0.5),
        (3.5, 1, 3.5, 4.0, 0.5, 0.5),
        (4.0, 1, 4.0, 5.0, 1.0, 1.0),
    ]
    assert_same_rows(
        evaluation.prediction_calibration(spark, square, penalty=8), expected
    )


def test_cross_validated_penalty(spark, square):
    # Each held-out pair has an error of 0.5 with no penalty, and 31/18 or 11/18 with penalty 5.
    curve = evaluation.cross_validated_penalty(spark, square).filter(
        "penalty IN (0, 5)"
    )
    expected = [(0.0, 0.5, 0.0), (5.0, 21 / 18, 10 / 18 * sqrt(4 / 3))]
    assert_same_rows(curve.drop("is_best"), expected)


def test_yearly_backtest(spark, tmp_path):
    # Training on 1970 gives a mean of 3, movie effects of +/-1 and user effects of +/-0.5.
    ratings = [(1, 1, 5.0, 0), (2, 2, 1.0, YEAR_1971 - 1), (1, 1, 0.5, None)]
    ratings += [(1, 1, 4.0, YEAR_1971), (9, 2, 3.0, YEAR_1971)]
    actual = evaluation.yearly_backtest(
        spark, write_data_dir(tmp_path, ratings=ratings), penalty=1
    )
    assert_same_rows(actual, [(1971, 2, 2, 1, sqrt((0.25 + 1) / 2))])


def test_fold_in_new_users(spark, tmp_path):
    # The mean is 3 and movie 1 has an effect of 1, so user 7 has residuals of 1 and 0.4.
    ratings = [(1, 1, 5.0, 0), (1, 2, 1.0, 0)] * 5 + [(7, 1, None, 0)]
    feed = make_events(
        (1, 7, 1, 5.0), (1, 7, 1, 5.0), (2, 7, 9, 3.4), (3, 1, 1, 2.0), (4, 8, 1, None)
    )
    data_dir = write_data_dir(tmp_path, ratings=ratings, rating_feed=feed)
    assert_same_rows(upkeep.fold_in_new_users(spark, data_dir), [(7, 2, 0.2)])


def test_rating_quality_audit(spark, tmp_path):
    ratings = [(1, 1, None, None)] * 2 + [
        (1, 1, 5.5, 0),
        (2, 2, 3.0, 0),
        (2, 9, 3.0, 0),
    ]
    data_dir = write_data_dir(
        tmp_path, ratings=ratings, movies=[(1, "A (1999)", ""), (2, "B", "")]
    )
    expected = [
        ("null_rating", 2, 0.4),
        ("null_ts", 2, 0.4),
        ("off_scale", 1, 0.2),
        ("repeated_row", 1, 0.2),
        ("repeated_pair", 2, 0.4),
        ("unlisted_movie", 1, 0.2),
        ("no_release_year", 1, 0.2),
        ("rated_before_release", 1, 0.2),
    ]
    assert_same_rows(profile.rating_quality_audit(spark, data_dir), expected)


def test_delivery_report(spark, tmp_path):
    # The malformed lines are synthetic test data.
    texts = ["1::2::4::5", "1::2::NA::5", "1::2::6::", "1::2::4", "x::2::4::5"]
    lines = [(line_id, "a.dat", text) for line_id, text in enumerate(texts)] + [
        (9, "b.dat", "")
    ]
    report = ingest.delivery_report(spark, write_data_dir(tmp_path, rating_lines=lines))
    assert collect_sorted(report) == [
        ("a.dat", 5, 1, 1, 3, 1, 1, 1),
        ("b.dat", 1, 1, 0, 0, 0, 0, 0),
    ]
