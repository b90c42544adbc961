"""Evaluation and hyperparameter tuning of individual models on held-out ratings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from reelscore.models.backtest import backtest_by_year
from reelscore.models.effects import (
    DEFAULT_PENALTY,
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_KEYS,
    fit_effects,
)
from reelscore.models.evaluation import (
    MODEL_LABELS,
    calibration,
    gain_of_each_effect,
    predict_held,
    score_by_movie_support,
    score_each_added_effect,
    score_model,
)
from reelscore.models.metrics import N_RESAMPLES, bootstrap_rmse
from reelscore.models.tuning import (
    PENALTIES,
    cross_validate,
    penalty_grid,
    score_candidates,
    shared_penalties,
    tuning_curve,
)
from reelscore.operators.features import (
    select_movie_attributes,
    get_release_years,
    with_rating_year,
)
from reelscore.operators.splits import (
    TEST_SEED,
    TEST_SHARE,
    Holdout,
    split_holdout,
    split_train_test,
)
from reelscore.queries import sql_parts as sql
from reelscore.sources.scratch import scratch_scope
from reelscore.sources.tables import read_table, read_tables

EXTENDED_KEYS = (*MOVIE_USER_YEAR_KEYS, "genres", "rating_year")


def _load_test_split(
    spark: SparkSession, data_dir: str, share: float = TEST_SHARE, seed: int = TEST_SEED
) -> Holdout:
    return split_holdout(read_table(spark, data_dir, "ratings").drop("ts"), share, seed)


def _load_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_release_years(read_table(spark, data_dir, "movies"))


def _score_unpenalised_model(
    spark: SparkSession, data_dir: str, n_effects: int
) -> DataFrame:
    keys = MOVIE_USER_YEAR_KEYS[:n_effects]
    split = _load_test_split(spark, data_dir)
    years = _load_release_years(spark, data_dir) if "release_year" in keys else None
    return score_model(
        fit_effects(split.rest, keys, 0.0, years), split, MODEL_LABELS[n_effects]
    )


def _unpenalised_score_sql(n_effects: int) -> str:
    prediction = " + ".join(["mu", "e1", "e2", "e3"][: n_effects + 1])
    return f"""
WITH {sql.BASE_CTE}, {sql.train_and_test_cte()},
{sql.effects("fit", "train", "test", MOVIE_USER_YEAR_KEYS[:n_effects], "[0]")}
SELECT '{MODEL_LABELS[n_effects]}' AS model, (SELECT count(*) FROM train) AS n_train,
       (SELECT count(*) FROM test) AS n_test, (SELECT avg(rating) FROM train) AS mu,
       (SELECT {sql.rmse(prediction)} FROM fit) AS rmse
"""


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model that always predicts the global mean."""
    return _score_unpenalised_model(spark, data_dir, n_effects=0)


MEAN_MODEL_SQL = _unpenalised_score_sql(0)


def movie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global mean plus a movie effect."""
    return _score_unpenalised_model(spark, data_dir, n_effects=1)


MOVIE_MODEL_SQL = _unpenalised_score_sql(1)


def movie_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global mean plus movie and user effects."""
    return _score_unpenalised_model(spark, data_dir, n_effects=2)


MOVIE_USER_MODEL_SQL = _unpenalised_score_sql(2)


def movie_user_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global mean plus movie, user and release-year effects."""
    return _score_unpenalised_model(spark, data_dir, n_effects=3)


MOVIE_USER_YEAR_MODEL_SQL = _unpenalised_score_sql(3)


def genre_and_rating_year_model(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Report the test RMSE as each effect is added, ending with genres and rating year."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    # `rating_year` is monotonic in `ts`, so it can replace `ts` for ordering a pair's rows.
    split = split_train_test(with_rating_year(ratings).drop("ts"))
    model = fit_effects(
        split.rest,
        EXTENDED_KEYS,
        penalty,
        select_movie_attributes(movies, EXTENDED_KEYS),
    )
    return score_each_added_effect(model, split)


GENRE_AND_RATING_YEAR_MODEL_SQL = f"""
WITH {sql.BASE_CTE}, {sql.train_and_test_cte()}, {sql.effects("fit", "train", "test", EXTENDED_KEYS)}
SELECT n_effects, ['movie', 'user', 'release_year', 'genres', 'rating_year'][n_effects] AS added,
       {sql.rmse("mu + list_sum([e1, e2, e3, e4, e5][:n_effects])")} AS rmse
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n_effects FROM fit) GROUP BY n_effects
"""


def penalty_sweep_movie_user(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = PENALTIES,
    share: float = TEST_SHARE,
    seed: int = TEST_SEED,
) -> DataFrame:
    """Evaluate the movie and user model at each penalty (default: 0 to 10, step 0.25)."""
    candidates = shared_penalties(penalties, len(MOVIE_USER_KEYS))
    with scratch_scope(spark):
        split = _load_test_split(spark, data_dir, share, seed)
        return tuning_curve(spark, score_candidates(split, MOVIE_USER_KEYS, candidates))


PENALTY_SWEEP_MOVIE_USER_SQL = f"""
WITH {sql.RATED_CTE}, {sql.train_and_test_cte()},
{sql.effects("fit", "train", "test", MOVIE_USER_KEYS, sql.PENALTY_GRID)}
SELECT *, row_number() OVER (ORDER BY rmse, penalty) = 1 AS is_best
FROM (SELECT penalty, {sql.rmse("mu + e1 + e2")} AS rmse FROM fit GROUP BY penalty)
"""


def penalty_sweep_movie_user_year(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = PENALTIES,
    share: float = TEST_SHARE,
    seed: int = TEST_SEED,
) -> DataFrame:
    """Evaluate the movie, user and year model at each penalty (default: 0 to 10, step 0.25)."""
    candidates = shared_penalties(penalties, len(MOVIE_USER_YEAR_KEYS))
    with scratch_scope(spark):
        split = _load_test_split(spark, data_dir, share, seed)
        years = _load_release_years(spark, data_dir)
        return tuning_curve(
            spark, score_candidates(split, MOVIE_USER_YEAR_KEYS, candidates, years)
        )


PENALTY_SWEEP_MOVIE_USER_YEAR_SQL = f"""
WITH {sql.BASE_CTE}, {sql.train_and_test_cte()},
{sql.effects("fit", "train", "test", MOVIE_USER_YEAR_KEYS, sql.PENALTY_GRID)}
SELECT *, row_number() OVER (ORDER BY rmse, penalty) = 1 AS is_best
FROM (SELECT penalty, {sql.rmse("mu + e1 + e2 + e3")} AS rmse FROM fit GROUP BY penalty)
"""


def separate_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over separate movie and user penalties, each from 0 to 10 in steps of 2."""
    candidates = list(product(penalty_grid(step=2), repeat=2))
    with scratch_scope(spark):
        scores = score_candidates(
            _load_test_split(spark, data_dir), MOVIE_USER_KEYS, candidates
        )
    return tuning_curve(spark, scores, ["movie_penalty", "user_penalty"])


SEPARATE_PENALTY_GRID_SQL = f"""
WITH {sql.RATED_CTE}, {sql.train_and_test_cte()},
{sql.effects("fitted", "train", "train", ["movie_id"], "range(0, 11, 2)")},
{sql.effects("scored", "train", "test", ["movie_id"], "range(0, 11, 2)")},
users AS (
    SELECT penalty, user_id, sum(rating - mu - e1) AS total, count(*) AS n,
           CAST(unnest(range(0, 11, 2)) AS DOUBLE) AS user_penalty
    FROM fitted GROUP BY penalty, user_id)
SELECT *, row_number() OVER (ORDER BY rmse, movie_penalty, user_penalty) = 1 AS is_best
FROM (SELECT penalty AS movie_penalty, user_penalty,
             {sql.rmse("mu + e1 + total / (n + user_penalty)")} AS rmse
      FROM scored JOIN users USING (penalty, user_id) GROUP BY ALL)
"""


def cross_validated_penalty(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Select the movie and user model's penalty by k-fold cross-validation."""
    ratings = read_table(spark, data_dir, "ratings")
    return cross_validate(ratings, MOVIE_USER_KEYS, penalty_grid(), n_folds)


def _fold_sql(fold: int) -> str:
    return f"""(
WITH train AS (SELECT * FROM folded WHERE fold <> {fold}),
test AS (SELECT * FROM folded WHERE fold = {fold}),
{sql.effects("fit", "train", "test", MOVIE_USER_KEYS, sql.PENALTY_GRID)}
SELECT penalty, {sql.rmse("mu + e1 + e2")} AS rmse FROM fit GROUP BY penalty)"""


CROSS_VALIDATED_PENALTY_SQL = f"""
WITH {sql.RATED_CTE},
folded AS (
    SELECT *, CAST('0x' || left(md5(concat_ws(':', 157, user_id, movie_id)), 8) AS BIGINT) % 5
               AS fold
    FROM rated)
SELECT penalty, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse,
       row_number() OVER (ORDER BY avg(rmse), penalty) = 1 AS is_best
FROM ({" UNION ALL ".join(map(_fold_sql, range(5)))}) GROUP BY penalty
"""


def error_by_movie_support(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Report the test RMSE by movie support (training row count), with and without a penalty."""
    split = _load_test_split(spark, data_dir)
    return score_by_movie_support(split, penalty)


ERROR_BY_MOVIE_SUPPORT_SQL = f"""
WITH {sql.RATED_CTE}, {sql.train_and_test_cte()},
{sql.effects("fit", "train", "test", MOVIE_USER_KEYS, "[0, 5]")}
SELECT CAST(pow(10, length(CAST(n AS VARCHAR)) - 1) AS BIGINT) AS min_support,
       count(*) FILTER (penalty = 0) AS n_test,
       {sql.rmse("if(penalty = 0, mu + e1 + e2, NULL)")} AS rmse_plain,
       {sql.rmse("if(penalty = 5, mu + e1 + e2, NULL)")} AS rmse_penalised
FROM fit JOIN fit_1 USING (penalty, movie_id) GROUP BY ALL
"""


def yearly_backtest(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Backtest the movie and user model on each year, training only on earlier years."""
    return backtest_by_year(read_table(spark, data_dir, "ratings"), penalty)


YEARLY_BACKTEST_SQL = f"""
WITH {sql.RATED_CTE},
dated AS (SELECT *, {sql.UTC_YEAR} AS rating_year FROM rated WHERE ts IS NOT NULL),
train AS (
    SELECT later.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) later
    JOIN dated ON dated.rating_year < later.rating_year),
means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM train GROUP BY ALL),
by_movie AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 5) AS e1
    FROM train JOIN means USING (rating_year) GROUP BY ALL),
by_user AS (
    SELECT rating_year, user_id, sum(rating - mu - e1) / (count(*) + 5) AS e2
    FROM train JOIN means USING (rating_year) JOIN by_movie USING (rating_year, movie_id)
    GROUP BY ALL)
SELECT rating_year, n_train, count(*) AS n_test, count(*) - count(e1 + e2) AS n_cold,
       {sql.rmse("mu + coalesce(e1, 0) + coalesce(e2, 0)")} AS rmse
FROM dated JOIN means USING (rating_year)
LEFT JOIN by_movie USING (rating_year, movie_id) LEFT JOIN by_user USING (rating_year, user_id)
GROUP BY ALL
"""


def rmse_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = DEFAULT_PENALTY,
    n_resamples: int = N_RESAMPLES,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the movie and user model's test RMSE."""
    split = _load_test_split(spark, data_dir)
    model = fit_effects(split.rest, MOVIE_USER_KEYS, penalty)
    return bootstrap_rmse(predict_held(model, split), n_resamples)


def effect_gain_intervals(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate the RMSE reduction from each of the movie, user and year effects, with a 95% CI."""
    split = _load_test_split(spark, data_dir)
    model = fit_effects(
        split.rest, MOVIE_USER_YEAR_KEYS, penalty, _load_release_years(spark, data_dir)
    )
    return gain_of_each_effect(model, split)


EFFECT_GAIN_INTERVALS_SQL = f"""
WITH {sql.BASE_CTE}, {sql.train_and_test_cte()}, {sql.effects("fit", "train", "test", MOVIE_USER_YEAR_KEYS)},
squares AS (
    SELECT n_effects, pow(rating - list_sum([mu, e1, e2, e3][:n_effects]), 2) AS simpler,
           pow(rating - list_sum([mu, e1, e2, e3][:n_effects + 1]), 2) AS fuller
    FROM (SELECT *, unnest([1, 2, 3]) AS n_effects FROM fit)),
gains AS (
    SELECT n_effects, sqrt(avg(simpler)) - sqrt(avg(fuller)) AS gain,
           1.959963984540054 * stddev_samp(simpler - fuller) / sqrt(count(*))
               / (sqrt(avg(simpler)) + sqrt(avg(fuller))) AS margin
    FROM squares GROUP BY n_effects)
SELECT n_effects, ['movie', 'user', 'release_year'][n_effects] AS added, gain,
       gain - margin AS gain_low, gain + margin AS gain_high
FROM gains
"""


def prediction_calibration(
    spark: SparkSession, data_dir: str, *, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare mean predicted and actual test ratings per half-star prediction bucket."""
    split = _load_test_split(spark, data_dir)
    model = fit_effects(
        split.rest, MOVIE_USER_YEAR_KEYS, penalty, _load_release_years(spark, data_dir)
    )
    return calibration(predict_held(model, split))


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.BASE_CTE}, {sql.train_and_test_cte()}, {sql.effects("fit", "train", "test", MOVIE_USER_YEAR_KEYS)}
SELECT floor(p * 2 + 0.5) / 2 AS predicted_stars, count(*) AS n, avg(p) AS mean_prediction,
       avg(rating) AS mean_rating, {sql.rmse("p")} AS rmse,
       {sql.rmse("least(greatest(p, 0.5), 5)")} AS clipped_rmse
FROM (SELECT rating, mu + e1 + e2 + e3 AS p FROM fit) GROUP BY ALL
"""
