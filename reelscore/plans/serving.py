"""Batch scoring with a saved model, and promotion of retrained models that outperform it.

The live model is stored in the `model` section, which the study and streaming jobs also use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.dates import SECONDS_PER_DAY
from reelscore.models.effects import (
    DEFAULT_PENALTY,
    MOVIE_USER_YEAR_KEYS,
    EffectModel,
    fit_effects,
)
from reelscore.models.metrics import is_cold, rmse
from reelscore.operators.events import rated_events
from reelscore.operators.features import with_rating_year
from reelscore.operators.ranking import TIE_DECIMALS
from reelscore.session import map_concurrently
from reelscore.sources.scratch import materialize, scratch_scope
from reelscore.sources.store import TableStore
from reelscore.sources.tables import ID_COLUMNS, RATING_COLUMNS, create_local_df

EVALUATION_DAYS = 7
DECISION_SCHEMA = "model string, n_fitted bigint, n_trial bigint, n_cold bigint, rmse double, is_live boolean"


def score_with_live_model(requests: DataFrame, store: TableStore) -> DataFrame:
    """Publish `request_predictions`, with null predictions for unseen users or movies."""
    model = EffectModel.load(store.section("model"))
    predictions = model.predict(with_rating_year(requests)).select(
        "request_id", *ID_COLUMNS, "prediction", F.lit(model.penalty).alias("penalty")
    )
    return store.publish("request_predictions", predictions)


def promote_if_better(
    history: DataFrame,
    feed: DataFrame,
    release_years: DataFrame,
    store: TableStore,
    penalty: float = DEFAULT_PENALTY,
    evaluation_days: int = EVALUATION_DAYS,
) -> DataFrame:
    """Compare models trained with and without the feed, and return the `decision` table.

    The feed's last `evaluation_days` are held out from training and used to evaluate both models,
    which are saved in the `current` (history only) and `candidate` (history and feed) sections.
    The candidate is promoted only if its RMSE is strictly lower. The live model is replaced
    atomically, so an interrupted run leaves either the old model or the new one.
    """
    with scratch_scope(store.spark):
        events = materialize(
            rated_events(feed).withColumn("micros", F.unix_micros("received_at"))
        )
        max_micros = events.agg(F.max("micros")).first()[0] or 0
        is_holdout = (
            F.col("micros") > max_micros - evaluation_days * SECONDS_PER_DAY * 10**6
        )
        history_train = history.select(*RATING_COLUMNS)
        feed_train = events.filter(~is_holdout).select(*RATING_COLUMNS)
        training_sets = {
            "current": history_train,
            "candidate": history_train.union(feed_train),
        }

        def fit_and_evaluate(name: str) -> tuple[str, int, int, int, float | None]:
            model = fit_effects(
                training_sets[name], MOVIE_USER_YEAR_KEYS, penalty, release_years
            )
            model.save(store.section(name))
            predictions = model.predict(events.filter(is_holdout), unseen="zero")
            metrics = predictions.agg(
                F.count("*"), F.count_if(is_cold()), rmse()
            ).first()
            return (name, model.n, *metrics)

        results = map_concurrently(store.spark, fit_and_evaluate, training_sets)
    best_name, *_ = min(
        results, key=lambda result: round(result[-1] or 0.0, TIE_DECIMALS)
    )
    EffectModel.load(store.section(best_name)).save(store.section("model"))
    rows = [(*result, result[0] == best_name) for result in results]
    return store.publish(
        "decision", create_local_df(store.spark, rows, DECISION_SCHEMA)
    )
