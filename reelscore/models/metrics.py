"""Root mean squared error (RMSE) and its bootstrap confidence interval."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.sources.tables import create_local_df

N_RESAMPLES = 500
# Squared errors are counted in log-scale bins 0.5% wide, giving at most 20,001 bins.
BINS_PER_LOG_UNIT = 200
LOG_ERROR_RANGE = (-14.0, 86.0)


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE over rows with a non-null prediction."""
    predicted = F.col(prediction) if isinstance(prediction, str) else prediction
    error = F.col("rating") - predicted
    return F.sqrt(F.avg(error * error))


def is_cold() -> Column:
    """Return a predicate for cold-start predictions, whose user or movie effect is missing."""
    return F.isnull("user_effect") | F.isnull("movie_effect")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return `(scope, n, n_unscored, rmse)` for `all` rows and `known` rows with a prediction.

    An average would silently skip null predictions, so the RMSE of `all` is null if there are
    any.
    """
    totals = predictions.agg(
        F.count("*").alias("n"),
        F.count("prediction").alias("scored"),
        rmse().alias("rmse"),
    )
    return totals.selectExpr(
        "stack(2, 'all', n, n - scored, if(n = scored, rmse, NULL), 'known', scored, 0L, rmse)"
        " AS (scope, n, n_unscored, rmse)"
    )


def bootstrap_rmse(
    predictions: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with `n_test`, `rmse` and its percentile interval, `rmse_low` to `rmse_high`.

    A resample's RMSE depends only on how often each error magnitude is drawn. The rows are
    therefore binned by squared error, and each resample is one multinomial draw over the bins. This
    takes a single pass for any number of resamples and does not depend on partitioning. Treating
    the errors within a bin as equal narrows the interval by a few millionths.
    """
    squared_errors = predictions.selectExpr(
        "pow(rating - prediction, 2) AS square"
    ).dropna()
    log_min, log_max = map(F.lit, LOG_ERROR_RANGE)
    bin_index = F.floor(
        F.least(F.greatest(F.ln("square"), log_min), log_max) * BINS_PER_LOG_UNIT
    )
    bins = sorted(
        squared_errors.groupBy(bin_index).agg(F.count("*"), F.avg("square")).collect()
    )
    result = (0, None, None, None)
    if bins:
        _, counts, means = map(np.array, zip(*bins))
        n = int(counts.sum())
        resamples = np.random.default_rng(seed).multinomial(n, counts / n, n_resamples)
        bounds = np.quantile(
            np.sqrt(resamples @ means / n), [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        result = (n, np.sqrt(counts @ means / n), *bounds)
    schema = "n_test bigint, rmse double, rmse_low double, rmse_high double"
    return create_local_df(predictions.sparkSession, [result], schema)
