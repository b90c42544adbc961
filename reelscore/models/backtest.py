"""Expanding-window backtest: predict each year with a movie and user model of all earlier years.

All yearly folds are fitted in one pass. A user's effect is only needed for the years in which that
user rated, so each rating is replicated once per such year rather than once per year of history.
The rows are exploded after the last shuffle, in the task that holds all of the user's rows.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.vectors import sql_double, build_vector
from reelscore.models.effects import DEFAULT_PENALTY
from reelscore.operators.features import with_rating_year
from reelscore.operators.lookup import colocate, is_broadcastable, lookup
from reelscore.operators.totals import filter_rated, rating_totals
from reelscore.session import map_concurrently
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import create_local_df

BACKTEST_SCHEMA = (
    "rating_year int, n_train bigint, n_test bigint, n_cold bigint, rmse double"
)


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return `n_train`, `n_test`, `n_cold` and `rmse` for each year after the first.

    `n_train` counts the rows from earlier years. `n_cold` counts cold-start rows, whose user or
    movie is new that year; the missing effect is treated as zero.
    """
    spark = ratings.sparkSession
    rated = with_rating_year(filter_rated(ratings)).filter("rating_year IS NOT NULL")
    movie_year_totals = materialize(rating_totals(rated, "movie_id", "rating_year"))
    yearly_totals = sorted(
        movie_year_totals.groupBy("rating_year").sum("n", "total").collect()
    )
    if len(yearly_totals) < 2:
        return create_local_df(spark, [], BACKTEST_SCHEMA)

    years, counts, totals = zip(*yearly_totals)
    # Slots are indexed from the latest year backwards, so the folds that use a rating come first.
    slot_by_year = {year: slot for slot, year in enumerate(reversed(years))}
    folds = [
        (slot_by_year[year], year, n, total / n)
        for year, n, total in zip(years[1:], accumulate(counts), accumulate(totals))
    ]
    effect_per_fold = build_vector(
        f"sum(if(rating_year < {year}, total - n * {sql_double(mean)}, NULL))"
        f" / (sum(if(rating_year < {year}, n, NULL)) + {sql_double(penalty)})"
        for _, year, _, mean in reversed(folds)
    )
    # The totals are already one narrow row per movie and year, so shuffle before aggregating.
    per_movie = movie_year_totals.repartition("movie_id").groupBy("movie_id")
    movies = per_movie.agg(effect_per_fold.alias("movie_effects"))
    test_rows = rated.filter(F.col("rating_year") > years[0])
    users = test_rows.groupBy("user_id").agg(
        F.collect_set("rating_year").alias("test_years")
    )

    users, movies = map_concurrently(spark, materialize, [users, movies])
    n_usable_slots = F.array_position(
        F.lit(list(slot_by_year)), F.col("rating_year")
    ).cast("int")
    fold_rows = lookup(rated, movies, "movie_id")
    fold_rows = fold_rows.withColumn(
        "movie_effects", F.slice("movie_effects", 1, n_usable_slots)
    )
    if not is_broadcastable(ratings):
        fold_rows = colocate(fold_rows, "user_id", rated, sum(counts))
    fold_rows = lookup(
        fold_rows, users, "user_id", "inner", profile=rated, unsorted=True
    )
    fold_rows = fold_rows.withColumn("test_year", F.explode("test_years"))
    folds_df = create_local_df(
        spark, folds, "slot int, test_year int, n_train bigint, mean double"
    )
    fold_rows = fold_rows.filter("rating_year <= test_year").join(
        F.broadcast(folds_df), "test_year"
    )
    return _compute_yearly_errors(fold_rows, penalty)


def _compute_yearly_errors(fold_rows: DataFrame, penalty: float) -> DataFrame:
    """Fit and apply the user effects in one aggregation by expanding `(error - effect)^2`."""
    errors = fold_rows.selectExpr(
        "user_id",
        "test_year",
        "n_train",
        "rating_year = test_year AS is_test",
        "movie_effects[slot] IS NULL AS is_new_movie",
        "rating - mean - zeroifnull(movie_effects[slot]) AS error",
    )
    per_user = errors.groupBy("user_id", "test_year", "n_train").agg(
        F.expr(
            f"sum(error) FILTER (WHERE NOT is_test)"
            f" / (nullifzero(count_if(NOT is_test)) + {sql_double(penalty)}) AS effect"
        ),
        F.expr("count_if(is_test) AS n"),
        F.expr("count_if(is_test AND is_new_movie) AS n_new_movie"),
        F.expr("sum(error) FILTER (WHERE is_test) AS total"),
        F.expr("sum(error * error) FILTER (WHERE is_test) AS squares"),
    )
    squared_error = F.expr("squares + zeroifnull(effect * (n * effect - 2 * total))")
    return per_user.groupBy(F.col("test_year").alias("rating_year"), "n_train").agg(
        F.sum("n").alias("n_test"),
        F.expr("sum(if(effect IS NULL, n, n_new_movie))").alias("n_cold"),
        F.sqrt(F.greatest(F.sum(squared_error), F.lit(0.0)) / F.sum("n")).alias("rmse"),
    )
