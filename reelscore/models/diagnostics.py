"""Diagnostics for a fitted additive model: effect distributions and extreme effects."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.models.effects import EffectModel, effect_kind
from reelscore.operators.distributions import histogram
from reelscore.operators.ranking import round_for_ranking, top_k
from reelscore.session import map_concurrently

EFFECT_BINS = 20
N_EXTREME_MOVIES = 10


def bin_effects(model: EffectModel, bins: int = EFFECT_BINS) -> DataFrame:
    """Return a histogram for each `kind` of effect, each with its own bin edges."""

    def build_histogram(key: str) -> DataFrame:
        counts = histogram(model.effects(key), F.col("effect"), bins=bins)
        return counts.select(F.lit(effect_kind(key)).alias("kind"), "*")

    spark = model.effects("movie_id").sparkSession
    return reduce(
        DataFrame.union, map_concurrently(spark, build_histogram, model.tables)
    )


def extreme_movies(
    model: EffectModel, titles: DataFrame, k: int = N_EXTREME_MOVIES
) -> DataFrame:
    """Return the `k` highest and `k` lowest movie effects, joined to `(movie_id, title)` rows."""
    effects = model.effects("movie_id").withColumnRenamed("effect", "movie_effect")
    effect = round_for_ranking("movie_effect")
    highest = top_k(effects, [effect.desc(), "movie_id"], k).withColumn(
        "side", F.lit("highest")
    )
    lowest = top_k(effects, [effect.asc(), "movie_id"], k).withColumn(
        "side", F.lit("lowest")
    )
    with_titles = highest.union(lowest).join(titles, "movie_id", "left")
    return with_titles.select(
        "side", "position", "movie_id", "title", "movie_effect", "n"
    )
