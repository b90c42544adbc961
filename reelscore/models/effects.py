"""Additive model that predicts a rating as the global mean plus one effect per key.

Effects are fitted once, in key order. Each is the sum of the residuals left by the earlier effects,
divided by the row count plus a regularisation penalty, which shrinks the effects of rare keys
towards zero (the baseline predictor of Koren, 2010).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.lookup import (
    colocate,
    colocated,
    is_broadcastable,
    lookup,
    lookup_with_partial_broadcast,
)
from reelscore.operators.totals import overall_mean, filter_rated, rating_totals
from reelscore.sources.scratch import materialize
from reelscore.sources.store import TableStore
from reelscore.sources.tables import ID_COLUMNS, create_local_df

MOVIE_USER_KEYS = ("movie_id", "user_id")
MOVIE_USER_YEAR_KEYS = (*MOVIE_USER_KEYS, "release_year")
SHORT_NAMES = {"movie_id": "movie", "user_id": "user", "release_year": "year"}
DEFAULT_PENALTY = 5.0

UnseenKeyPolicy = Literal["null", "zero", "drop"]


def effect_kind(key: str) -> str:
    """Return the short name of a key's effect, such as `movie` for `movie_id`."""
    return SHORT_NAMES.get(key, key)


def effect_column(key: str) -> str:
    """Return the name of the column that holds a key's effect in predictions."""
    return f"{effect_kind(key)}_effect"


def effect_from_totals(mean: float | None, penalty: float) -> Column:
    """Compute a model's first effect from its key's `n` and `total` columns.

    Sums of half-star ratings are exact, so keys with equal ratings get exactly equal effects.
    """
    return (F.col("total") - F.col("n") * F.lit(mean)) / (F.col("n") + penalty)


def _effect_from_residuals(penalty: float) -> Column:
    return (F.sum("residual") / (F.count("*") + penalty)).alias("effect")


def _subtract_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("residual", F.col("residual") - F.zeroifnull("effect")).drop(
        "effect"
    )


def _lookup_columns(table: DataFrame, key: str, df: DataFrame) -> list[Column | str]:
    """List the effect table columns to join: the key, attributes not in `df`, and the effect."""
    missing_columns = table.drop(key, "n", "effect", *df.columns).columns
    return [key, *missing_columns, F.col("effect").alias(effect_column(key))]


@dataclass(frozen=True)
class EffectModel:
    """The global mean of `n` ratings and one `(key, n, effect)` table per key, in fitting order.

    The movie table may also carry catalogue attributes that serve as later keys, so that one join
    fetches them along with the effect. Catalogue movies without ratings then have a null effect.
    """

    mean: float | None
    n: int
    penalty: float
    tables: dict[str, DataFrame]

    def effects(self, key: str) -> DataFrame:
        """Return the effect table for `key`, excluding key values without ratings."""
        return self.tables[key].filter("effect IS NOT NULL")

    def prediction(self, n_effects: int | None = None) -> Column:
        """Sum the mean and the first `n_effects` effects on `predict` output, with nulls as 0."""
        effects = (
            F.zeroifnull(effect_column(key)) for key in list(self.tables)[:n_effects]
        )
        return sum(effects, F.lit(self.mean).cast("double"))

    def predict(
        self,
        df: DataFrame,
        unseen: UnseenKeyPolicy = "null",
        profile: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column per effect and the `prediction`, which is not clipped to the rating scale.

        `unseen` controls keys without an effect: `null` makes the prediction null, `zero` treats
        the effect as 0, and `drop` filters out rows with unknown users or movies and treats other
        missing effects as 0. `profile` is passed through to `lookup`.
        """
        if unseen not in ("null", "zero", "drop"):
            raise ValueError(f"unseen must be null, zero or drop, not {unseen!r}")
        profile = df if profile is None else profile
        for key, table in self.tables.items():
            required = unseen == "drop" and key in ID_COLUMNS
            table = self.effects(key) if required else table
            df = lookup(
                df,
                table.select(*_lookup_columns(table, key, df)),
                key,
                "inner" if required else "left",
                null_safe=key not in ID_COLUMNS,
                profile=profile if key in profile.columns else None,
                unsorted=True,
            )
        prediction = self.prediction()
        if unseen == "null":
            for key in self.tables:
                prediction = F.when(F.isnotnull(effect_column(key)), prediction)
        return df.withColumn("prediction", prediction)

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the rated rows with their `residual`, the rating minus the prediction."""
        df = filter_rated(ratings)
        tables = dict(self.tables)
        # Ratings are skewed towards a few movies; broadcasting those avoids shuffling most rows.
        if next(iter(tables), None) == "movie_id":
            movies = tables.pop("movie_id")
            movies = movies.select(
                *_lookup_columns(movies, "movie_id", df), F.col("n").alias("_n")
            )
            df = lookup_with_partial_broadcast(
                df, movies, "movie_id", "_n", profile=ratings, unsorted=True
            ).drop("_n")
        df = replace(self, tables=tables).predict(df, unseen="zero", profile=ratings)
        predicted = df.withColumn("prediction", self.prediction())
        return predicted.withColumn("residual", F.col("rating") - F.col("prediction"))

    def residuals_by(self, ratings: DataFrame, key: str) -> DataFrame:
        """Return the rated rows with their `residual`, partitioned for aggregation by an id `key`.

        Partial aggregation barely reduces scattered rows, yet each task would hold a buffer for
        every user or movie it sees. So unless the ratings are small enough to broadcast, the rows
        are colocated by `key` first.
        """
        if is_broadcastable(ratings):
            return self.residuals(ratings).drop("prediction", effect_column(key))
        other_tables = {
            name: table for name, table in self.tables.items() if name != key
        }
        df = replace(self, tables=other_tables).residuals(ratings).drop("prediction")
        df = colocate(df, key, ratings, self.n)
        if key not in self.tables:
            return df
        key_effects = self.tables[key].select(key, "effect")
        return _subtract_effect(
            lookup(df, key_effects, key, profile=ratings, unsorted=True)
        )

    def next_effects(self, ratings: DataFrame, key: str) -> DataFrame:
        """Fit an additional key to this model's residuals and return `(key, n, effect)`."""
        df = (
            self.residuals_by(ratings, key)
            if key in ID_COLUMNS
            else self.residuals(ratings)
        )
        return df.groupBy(key).agg(
            F.count("*").alias("n"), _effect_from_residuals(self.penalty)
        )

    def stacked(self) -> DataFrame:
        """Union all effects as `(kind, key_value, n, effect)`, with string keys if any key is one."""
        has_string_key = any(
            dict(table.dtypes)[key] == "string" for key, table in self.tables.items()
        )
        effect_dfs = (
            self.effects(key).select(
                F.lit(effect_kind(key)).alias("kind"),
                F.col(key)
                .cast("string" if has_string_key else "bigint")
                .alias("key_value"),
                "n",
                "effect",
            )
            for key in self.tables
        )
        return reduce(DataFrame.union, effect_dfs)

    def save(self, store: TableStore) -> None:
        """Write the effect tables, then the `summary` table that records their versions.

        The summary is written last, so `load` never mixes tables from different fits.
        """
        store.publish_all(
            {effect_column(key): table for key, table in self.tables.items()}
        )
        versions = [store.current_version(effect_column(key)) for key in self.tables]
        summary = [
            (self.mean, self.n, float(self.penalty), list(self.tables), versions)
        ]
        schema = "mean double, n bigint, penalty double, keys array<string>, versions array<string>"
        store.publish("summary", create_local_df(store.spark, summary, schema))

    @classmethod
    def load(cls, store: TableStore) -> "EffectModel":
        """Load the most recently saved model."""
        mean, n, penalty, keys, versions = store.read("summary").first()
        tables = {
            key: store.read_version(effect_column(key), version)
            for key, version in zip(keys, versions)
        }
        return cls(mean, n, penalty, tables)

    @classmethod
    def load_or_fit(
        cls, store: TableStore, fit: Callable[[], "EffectModel"]
    ) -> "EffectModel":
        """Load the saved model, first fitting and saving one if the store has none."""
        if not store.exists("summary"):
            fit().save(store)
        return cls.load(store)


def fit_effects(
    ratings: DataFrame,
    keys: Sequence[str] = MOVIE_USER_KEYS,
    penalty: float = DEFAULT_PENALTY,
    movie_attributes: DataFrame | None = None,
) -> EffectModel:
    """Fit one effect per key, in order, to the rated rows. Null is treated as a regular key value.

    Keys are columns of `ratings` or of `movie_attributes`, a table with one row per `movie_id`. If
    `movie_id` is the first key, the model stores those attributes and looks them up at prediction
    time.
    """
    if penalty < 0:
        raise ValueError(f"penalty must not be negative, but is {penalty}")
    rated = filter_rated(ratings)
    if not keys:
        n, mean = overall_mean(rating_totals(rated))
        return EffectModel(mean, n, penalty, {})

    first_key, *other_keys = keys
    if movie_attributes is not None and first_key != "movie_id":
        rated = lookup(rated, movie_attributes, "movie_id")
        movie_attributes = None
    totals = rating_totals(rated, first_key).drop("n_rows")
    if movie_attributes is not None:
        totals = totals.join(movie_attributes, "movie_id", "full")
    totals = materialize(totals)

    n, mean = overall_mean(totals)
    first_effects = totals.withColumn("effect", effect_from_totals(mean, penalty)).drop(
        "total"
    )
    model = EffectModel(mean, n, penalty, {first_key: first_effects})
    for next_index, key in enumerate(other_keys, start=1):
        remaining_keys = other_keys[next_index:]
        if remaining_keys and set(remaining_keys).isdisjoint(ID_COLUMNS):
            if key not in ID_COLUMNS:
                new_tables = _fit_coarse_keys(
                    model.residuals(rated), [key, *remaining_keys], penalty
                )
                return replace(model, tables=model.tables | new_tables)
            if not is_broadcastable(rated):
                new_tables = _fit_id_and_coarse_keys(model, rated, key, remaining_keys)
                return replace(model, tables=model.tables | new_tables)
        effects = materialize(model.next_effects(rated, key))
        model = replace(model, tables=model.tables | {key: effects})
    return model


def _fit_id_and_coarse_keys(
    model: EffectModel, ratings: DataFrame, key: str, coarse_keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Fit an id key and the coarse keys after it from one shuffle, so no table is joined twice."""
    residuals = model.residuals(ratings).select(key, *coarse_keys, "residual")
    effect = _effect_from_residuals(model.penalty)
    with colocated(residuals, key, ratings, model.n) as partitioned:
        df = partitioned.rows
        effects = materialize(df.groupBy(key).agg(F.count("*").alias("n"), effect))
        updated_residuals = _subtract_effect(partitioned.attach(df, df, effect, "left"))
        return {key: effects} | _fit_coarse_keys(
            updated_residuals, coarse_keys, model.penalty
        )


def _fit_coarse_keys(
    residuals: DataFrame, keys: Sequence[str], penalty: float
) -> dict[str, DataFrame]:
    """Fit several low-cardinality keys in one pass by summing residuals per key combination."""
    grouped = residuals.groupBy(*keys)
    sums = materialize(
        grouped.agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    )
    effect = F.sum("total") / (F.sum("n") + penalty)
    tables, residual_sums = {}, sums
    for key in keys:
        effects = residual_sums.groupBy(key).agg(
            F.sum("n").alias("n"), effect.alias("effect")
        )
        tables[key] = materialize(effects)
        joined = lookup(
            residual_sums, tables[key].drop("n"), key, null_safe=True, profile=sums
        )
        residual_sums = joined.withColumn("total", F.expr("total - n * effect")).drop(
            "effect"
        )
    return tables
