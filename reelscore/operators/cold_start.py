"""Filter or flag cold-start rows, whose user or movie is missing from the training history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.operators.lookup import lookup, measured
from reelscore.session import map_concurrently
from reelscore.sources.tables import ID_COLUMNS

NEW_KEY_FLAGS = {"user_id": "new_user", "movie_id": "new_movie"}


def filter_known_keys(
    df: DataFrame, history: DataFrame, keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Keep rows whose key values all appear in the history, not necessarily in the same row."""
    known_df = df
    for key, known_values in _distinct_values(history, keys).items():
        known_df = lookup(known_df, known_values, key, "left_semi", profile=df)
    return known_df


def flag_new_keys(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `new_user` and `new_movie` flags, true when the id is missing from the history."""
    flagged_df = df
    for key, known_values in _distinct_values(history, ID_COLUMNS).items():
        known_flags = known_values.withColumn(NEW_KEY_FLAGS[key], F.lit(False))
        flagged_df = lookup(flagged_df, known_flags, key, profile=df)
    return flagged_df.fillna(True, list(NEW_KEY_FLAGS.values()))


def _distinct_values(history: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    distinct_dfs = [history.select(key).distinct() for key in keys]
    return dict(
        zip(keys, map_concurrently(history.sparkSession, measured, distinct_dfs))
    )
