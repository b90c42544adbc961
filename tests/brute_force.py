"""Reference implementations of the jobs in pandas and NumPy, for small inputs."""

import hashlib
import io
import re
import zipfile
from collections.abc import Sequence

import numpy as np
import pandas as pd

PAIR_KEYS = ["user_id", "movie_id"]


def read_rated(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/ratings.parquet").dropna(subset="rating")


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def prediction_errors(
    train: pd.DataFrame, test: pd.DataFrame, keys: Sequence[str], penalty: float
) -> pd.Series:
    """Fit effects on `train` and return the residuals (rating minus prediction) on `test`."""
    resid = train.rating - train.rating.mean()
    errors = test.rating - train.rating.mean()
    for key in keys:
        effects = resid.groupby(train[key]).sum() / (
            resid.groupby(train[key]).size() + penalty
        )
        resid = resid - train[key].map(effects)
        errors = errors - test[key].map(effects).fillna(0)
    return errors


def split(
    df: pd.DataFrame, one_in: int, seed: int, tie_breakers: Sequence[str] = ()
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Return a stratified split into training, scorable holdout and cold-start holdout rows."""
    bin_edges = set(df.rating.quantile([0.25, 0.5, 0.75])) - {df.rating.min()}
    hash_keys = (
        f"{seed}:{user}:{movie}" for user, movie in zip(df.user_id, df.movie_id)
    )
    df = df.assign(
        draw=[hashlib.md5(key.encode()).hexdigest() for key in hash_keys],
        stratum=[sum(edge < rating for edge in bin_edges) for rating in df.rating],
    ).sort_values(
        ["draw", "rating", *tie_breakers], na_position="first", ignore_index=True
    )
    strata = df.groupby("stratum")
    is_holdout = strata.cumcount() * one_in < strata.rating.transform("size")
    train, holdout = df[~is_holdout], df[is_holdout]
    is_known = holdout.user_id.isin(train.user_id) & holdout.movie_id.isin(
        train.movie_id
    )
    return train, holdout[is_known], holdout[~is_known]


def archive_members(content: bytes | None) -> dict[str, list[str]]:
    """Return the lines of `ratings.dat` and `movies.dat` in a zip archive, keyed by file name."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {}
    for path in archive.namelist():
        if (name := path.split("/")[-1]) in ("ratings.dat", "movies.dat"):
            *lines, last_line = re.split("\r?\n", archive.read(path).decode())
            members[name] = [*lines, last_line] if last_line else lines
    return members


def read_archives(data_dir: str) -> dict[int, dict[str, list[str]]]:
    archives = pd.read_parquet(f"{data_dir}/rating_archives.parquet")
    return dict(zip(archives.archive_id, map(archive_members, archives.zip_bytes)))


def _parse_number(field: str, kind: type = int) -> int | float | None:
    fraction = r"(\.[0-9]+)?" if kind is float else ""
    return (
        kind(field) if re.fullmatch(rf" *-?[0-9]{{1,18}}{fraction} *", field) else None
    )


def archive_base_rows(data_dir: str) -> list[tuple]:
    """Return `(archive_id, user_id, movie_id, rating, ts, title, genres)` from valid archives."""
    rows = []
    for archive_id, members in read_archives(data_dir).items():
        if len(members) < 2:
            continue
        movies_by_id = {}
        for line in members["movies.dat"]:
            movie_id, title, genres, *_ = *line.split("::", 2), "", ""
            movies_by_id.setdefault(_parse_number(movie_id), []).append((title, genres))
        for line in members["ratings.dat"]:
            fields = line.split("::")
            values = tuple(map(_parse_number, fields, (int, int, float, int)))
            if len(fields) == 4 and None not in values[:2]:
                entries = movies_by_id.get(values[1], [(None, None)])
                rows += [(archive_id, *values, *entry) for entry in entries]
    return rows
