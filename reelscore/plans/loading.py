"""Load raw text lines into the base table of ratings with titles and genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.operators.lookup import lookup
from reelscore.session import map_concurrently
from reelscore.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, unpack_archives
from reelscore.sources.lines import parse_movie_lines, parse_rating_lines
from reelscore.sources.scratch import materialize
from reelscore.sources.store import TableStore
from reelscore.sources.tables import RATING_COLUMNS


def load_lines(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    store: TableStore,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Parse and join the lines, and return the published `base` table.

    The join key is the `scope` columns plus `movie_id`. Movies are not deduplicated, so a duplicate
    key fans out its ratings. Duplicate keys are written to `repeated_movie_ids`, and invalid lines
    to `rejected_rating_lines` and `rejected_movie_lines`.
    """
    parsed = [parse_rating_lines(rating_lines), parse_movie_lines(movie_lines)]
    ratings, movies = map_concurrently(store.spark, materialize, parsed)

    join_keys = [*scope, "movie_id"]
    valid_ratings = ratings.filter("status = 'ok'").select(*scope, *RATING_COLUMNS)
    valid_movies = movies.filter("movie_id IS NOT NULL").select(
        *join_keys, "title", "genres"
    )
    lines_per_id = valid_movies.groupBy(*join_keys).agg(F.count("*").alias("n_lines"))
    rejected_ratings = ratings.filter("status <> 'ok'").select(
        *rating_lines.columns, "status"
    )
    tables = {
        "base": lookup(valid_ratings, valid_movies, join_keys),
        "rejected_rating_lines": rejected_ratings,
        "rejected_movie_lines": movies.filter("movie_id IS NULL").select(
            *movie_lines.columns
        ),
        "repeated_movie_ids": lines_per_id.filter("n_lines > 1"),
    }
    return store.publish_all(tables)["base"]


def load_exports(archives: DataFrame, store: TableStore) -> DataFrame:
    """Load zipped exports with `load_lines`, joining ratings to movies within each archive.

    Archives that are unreadable or missing a member are recorded in `unusable_archives`.
    """
    unpacked = unpack_archives(archives)
    store.publish("unusable_archives", unpacked.faults())
    lines = unpacked.lines(complete_only=True)
    return load_lines(
        lines.filter(F.col("member") == RATINGS_MEMBER).drop("member"),
        lines.filter(F.col("member") == MOVIES_MEMBER).drop("member"),
        store,
        scope=["archive_id"],
    )
