"""Data quality checks for non-fatal issues in a rating history or a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.operators.features import get_release_years, with_rating_year
from reelscore.sources.tables import ID_COLUMNS, RATING_COLUMNS

RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
CHECKS = (
    "null_rating",
    "null_ts",
    "off_scale",
    "repeated_row",
    "repeated_pair",
    "unlisted_movie",
    "no_release_year",
    "rated_before_release",
)


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(check_name, n_rows, share)` of failing rows per check; a row may fail several."""
    failure_counts = _count_invalid_values(ratings, movies).unionByName(
        _count_duplicates(ratings), allowMissingColumns=True
    )
    totals = failure_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("n", *CHECKS))
    )
    checks = totals.unpivot("n", list(CHECKS), "check_name", "n_rows")
    return checks.select(
        "check_name", "n_rows", F.try_divide("n_rows", "n").alias("share")
    )


def audit_delivery(parsed_lines: DataFrame) -> DataFrame:
    """Count rejected lines by reason, and quality issues in accepted lines, for each file."""
    is_accepted = F.col("status") == "ok"
    return parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == "field_count").alias("n_field_count"),
        F.count_if(F.col("status") == "bad_id").alias("n_bad_id"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(is_accepted & F.isnull("rating")).alias("n_null_rating"),
        F.count_if(is_accepted & F.isnull("ts")).alias("n_null_ts"),
        F.count_if(is_accepted & ~F.col("rating").isin(*RATING_SCALE)).alias(
            "n_off_scale"
        ),
    )


def _count_invalid_values(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count failures per movie and rating year, aggregating first to keep the join small."""
    counts = (
        with_rating_year(ratings)
        .groupBy("movie_id", "rating_year")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.isnull("rating")).alias("null_rating"),
            F.count_if(F.isnull("ts")).alias("null_ts"),
            F.count_if(~F.col("rating").isin(*RATING_SCALE)).alias("off_scale"),
        )
    )
    listed_movies = get_release_years(movies).withColumn("is_listed", F.lit(True))
    return counts.join(listed_movies, "movie_id", "left").selectExpr(
        "*",
        "if(is_listed IS NULL, n, 0) AS unlisted_movie",
        "if(is_listed AND release_year IS NULL, n, 0) AS no_release_year",
        "if(rating_year < release_year, n, 0) AS rated_before_release",
    )


def _count_duplicates(ratings: DataFrame) -> DataFrame:
    """Count exact duplicates and duplicate keys per user and movie, excluding first occurrences."""
    row_counts = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("copies"))
    return row_counts.groupBy(*ID_COLUMNS).agg(
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        (F.sum("copies") - 1).alias("repeated_pair"),
    )
