"""Jobs that ingest raw data and write results.

Input is read from the line and archive tables in the data directory or, if a folder is given, from
the text or zip files in that folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.audit import audit_delivery
from reelscore.operators.totals import mean_rating, movie_totals, filter_rated
from reelscore.plans.loading import load_exports, load_lines
from reelscore.queries import sql_parts as sql
from reelscore.sources.archives import EXPORT_MEMBERS, open_archives, unpack_archives
from reelscore.sources.lines import open_lines, parse_movie_lines, parse_rating_lines
from reelscore.sources.store import TableStore
from reelscore.sources.tables import read_table


def scan_ratings(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse rating lines into typed columns, with a `status` column that flags invalid lines."""
    return parse_rating_lines(open_lines(spark, data_dir, "rating_lines", folder)).drop(
        "line"
    )


SCAN_RATINGS_SQL = f"WITH {sql.PARSED_RATINGS_CTE} SELECT * FROM parsed_ratings"


def delivery_report(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count valid and invalid lines per rating file, to detect a corrupt export before loading."""
    return audit_delivery(scan_ratings(spark, data_dir, folder=folder))


DELIVERY_REPORT_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'field_count') AS n_field_count,
       count(*) FILTER (status = 'bad_id') AS n_bad_id,
       count(*) FILTER (status = 'ok') AS n_accepted,
       count(*) FILTER (status = 'ok' AND rating IS NULL) AS n_null_rating,
       count(*) FILTER (status = 'ok' AND ts IS NULL) AS n_null_ts,
       count(*) FILTER (status = 'ok' AND NOT (rating BETWEEN 0.5 AND 5 AND rating % 0.5 = 0))
           AS n_off_scale
FROM parsed_ratings GROUP BY file_name
"""


def scan_movies(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse catalogue lines into id, title and genres, without cleaning the text."""
    return parse_movie_lines(open_lines(spark, data_dir, "movie_lines", folder)).drop(
        "line"
    )


SCAN_MOVIES_SQL = (
    f"WITH {sql.PARSED_MOVIES_CTE} SELECT * EXCLUDE (line_id) FROM parsed_movies"
)


def scan_archive_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    members: Sequence[str] = EXPORT_MEMBERS,
    output: str | None = None,
) -> DataFrame:
    """Read numbered lines from the given zip members, and write errors to `archive_faults`."""
    unpacked = unpack_archives(open_archives(spark, data_dir, folder), members)
    TableStore(spark, output).publish("archive_faults", unpacked.faults())
    return unpacked.lines()


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_folder: str | None = None,
    movies_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load rating and catalogue files into the base table, quarantining invalid lines."""
    return load_lines(
        open_lines(spark, data_dir, "rating_lines", ratings_folder),
        open_lines(spark, data_dir, "movie_lines", movies_folder),
        TableStore(spark, output),
    )


LOAD_TEXT_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}, {sql.PARSED_MOVIES_CTE}
SELECT user_id, movie_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN parsed_movies USING (movie_id) WHERE status = 'ok'
"""


def load_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load zipped exports into the base table, quarantining invalid archives and lines."""
    return load_exports(
        open_archives(spark, data_dir, folder), TableStore(spark, output)
    )


def write_results(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish per-movie counts and means as Parquet and CSV, then read back and union both."""
    ratings = filter_rated(read_table(spark, data_dir, "ratings"))
    totals = movie_totals(ratings, read_table(spark, data_dir, "movies"))
    means = totals.select("movie_id", "title", "genres", "n", mean_rating())
    store = TableStore(spark, output)
    parquet_df = store.publish("movie_means", means)
    csv_df = store.publish("movie_means_csv", parquet_df, "csv")
    parquet_with_format = parquet_df.select(F.lit("parquet").alias("file_format"), "*")
    return parquet_with_format.union(csv_df.select(F.lit("csv"), "*"))


WRITE_RESULTS_SQL = f"""
WITH {sql.BASE_CTE}
SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM (SELECT movie_id, title, genres, count(*) AS n, avg(rating) AS mean_rating
      FROM rated GROUP BY ALL)
"""
