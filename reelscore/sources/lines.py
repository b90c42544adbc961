"""Readers and parsers for headerless, `::`-delimited text files.

The format has no quoting, so files are read as plain text: a CSV reader would corrupt titles that
start with a quote. The parsers accept any batch or streaming DataFrame with a `line` column,
preserve its columns and never drop rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.fields import parse_decimal, parse_integer
from reelscore.sources.tables import file_stream_reader, read_table

FIELD_SEPARATOR = "::"


def read_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in a directory as `(file_name, line)` rows."""
    return _with_file_name(spark.read.text(directory))


def stream_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream `(file_name, line)` rows from files as they arrive in a directory."""
    return _with_file_name(file_stream_reader(spark).text(directory))


def open_lines(
    spark: SparkSession, data_dir: str, table: str, directory: str | None
) -> DataFrame:
    """Read lines from the files in `directory` if given, otherwise from `table` in `data_dir`."""
    if directory:
        return read_text_lines(spark, directory)
    return read_table(spark, data_dir, table).select("file_name", "line")


def _with_file_name(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name but leaves "+" literal, so escape it before decoding.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into `user_id`, `movie_id`, `rating`, `ts` and `status` columns.

    The status is `field_count` if there are not exactly four fields, `bad_id` if either ID cannot
    be parsed, and `ok` otherwise. A malformed rating or timestamp becomes null without rejecting
    the row. The raw `line` is retained only for rejected rows.
    """
    fields = F.split("line", FIELD_SEPARATOR)
    split_df = lines_df.withColumn("_fields", F.when(F.size(fields) == 4, fields))
    typed_df = split_df.withColumns(
        {
            "user_id": parse_integer(F.get("_fields", 0)),
            "movie_id": parse_integer(F.get("_fields", 1)),
            "rating": parse_decimal(F.get("_fields", 2)),
            "ts": parse_integer(F.get("_fields", 3)),
        }
    )
    status = (
        F.when(F.isnull("_fields"), "field_count")
        .when(F.isnull("user_id") | F.isnull("movie_id"), "bad_id")
        .otherwise("ok")
    )
    rejected_line = F.when(F.col("status") != "ok", F.col("line"))
    return (
        typed_df.withColumn("status", status)
        .withColumn("line", rejected_line)
        .drop("_fields")
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into `movie_id`, `title` and `genres` columns.

    Lines are split on the first two separators only, so any others remain in `genres`. Missing
    text fields become empty strings and a malformed ID becomes null.
    """
    fields = F.split("line", FIELD_SEPARATOR, 3)
    return lines_df.withColumns(
        {
            "movie_id": parse_integer(F.get(fields, 0)),
            "title": F.coalesce(F.get(fields, 1), F.lit("")),
            "genres": F.coalesce(F.get(fields, 2), F.lit("")),
        }
    )
