"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame

from reelscore.sources.lines import parse_rating_lines
from reelscore.streaming.output import RunningJob, StreamOutput


def ingest_rating_lines(lines_df: DataFrame, output: StreamOutput) -> RunningJob:
    """Parse `(file_name, line)` rows and append them to `delivered_ratings`.

    The table is partitioned by `status`, so rejected lines are quarantined with their raw text in
    the same commit as the valid rows. The job's result contains only the valid rows.
    """
    parsed_df = parse_rating_lines(lines_df.select("file_name", "line"))
    job = output.append("delivered_ratings", parsed_df, partition_by=["status"])

    def read_valid_ratings() -> DataFrame:
        return job.result().filter("status = 'ok'").drop("line", "status")

    return RunningJob(job.queries, read_valid_ratings)
