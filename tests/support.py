"""Helpers for building small tables and comparing results."""

import datetime
import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.sources.tables import SCHEMAS, create_local_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_ratings_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from `(user, movie, rating)` or `(user, movie, rating, ts)` rows."""
    fields = SCHEMAS["ratings"].split(", ")
    return create_local_df(
        spark, rows, ", ".join(fields[: len(rows[0]) if rows else None])
    )


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write a standard table to Parquet atomically, so streams never read a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every standard table to `folder`, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from a mapping of file names to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def to_utc_datetime(ts: float) -> datetime.datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.datetime.fromtimestamp(ts, datetime.UTC)


def collect_sorted(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, ignoring floating-point noise when ordering."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v + 1e-7 / 3, 5) if isinstance(v, float) else v)
            for v in row
        ]

    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within `tolerance`."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            view_sql = (
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
            connection.execute(view_sql).fetchall()
        result = connection.execute(statement)
        dtypes = [
            (name, DUCKDB_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
            for name, duckdb_type, *_ in result.description
        ]
        return dtypes, result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB statement's result."""
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


class ConcurrentCases:
    """Run a test class's selected cases concurrently, since small jobs leave most cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(
        cls, request, check: Callable[[str], None]
    ) -> Iterator[dict[str, Future]]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(5)
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
