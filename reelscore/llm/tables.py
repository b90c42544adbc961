"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.sources.scratch import materialize
from reelscore.sources.tables import create_local_df

LAST_ID = 2**63 - 1
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writes that need shuffle cleanup, and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory, such as `documents`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null document sort key that is equal only for duplicate rows."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Project the documents to `doc_id`, `row_key` and `text`."""
    return docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no column of `rows`, ignoring case."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared scratch storage and delete its upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection, so a multi-step job
    would need disk space for all of its steps at once.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session, restoring the config when the last thread exits."""
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(FREE_SHUFFLE_FILES),
        )
        spark.conf.set(FREE_SHUFFLE_FILES, True)
        _shuffle_cleanup_state[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original
            else:
                spark.conf.set(FREE_SHUFFLE_FILES, original)


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in `order`, and return the result and its row count.

    Only one count per sorted partition is collected to the driver. Ties are broken by input
    partition ID, so a very frequent sort key does not skew a single task.
    """
    part_col, id_col, offset_col = (
        unique_column_name(rows, c) for c in ("_part", "_place", "_shift")
    )
    ordered = rows.withColumn(part_col, F.spark_partition_id()).orderBy(
        *order, part_col
    )
    with_ids = settle(
        ordered.withColumns(
            {part_col: F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    part_stats = sorted(
        with_ids.groupBy(part_col).agg(F.min(id_col), F.count("*")).collect()
    )
    starts = [0, *accumulate(n for _, _, n in part_stats)]
    offsets = create_local_df(
        rows.sparkSession,
        [
            (part_id, start - min_id)
            for (part_id, min_id, _), start in zip(part_stats, starts)
        ],
        f"{part_col} int, {offset_col} long",
    )
    numbered = with_ids.join(F.broadcast(offsets), part_col).withColumn(
        name, F.col(id_col) + F.col(offset_col)
    )
    return numbered.drop(part_col, id_col, offset_col), starts[-1]
