"""Helpers for running NumPy and Arrow code on text columns in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.llm.tables import unique_column_name, text_or_empty

# Intermediate arrays take tens of bytes per byte of text, so cap the slice size independently of
# Spark's batch size.
SLICE_BYTES = 2 * 2**20
BYTES_PER_ROW = 64
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of `texts`, each exceeding `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + BYTES_PER_ROW
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column, which must not contain nulls."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the 64 MB default batch size unless configured, as a task holds several copies."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with small batches, releasing unused Arrow memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df)
    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map `transform` over size-limited slices of a DataFrame with a `text` column."""
    output_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.record_batch(list(transform(batch)), schema=output_schema)

    return map_batches(df, transform_batches, schema)


def add_text_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *extra_cols: str | Column,
    text: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to the text column and any `extra_cols`.

    Only those columns are sent to the Python worker. Null texts are passed as empty strings.
    """
    output_schema = arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                list(compute(*(col[rows] for col in columns))), schema=output_schema
            )
            for rows in iter_text_slices(columns[0], max_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    return add_struct_fields(
        df, compute_batch, schema, text_or_empty(text), *extra_cols
    )


def add_struct_fields(
    df: DataFrame,
    compute: Callable[..., pa.Array],
    schema: str,
    *input_cols: str | Column,
) -> DataFrame:
    """Run `compute` as an Arrow UDF and add the fields of its struct result as columns."""
    _limit_arrow_batch_size(df)
    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter on its result.
    udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_col = unique_column_name(df, "_result")
    new_cols = {
        name: F.col(result_col)[name] for name in StructType.fromDDL(schema).names
    }
    return (
        df.withColumn(result_col, udf(*input_cols))
        .withColumns(new_cols)
        .drop(result_col)
    )
