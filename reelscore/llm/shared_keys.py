"""A single-shuffle inverted index that finds duplicate hash keys and their first occurrences.

The keys are heavily skewed: nearly all occur once, while a few occur in a large share of rows. Each
task therefore runs a map-side combine, so only one of its entries per key needs global comparison.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.arrays import run_start_mask
from reelscore.llm.batches import map_batches

ENTRIES_PER_COMBINE = 2**20
ROWS_PER_BATCH = 2**16

KeyEntries = tuple[np.ndarray, np.ndarray]


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[KeyEntries]],
) -> DataFrame:
    """Return the entries whose key occurs at least twice, as `key, holder, earlier`.

    `extract_entries` maps a partition to arrays of 64-bit keys and the IDs of the records that
    contain them (`holder`). `earlier` is a smaller record ID with the same key: the task-local
    minimum or, for that record itself, the global minimum. Only the global minimum points to itself.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, record_ids in _buffer_entries(extract_entries(batches)):
            yield from _combine_entries(keys.view(np.int64), record_ids).to_batches(
                ROWS_PER_BATCH
            )

    entries = map_batches(df, combine_partition, "key long, holder long, earlier long")
    # Entries resolved map-side need no global comparison, so salt them to spread out hot keys.
    salt = F.when(F.col("earlier") < F.col("holder"), F.col("holder"))
    key_window = Window.partitionBy("key", salt)
    with_stats = entries.withColumns(
        {
            "smallest": F.min("holder").over(key_window),
            "n": F.count("*").over(key_window),
        }
    )
    return with_stats.filter(F.col("earlier").isNotNull() | (F.col("n") > 1)).select(
        "key", "holder", F.least("earlier", "smallest").alias("earlier")
    )


def _buffer_entries(chunks: Iterable[KeyEntries]) -> Iterator[KeyEntries]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= ENTRIES_PER_COMBINE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _combine_entries(keys: np.ndarray, record_ids: np.ndarray) -> pa.Table:
    """Deduplicate entries. `earlier` is the key's minimum record ID, or null if it occurs once."""
    order = np.lexsort((record_ids, keys))
    keys, record_ids = keys[order], record_ids[order]
    is_new_key = run_start_mask(keys)
    starts = np.flatnonzero(is_new_key)
    sizes = np.diff(starts, append=len(keys))
    is_distinct = is_new_key | run_start_mask(record_ids)
    min_ids = np.repeat(record_ids[starts], sizes)[is_distinct]
    is_singleton = np.repeat(sizes == 1, sizes)[is_distinct]
    return pa.table(
        [
            keys[is_distinct],
            record_ids[is_distinct],
            pa.array(min_ids, mask=is_singleton),
        ],
        names=["key", "holder", "earlier"],
    )
