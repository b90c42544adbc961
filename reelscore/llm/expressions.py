"""Column expressions for processing arbitrarily long arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_CHUNK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of an integer array from 0, such as a running sum or maximum.

    Each append copies the array, so the scan is chunked to avoid quadratic time.
    """

    def exclusive_scan(items: Column, initial: Column) -> Column:
        prefixes = F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, F.size(items))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        return F.flatten(
            F.zip_with(chunks, exclusive_scan(totals, F.lit(0)), exclusive_scan)
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SCAN_CHUNK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_CHUNK_SIZE))

    return let(let(values, split_into_chunks), scan_chunks)
