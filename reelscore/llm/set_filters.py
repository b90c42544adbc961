"""Set-similarity filters that prune pairs without a full comparison and have no false negatives.

- Prefix filter (Chaudhuri et al., 2006): with shingles in a global order, rarest first, two
  similar sets must share a shingle in their prefixes.
- Positional filter (Xiao et al., 2008): the overlap is bounded by the suffixes that start at the
  first shared shingle.
- Parity filter (Sandes et al., 2020): each shingle flips one bit of a short signature. Shared
  shingles cancel out, so the Hamming distance is at most the size of the symmetric difference.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reelscore.llm.batches import Columns, add_struct_fields
from reelscore.llm.tables import settle
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import release

PARITY_BITS_PER_SHINGLE = 4
MIN_PARITY_WORDS = 4
SCREENED_SCHEMA = "node long, other long, has_more boolean"


def is_similar(
    n_shared: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check whether the Jaccard similarity of two sets is at least `min_percent` percent."""
    return (100 + min_percent) * n_shared >= min_percent * size_sum


def build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index of prefix shingles as `node, component, shingle, reach`.

    A shingle is indexed if it could be the rarest one shared by a similar pair. Only pairs from
    different components are considered. `reach` is the maximum size of the other set.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        F.expr("min(component) < max(component) AS crosses"),
    )
    cross_component = settle(frequencies.filter("crosses").drop("crosses"))
    by_frequency_desc = Window.partitionBy("node").orderBy(
        F.desc("n_holders"), "shingle"
    )
    max_match_size = F.expr(
        f"{100 + min_percent} * n_left div {min_percent} - size AS reach"
    )
    entries = settle(
        lookup(shingles, cross_component, "shingle", "inner")
        .withColumn("n_left", F.row_number().over(by_frequency_desc).cast("long"))
        .filter(f"100 * n_left >= {min_percent} * size")
        .select("node", "component", "shingle", "size", max_match_size)
    )
    release(cross_component)
    bound_exprs = F.min("size").alias("low"), F.max("reach").alias("high")
    size_bounds = settle(entries.groupBy("shingle").agg(*bound_exprs))
    in_bounds = lookup(entries, size_bounds, "shingle").filter(
        "low <= reach AND size <= high"
    )
    return in_bounds.select("node", "component", "shingle", "reach")


def with_parity_signatures(sets: DataFrame) -> DataFrame:
    """Replace `shingles` with the set's `size` and its parity signature, `parities`."""

    def compute_signatures(shingles: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [compute_parity_signatures(shingles)], ["parities"]
        )

    with_signatures = add_struct_fields(
        sets, compute_signatures, "parities array<long>", "shingles"
    )
    return with_signatures.withColumn("size", F.size("shingles").cast("long")).drop(
        "shingles"
    )


def compute_parity_signatures(sets: pa.ListArray) -> pa.ListArray:
    """Compute a parity signature of 64-bit words for each set.

    The word count is a power of two, so a wide signature can be XOR-folded to a narrower width.
    """
    sizes = sets.value_lengths().to_numpy()
    hashes = mix64(sets.flatten().to_numpy()).view(np.int64)
    min_widths = np.maximum(sizes * (PARITY_BITS_PER_SHINGLE / 64), MIN_PARITY_WORDS)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    set_idx = owners(sizes)
    offsets = lengths_to_offsets(widths)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, offsets[set_idx] + (hashes >> 6) % widths[set_idx], 1 << (hashes & 63)
    )
    return to_list_array(words, offsets)


def folded_hamming_distances(
    ours: pa.ListArray, theirs: pa.ListArray, is_open: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance of each pair in `is_open`, at the narrower signature's width."""

    def xor_fold(signature: pa.ListScalar, width: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            signature.values.to_numpy().view(np.uint64).reshape(-1, width)
        )

    widths = np.minimum.outer(
        ours.value_lengths().to_numpy(), theirs.value_lengths().to_numpy()
    )
    distances = np.zeros(is_open.shape, np.int64)
    for width in np.unique(widths[is_open]):
        pair_mask = is_open & (widths == width)
        columns = np.flatnonzero(pair_mask.any(axis=0))
        right_folded = np.array([xor_fold(theirs[column], width) for column in columns])
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            column_mask = pair_mask[row, columns]
            diff_bits = xor_fold(ours[row], width) ^ right_folded[column_mask]
            distances[row, columns[column_mask]] = np.bitwise_count(diff_bits).sum(
                axis=1
            )
    return distances


def screen(
    ours: pa.RecordBatch,
    theirs: pa.RecordBatch,
    is_open: np.ndarray,
    min_percent: int,
    n_best: int,
) -> Columns:
    """Return the `n_best` closest candidates that pass the filters for each node in `ours`.

    The last column indicates whether any passing pairs were dropped by the `n_best` limit.
    """
    left_sizes = ours["size"].to_numpy()
    right_sizes = theirs["size"].to_numpy()
    is_open = is_open & (left_sizes[:, None] <= theirs["reach"].to_numpy())
    is_open &= right_sizes <= ours["reach"].to_numpy()[:, None]
    rows, columns = np.nonzero(is_open)
    size_sums = left_sizes[rows] + right_sizes[columns]
    distances = folded_hamming_distances(ours["parities"], theirs["parities"], is_open)[
        is_open
    ]
    passed = np.flatnonzero(
        is_similar((size_sums - distances) // 2, size_sums, min_percent)
    )

    ranked = passed[np.lexsort((distances[passed] / size_sums[passed], rows[passed]))]
    top_k = ranked[concat_ranges(0, np.bincount(rows[passed])) < n_best]
    endpoints = (
        ours["node"].to_numpy()[rows[top_k]],
        theirs["node"].to_numpy()[columns[top_k]],
    )
    return (
        np.maximum(*endpoints),
        np.minimum(*endpoints),
        np.full(len(top_k), len(top_k) < len(passed)),
    )
