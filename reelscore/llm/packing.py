"""Pack token pieces into training sequences using a plan built from their length histogram."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.arrays import lengths_to_offsets
from reelscore.llm.batches import add_struct_fields
from reelscore.llm.pack_plan import SequenceGroup, plan_sequences
from reelscore.llm.tables import add_row_numbers, settle, unique_column_name


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously. Only the histogram is collected to the
    driver. Pieces of equal length are assigned to slots in row-hash order, so the result does not
    depend on input order or partitioning. Duplicate rows each get their own slot. Existing columns
    with the output names are overwritten. Empty input gives empty output.
    """
    row_id_col = unique_column_name(pieces, "_row")
    hash_col = unique_column_name(pieces, "_draw")
    temp_columns = {
        row_id_col: F.monotonically_increasing_id(),
        hash_col: F.xxhash64(F.struct("*")),
    }
    pieces = settle(pieces.withColumns(temp_columns))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        _build_placement_table(plan_sequences(histogram))
    )

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        lengths, first_sequences, first_offsets, copies, repeats = broadcast_plan.value
        run_starts = lengths_to_offsets(copies * repeats)
        row_numbers = row_numbers.to_numpy()
        run_idx = np.searchsorted(run_starts, row_numbers, side="right") - 1
        sequence_idx, copy_idx = np.divmod(
            row_numbers - run_starts[run_idx], copies[run_idx]
        )
        columns = (
            first_sequences[run_idx] + sequence_idx,
            first_offsets[run_idx] + copy_idx * lengths[run_idx],
        )
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    # Sort only the key columns, so the token ids are shuffled just once, in the final join.
    numbered_df, _ = add_row_numbers(
        pieces.select(row_id_col, "length", hash_col), ["length", hash_col], "number"
    )
    slots_df = add_struct_fields(
        numbered_df, assign_slots, "sequence_id long, offset long", "number"
    )
    payload_df = pieces.drop(hash_col, "sequence_id", "offset")
    return payload_df.join(
        slots_df.select(row_id_col, "sequence_id", "offset"), row_id_col
    ).drop(row_id_col)


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate placed pieces into `sequence_id, ids, offsets, doc_ids`, one row per sequence.

    `offsets` holds the start of each piece. A piece without a document id has a null in `doc_ids`.
    Other columns are ignored, and empty input gives empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    packed_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            packed_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def _build_placement_table(groups: list[SequenceGroup]) -> np.ndarray:
    """Return one column per run, sorted by length: length, first sequence, offset, copies, repeats."""
    placements, first_sequence = [], 0
    for group in groups:
        offset = 0
        for length, copies in group.runs:
            placements.append((length, first_sequence, offset, copies, group.repeats))
            offset += length * copies
        first_sequence += group.repeats
    return np.array(sorted(placements), np.int64).reshape(-1, 5).T
