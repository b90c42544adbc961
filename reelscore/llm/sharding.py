"""Deterministic shuffling into equal-sized shards using a Feistel permutation of row numbers.

A row's position depends only on its row number, the row count and the seed, and the mapping is
invertible. A reader can therefore resume from any position without a stored ordering.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelscore.llm.arrays import mix64
from reelscore.llm.batches import add_struct_fields
from reelscore.llm.tables import add_row_numbers, row_key, unique_column_name

N_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of `0 .. size - 1` (Black and Rogaway, 2002).

    The network's domain is `size` rounded up to a power of four. Cycle walking reapplies the
    network to out-of-range results, which takes fewer than four steps on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (`slot * n_shards + shard`) back to row numbers."""
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed])) + np.arange(N_ROUNDS, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, network: Callable) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"expected numbers from 0 to {self.size - 1}")
        bits = self._half_bits
        pending = np.arange(len(values))
        while pending.size:
            left, right = network(*np.divmod(values[pending], 1 << bits))
            values[pending] = (left << bits) | right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) >> (64 - self._half_bits))
        return left, right

    def _decrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) >> (64 - self._half_bits)), left
        return left, right


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Add `shard` and `slot`. Shard sizes differ by at most one row; slots are consecutive from 0.

    Rows are numbered by `order` (default: the document row key), so the result is independent of
    input partitioning. Every row gets a unique position, even if it contains nulls. Rows that tie
    on `order`, such as duplicates, may swap positions between runs. Shards are not balanced by text
    length. Existing columns with the output names are overwritten; empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_num_col = unique_column_name(df, "_number")
    numbered, n_rows = add_row_numbers(df, order or [row_key()], row_num_col)
    permutation = FeistelPermutation(n_rows, seed)

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        slot, shard = np.divmod(permutation.forward(row_numbers.to_numpy()), n_shards)
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    return add_struct_fields(
        numbered, assign_slots, "shard int, slot long", row_num_col
    ).drop(row_num_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory at `path`, with one `shard=N` partition per shard.

    Within a shard, file name order matches slot order. Large shards span multiple tasks and files.
    All columns are written unchanged. Empty input produces a directory with no partitions.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
