"""Random-hyperplane LSH (Charikar, 2002), with a candidate filter that needs only sketches.

A random hyperplane separates two vectors with probability angle / pi. Consecutive groups of sign
bits form a vector's hash codes, one per table, and the first few hundred bits form its sketch.
Comparing sketches detects both distant pairs and pairs that collided in one of the first tables.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_BITS, MAX_BITS = 6, 31
VECTORS_PER_BUCKET = 128
SKETCH_BITS = 256
# Fraction of the false-negative budget given to the sketch filter. The hash tables get the rest.
SCREEN_MISS_SHARE = 0.1


@dataclass(frozen=True)
class SignHash:
    """LSH with `n_tables` codes of `n_bits` each. Sketches match within Hamming distance `radius`."""

    n_bits: int
    n_tables: int
    radius: int

    @classmethod
    def sized(cls, n_vectors: int, min_cosine: float, miss_rate: float) -> Self:
        """Choose parameters that keep buckets small and meet `miss_rate` at `min_cosine`."""
        n_bits = min(
            max((n_vectors // VECTORS_PER_BUCKET).bit_length(), MIN_BITS), MAX_BITS
        )
        p_flip = math.acos(min_cosine) / math.pi
        n_tables = math.log((1 - SCREEN_MISS_SHARE) * miss_rate) / math.log1p(
            -((1 - p_flip) ** n_bits)
        )
        tail_probs = accumulate(
            math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
            for n in range(SKETCH_BITS, 0, -1)
        )
        radius = sum(prob > SCREEN_MISS_SHARE * miss_rate for prob in tail_probs)
        return cls(n_bits, math.ceil(n_tables), radius)

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's sign bits. The hyperplanes depend only on the dimensionality."""
        shape = vectors.shape[1], max(self.n_tables * self.n_bits, SKETCH_BITS)
        return vectors @ np.random.RandomState(0).standard_normal(shape) > 0

    def codes(self, signs: np.ndarray) -> np.ndarray:
        """Convert each row of sign bits to hash codes, for as many tables as the bits cover."""
        n_tables = min(signs.shape[1] // self.n_bits, self.n_tables)
        bands = signs[:, : n_tables * self.n_bits].reshape(
            len(signs), n_tables, self.n_bits
        )
        return bands @ (1 << np.arange(self.n_bits))

    def bucket(self, n_dimensions: Column, table: Column, code: Column) -> Column:
        """Encode the dimensionality, table index and hash code as a single bucket ID."""
        return (
            F.shiftleft(n_dimensions.cast("long") * self.n_tables + table, self.n_bits)
            + code
        )

    def table_of(self, bucket: Column) -> Column:
        """Extract the table index from a bucket ID."""
        return (F.shiftright(bucket, self.n_bits) % self.n_tables).cast("int")

    def screen(
        self, left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of candidate pairs whose sketches are within `radius`.

        Pairs whose sketches show a collision in an earlier table are excluded.
        """
        distances = np.zeros(is_candidate.shape, np.uint16)
        for left_words, right_words in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        rows, columns = np.nonzero(is_candidate & (distances <= self.radius))
        if not len(rows):
            return rows, columns
        earlier_codes = (
            self.codes(np.unpackbits(side, axis=1))[:, :table] for side in (left, right)
        )
        return filter_non_colliding_pairs(rows, columns, *earlier_codes)


def pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    """Pack the first `SKETCH_BITS` sign bits of each row into bytes."""
    return np.packbits(signs[:, :SKETCH_BITS], axis=1)


def filter_non_colliding_pairs(
    rows: np.ndarray,
    columns: np.ndarray,
    left_codes: np.ndarray,
    right_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs of left `rows` and right `columns` whose hash codes differ in every table."""
    for left, right in zip(left_codes.T, right_codes.T):
        differs = left[rows] != right[columns]
        rows, columns = rows[differs], columns[differs]
    return rows, columns
