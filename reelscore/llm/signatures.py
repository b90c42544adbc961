"""Shingle sets, their b-bit MinHash signatures and the keys of a multi-index Hamming join."""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscore.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from reelscore.llm.words import TokenizedTexts


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words yields one shingle, or
    none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_windows = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = words.window_hashes(shingle_size)[
        concat_ranges(words.offsets[:-1], n_windows)
    ].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(owners(n_windows))
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of `n_chunks * chunk_size` symbols of `bits` bits each.

    By the pigeonhole principle, two signatures within Hamming distance `radius` have a chunk with
    at most `chunk_errors` mismatches (Norouzi, Punjani and Fleet, 2012). Each combination of
    mismatch positions gets a key that omits them, so such a pair is guaranteed to share a key.

    With the defaults, sets with Jaccard similarity 0.75 differ in 27 symbols on average and the
    radius is 35. Most pairs beyond it also share a key: the miss rate at 0.75 is one in a million.
    """

    n_chunks: int = 18
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_size):
            raise ValueError(
                "expected 1 to 16 bits, and fewer errors than a chunk has symbols"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a b-bit MinHash signature for each set, with one symbol per permutation."""
        hashes = (mix64(shingles) >> 32).astype(np.uint32) | 1
        multipliers = (mix64(np.arange(self.length)) >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.length), np.uint32)
        permuted = np.empty_like(hashes)
        for column, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[non_empty, column] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )
        return (mix64(min_hashes) % (1 << self.bits)).astype(np.int16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's join keys, one per chunk and set of mismatch positions."""
        terms = mix64(signatures.astype(np.uint16) + (np.arange(self.length) << 16))
        terms = terms.reshape(len(signatures), self.n_chunks, self.chunk_size)
        match_positions = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.hstack(
            [terms[:, :, positions].sum(axis=2) for positions in match_positions]
        )
