"""Whitespace tokenisation, dictionary encoding and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelscore.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def normalize_whitespace(column: str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(column, r"[\x09-\x0D]\s*+|\x20\s++", " "))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as dictionary-encoded words.

    The words of text `i` are `codes[offsets[i]:offsets[i + 1]]`, each an index into `vocabulary`.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, without normalising the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.indices.to_numpy()[is_word], offsets, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def spread(self, values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return values.to_numpy(zero_copy_only=False)[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every `size`-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the `size`-word window starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.codes)) + self.owners * size
        padded = np.zeros(len(self.codes) + len(self.offsets) * size, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        hashes = padded[:-size].copy()
        for shift in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[shift : shift - size]
        return hashes[positions]

    def join(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each of the given word spans into a space-separated string."""
        span_words = self.vocabulary.cast(pa.string()).take(
            self.codes[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(
            to_list_array(span_words, lengths_to_offsets(lengths)), " "
        )
