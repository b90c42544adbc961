"""Spaced seeds as column expressions.

A mask such as `1110111` hashes the tokens at its 1 positions and ignores those at its 0 positions,
so a seed can still match when a word has been substituted.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for finding overlaps: `min_agreeing` matches within `window` aligned tokens.

    The family must be lossless: for any substitution positions, some mask placement avoids them all.
    """

    masks: tuple[str, ...] = ("1110111", "111000010011")
    window: int = 16
    min_agreeing: int = 13

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substitutions in combinations(
            range(self.window), self.window - self.min_agreeing
        ):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"no mask fits between substitutions at {substitutions}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The token offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def slack(self) -> int:
        """The maximum start offset of a mask within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def whole_item_offsets(self) -> list[list[int]]:
        """Contiguous offsets for each item length that fits a mask but must match in full."""
        return [
            list(range(size))
            for size in range(self.window - self.slack, self.min_agreeing)
        ]

    @property
    def strict_offsets(self) -> list[list[int]]:
        """Offsets of full-window masks that each ignore only two tokens per substitution.

        With the defaults, each mask hashes ten tokens and spans at least thirteen, so a phrase too
        short to count as an overlap cannot match one on its own.
        """
        n_substitutions = self.window - self.min_agreeing
        period = max(self.window // 2, n_substitutions + 1)
        return [
            [offset for offset in range(self.window) if offset % period not in ignored]
            for ignored in combinations(range(period), n_substitutions)
        ]

    @property
    def exact_offsets(self) -> list[list[int]]:
        """All sets of `min_agreeing` offsets that include 0. A match on any one is an overlap."""
        return [
            [0, *rest]
            for rest in combinations(range(1, self.window), self.min_agreeing - 1)
        ]


def generate_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Generate one `seed` row for each `position` in `tokens` and each mask that fits there."""
    position = F.col("position")
    n_tokens = F.size("tokens")
    seeds = [
        F.when(
            position + offsets[-1] < n_tokens,
            F.xxhash64(
                F.lit(mask_idx),
                *(F.get("tokens", position + offset) for offset in offsets),
            ),
        )
        for mask_idx, offsets in enumerate(family.offsets)
    ]
    positions = texts.withColumn("position", F.explode(F.sequence(F.lit(0), n_tokens)))
    return positions.withColumn("seed", F.explode(F.array(*seeds))).filter(
        "seed IS NOT NULL"
    )


def generate_window_seeds(
    windows: DataFrame, offsets: Sequence[list[int]]
) -> DataFrame:
    """Generate one `seed` row for each mask that fits at the start of the `window` token array.

    Masks are passed as data because inlining dozens would generate code too large to compile well.
    """
    masks = F.from_json(F.lit(json.dumps(offsets)), "array<array<int>>")
    masked = windows.withColumn("mask", F.explode(masks))
    seed = F.xxhash64(
        "mask", F.transform("mask", lambda offset: F.get("window", offset))
    )
    return masked.filter(F.array_max("mask") < F.size("window")).withColumn(
        "seed", seed
    )
