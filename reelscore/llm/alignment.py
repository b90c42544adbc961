"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np

COLUMNS_PER_STRIP = 8192


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`.

    `left` is halved, and `right` is split where the LCS lengths of the two halves have the largest
    sum. Before each split, items found on only one side are dropped, and the common prefix and
    suffix are matched directly.
    """
    aligned, stack = [], [(range(len(left)), right)]
    while stack:
        indices, right_items = stack.pop()
        common = {left[i] for i in indices}.intersection(right_items)
        indices = [i for i in indices if left[i] in common]
        right_items = [item for item in right_items if item in common]
        for _ in range(2):
            while indices and right_items and left[indices[-1]] == right_items[-1]:
                aligned.append(indices.pop())
                right_items.pop()
            indices.reverse()
            right_items.reverse()
        if len(indices) == 1:
            aligned += indices * (left[indices[0]] in right_items)
        elif indices and right_items:
            items = [left[i] for i in indices]
            mid = len(indices) // 2
            prefix_lengths = _lcs_prefix_lengths(items[:mid], right_items)
            suffix_lengths = _lcs_prefix_lengths(items[mid:][::-1], right_items[::-1])[
                ::-1
            ]
            split = np.argmax(prefix_lengths + suffix_lengths)
            stack += [
                (indices[:mid], right_items[:split]),
                (indices[mid:], right_items[split:]),
            ]
    return sorted(aligned)


def _lcs_prefix_lengths(items: Sequence[int], right_items: Sequence[int]) -> np.ndarray:
    """Return the LCS length of `items` and each prefix of `right_items`.

    Each row of the dynamic programming table is a bit vector, with a zero bit wherever the length
    increases (Crochemore et al., 2001). The table is processed in column strips that propagate one
    carry per row, because full-width bit masks would take quadratic memory.
    """
    carries = bytearray(len(items))
    deltas = [np.zeros(1, np.uint8)]
    for start in range(0, len(right_items), COLUMNS_PER_STRIP):
        strip = right_items[start : start + COLUMNS_PER_STRIP]
        masks = {}
        for column, item in enumerate(strip):
            masks[item] = masks.get(item, 0) | 1 << column
        row = ones = (1 << len(strip)) - 1
        for i, item in enumerate(items):
            if (matched := row & masks.get(item, 0)) or carries[i]:
                total = row + matched + carries[i]
                row, carries[i] = (total | (row - matched)) & ones, total >> len(strip)
        packed = np.frombuffer(
            (ones - row).to_bytes(len(strip) // 8 + 1, "little"), np.uint8
        )
        deltas.append(np.unpackbits(packed, count=len(strip), bitorder="little"))
    return np.cumsum(np.concatenate(deltas), dtype=np.int64)
