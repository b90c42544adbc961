"""Plan sequence packing from a length histogram by non-negative least squares (Krell et al., 2021).

A pattern is a small combination of lengths that fills a sequence exactly. Pattern repeat counts are
fitted to the histogram and rounded, and the remaining pieces are packed by best-fit decreasing.
Runtime and plan size depend only on the capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

from reelscore.llm.arrays import mix64

MAX_PIECES_PER_PATTERN = 6
CHAINS_PER_LENGTH = 6
PATTERN_SHARES = (1.0, 0.5, 0.0)
# Stop fitting once the relative improvement in squared error falls below this value.
TOLERANCE = 2e-3


@dataclass(frozen=True)
class SequenceGroup:
    """A group of `repeats` sequences with the same layout, given as `(length, copies)` runs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[SequenceGroup]:
    """Return sequence groups with a slot for every piece.

    `histogram[n]` is the number of pieces of length n, up to the capacity. When short pieces are
    scarce, patterns can consume those needed to fill up the long residual pieces. Scaled-down
    repeat counts are therefore also tried, and the largest scale with the fewest sequences is used.
    """
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    rounded = (
        round_repeats(patterns, scale * repeats, histogram) for scale in PATTERN_SHARES
    )
    plans = (groups + best_fit_decreasing(residual) for groups, residual in rounded)
    return min(plans, key=lambda plan: sum(group.repeats for group in plan))


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return distinct, zero-padded rows of observed lengths that sum to the capacity.

    Patterns of one or two pieces are enumerated exhaustively. There are too many deeper ones, so
    each length seeds a few chains that are extended with lengths sampled from the histogram. Every
    chain prefix that can be completed with one more piece yields a pattern.
    """
    capacity = len(histogram) - 1
    cumulative_counts = np.cumsum(histogram)
    first_lengths = np.repeat(np.flatnonzero(histogram), CHAINS_PER_LENGTH)
    chains = np.zeros((len(first_lengths), MAX_PIECES_PER_PATTERN), int)
    chains[:, 0] = first_lengths
    uniform_samples = (mix64(np.arange(chains.size)) >> 11).reshape(
        chains.shape
    ) / 2**53
    patterns = []
    for depth in range(1, MAX_PIECES_PER_PATTERN):
        free_space = capacity - chains.sum(axis=1)
        chains[:, depth] = free_space
        patterns.append(chains[(free_space == 0) | (histogram[free_space] > 0)])
        n_shorter = cumulative_counts[np.maximum(free_space - 1, 0)]
        sampled_lengths = np.searchsorted(
            cumulative_counts, uniform_samples[:, depth] * n_shorter, side="right"
        )
        chains[:, depth] = np.where(n_shorter > 0, sampled_lengths, 0)
    return np.unique(np.sort(np.concatenate(patterns), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts by least squares, weighting each length by its inverse count.

    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) keep the counts non-negative
    and never increase the error.
    """
    pattern_idx, slot_idx = np.nonzero(patterns)
    lengths = patterns[pattern_idx, slot_idx]
    weights = 1 / np.maximum(histogram, 1)
    n_pieces = np.bincount(pattern_idx)
    repeats, error = np.ones(len(patterns)), np.inf
    while True:
        fitted_counts = np.bincount(lengths, repeats[pattern_idx], len(histogram))
        previous_error = error
        error = weights @ (fitted_counts - histogram) ** 2
        if (
            error >= (1 - TOLERANCE) * previous_error
            or np.abs(fitted_counts - histogram).max() < 0.01
        ):
            return repeats
        repeats *= n_pieces / np.bincount(
            pattern_idx, (fitted_counts * weights)[lengths]
        )


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceGroup], np.ndarray]:
    """Round repeat counts, capped by the available pieces; return groups and the residual histogram.

    Rounding is cumulative across patterns, so many small fractions are not all rounded to zero.
    """
    order = np.argsort(-repeats, kind="stable")
    target_repeats = np.zeros(len(repeats), np.int64)
    target_repeats[order] = np.diff(np.rint(np.cumsum(repeats[order])), prepend=0)
    residual, groups = histogram.copy(), []
    for idx in order[target_repeats[order] > 0]:
        lengths, copies = np.unique(
            patterns[idx][patterns[idx] > 0], return_counts=True
        )
        if n_repeats := int(
            min(target_repeats[idx], (residual[lengths] // copies).min())
        ):
            residual[lengths] -= n_repeats * copies
            groups.append(
                SequenceGroup(tuple(zip(lengths.tolist(), copies.tolist())), n_repeats)
            )
    return groups, residual


def best_fit_decreasing(histogram: np.ndarray) -> list[SequenceGroup]:
    """Pack pieces, longest first, into the fullest sequence that fits, batching identical sequences."""
    capacity = len(histogram) - 1
    # (free_space, runs, repeats), sorted by free space. Start with enough empty bins for all pieces.
    bins = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, runs, repeats = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, n_remaining)
            n_filled = min(repeats, n_remaining // copies)
            insort(
                bins,
                (free_space - copies * length, (*runs, (length, copies)), n_filled),
            )
            if n_filled < repeats:
                insort(bins, (free_space, runs, repeats - n_filled))
            n_remaining -= n_filled * copies
    return [SequenceGroup(runs, repeats) for _, runs, repeats in bins if runs]
