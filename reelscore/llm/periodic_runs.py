"""Detect and collapse periodic word runs (tandem repeats), as in spam and degenerate model output.

Uses sparse diagonal dynamic programming. When a text is compared with itself, a run of period `q`
is a contiguous diagonal of matches at lag `q`. In a single left-to-right scan, each word's earlier
occurrences extend the diagonals at their lags. All other diagonals end at that word and are
emitted as runs if they are long enough.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.arrays import range_coverage_mask, run_start_mask
from reelscore.llm.batches import Columns, add_text_columns
from reelscore.llm.words import WHITESPACE, TokenizedTexts

# All occurrences up to this lag are visited. Must be a power of two; affects performance only.
NEAR_LAG = 128
WORD_AFTER_GAP = re.compile(f"[{WHITESPACE}]*[^{WHITESPACE}]+")
RUNS_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed_text string"
)


class PeriodicRun(NamedTuple):
    """A span of `length` words, starting at word index `start`, that repeats every `period` words."""

    start: int
    length: int
    period: int


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add `n_words`, `runs` (sorted by start, then period) and `collapsed_text` columns.

    A run is maximal (it cannot be extended in either direction), has at least `min_words` words and
    repeats its smallest period at least `min_repeats` times. Periods of any length are detected,
    and runs may overlap or nest. `collapsed_text` omits every word after the first period of a run,
    along with its leading whitespace.

    Null and empty texts have no words or runs and are returned unchanged. A text of `n` words takes
    about O(n log n) time, however repetitive it is. Only `text` is read, so duplicate rows get
    identical results. Existing columns with the output names are overwritten; empty input returns
    an empty DataFrame.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three repeats")

    def collapse_batch(texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts)
        all_runs = []
        collapsed_texts = []
        for text, (start, end) in zip(texts, pairwise(words.offsets)):
            runs = list(find_runs(words.codes[start:end], min_words, min_repeats))
            all_runs.append(sorted(runs, key=lambda run: (run.start, run.period)))
            collapsed_texts.append(_collapse_runs(text.as_py(), runs) if runs else None)
        return words.counts, all_runs, collapsed_texts

    runs_df = add_text_columns(docs, collapse_batch, RUNS_SCHEMA)
    return runs_df.withColumn("collapsed_text", F.coalesce("collapsed_text", "text"))


def find_runs(
    words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[PeriodicRun]:
    """Yield each periodic run in an array of non-negative word codes as soon as the run ends."""
    max_lag = len(words) // min_repeats
    near_lag = min(NEAR_LAG, max_lag)
    unseen_pos = -NEAR_LAG - 1
    n_distant, distant_lags = _find_distant_occurrences(words, max_lag)
    last_seen: dict[int, int] = {}
    prev_occurrence: list[int] = []
    matches_by_lag: dict[int, int] = {}
    # The trailing -1 sentinel matches no word, so it flushes all open diagonals.
    for pos, word in enumerate([*words.tolist(), -1]):
        prev_pos, last_seen[word], extended_matches = (
            last_seen.get(word, unseen_pos),
            pos,
            {},
        )
        prev_occurrence.append(prev_pos)
        while (lag := pos - prev_pos) <= near_lag:
            extended_matches[lag] = matches_by_lag.pop(lag, 0) + 1
            prev_pos = prev_occurrence[prev_pos]
        if n_distant[pos]:
            for lag in islice(distant_lags, n_distant[pos]):
                extended_matches[lag] = (
                    matches_by_lag.pop(lag, _context_size(lag) - 1) + 1
                )
        # Multiples of a period end here too and cover the same span, so deduplicate by length.
        # Lags are in ascending order, so the smallest period is the one emitted.
        emitted_lengths = ()
        for lag, n_matches in matches_by_lag.items():
            length = n_matches + lag
            if (
                length >= min_repeats * lag
                and length >= min_words
                and length not in emitted_lengths
            ):
                emitted_lengths += (length,)
                yield PeriodicRun(pos - length, length, lag)
        matches_by_lag = extended_matches


def _context_size(lag: int) -> int:
    """Return the smallest power of two greater than or equal to `lag`."""
    return 1 << (lag - 1).bit_length()


def _find_distant_occurrences(
    words: np.ndarray, max_lag: int
) -> tuple[list[int], Iterator[int]]:
    """Return the per-word count of occurrences to visit beyond `NEAR_LAG`, and their lags in order.

    Visiting every occurrence would take quadratic time. Once a run's diagonal has `_context_size`
    matches, its occurrence is the nearest one with an identical context of that size, since a
    nearer one would imply a smaller period (Fine and Wilf, 1965). Contexts are compared exactly by
    prefix doubling: each gets an ID derived from the IDs of its two halves.
    """
    if max_lag <= NEAR_LAG:
        return [0] * (len(words) + 1), iter(())
    positions = np.arange(len(words))
    context_ids = words
    size = 1
    occurrences = [np.zeros((2, 0), np.int64)]
    while size < max_lag and len(positions) > NEAR_LAG:
        id_by_position = np.full(len(words), -1)
        id_by_position[positions] = context_ids
        positions = positions[
            (positions >= size) & (id_by_position[positions - size] >= 0)
        ]
        context_keys = (
            id_by_position[positions - size] << 32 | id_by_position[positions]
        )
        order = np.argsort(context_keys, kind="stable")
        positions = positions[order]
        is_first = run_start_mask(context_keys[order])
        if size >= NEAR_LAG:
            lags = np.diff(positions, prepend=0)
            is_candidate = ~is_first & (size < lags) & (lags <= 2 * size)
            occurrences.append(np.stack([positions[is_candidate], lags[is_candidate]]))
        is_repeated = ~(is_first & np.roll(is_first, -1))
        positions = positions[is_repeated]
        context_ids = np.cumsum(is_first)[is_repeated]
        size = 2 * size
    positions, lags = np.hstack(occurrences)
    counts = np.bincount(positions, minlength=len(words) + 1)
    return counts.tolist(), iter(lags[np.argsort(positions, kind="stable")].data)


def _collapse_runs(text: str, runs: Sequence[PeriodicRun]) -> str:
    stripped = text.rstrip(WHITESPACE)
    tokens = WORD_AFTER_GAP.findall(stripped)
    starts, lengths, periods = np.array(runs).T
    keep_mask = ~range_coverage_mask(starts + periods, starts + lengths, len(tokens))
    return "".join(compress(tokens, keep_mask.tolist())) + text[len(stripped) :]
