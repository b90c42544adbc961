"""Exact order statistics and quantiles, without sorting the table.

Spark's exact `percentile` collects every distinct value in one task. Here rows are aggregated to
counts per key, and only the few keys that cover a requested rank are collected.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.lookup import measured
from reelscore.operators.ranking import with_running_total

QUARTILES = (0.25, 0.5, 0.75)
MAX_COLLECTED_TALLIES = 10_000

# Maps a row count to the 0-based ranks to select.
RankSelector = Callable[[int], Iterable[int]]


@dataclass(frozen=True)
class RankedKey:
    """The key at a rank, with the rank's 0-based `index` among the `copies` rows with that key."""

    key: tuple
    index: int
    copies: int


@dataclass(frozen=True)
class RankSelection:
    """The keys at the requested ranks among `size` sorted rows."""

    size: int
    at_rank: dict[int, RankedKey]

    def quantile(self, probability: float) -> float:
        """Return the linearly interpolated quantile (type 7 of Hyndman and Fan, 1996)."""
        fractional_rank = probability * (self.size - 1)
        (lower,) = self.at_rank[math.floor(fractional_rank)].key
        (upper,) = self.at_rank[math.ceil(fractional_rank)].key
        return lower + (upper - lower) * (fractional_rank % 1)


def quantile_ranks(probabilities: Sequence[float]) -> RankSelector:
    """Return a selector for the ranks that `RankSelection.quantile` needs for these probabilities."""
    return lambda size: {
        round_fn(probability * (size - 1))
        for probability in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def select_ranks(
    df: DataFrame,
    order: Sequence[str],
    rank_selector: RankSelector,
    size: int | None = None,
) -> RankSelection:
    """Find the keys at the requested ranks, sorting by the `order` columns with nulls first.

    Passing the row count as `size` saves a pass.
    """
    if size is not None and size <= MAX_COLLECTED_TALLIES:
        counter = Counter(df.select(*order).collect())
        return select_ranks_from_counts(
            ((*key, n) for key, n in counter.items()), rank_selector
        )
    key_counts = measured(df.groupBy(*order).agg(F.count("*").alias("_copies")))
    if size is None:
        head_rows = key_counts.take(MAX_COLLECTED_TALLIES + 1)
        if len(head_rows) <= MAX_COLLECTED_TALLIES:
            return select_ranks_from_counts(head_rows, rank_selector)
        (size,) = key_counts.agg(F.sum("_copies")).first()

    cumulative_df = with_running_total(key_counts, order, F.col("_copies"), "_end")
    covers_rank = _any(
        F.expr(f"{rank} BETWEEN _end - _copies AND _end - 1")
        for rank in rank_selector(size)
    )
    matches = sorted(
        cumulative_df.filter(covers_rank).collect(), key=itemgetter("_end")
    )
    return _build_selection(
        [row[:-1] for row in matches], [row[-1] for row in matches], size, rank_selector
    )


def select_ranks_from_counts(
    key_counts: Iterable[tuple], rank_selector: RankSelector
) -> RankSelection:
    """Like `select_ranks`, but for `(*key, count)` tuples that are already on the driver."""
    sorted_counts = sorted(
        key_counts, key=lambda row: [(value is not None, value) for value in row]
    )
    cumulative_counts = list(accumulate(row[-1] for row in sorted_counts))
    return (
        _build_selection(
            sorted_counts, cumulative_counts, cumulative_counts[-1], rank_selector
        )
        if sorted_counts
        else RankSelection(0, {})
    )


def _build_selection(
    key_counts: list[tuple],
    cumulative_counts: list[int],
    size: int,
    rank_selector: RankSelector,
) -> RankSelection:
    at_rank = {}
    for rank in rank_selector(size):
        idx = bisect_right(cumulative_counts, rank)
        *key, copies = key_counts[idx]
        at_rank[rank] = RankedKey(
            tuple(key), rank - (cumulative_counts[idx] - copies), copies
        )
    return RankSelection(size, at_rank)


def select_ranks_by_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    bucket: Column,
    rank_selector: RankSelector,
    counts: Iterable[tuple[Hashable, int, int]] | None = None,
) -> dict[Hashable, RankSelection]:
    """Run `select_ranks` within each of a few groups, for high-cardinality keys.

    `bucket` must have bounded cardinality and be non-decreasing in the sort key. One pass counts
    the rows per bucket, unless `counts` already provides each `(group, bucket, n)`. Only the
    buckets that contain a requested rank are then searched.
    """
    df = df.withColumn("_bucket", bucket)
    counts = sorted(
        df.groupBy(group, "_bucket").count().collect() if counts is None else counts
    )

    group_sizes, candidate_ranks, conditions, n_candidates = {}, {}, [], 0
    for group_key, group_counts in groupby(counts, itemgetter(0)):
        bucket_sizes = {bucket_id: n for _, bucket_id, n in group_counts}
        group_sizes[group_key] = sum(bucket_sizes.values())
        ranks = set(rank_selector(group_sizes[group_key]))
        for (bucket_id, n), start in zip(
            bucket_sizes.items(), accumulate(bucket_sizes.values(), initial=0)
        ):
            bucket_ranks = [rank for rank in ranks if start <= rank < start + n]
            if bucket_ranks:
                candidate_ranks.update(
                    {
                        (group_key, rank): n_candidates + rank - start
                        for rank in bucket_ranks
                    }
                )
                conditions.append(
                    (F.col(group) == group_key) & (F.col("_bucket") == bucket_id)
                )
                n_candidates += n

    candidates = df.filter(_any(conditions))
    candidate_selection = select_ranks(
        candidates,
        [group, *order],
        lambda _: candidate_ranks.values(),
        size=n_candidates,
    )
    selections = {
        group_key: RankSelection(size, {}) for group_key, size in group_sizes.items()
    }
    for (group_key, rank), candidate_rank in candidate_ranks.items():
        ranked_key = candidate_selection.at_rank[candidate_rank]
        selections[group_key].at_rank[rank] = RankedKey(
            ranked_key.key[1:], ranked_key.index, ranked_key.copies
        )
    return selections


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
