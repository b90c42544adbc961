"""Tests for top-k selection, running totals and order statistics."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.operators import selection
from reelscore.operators.ranking import (
    top_k_per_group,
    top_k_with_ties,
    with_running_total,
)
from reelscore.operators.selection import (
    QUARTILES,
    RankedKey,
    quantile_ranks,
    select_ranks,
    select_ranks_by_group,
)
from reelscore.sources.tables import create_local_df
from tests.support import physical_plan, collect_sorted


def test_top_k_includes_ties_at_cutoff(spark):
    counts = create_local_df(spark, enumerate([5, 4, 4, 1]), "id int, n int")
    assert collect_sorted(top_k_with_ties(counts, "n", 2)) == [
        (0, 5, 1),
        (1, 4, 2),
        (2, 4, 2),
    ]


def test_top_k_ranks_ties_per_group_including_null_group(spark):
    rows = [("a", 2), ("a", 2), ("a", 1), (None, 1), (None, 3)]
    counts = create_local_df(spark, rows, "g string, n int")
    expected = [(None, 1, 2), (None, 3, 1), ("a", 2, 1), ("a", 2, 1)]
    assert collect_sorted(top_k_with_ties(counts, "n", 2, group="g")) == expected


def test_top_k_returns_all_tied_rows_without_window(spark):
    tied = top_k_with_ties(spark.range(5_000).withColumn("n", F.col("id") * 0), "n", 3)
    assert "Window" not in physical_plan(tied)
    assert tied.where("place = 1").count() == 5_000


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), "g", ["id"], 1
    )
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]
    assert collect_sorted(top_df) == [(0, 0, 1), (1, 1, 1)]


def test_running_total_accumulates_across_range_partitions(spark, nothing_fits):
    df = spark.range(300_000).selectExpr(
        "id", "id % 5 AS weight", "md5(string(id)) AS padding"
    )
    totals_df = with_running_total(df, [F.desc("id")], F.col("weight"), "so_far")
    actual = (
        totals_df.select("id", "so_far").toPandas().sort_values("id", ascending=False)
    )
    assert actual.so_far.tolist() == list(accumulate(actual.id % 5))
    assert len(totals_df.inputFiles()) > 1


def test_quartiles_are_interpolated(spark):
    stats = select_ranks(spark.range(1, 5), ["id"], quantile_ranks(QUARTILES))
    assert [stats.quantile(probability) for probability in QUARTILES] == [
        1.75,
        2.5,
        3.25,
    ]


@pytest.mark.parametrize("collectable", [10_000, 2], ids=["collected", "distributed"])
def test_ranks_match_full_sort(spark, monkeypatch, nothing_fits, collectable):
    monkeypatch.setattr(selection, "MAX_COLLECTED_TALLIES", collectable)
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.choice([40, rng.randrange(-50, 150)]))
        for _ in range(900)
    ]
    stats_by_group = select_ranks_by_group(
        create_local_df(spark, rows, "g string, x int"),
        "g",
        ["x"],
        F.floor(F.col("x") / 16),
        lambda size: [0, size // 7, size // 2, size - 1],
    )
    assert set(stats_by_group) == {"a", "b"}
    for group, stats in stats_by_group.items():
        values = sorted(x for g, x in rows if g == group)
        assert (stats.size, len(stats.at_rank)) == (len(values), 4)
        assert stats.quantile(1) == np.max(values)
        for rank, ranked in stats.at_rank.items():
            value = values[rank]
            assert ranked == RankedKey(
                (value,), rank - values.index(value), values.count(value)
            )
