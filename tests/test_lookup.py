"""Tests for skew-safe joins."""

import pytest
from pyspark.sql import functions as F

from reelscore.operators.lookup import colocate, find_hot_key_hashes, lookup
from tests.support import assert_same_rows, physical_plan, settings

N_ROWS = 48_000


@pytest.fixture
def skewed(spark):
    """Return rows that differ only by key, a third with key 7 and a third with a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, N_ROWS, 1, 32).select(
        F.lit("x").alias("text"), key.alias("key")
    )


@pytest.fixture
def table(spark):
    return spark.range(20_000).selectExpr(
        "int(nullif(id, 0)) AS key", "id * 2 AS value"
    )


def test_lookup_broadcasts_small_table_and_preserves_column_order(skewed, table):
    joined = lookup(skewed, table, "key")
    assert joined.columns == ["text", "key", "value"]
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert "hashpartitioning" not in physical_plan(joined)


def test_only_skewed_keys_are_detected_as_hot(skewed):
    assert len(find_hot_key_hashes(skewed, ["key"])) == 2
    assert find_hot_key_hashes(skewed.filter("key <> 7"), ["key"]) == []


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, table, nothing_fits, how, null_safe):
    joined = lookup(skewed, table, "key", how, null_safe=null_safe)
    assert "_salt" in physical_plan(joined) and "Broadcast" not in physical_plan(joined)
    condition = (
        skewed.key.eqNullSafe(table.key) if null_safe else skewed.key == table.key
    )
    assert_same_rows(joined, skewed.join(table, condition, how).drop(table.key))


@pytest.mark.parametrize("is_join", [True, False], ids=["lookup", "colocate"])
def test_hot_keys_are_spread_across_partitions(
    spark, skewed, table, nothing_fits, is_join
):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    with settings(spark, conf):
        shuffled = (
            lookup(skewed, table, "key") if is_join else colocate(skewed, "key", skewed)
        )
        partition_ids = shuffled.select(F.spark_partition_id().alias("task"))
        partition_sizes = [
            n for _, n in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 8


def test_salted_joins_preserve_rows_when_shuffles_are_recomputed(
    spark, table, nothing_fits
):
    df = spark.range(0, 9_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key", "if(id % 2 = 0, 9, id) AS other"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(lookup(df, table, "key"), table.toDF("other", "more"), "other")
        assert "_salt" in physical_plan(joined)
        rdd = joined.rdd
    sc = spark.sparkContext
    rows_before_loss = sc.runJob(rdd, list, [0, 1, 2, 3])

    # Unregister all shuffle output to simulate executor loss.
    tracker = sc._jsc.sc().env().mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        tracker.unregisterAllMapAndMergeOutput(shuffle_ids.next())

    rows_after_loss = sc.runJob(rdd, list, [4, 5, 6, 7])
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(9_000)
    )
    assert rdd._jrdd.rdd().outputDeterministicLevel().toString() != "INDETERMINATE"
