"""Tests for the Feistel permutation and for assigning and writing shards."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelscore.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import brute_force
from tests.support import collect_sorted


@given(st.integers(0, 1_100), st.integers(-9, 2**62))
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.inverse(positions).tolist()
        == list(range(size))
    )


def test_large_permutation_distributes_adjacent_rows_uniformly():
    permutation = FeistelPermutation(10**12 + 39)
    positions = permutation.forward(np.arange(10_000))
    assert np.bincount(positions // (10**11 + 4)) == pytest.approx(
        [1_000] * 10, abs=120
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.04
    with pytest.raises(ValueError, match="expected numbers"):
        permutation.forward([permutation.size])


def test_seed_determines_shard_assignment_and_files_preserve_order(spark, tmp_path):
    docs_df = spark.range(500).selectExpr(
        "id * 3 AS doc_id", "string(id) AS text", "'old' AS shard"
    )
    sharded_df = assign_shards(docs_df.repartition(5), 7, seed=2)
    positions = [brute_force.shuffled_position(i, 500, seed=2) for i in range(500)]
    expected = [(3 * i, str(i), pos % 7, pos // 7) for i, pos in enumerate(positions)]
    assert collect_sorted(sharded_df) == expected

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=4").glob("*.parquet"))
    written_indices = [
        int(text) for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_indices == [positions.index(pos) for pos in range(4, 500, 7)]
