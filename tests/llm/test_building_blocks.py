"""Tests for row numbering, the shared-key index, connected components and prefix scans."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, pairwise
from threading import Event, Semaphore

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelscore.llm import tables
from reelscore.llm.batches import iter_text_slices
from reelscore.llm.components import EDGE_SCHEMA, connected_components
from reelscore.llm.expressions import prefix_scan
from reelscore.llm.shared_keys import find_shared_keys
from reelscore.llm.tables import FREE_SHUFFLE_FILES, add_row_numbers, settle
from reelscore.llm.words import TokenizedTexts
from reelscore.sources.tables import create_local_df
from tests.llm import brute_force
from tests.support import collect_sorted


@given(st.lists(st.text(" \t\n\x0b\x1c abé", max_size=20), max_size=5))
def test_tokenization_and_window_hashes_match_brute_force(texts):
    words = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [brute_force.split_words(text) for text in texts]
    assert words.join(words.offsets[:-1], words.counts).to_pylist() == list(
        map(" ".join, expected)
    )
    windows = [tuple(text[i : i + 3]) for text in expected for i in range(len(text))]
    hashes = words.window_hashes(3).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (10, 10, 5_000, 0, 900, 900)])
    assert list(iter_text_slices(texts, 1_000)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_settle_writes_to_checkpoint_dir_and_restores_config(spark):
    files = settle(spark.range(9).repartition(2)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert spark.conf.get(FREE_SHUFFLE_FILES) == "false"


def test_concurrent_writes_restore_config_only_after_last_write(spark, monkeypatch):
    started = Semaphore(0)
    resume_events = [Event(), Event()]
    conf_values = []

    def blocking_materialize(df):
        started.release()
        resume_events[df.count()].wait(60)
        conf_values.append(spark.conf.get(FREE_SHUFFLE_FILES))

    monkeypatch.setattr(tables, "materialize", blocking_materialize)
    with ThreadPoolExecutor(2) as pool:
        futures = []
        for i in range(2):
            futures.append(pool.submit(settle, spark.range(i)))
            started.acquire(timeout=60)
        for event, future in zip(resume_events, futures):
            event.set()
            future.result()
    assert (
        conf_values == ["true", "true"]
        and spark.conf.get(FREE_SHUFFLE_FILES) == "false"
    )


def test_row_numbers_are_contiguous_and_ties_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 4_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, NULL) AS x"
    )
    numbered_df, n_rows = add_row_numbers(df, ["x"], "number")
    expected = list(enumerate([None] * 3_000 + list(range(0, 4_000, 4))))
    assert (
        n_rows == 4_000
        and collect_sorted(numbered_df.select("number", "x")) == expected
    )
    assert len(numbered_df.inputFiles()) >= 6


def test_shared_keys_link_back_to_min_row_id(spark):
    df = spark.range(0, 900, 1, 3).selectExpr("if(id % 3 = 1, -1, id % 897) AS k", "id")
    result_df = find_shared_keys(
        df, lambda batches: ((b[0].to_numpy(), b[1].to_numpy()) for b in batches)
    )
    parent_ids = {row_id: row_id // 300 * 300 + 1 for row_id in range(1, 900, 3)} | {
        301: 1,
        601: 1,
    }
    pairs = [(0, 0, 0), (0, 897, 0), (2, 2, 2), (2, 899, 2)]
    assert (
        collect_sorted(result_df)
        == [(-1, *entry) for entry in parent_ids.items()] + pairs
    )


@pytest.mark.parametrize("links_per_task", [10**6, 150])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_task):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 600)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[200:500])]
    edges += list(zip(nodes[500:550], nodes[550:])) * 2
    result_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), links_per_task
    )
    expected = brute_force.components(nodes, edges).items()
    assert collect_sorted(result_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.parametrize("size", [0, 1, 256, 700])
def test_prefix_scan_accumulates_across_chunks(spark, size):
    values = F.slice(F.sequence(F.lit(0), F.lit(999)), 1, size)
    (sums,) = (
        spark.range(1)
        .select(prefix_scan(values, lambda left, right: left + right))
        .first()
    )
    assert sums == list(accumulate(range(size), initial=0))[:-1]
