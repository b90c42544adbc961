"""Tests for table publishing, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from reelscore.operators.upsert import upsert
from reelscore.session import map_concurrently
from reelscore.sources.batches import BatchTable
from reelscore.sources.folders import path_exists
from reelscore.sources.scratch import (
    get_checkpoint_root,
    materialize,
    release,
    scratch_scope,
)
from reelscore.sources.store import TableStore
from reelscore.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted


def test_republishing_replaces_table_contents(spark, store):
    assert not store.exists("numbers")
    store.publish("numbers", spark.range(3))
    store.publish("numbers", spark.range(1))
    assert collect_sorted(store.read("numbers")) == [(0,)]
    assert [Path(version_dir).name for version_dir in store.superseded("numbers")] == [
        "v000001"
    ]


def test_failed_write_preserves_previous_version(spark, store):
    store.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.publish("numbers", spark.range(99).filter("assert_true(id < 98) IS NULL"))
    assert collect_sorted(store.read("numbers")) == [(0,), (1,)]
    assert collect_sorted(store.publish("numbers", spark.range(1))) == collect_sorted(
        store.read("numbers")
    )


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="nothing"):
        store.read("nothing")


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, store
):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        " both ",
        "null",
        "\\N",
        "#note",
        "\t",
    ]
    texts += ["two\nlines", "cr\rhere", "crlf\r\nhere", "é\U0001f3ac ", "x" * 100_000]
    rows = [(text, index / 3, text) for index, text in enumerate(texts)]
    df = create_local_df(spark, rows, "first string, x double, last string")
    assert_same_rows(store.publish("texts", df, "csv"), rows, tolerance=0)
    assert_same_rows(store.read("texts", "csv", df.schema), rows, tolerance=0)


def test_upsert_replaces_all_rows_with_matching_key(spark, store):
    steps = [
        ([("a", 1), ("a", 2), (None, 3)], [("a", 1), ("a", 2), (None, 3)]),
        ([("a", 4), ("b", 5)], [("a", 4), ("b", 5), (None, 3)]),
        ([(None, 6), ("b", 7), ("b", 7)], [("a", 4), ("b", 7), ("b", 7), (None, 6)]),
        ([], [("a", 4), ("b", 7), ("b", 7), (None, 6)]),
        ([("b", 8)], [("a", 4), ("b", 8), (None, 6)]),
    ]
    for changes, expected in steps:
        upsert(
            store,
            "chart",
            create_local_df(spark, changes, "key string, value int"),
            ["key"],
        )
        assert_same_rows(store.read("chart"), expected)


def test_batch_writes_are_idempotent_on_retry_and_replay(spark, store):
    first, second = (
        spark.range(size).selectExpr("id", f"{size} AS value") for size in (3, 1)
    )
    table = BatchTable(store, "changes", first.schema)
    with pytest.raises(PySparkException):
        table.add(first.filter("assert_true(id < 2) IS NULL"), 9)
    assert table.read().collect() == []
    for batch_df, batch_id in [
        (first.filter("false"), 0),
        (first, 9),
        (second, 10),
        (second, 10),
    ]:
        assert_same_rows(table.add(batch_df, batch_id), batch_df)
    assert collect_sorted(table.newest(["id"])) == [(0, 1), (1, 3), (2, 3)]
    assert (
        table.last_batch_id() == 10
        and spark.read.parquet(store.path("changes")).count() == 4
    )


def test_retention_removes_only_versions_written_by_same_store_instance(spark, store):
    store.publish("numbers", spark.range(1))
    store_with_retention = TableStore(spark, store.root, keep_versions=2)
    for size in (2, 3, 4):
        store_with_retention.publish("numbers", spark.range(size))
    versions = sorted(
        version_dir.name for version_dir in Path(store.path("numbers")).iterdir()
    )
    assert (
        versions == ["v000001", "v000003", "v000004"]
        and store.read("numbers").count() == 4
    )


def test_scratch_scope_releases_tables_unless_retained(spark):
    with scratch_scope(spark) as retain:
        (released_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        retained_df = retain(materialize(released_df))
    assert (
        not path_exists(spark, released_df.inputFiles()[0]) and retained_df.count() == 3
    )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_only_scratch_tables_can_be_released(spark, store):
    scratch = materialize(spark.range(3))
    published = store.publish("numbers", spark.range(3))
    scratch_file = scratch.inputFiles()[0]
    release(scratch)
    assert not path_exists(spark, scratch_file)
    with pytest.raises(ValueError, match="materialize"):
        release(published)
    assert store.read("numbers").count() == 3
