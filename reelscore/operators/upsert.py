"""Upsert rows into a published table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import materialize, scratch_scope
from reelscore.sources.store import TableStore


def upsert(
    store: TableStore, table_name: str, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into the table, replacing all existing rows with a matching key.

    Key matching is null-safe. The table is fully rewritten, but it is not shuffled as long as the
    updates are small enough to broadcast. A job that fails midway leaves the table unchanged.
    """
    if not store.exists(table_name):
        return store.publish(table_name, updates)
    with scratch_scope(store.spark):
        updates, existing_df = materialize(updates), store.read(
            table_name, schema=updates.schema
        )
        unchanged_df = lookup(
            existing_df, updates.select(*keys), keys, "left_anti", null_safe=True
        )
        return store.publish(table_name, unchanged_df.union(updates))
