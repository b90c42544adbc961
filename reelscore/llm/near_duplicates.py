"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

Documents with identical shingle sets collapse into one node, and nodes that share an index key are
candidate pairs. Keys can be heavily skewed (one may cover a third of the corpus), so their pairs
are never enumerated. Candidates are resolved in two steps:

1. The smallest sets of each key serve as pivots, since they contain the least beyond what the key's
   nodes have in common. Each node is compared with its few nearest pivots within the Hamming
   radius. This connects most of a large group in time linear in its size.
2. For candidates still in different components, the exact `set_filters` prune most nodes and then,
   tile by tile, nearly all non-matching pairs. Each node's nearest remaining candidates are
   verified first, and further ones only while they remain in different components.

The resulting components are the same as from verifying every candidate pair, and no pair of full
sets is compared twice.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelscore.llm import set_filters
from reelscore.llm.arrays import to_list_array
from reelscore.llm.batches import Columns, add_text_columns
from reelscore.llm.components import connected_components
from reelscore.llm.shared_keys import KeyEntries, find_shared_keys
from reelscore.llm.signatures import MultiIndex, compute_shingle_sets
from reelscore.llm.tables import select_keyed_text, row_key, settle, unique_column_name
from reelscore.llm.tiles import compare_in_tiles
from reelscore.operators.lookup import lookup
from reelscore.session import get_shuffle_partitions
from reelscore.sources.scratch import scratch_scope

# Tuning parameters: they shift work between steps and tasks without affecting the result.
PIVOTS_PER_NODE = 3
FIRST_PARTNERS, PARTNER_GROWTH = 4, 16
# A node's load is its parity word count plus a fixed overhead, capping blocks at about 1,000 nodes.
BLOCK_LOAD, NODE_LOAD = 2**17, 128
# Cost of shuffling a node and of setting up a bucket, relative to screening one pair.
NODE_COST, BUCKET_COST = 50, 10_000


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Return `doc_id, row_key, n_shingles, component_id, is_first` for each input row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    `min_percent` percent. `is_first` marks the first document of each connected component, and
    `component_id` is that document's id, which is null only if all ids in the component are null.
    Null texts and texts without words have no shingles and are never linked. Long texts are not
    truncated. Duplicate rows get identical results. Other columns are ignored, and empty input
    gives empty output.
    """
    docs = select_keyed_text(docs)
    sketches = settle(_compute_sketches(docs, shingle_words, index))
    with scratch_scope(docs.sparkSession) as retain:
        nodes = settle(_deduplicate_shingle_sets(sketches))
        members = settle(_build_bucket_members(nodes, index))
        shingle_sets = settle(
            _build_candidate_sets(docs, nodes, members, shingle_words)
        )

        pivot_pairs = settle(_select_closest_pivots(members, nodes, index))
        labels = connected_components(
            _verify_pairs(pivot_pairs, shingle_sets, min_percent)
        )
        if (
            unresolved := _find_unresolved_buckets(
                members, shingle_sets, labels, min_percent
            )
        ) is not None:
            labels = _link_remaining_pairs(
                unresolved, shingle_sets, labels, pivot_pairs, min_percent
            )

        labelled_nodes = _join_component_labels(
            nodes.select("node", "digest", "first"), labels
        )
        first_docs = settle(
            labelled_nodes.groupBy("component").agg(F.min("first").alias("first"))
        )
        first_by_digest = lookup(
            labelled_nodes.drop("first"), first_docs, "component", profile=labels
        )
        first_by_digest = retain(settle(first_by_digest.select("digest", "first")))

    joined_df = lookup(sketches.drop("signature"), first_by_digest, "digest")
    first_doc = F.coalesce("first", F.struct("row_key", "doc_id"))
    return joined_df.select(
        "doc_id",
        "row_key",
        "n_shingles",
        first_doc["doc_id"].alias("component_id"),
        (first_doc["row_key"] == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document of each near-duplicate group, preserving all columns.

    Duplicate rows are reduced to one. `options` are passed to `find_near_duplicates`.
    """
    key_col = unique_column_name(docs, "_row_key")
    groups = find_near_duplicates(docs, **options)
    first_keys = settle(
        groups.filter("is_first").select(F.col("row_key").alias(key_col)).distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(first_keys, key_col, "semi")
        .drop(key_col)
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        digests = [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(offsets)
        ]
        flat_signatures = index.signatures(shingles, offsets).ravel()
        signatures = to_list_array(
            flat_signatures, np.arange(len(offsets)) * index.length
        )
        return np.diff(offsets), digests, signatures

    schema = "n_shingles long, digest binary, signature array<short>"
    return add_text_columns(docs, sketch_batch, schema).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, numbered in size order, with its `first` document."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("n_shingles", "digest")
        .agg(
            F.min(F.struct("row_key", "doc_id")).alias("first"),
            F.first("signature").alias("signature"),
        )
        .orderBy("n_shingles", "digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_bucket_members(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `bucket, node, other` for index keys shared by multiple nodes; `other` is a pivot."""

    def iter_key_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyEntries]:
        for batch in batches:
            keys = index.keys(
                batch["signature"].flatten().to_numpy().reshape(-1, index.length)
            )
            yield keys.ravel(), np.repeat(batch["node"].to_numpy(), keys.shape[1])

    # Pivots are chosen per task, so repartition to give each task nodes of all sizes.
    shuffled_nodes = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    return find_shared_keys(
        shuffled_nodes.select("node", "signature"), iter_key_entries
    ).toDF("bucket", "node", "other")


def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets only for nodes that share a key, as sets are larger than texts."""
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "semi")
    texts = docs.select("row_key", "text").dropDuplicates(["row_key"])
    texts = texts.join(candidate_nodes.select("first.row_key", "node"), "row_key")

    def shingle_batch(batch: pa.Array) -> Columns:
        return [to_list_array(*compute_shingle_sets(batch, shingle_words))]

    return add_text_columns(texts, shingle_batch, "shingles array<long>").select(
        "node", "shingles"
    )


def _select_closest_pivots(
    members: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    signatures = nodes.select("node", "signature")
    pairs = members.filter("other < node").select("node", "other").distinct()
    pairs = pairs.join(signatures, "node").join(
        signatures.toDF("other", "theirs"), "other"
    )
    mismatches = F.zip_with("signature", "theirs", lambda left, right: left != right)
    pairs = pairs.select(
        "node", "other", F.size(F.array_remove(mismatches, False)).alias("apart")
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("apart", "other"))
    ranked_pairs = pairs.filter(F.col("apart") <= index.radius).withColumn("rank", rank)
    return ranked_pairs.filter(F.col("rank") <= PIVOTS_PER_NODE).select("node", "other")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the `node, other` pairs whose exact Jaccard similarity meets the threshold."""
    joined_df = lookup(
        pairs, shingle_sets.toDF("other", "theirs"), "other", "inner"
    ).join(shingle_sets, "node")
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("theirs")
    is_match = set_filters.is_similar(intersection_size, total_size, min_percent)
    return joined_df.filter(is_match).select("node", "other")


def _join_component_labels(
    df: DataFrame, labels: DataFrame, label_col: str = "component"
) -> DataFrame:
    joined_df = df.join(labels.toDF("node", label_col), "node", "left")
    return joined_df.withColumn(label_col, F.coalesce(label_col, "node"))


def _filter_multi_component_buckets(
    entries: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Keep entries whose `bucket` contains more than one `component`."""
    bucket_flags = entries.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS several")
    )
    mixed_buckets = settle(bucket_flags.filter("several").select("bucket"))
    return settle(
        lookup(entries, mixed_buckets, "bucket", "left_semi", profile=profile)
    )


def _find_unresolved_buckets(
    members: DataFrame, shingle_sets: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame | None:
    """Return node inputs for `set_filters.screen`, bucketed to cover all pairs that may still match.

    May return None when no such pairs remain.
    """
    by_key = _filter_multi_component_buckets(
        _join_component_labels(members.drop("other"), labels), members
    )
    if by_key.isEmpty():
        return None
    shingle_sets = settle(
        shingle_sets.join(by_key.select("node", "component").distinct(), "node")
    )
    prefixes = set_filters.build_prefix_index(
        shingle_sets, min_percent
    ).withColumnRenamed("shingle", "bucket")
    by_shingle = _filter_multi_component_buckets(prefixes)
    if by_shingle.isEmpty():
        return None

    max_reach_df = by_shingle.groupBy("node").agg(F.max("reach").alias("reach"))
    nodes = settle(
        set_filters.with_parity_signatures(shingle_sets.join(max_reach_df, "node"))
    )
    by_key = settle(by_key.join(nodes.select("node"), "node", "semi"))
    min_nodes = settle(by_key.groupBy("bucket").agg(F.min("node").alias("other")))
    pools = connected_components(lookup(by_key, min_nodes, "bucket"))
    by_pool = nodes.withColumn("bucket", F.lit(0))
    selected_buckets = _select_cheapest_buckets([by_pool, by_shingle, by_key], pools)
    return settle(selected_buckets.join(nodes.drop("component"), "node"))


def _select_cheapest_buckets(
    strategies: list[DataFrame], pools: DataFrame
) -> DataFrame:
    """Return `bucket, node` using the blocking strategy with the lowest estimated cost per pool.

    A pool is a set of nodes connected by index keys. Matching candidates share a key, a prefix
    shingle and a pool, so no strategy misses a match. Blocking by key suits loosely connected
    copies, blocking by shingle suits templates filled with rare words, and one bucket per pool
    suits templates filled only with common words.
    """
    tagged_dfs = (
        df.select(F.lit(strategy_id).alias("way"), "bucket", "node", "component")
        for strategy_id, df in enumerate(strategies)
    )
    entries = _join_component_labels(reduce(DataFrame.union, tagged_dfs), pools, "pool")
    entries = settle(entries.withColumn("bucket", F.xxhash64("pool", "way", "bucket")))
    group_cols = ["pool", "way", "bucket"]
    n_nodes = F.sum("count")
    n_outside_largest = F.sum("count") - F.max("count")
    cost = F.when(
        n_outside_largest > 0,
        n_nodes.cast("double") * (n_outside_largest + NODE_COST) + BUCKET_COST,
    ).otherwise(0)
    bucket_costs = (
        entries.groupBy(*group_cols, "component")
        .count()
        .groupBy(group_cols)
        .agg(cost.alias("work"))
    )
    strategy_costs = bucket_costs.groupBy("pool", "way").agg(
        F.sum("work").alias("work")
    )
    best_strategies = strategy_costs.groupBy("pool").agg(
        F.min(F.struct("work", "way")).alias("best")
    )
    best_strategies = settle(
        best_strategies.filter("best.work > 0").select("pool", "best.way")
    )
    return lookup(entries, best_strategies, ["pool", "way"], "left_semi").select(
        "bucket", "node"
    )


def _link_remaining_pairs(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    labels: DataFrame,
    compared_pairs: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Return component labels updated with all matches within `buckets`, skipping `compared_pairs`."""
    buckets = buckets.withColumn("load", F.size("parities") + NODE_LOAD)
    top_k, has_more = FIRST_PARTNERS, True
    while has_more:
        screen_fn = partial(set_filters.screen, min_percent=min_percent, n_best=top_k)
        labelled_df = settle(_join_component_labels(buckets, labels, "clique"))
        screened_df = settle(
            compare_in_tiles(
                labelled_df, screen_fn, set_filters.SCREENED_SCHEMA, BLOCK_LOAD
            )
        )
        new_pairs = settle(screened_df.select("node", "other").subtract(compared_pairs))
        if not new_pairs.isEmpty():
            labels = connected_components(
                _verify_pairs(new_pairs, shingle_sets, min_percent).union(labels)
            )
        compared_pairs = compared_pairs.union(new_pairs)
        top_k = top_k * PARTNER_GROWTH
        has_more = not screened_df.filter("has_more").isEmpty()
    return labels
