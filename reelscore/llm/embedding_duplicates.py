"""Group near-duplicate embeddings using random-hyperplane LSH with multiple hash tables.

Identical vectors are deduplicated into one node, and each table assigns the nodes to buckets. Only
short sketches are shuffled for every table. A full vector is sent only to buckets where its sketch
produced a new candidate pair, and cosine similarity is computed there. Each pair is counted only in
the first table where it collides. Tasks never emit the pairs themselves, only each node's link count
and one edge that preserves connectivity.

By the triangle inequality, vectors within half the threshold angle of a common centroid are all
linked. They form a clique and skip pairwise comparison, so very large, tight clusters take linear time.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array
from reelscore.llm.batches import Columns, add_struct_fields
from reelscore.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
)
from reelscore.llm.sign_hashes import (
    SKETCH_BITS,
    SignHash,
    filter_non_colliding_pairs,
    pack_sign_bits,
)
from reelscore.llm.tables import settle
from reelscore.llm.tiles import compare_in_tiles, assign_tiles
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import release, scratch_scope

# These settings only redistribute work; they do not affect which pairs are guaranteed to link.
VECTORS_PER_BLOCK = 1024
# To bound disk usage, each pass shuffles about this many rows or two per vector, whichever is larger.
ROWS_PER_PASS = 2_000_000
# Centroids are estimated from a sample, which detects clusters holding a few tenths of a percent
# of all vectors or more.
CENTRE_SAMPLE = 2048
MIN_SAMPLED_MEMBERS = 3
ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, miss_rate: float = 1e-4
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each input row of `vec_id, embedding`.

    Vectors are linked only if their double-precision cosine similarity is at least `min_cosine`. A
    pair exactly at the threshold is missed with probability `miss_rate` regardless of input size,
    and more similar pairs far less often. `n_links` counts the other directly linked rows.
    `component_id` is the smallest id in the connected component, and rows with that id are `kept`.

    Null, empty and zero vectors, and those containing null or non-finite values, are never linked.
    Vectors of different lengths are never linked to each other. Duplicate rows count as separate
    vectors. A row with a null id is kept only if all ids in its group are null. Other columns are
    ignored; empty input gives empty output.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    df = vectors.select(F.col("vec_id").cast("long"), embedding)
    df = df.withColumn("digest", _vector_digest())
    with scratch_scope(df.sparkSession) as keep:
        distinct_vectors = settle(_deduplicate_vectors(df))
        n_nodes = distinct_vectors.count()
        lsh = SignHash.sized(n_nodes, min_cosine, miss_rate)
        centroids = _estimate_centroids(distinct_vectors, n_nodes, min_cosine)
        nodes = settle(_with_lsh_hashes(distinct_vectors, lsh, centroids, min_cosine))
        release(distinct_vectors)

        tables = range(lsh.n_tables)
        tables_per_pass = max(2, ROWS_PER_PASS // max(n_nodes, 1))
        passes = (
            tables[start : start + tables_per_pass]
            for start in tables[::tables_per_pass]
        )
        candidates = [
            settle(_find_candidates(nodes, lsh, pass_tables)) for pass_tables in passes
        ]
        batches = _join_candidate_vectors(
            reduce(DataFrame.union, candidates),
            nodes,
            tables_per_pass * max(n_nodes, 1),
        )
        links = [
            settle(_verify_candidate_pairs(batch, lsh, min_cosine)) for batch in batches
        ]
        assignments = keep(
            settle(_assign_components(nodes, reduce(DataFrame.union, links)))
        )

    labeled = lookup(df.drop("embedding"), assignments, "digest")
    component_id = F.coalesce("component_id", "vec_id")
    return labeled.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if it is invalid. Relies on NaN sorting last."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~F.exists("embedding", F.isnull)
    hashes = (F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in range(2))
    return F.when(is_valid, F.concat_ws(":", *hashes))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one `node` per distinct valid vector, with its row count and smallest id."""
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    nodes = grouped.agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("n_rows"),
        F.min("vec_id").alias("vec_id"),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_with_norms(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled exactly by powers of two to avoid overflow."""
    vectors = _to_matrix(embeddings).astype(float)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _iter_unit_vectors(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct dimensionality."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        vectors, norms = _rescale_with_norms(embeddings.take(indices))
        yield indices, vectors / norms[:, None]


def _estimate_centroids(
    nodes: DataFrame, n_nodes: int, min_cosine: float
) -> list[np.ndarray]:
    """Estimate unit-length cluster centroids from a sample of at most `CENTRE_SAMPLE` vectors."""
    is_sampled = F.pmod(F.xxhash64("digest"), F.lit(max(n_nodes, 1))) < CENTRE_SAMPLE
    sample = (
        nodes.filter(is_sampled)
        .orderBy("digest")
        .select("embedding")
        .limit(CENTRE_SAMPLE)
    )
    centroids = []
    for _, unit_vectors in _iter_unit_vectors(
        sample.toArrow()["embedding"].combine_chunks()
    ):
        is_linked = unit_vectors @ unit_vectors.T >= min_cosine
        is_unassigned = np.ones(len(unit_vectors), bool)
        for row in np.argsort(-is_linked.sum(axis=1), kind="stable"):
            members = is_linked[row] & is_unassigned
            if members.sum() >= MIN_SAMPLED_MEMBERS:
                total = unit_vectors[members].sum(axis=0)
                centroids.append(total / np.linalg.norm(total))
                is_unassigned &= ~members
    return centroids


def _with_lsh_hashes(
    nodes: DataFrame, lsh: SignHash, centroids: list[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add `n_dimensions, codes, sketch` and `clique` (negative near a centroid, else the node id)."""
    min_clique_cosine = math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN

    def hash_batch(embeddings: pa.Array, node_ids: pa.Array) -> pa.Array:
        codes = np.zeros((len(embeddings), lsh.n_tables), np.int32)
        packed = np.zeros((len(embeddings), SKETCH_BITS // 8), np.uint8)
        cliques = node_ids.to_numpy().copy()
        row_offsets = np.arange(len(embeddings) + 1)
        for indices, unit_vectors in _iter_unit_vectors(embeddings):
            signs = lsh.signs(unit_vectors)
            codes[indices], packed[indices] = lsh.codes(signs), pack_sign_bits(signs)
            if same_dim_ids := [
                i
                for i, centroid in enumerate(centroids)
                if len(centroid) == len(unit_vectors.T)
            ]:
                is_near = (
                    unit_vectors @ np.array([centroids[i] for i in same_dim_ids]).T
                    >= min_clique_cosine
                )
                clique_ids = -1 - np.take(same_dim_ids, is_near.argmax(axis=1))
                cliques[indices] = np.where(
                    is_near.any(axis=1), clique_ids, cliques[indices]
                )
        code_lists = to_list_array(codes.ravel(), row_offsets * lsh.n_tables)
        sketches = to_binary_array(
            packed.ravel(), row_offsets * packed.shape[1], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [code_lists, sketches, cliques], ["codes", "sketch", "clique"]
        )

    schema = "codes array<int>, sketch binary, clique long"
    hashed = add_struct_fields(nodes, hash_batch, schema, "embedding", "node")
    return hashed.withColumn("n_dimensions", F.size("embedding"))


def _find_candidates(nodes: DataFrame, lsh: SignHash, tables: range) -> DataFrame:
    """Return `bucket, node` for nodes in a pair that passes the sketch filter in any of `tables`."""
    table = F.col("table")
    entries = nodes.withColumn("table", F.explode(F.lit(list(tables)))).select(
        lsh.bucket(F.col("n_dimensions"), table, F.col("codes")[table]).alias("bucket"),
        "node",
        "clique",
        F.lit(1).alias("load"),
        "sketch",
    )
    # Most tiles are tiny, so collect each into one row and filter thousands per UDF call.
    member = F.struct(
        "node", "clique", "sketch", F.expr("block = low"), F.expr("block = high")
    )
    tiles = assign_tiles(entries, VECTORS_PER_BLOCK).groupBy("bucket", "low", "high")
    tiles = tiles.agg(F.collect_list(member).alias("members"))

    def filter_tiles(members: pa.Array, tile_tables: pa.Array) -> pa.Array:
        node_ids, cliques, packed, *side_masks = members.flatten().flatten()
        node_ids, cliques, *side_masks = map(
            np.asarray, (node_ids, cliques, *side_masks)
        )
        packed = get_bytes_and_offsets(packed)[0].reshape(-1, SKETCH_BITS // 8)
        offsets = members.offsets.to_numpy()
        candidate_ids = []
        for (start, stop), table in zip(
            pairwise(offsets - offsets[0]), tile_tables.to_pylist()
        ):
            left, right = (
                start + np.flatnonzero(mask[start:stop]) for mask in side_masks
            )
            is_cross_clique = cliques[left, None] != cliques[right]
            rows, columns = lsh.screen(
                packed[left], packed[right], is_cross_clique, table
            )
            candidate_ids.append(node_ids[np.union1d(left[rows], right[columns])])
        return pa.StructArray.from_arrays(
            [pa.array(candidate_ids, pa.list_(pa.int64()))], ["nodes"]
        )

    input_cols = "members", lsh.table_of(F.col("bucket"))
    filtered = add_struct_fields(tiles, filter_tiles, "nodes array<long>", *input_cols)
    return filtered.select("bucket", F.explode("nodes").alias("node")).distinct()


def _join_candidate_vectors(
    candidates: DataFrame, nodes: DataFrame, rows_per_batch: int
) -> list[DataFrame]:
    """Join candidates to their node columns and split the result into batches of whole buckets."""
    node_buckets = candidates.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )
    entries = settle(nodes.join(node_buckets, "node")).withColumn(
        "bucket", F.explode("buckets")
    )
    n_batches = candidates.count() // rows_per_batch + 1
    return [
        entries.filter(F.pmod(F.xxhash64("bucket"), n_batches) == i)
        for i in range(n_batches)
    ]


def _verify_candidate_pairs(
    candidates: DataFrame, lsh: SignHash, min_cosine: float
) -> DataFrame:
    """Return `node, other, n_links` for verified pairs that first collide in their bucket's table."""
    entries = candidates.select(
        "bucket",
        "node",
        "clique",
        F.lit(1).alias("load"),
        "n_rows",
        "embedding",
        F.slice("codes", 1, lsh.table_of(F.col("bucket"))).alias("earlier_codes"),
    )
    verify = partial(_verify, min_cosine=min_cosine)
    return compare_in_tiles(
        entries, verify, f"{EDGE_SCHEMA}, n_links long", VECTORS_PER_BLOCK
    )


def _verify(
    ours: pa.RecordBatch, theirs: pa.RecordBatch, is_open: np.ndarray, min_cosine: float
) -> Columns:
    """Return each linked node, the smallest node in its tile-local component, and its linked row count."""
    (left, left_norms), (right, right_norms) = (
        _rescale_with_norms(b["embedding"]) for b in (ours, theirs)
    )
    cosines = left @ right.T / np.outer(left_norms, right_norms)
    earlier_codes = (_to_matrix(block["earlier_codes"]) for block in (ours, theirs))
    rows, columns = filter_non_colliding_pairs(
        *np.nonzero(is_open & (cosines >= min_cosine)), *earlier_codes
    )

    def get_endpoint_values(name: str) -> np.ndarray:
        return np.stack([ours[name].to_numpy()[rows], theirs[name].to_numpy()[columns]])

    edges = get_endpoint_values("node")
    nodes, roots = find_local_components(edges)
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_links,
        np.searchsorted(nodes, edges.ravel()),
        get_endpoint_values("n_rows")[::-1].ravel(),
    )
    return nodes, roots, n_links


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest, n_links, component_id` for every node."""
    nodes, clique_members = nodes.drop("embedding", "codes"), nodes.filter(
        "clique != node"
    )
    labels = connected_components(
        links.drop("n_links").union(clique_members.select("node", "clique"))
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_found"))
    nodes = nodes.join(link_counts, "node", "left").join(labels, "node", "left")
    nodes = settle(nodes.withColumn("component", F.coalesce("component", "node")))

    clique_sizes = settle(
        clique_members.groupBy("clique").agg(F.sum("n_rows").alias("clique_size"))
    )
    component_ids = settle(
        nodes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    n_links = F.coalesce("clique_size", "n_rows") - 1 + F.zeroifnull("n_found")
    labeled = lookup(
        lookup(nodes, component_ids, "component"), clique_sizes, "clique", profile=nodes
    )
    return labeled.select("digest", n_links.alias("n_links"), "component_id")
