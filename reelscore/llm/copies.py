"""Group duplicate texts so that corpus statistics count each text only once.

Only short MinHash sketches are compared, so this is cheaper but less accurate than
`near_duplicates`. Identical texts are always grouped, as are 99% of pairs with 75% shingle similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm import arrays
from reelscore.llm.batches import Columns, add_text_columns
from reelscore.llm.components import connected_components
from reelscore.llm.shared_keys import KeyEntries, find_shared_keys
from reelscore.llm.signatures import compute_shingle_sets
from reelscore.llm.tables import settle, text_or_empty
from reelscore.operators.lookup import lookup

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
MIN_SKETCH_MATCHES = 18
# Digest buckets are broadcast to prefilter the texts that need a shuffle. A bucket collision only
# causes an extra text to be shuffled and does not affect the result.
N_BUCKETS = 2**22


def compute_sketches(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with its `digest` and MinHash `sketch`."""

    def compute_minhash(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, SHINGLE_WORDS)
        has_words = np.diff(offsets) > 0
        min_hashes = np.zeros((len(texts), SKETCH_SIZE), np.uint64)
        for i, multiplier in enumerate(arrays.mix64(np.arange(1, SKETCH_SIZE + 1)) | 1):
            permuted = shingles.view(np.uint64) * multiplier
            min_hashes[has_words, i] = np.minimum.reduceat(
                permuted, offsets[:-1][has_words]
            )
        sketch_offsets = np.arange(len(texts) + 1) * SKETCH_SIZE
        return [
            arrays.to_list_array(min_hashes.astype(np.int32).ravel(), sketch_offsets)
        ]

    sketched = add_text_columns(docs, compute_minhash, "sketch array<int>")
    return settle(sketched.withColumn("digest", _text_digest()).drop("text"))


def find_duplicate_groups(sketches: DataFrame) -> DataFrame:
    """Return each distinct `digest` with its `n_rows` and its group representative's digest (`leader`).

    Each band of two sketch values forms an LSH key, and a text is compared with one earlier text per
    key. Two texts are grouped if most sketch values match, so a shared footer alone does not make
    them duplicates.
    """
    distinct_texts = settle(
        sketches.groupBy("digest", "sketch").agg(F.count("*").alias("n_rows"))
    )

    def iter_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyEntries]:
        for batch in batches:
            keys = batch["sketch"].flatten().to_numpy().view(np.int64)
            yield keys, np.repeat(batch["digest"].to_numpy(), SKETCH_SIZE // 2)

    distinct_sketches = distinct_texts.select("digest", "sketch")
    pairs = find_shared_keys(distinct_sketches, iter_band_keys).selectExpr(
        "holder AS node", "earlier AS other"
    )
    pairs = settle(pairs.filter("other < node").distinct())
    candidates = lookup(pairs, distinct_sketches.toDF("other", "theirs"), "other")
    candidates = candidates.join(distinct_sketches.toDF("node", "ours"), "node")
    matches = F.zip_with("ours", "theirs", lambda left, right: left == right)
    labels = connected_components(
        candidates.filter(F.size(F.array_remove(matches, False)) >= MIN_SKETCH_MATCHES)
    )
    grouped = distinct_texts.drop("sketch").join(
        labels.toDF("digest", "leader"), "digest", "left"
    )
    return settle(grouped.withColumn("leader", F.coalesce("leader", "digest")))


def select_texts_by_digest(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the distinct texts whose `digest` appears in `digests`."""
    candidates = _filter_by_buckets(
        _select_text_and_digest(docs),
        digests.select(_digest_bucket()).distinct(),
        "semi",
    )
    return settle(candidates.distinct().join(digests, "digest", "semi").select("text"))


def select_representative_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group leader's text. Texts needing no deduplication are not shuffled or stored."""
    duplicates = groups.filter("n_rows > 1 OR digest != leader")
    buckets = settle(duplicates.select(_digest_bucket()).distinct())
    leaders = _filter_by_buckets(
        groups.filter("digest = leader"), buckets, "semi"
    ).select("digest")
    unique_texts = _filter_by_buckets(
        _select_text_and_digest(docs), buckets, "anti"
    ).select("text")
    return unique_texts.union(select_texts_by_digest(docs, leaders))


def _text_digest() -> Column:
    return F.xxhash64(text_or_empty())


def _select_text_and_digest(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty().alias("text"), _text_digest().alias("digest"))


def _digest_bucket() -> Column:
    return F.pmod("digest", F.lit(N_BUCKETS)).alias("bucket")


def _filter_by_buckets(df: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
    return (
        df.select("*", _digest_bucket())
        .join(F.broadcast(buckets), "bucket", how)
        .drop("bucket")
    )
