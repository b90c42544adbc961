"""Benchmark decontamination with spaced seeds, using only DataFrame operations.

Document seeds are joined with benchmark seeds. Each hit is only a candidate and is verified by
comparing the surrounding tokens. For a phrase shared by many items and many documents, the cost is
proportional to their sum rather than their product; see `benchmark_index`. Apart from true overlaps,
each seed pairs a document with at most a few benchmark pieces.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.benchmark_index import (
    CROWD,
    WINDOWS_PER_PIECE,
    BenchmarkIndex,
    extract_phrases,
    tokens,
    extract_candidate_windows,
)
from reelscore.llm.spaced_seeds import SeedFamily, generate_seeds, generate_window_seeds
from reelscore.llm.tables import select_keyed_text, row_key, settle, unique_column_name
from reelscore.operators.lookup import lookup
from reelscore.session import get_shuffle_partitions
from reelscore.sources.scratch import scratch_scope

# About 100 MB as a broadcast hash table.
MAX_BROADCAST_SEEDS = 2_000_000


class _Matches(NamedTuple):
    """Verified per-wording `overlaps`, class-level matches (`quotes`) and their lookup tables."""

    overlaps: DataFrame
    quotes: DataFrame
    items: DataFrame
    phrases: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find verified overlaps between documents and benchmark items (`item_id, text`).

    Returns `doc_id, row_key, item_id, doc_start, item_start, n_agreeing, n_substituted`, with
    positions in tokens. Tokens are lowercased runs of letters and digits. An overlap longer than
    four windows is split across rows. If a document shares only boilerplate with many items, the
    full overlap is reported for one of them and the first `min_agreeing` tokens for the rest.

    An item with fewer than `min_agreeing` tokens must appear in full. Items shorter than every
    mask, including null and empty ones, never match. Duplicate rows in either input count once.
    The corpus is not shuffled as long as the benchmark has at most `max_broadcast_seeds` seeds.
    """
    matches = _find_matches(docs, benchmark, family, max_broadcast_seeds)
    class_overlaps = lookup(
        matches.quotes, matches.phrases, ["class", "phrase"], "inner"
    )
    class_overlaps = class_overlaps.join(
        matches.overlaps, ["row_key", "wording"], "left_anti"
    )
    overlaps = matches.overlaps.union(class_overlaps.select(matches.overlaps.columns))
    item_overlaps = lookup(
        overlaps, matches.items, "wording", "inner", profile=matches.overlaps
    )
    return item_overlaps.select(
        *("item_id" if name == "wording" else name for name in overlaps.columns)
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `doc_id, contaminated, n_items, longest_overlap` for each input row.

    `longest_overlap` counts matching tokens, and items are counted once per id and wording. Null
    and empty texts are never flagged, and an empty benchmark flags nothing. Texts are searched in
    full regardless of length. Other columns are ignored; empty input gives empty output. See
    `find_overlaps` for `options`.
    """
    overlaps, class_matches, items, phrases = _find_matches(docs, benchmark, **options)
    items = items.join(phrases.select("wording", "class").distinct(), "wording", "left")
    wording_counts = settle(
        items.groupBy("wording", "class").agg(F.count("*").alias("n_items"))
    )
    class_counts = settle(
        wording_counts.groupBy("class").agg(F.sum("n_items").alias("n_items"))
    )
    max_overlap = F.max("n_agreeing").cast("long").alias("n_agreeing")
    direct_matches = overlaps.groupBy("row_key", "wording").agg(max_overlap)
    direct_matches = lookup(
        direct_matches, wording_counts, "wording", profile=overlaps
    ).groupBy("row_key", "class")
    direct_matches = direct_matches.agg(max_overlap, F.sum("n_items").alias("n_items"))

    # A class-level match already includes directly matched items; take the max to avoid double counting.
    all_matches = direct_matches.union(
        lookup(class_matches, class_counts, "class").select(direct_matches.columns)
    )
    per_class = all_matches.groupBy("row_key", "class").agg(
        max_overlap, F.max("n_items").alias("n_items")
    )
    per_doc = per_class.groupBy("row_key").agg(
        max_overlap, F.sum("n_items").alias("n_items")
    )
    flagged = (
        select_keyed_text(docs).drop("text").join(settle(per_doc), "row_key", "left")
    )
    return flagged.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("n_agreeing").alias("longest_overlap"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns. Null and empty texts are kept."""
    key_col = unique_column_name(docs, "_row_key")
    contaminated_keys = _find_matches(docs, benchmark, **options).overlaps.select(
        F.col("row_key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> _Matches:
    """Find benchmark matches. A document matching a class also overlaps that class's representative."""
    with scratch_scope(docs.sparkSession) as keep:
        index = BenchmarkIndex.of(benchmark, family)
        passages = settle(
            _find_candidate_passages(
                select_keyed_text(docs), index, family, max_broadcast_seeds
            )
        )
        hot_passages = passages.filter("piece IS NULL").selectExpr(
            "doc_id", "row_key", "diagonal AS origin", "passage AS tokens", "spots"
        )
        class_matches = settle(_find_class_matches(hot_passages, index, family))
        strict_passages = _find_strict_passages(
            hot_passages, class_matches, index, family, max_broadcast_seeds
        )
        aligned = settle(
            passages.filter("piece IS NOT NULL")
            .drop("spots")
            .union(strict_passages)
            .distinct()
        )
        overlaps = settle(
            _verified(lookup(aligned, index.pieces, "piece", "inner"), family)
        )
        return _Matches(
            *map(keep, (overlaps, class_matches, index.items, index.phrases))
        )


def _join_seeds(
    df: DataFrame, seeds: DataFrame, join_keys: Sequence[str], max_broadcast_seeds: int
) -> DataFrame:
    if seeds.count() <= max_broadcast_seeds:
        return df.join(F.broadcast(seeds), list(join_keys))
    return lookup(df, seeds, join_keys, "inner")


def _find_candidate_passages(
    docs: DataFrame, index: BenchmarkIndex, family: SeedFamily, max_broadcast_seeds: int
) -> DataFrame:
    """Return the document tokens aligned with each candidate piece, starting at offset `diagonal`.

    Hits on hot (high-frequency) seeds have a null piece. Their positions are listed in `spots`,
    grouped by window, with a passage wide enough to cover any piece they could match.
    """
    piece_size = WINDOWS_PER_PIECE * family.window
    margin = piece_size + family.window
    position = F.col("position")
    is_hot = F.isnull("piece")
    tokenized = docs.select("doc_id", "row_key", tokens().alias("tokens"))
    origin = position - position % family.window - margin
    diagonal = F.coalesce(position - F.col("piece_position"), origin).alias("diagonal")
    hit_offset = F.when(is_hot, position - F.greatest(origin, F.lit(0))).alias("spot")
    if index.seeds.count() <= max_broadcast_seeds:
        hits = generate_seeds(tokenized, family).join(F.broadcast(index.seeds), "seed")
        hits = hits.select("doc_id", "row_key", "tokens", "piece", diagonal, hit_offset)
    else:
        hit_positions = lookup(
            generate_seeds(tokenized, family).drop("tokens"),
            index.seeds,
            "seed",
            "inner",
        )
        hits = (
            hit_positions.select("row_key", "piece", diagonal, hit_offset)
            .distinct()
            .join(tokenized, "row_key")
        )

    passage_size = F.when(is_hot, 2 * margin + family.window).otherwise(piece_size)
    passage = F.slice(
        "tokens", F.greatest("diagonal", F.lit(0)) + 1, passage_size
    ).alias("passage")
    grouped_hits = hits.groupBy("doc_id", "row_key", "piece", "diagonal", passage)
    return grouped_hits.agg(F.sequence(F.min("spot"), F.max("spot")).alias("spots"))


def _find_class_matches(
    hot_passages: DataFrame, index: BenchmarkIndex, family: SeedFamily
) -> DataFrame:
    """For each document and class, find the first phrase shared with every item in the class."""
    class_phrases = settle(index.phrases.select("phrase", "class").distinct())
    doc_phrases = extract_phrases(hot_passages, family).selectExpr(
        "doc_id", "row_key", "phrase", "greatest(origin, 0) + position AS doc_start"
    )
    grouped_matches = lookup(doc_phrases, class_phrases, "phrase", "inner").groupBy(
        "doc_id", "row_key", "class"
    )
    return grouped_matches.agg(
        F.min_by("phrase", "doc_start").alias("phrase"),
        F.min("doc_start").alias("doc_start"),
        F.lit(family.min_agreeing).alias("n_agreeing"),
        F.lit(0).alias("n_substituted"),
    )


def _find_strict_passages(
    hot_passages: DataFrame,
    class_matches: DataFrame,
    index: BenchmarkIndex,
    family: SeedFamily,
    max_broadcast_seeds: int,
) -> DataFrame:
    """Like `_find_candidate_passages`, for strict seeds near hot seeds. Skips matched classes."""
    masks = [*family.strict_offsets, *family.whole_item_offsets]
    seeds = generate_window_seeds(
        extract_candidate_windows(hot_passages, family), masks
    )
    seeds = seeds.select("row_key", "origin", "position", "seed")
    is_hot = (F.count("*") > CROWD).alias("is_crowded")
    seed_classes = settle(index.strict_seeds.groupBy("seed", "class").agg(is_hot))
    unresolved = _join_seeds(seeds, seed_classes, ["seed"], max_broadcast_seeds)
    unresolved = settle(
        unresolved.join(class_matches, ["row_key", "class"], "left_anti")
    )
    rare_hits = unresolved.filter("NOT is_crowded")
    hot_hits = unresolved.filter("is_crowded")
    hits = _join_seeds(
        rare_hits, index.strict_seeds, ["seed", "class"], max_broadcast_seeds
    )
    if not hot_hits.isEmpty():
        verified_hits = _verify_hot_seed_hits(hot_hits, hot_passages, index, family)
        hits = hits.select(verified_hits.columns).union(verified_hits)

    start = F.greatest("origin", F.lit(0))
    diagonal = (start + F.col("position") - F.col("piece_position")).alias("diagonal")
    hits = hits.select("row_key", "origin", "piece", diagonal).distinct()
    offset = F.greatest("diagonal", F.lit(0)) - start
    piece_size = WINDOWS_PER_PIECE * family.window
    passage = F.slice("tokens", offset + 1, piece_size)
    joined = hits.join(hot_passages, ["row_key", "origin"])
    return joined.select(
        "doc_id", "row_key", "piece", "diagonal", passage.alias("passage")
    )


def _verify_hot_seed_hits(
    hot_hits: DataFrame,
    hot_passages: DataFrame,
    index: BenchmarkIndex,
    family: SeedFamily,
) -> DataFrame:
    """Return the hits on hot strict seeds that are true overlaps, without generating false positives.

    There are hundreds of exact masks, so they are applied only to the distinct candidate windows.
    """

    def with_window(df: DataFrame, position_col: str) -> DataFrame:
        df = df.withColumn(
            "window", F.slice("tokens", F.col(position_col) + 1, family.window)
        )
        return settle(
            df.drop("tokens").withColumn("kind", F.xxhash64("class", "window"))
        )

    def generate_exact_seeds(windows: DataFrame) -> DataFrame:
        distinct_windows = windows.select("class", "window", "kind").distinct()
        repartitioned = distinct_windows.repartition(
            get_shuffle_partitions(windows.sparkSession), "kind"
        )
        return generate_window_seeds(repartitioned, family.exact_offsets).select(
            "class", "seed", "kind"
        )

    passage_keys = ["row_key", "origin"]
    seed_keys = ["seed", "class"]
    hit_positions = hot_hits.select(*passage_keys, "position", "class").distinct()
    doc_windows = with_window(
        hit_positions.join(hot_passages.select(*passage_keys, "tokens"), passage_keys),
        "position",
    )
    hot_seeds = settle(hot_hits.select(seed_keys).distinct())
    candidate_pieces = (
        lookup(index.strict_seeds, hot_seeds, seed_keys, "left_semi")
        .drop("seed")
        .distinct()
    )
    candidate_pieces = candidate_pieces.join(
        index.pieces.select("piece", "tokens"), "piece"
    )
    benchmark_windows = with_window(candidate_pieces, "piece_position")

    benchmark_seeds = settle(
        generate_exact_seeds(benchmark_windows).withColumnRenamed("kind", "match")
    )
    window_pairs = (
        lookup(generate_exact_seeds(doc_windows), benchmark_seeds, seed_keys, "inner")
        .select("kind", "match")
        .distinct()
    )
    matched = lookup(doc_windows, settle(window_pairs), "kind", "inner").select(
        *passage_keys, "position", "match"
    )
    pieces = benchmark_windows.selectExpr("kind AS match", "piece", "piece_position")
    return lookup(settle(matched), pieces, "match", "inner").drop("match")


def _verified(aligned: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep the alignments in which at least one window has enough matching tokens."""
    shift = F.least("diagonal", F.lit(0))
    n_needed = F.col("n_needed")
    agreeing_positions = F.array_compact(
        F.transform(
            "tokens",
            lambda token, pos: F.when(F.get("passage", pos + shift) == token, pos),
        )
    )
    window_starts = F.filter(
        "agreeing",
        lambda pos, i: F.get("agreeing", i + n_needed - 1) < pos + family.window,
    )
    matched_positions = F.filter(
        "agreeing",
        lambda pos: F.exists(
            "window_starts", lambda start: pos.between(start, start + family.window - 1)
        ),
    )
    first = F.array_min("matched")
    last = F.array_max("matched")
    overlap = F.struct(
        (F.col("diagonal") + first).alias("doc_start"),
        (F.col("piece_start") + first).alias("item_start"),
        F.size("matched").alias("n_agreeing"),
        (last - first + 1 - F.size("matched")).alias("n_substituted"),
    )
    # Avoid a filter here: predicate pushdown would inline and recompute each expression in the next.
    return (
        aligned.withColumn("agreeing", agreeing_positions)
        .withColumn("window_starts", window_starts)
        .withColumn("matched", F.when(F.size("window_starts") > 0, matched_positions))
        .select(
            "doc_id",
            "row_key",
            "wording",
            F.inline(F.when(last >= 0, F.array(overlap))),
        )
    )
