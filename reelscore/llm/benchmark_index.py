"""Seed index over a benchmark, structured so that boilerplate phrases yield few candidate items.

Items with identical tokens share a variant (`wording`), which is split into chunks (`piece`). A
seed found in many chunks is frequent: a hit on it only triggers a nearby lookup with the strict
masks, which span more than any short phrase. Variants that share a phrase long enough to count as
an overlap by itself form a class, which is matched as a unit. A template with gaps can make a
strict seed frequent too, in which case matching falls back to the exact masks.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.spaced_seeds import SeedFamily, generate_seeds, generate_window_seeds
from reelscore.llm.tables import settle, text_or_empty
from reelscore.operators.lookup import lookup

TOKEN = r"[\p{L}\p{M}\p{N}]+"
# Index variants in overlapping chunks so the cost of verifying a hit is independent of item length.
WINDOWS_PER_PIECE = 4
# A seed in more chunks than this is frequent. The threshold does not affect which documents match.
CROWD = 8
NO_CLASS = 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark index tables, materialized in scratch storage."""

    # item_id, wording
    items: DataFrame
    # piece, wording, piece_start, n_needed, tokens
    pieces: DataFrame
    # seed, piece, piece_position; a frequent seed has a single row with a null piece
    seeds: DataFrame
    # seed, class, piece, piece_position; one representative variant per class is stored as NO_CLASS
    strict_seeds: DataFrame
    # class, wording, phrase, item_start; only phrases shared by every variant in the class
    phrases: DataFrame

    @classmethod
    def of(cls, benchmark: DataFrame, family: SeedFamily) -> Self:
        """Build the index from a DataFrame with columns `item_id, text`."""
        tokenized = benchmark.select("item_id", tokens().alias("tokens"))
        tokenized = tokenized.withColumn("wording", F.xxhash64("tokens"))
        chunks = settle(_chunk_variants(tokenized.drop("item_id").distinct(), family))
        postings = generate_seeds(chunks, family).select("seed", "piece", "position")
        chunk_counts = postings.groupBy("seed").agg(
            F.count_distinct("piece").alias("n")
        )
        frequent = settle(chunk_counts.filter(F.col("n") > CROWD).select("seed"))
        rare = lookup(postings, frequent, "seed", "left_anti").toDF(
            "seed", "piece", "piece_position"
        )

        hits = lookup(postings, frequent, "seed", "left_semi").groupBy("piece")
        hits = settle(
            hits.agg(F.collect_set("position").alias("spots")).join(chunks, "piece")
        )
        phrases = settle(_classify_by_phrase(hits, family))
        return cls(
            items=settle(tokenized.select("item_id", "wording").distinct()),
            pieces=chunks,
            seeds=settle(rare.unionByName(frequent, allowMissingColumns=True)),
            strict_seeds=settle(_build_strict_seeds(hits, phrases, family)),
            phrases=phrases,
        )


def tokens() -> Column:
    """Tokenize `text` into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN), F.lit(0))


def extract_phrases(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Extract the `phrase` of `min_agreeing` tokens starting at each `position` in `spots`."""
    starts = hits.withColumn("position", F.explode("spots"))
    phrase = F.array_join(
        F.slice("tokens", F.col("position") + 1, family.min_agreeing), " "
    )
    in_bounds = starts.filter(
        F.col("position") + family.min_agreeing <= F.size("tokens")
    )
    return in_bounds.withColumn("phrase", phrase)


def extract_candidate_windows(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Extract the `window` at each `position` that may start an overlap with a seed in `spots`."""
    ranges = F.transform(
        "spots", lambda p: F.sequence(F.greatest(p - family.slack, F.lit(0)), p)
    )
    starts = hits.withColumn("position", F.explode(F.array_distinct(F.flatten(ranges))))
    window = F.slice("tokens", F.col("position") + 1, family.window)
    return starts.withColumn("window", window).drop("tokens", "spots")


def _chunk_variants(variants: DataFrame, family: SeedFamily) -> DataFrame:
    """Split variants into numbered, overlapping chunks so that every window fits within one."""
    chunk_size = WINDOWS_PER_PIECE * family.window
    last_start = F.greatest(F.size("tokens") - family.window, F.lit(0))
    starts = F.sequence(F.lit(0), last_start, F.lit(chunk_size - family.window + 1))
    return variants.withColumn("piece_start", F.explode(starts)).select(
        F.monotonically_increasing_id().alias("piece"),
        "wording",
        "piece_start",
        F.least(F.size("tokens"), F.lit(family.min_agreeing)).alias("n_needed"),
        F.slice("tokens", F.col("piece_start") + 1, chunk_size).alias("tokens"),
    )


def _classify_by_phrase(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Group variants into classes by their most widely shared phrase."""
    first_start = F.min(F.col("piece_start") + F.col("position")).alias("item_start")
    phrases = (
        extract_phrases(hits, family).groupBy("wording", "phrase").agg(first_start)
    )
    frequent_phrases = settle(
        phrases.groupBy("phrase").count().filter(F.col("count") > CROWD)
    )
    phrases = lookup(phrases, frequent_phrases, "phrase", "inner")
    class_id = F.xxhash64(F.max(F.struct("count", "phrase"))).alias("class")
    phrases = settle(
        phrases.drop("count").join(phrases.groupBy("wording").agg(class_id), "wording")
    )

    # Every variant in a class contains its defining phrase, so the max count is the class size.
    phrase_counts = phrases.groupBy("class", "phrase").count()
    class_sizes = phrase_counts.groupBy("class").agg(F.max("count").alias("count"))
    shared_phrases = phrase_counts.join(class_sizes, ["class", "count"]).select(
        "class", "phrase"
    )
    return lookup(phrases, settle(shared_phrases), ["class", "phrase"], "left_semi")


def _build_strict_seeds(
    hits: DataFrame, phrases: DataFrame, family: SeedFamily
) -> DataFrame:
    members = phrases.select("wording", "class").distinct()
    exemplars = (
        members.groupBy("class")
        .agg(F.min("wording").alias("wording"))
        .select("wording")
    )
    classified = hits.join(
        members.join(exemplars, "wording", "left_anti"), "wording", "left"
    )
    windows = extract_candidate_windows(classified.fillna(NO_CLASS, "class"), family)
    covers_item = F.size("mask") == F.col("n_needed")
    short_item_seeds = generate_window_seeds(
        windows.filter("position = 0"), family.whole_item_offsets
    ).filter(covers_item)
    seeds = generate_window_seeds(windows, family.strict_offsets).union(
        short_item_seeds
    )
    return seeds.selectExpr("seed", "class", "piece", "position AS piece_position")
