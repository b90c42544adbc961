"""Tests for packing plans and round-tripping documents through packed sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelscore.llm import queries
from reelscore.llm.pack_plan import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
    round_repeats,
)
from reelscore.llm.packing import assemble_sequences, place_pieces
from reelscore.llm.tokens import tokenize_and_chunk, tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, make_sentence
from tests.support import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=30))
def test_plan_places_every_piece_within_capacity(counts):
    placed_counts = Counter()
    for group in plan_sequences(np.array([0, *counts])):
        assert group.repeats > 0
        assert 0 < sum(length * copies for length, copies in group.runs) <= len(counts)
        for length, copies in group.runs:
            placed_counts[length] += copies * group.repeats
    assert placed_counts == Counter(dict(enumerate(counts, start=1)))


def test_small_plans_are_near_optimal_and_no_worse_than_best_fit():
    rng, optimality_gaps = random.Random(1), Counter()
    for _ in range(200):
        lengths = rng.choices(rng.sample(range(2, 14), 4), k=11)
        plan = plan_sequences(np.bincount(lengths, minlength=21))
        n_sequences = sum(group.repeats for group in plan)
        assert n_sequences <= brute_force.best_fit_sequence_count(lengths, 20)
        optimality_gaps[
            n_sequences - brute_force.optimal_sequence_count(lengths, 20)
        ] += 1
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 190


def test_patterns_find_exact_packing_that_best_fit_misses():
    # Best-fit decreasing pairs the 40s and needs 1,167 sequences; 40 + 30 + 30 needs 1,000.
    histogram = np.bincount([40] * 1_000 + [30] * 2_000, minlength=101)
    assert sum(group.repeats for group in plan_sequences(histogram)) == 1_000


def test_patterns_are_no_worse_than_best_fit_for_long_pieces():
    lengths = (
        np.random.default_rng(1).normal(2_000, 600, 1_000).astype(int).clip(1, 4_096)
    )
    histogram = np.bincount(lengths, minlength=4_097)
    plans = plan_sequences(histogram), best_fit_decreasing(histogram)
    n_with_patterns, n_best_fit = (
        sum(group.repeats for group in plan) for plan in plans
    )
    assert n_with_patterns <= n_best_fit


def test_large_histogram_is_packed_mostly_by_patterns_with_minimal_padding():
    lengths = np.arange(1, 513)
    histogram = np.append(
        0, 1e9 * np.exp(-np.log(lengths / 120) ** 2) / lengths
    ).astype(np.int64)
    patterns = enumerate_patterns(histogram)
    assert (patterns.sum(axis=1) == 512).all()
    _, residual = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert residual.sum() < 0.05 * histogram.sum()
    n_sequences = sum(group.repeats for group in plan_sequences(histogram))
    assert n_sequences < 1.002 * (histogram[1:] @ lengths) / 512


def test_packing_round_trips_texts_and_is_independent_of_partitioning(spark):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    eos_id = 50_256
    texts = [
        "",
        "  é\n\U0001f3ac ",
        " a" * 31,
        " a" * 32,
        *(make_sentence(n, n) for n in range(40)),
    ]
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, texts).coalesce(2), tokenizer_file, 32, eos_id
    )
    placed_df = place_pieces(pieces_df, 32)
    sequences = dict(
        assemble_sequences(placed_df).select("sequence_id", "ids").collect()
    )
    ids_by_doc = [[] for _ in texts]
    for row in placed_df.orderBy("piece").collect():
        packed_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += packed_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert all(ids[-1] == eos_id for ids in ids_by_doc)
    assert Tokenizer.from_file(tokenizer_file).decode_batch(ids_by_doc) == texts
    assert_same_rows(place_pieces(pieces_df.repartition(3), 32), placed_df)


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        place_pieces(spark.range(1, 10).toDF("length"), 8)


def test_per_word_encoding_matches_whole_text_encoding(spark):
    fragments = [
        *"aZÉßÿ×İΣJ.,!?'$ \n\t\x1c\x85\xa07",
        "\u030c",
        "'s",
        "Word",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    docs_df = make_documents_df(
        spark, [*texts, " ".join(f"a{chr(code_point)}." for code_point in range(0x250))]
    )
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    assert_same_rows(
        *(
            tokenize_and_chunk(docs_df.coalesce(1), tokenizer_file, 64, 1, by_word)
            for by_word in (True, False)
        )
    )


def test_piece_checksums_are_computed_from_placed_ids(spark, sample_dir, monkeypatch):
    def clear_ids(pieces_df, capacity):
        return pieces_df.withColumn("ids", pieces_df["ids"].substr(1, 0))

    monkeypatch.setattr(queries, "place_pieces", clear_ids)
    assert {
        row.ids_crc32 for row in queries.packed_pieces(spark, sample_dir).collect()
    } == {0}
