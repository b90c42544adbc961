"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscore.llm import periodic_runs
from reelscore.llm.periodic_runs import collapse_periodic_runs, find_runs
from reelscore.llm.tables import read_corpus
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import physical_plan

PERIODIC_LIST_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.builds(
        lambda unit, n, suffix: (unit * n + suffix)[:600],
        inner,
        st.integers(1, 6),
        inner,
    ),
)


def find_sorted_runs(words, min_words=6, min_repeats=4):
    runs = find_runs(np.array(words, np.int32), min_words, min_repeats)
    return sorted(runs, key=lambda run: (run.start, run.period))


@settings(max_examples=400, deadline=None)
@given(
    PERIODIC_LIST_STRATEGY,
    st.sampled_from([1, 4, 128]),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_nested_and_overlapping_runs_match_brute_force(
    words, near_lag, min_words, min_repeats
):
    with patch.object(periodic_runs, "NEAR_LAG", near_lag):
        assert find_sorted_runs(
            words, min_words, min_repeats
        ) == brute_force.periodic_runs(words, min_words, min_repeats)


@pytest.mark.parametrize("period", [127, 128, 129, 255, 256, 257, 1_000])
def test_run_requires_four_full_periods(period):
    repeated_words = random.Random(period).choices(range(50), k=period) * 4
    assert find_sorted_runs([99, *repeated_words, 98]) == [(1, 4 * period, period)]
    assert find_sorted_runs([99, *repeated_words[1:], 98]) == []


def test_finds_runs_at_every_scale_in_fibonacci_word():
    previous, words = [0], [0, 1]
    while len(words) < 10_000:
        previous, words = words, words + previous
    expected = brute_force.periodic_runs(words, 6, 3)
    assert (
        find_sorted_runs(words, 6, 3) == expected
        and max(run[2] for run in expected) > 1_000
    )


def test_long_repetitive_texts_avoid_quadratic_time():
    words = ([0] * 29_999 + [1]) * 4
    inner_runs = [(start, 29_999, 1) for start in range(0, 120_000, 30_000)]
    assert find_sorted_runs(words) == [
        inner_runs[0],
        (0, 120_000, 30_000),
        *inner_runs[1:],
    ]


def test_collapse_preserves_first_period_and_whitespace(spark):
    texts = [
        "Buy\tnow! " * 4 + "\n\nThe  end\n",
        " no no no no no",
        "x a a a a a a b",
        None,
        "",
    ]
    collapsed_df = collapse_periodic_runs(make_documents_df(spark, texts))
    assert [row.collapsed_text for row in sorted(collapsed_df.collect())] == [
        "Buy\tnow! \n\nThe  end\n",
        " no no no no no",
        "x a b",
        None,
        "",
    ]
    assert "Exchange" not in physical_plan(collapsed_df)


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus, empty_corpus
):
    docs_df = read_corpus(spark, odd_corpus)
    actual = collapse_periodic_runs(docs_df).collect()
    for row in actual:
        words = brute_force.split_words(row.text)
        runs = brute_force.periodic_runs(words)
        assert (row.n_words, row.runs, row.length) == (len(words), runs, "mine")
        assert brute_force.split_words(row.collapsed_text) == brute_force.collapse_runs(
            words, runs
        )
    assert len(actual) == docs_df.count() and any(row.runs for row in actual)
    assert collapse_periodic_runs(read_corpus(spark, empty_corpus)).collect() == []
