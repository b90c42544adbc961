"""Tests for greedy factorization and duplicate span removal."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelscore.llm import substrings
from reelscore.llm.substrings import greedy_factorize, remove_duplicate_spans
from reelscore.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, make_words


def compute_factors(*texts):
    _, starts, lengths = greedy_factorize(pa.array([texts]), window=3)
    return list(zip(starts, lengths))


def test_finds_match_across_factor_boundary():
    assert compute_factors("a b c d x", "c d e", "q a b c d e f") == [(1, 4), (3, 3)]


def test_factor_can_overlap_its_source():
    assert compute_factors("a b a b a b a b") == [(2, 6)]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "window_hashes", lambda self, _: np.zeros(len(self.codes), "u8")
    )
    assert compute_factors("a b c d", "a b x d e") == []


@pytest.mark.parametrize(("window", "n_distinct"), [(20, 500), (12, 2), (3, 30)])
def test_span_removal_matches_brute_force_on_random_excerpts(
    spark, monkeypatch, window, n_distinct
):
    monkeypatch.setattr(substrings, "WINDOWS_PER_BLOCK", 16)
    rng = random.Random(window)
    source = rng.choices(make_words("words", n_distinct), k=3_000)
    starts_by_doc = [
        [rng.randrange(3_000) for _ in range(doc_id % 7)] for doc_id in range(60)
    ]
    spans_by_doc = [
        [source[start : start + rng.randint(1, 70)] for start in starts]
        for starts in starts_by_doc
    ]
    texts = [
        " ".join(word for span in spans for word in span) for spans in spans_by_doc
    ]
    actual = remove_duplicate_spans(make_documents_df(spark, texts), window).collect()
    expected = brute_force.remove_repeated_windows(dict(enumerate(texts)), window)
    assert {row.doc_id: row.kept_text.split() for row in actual} == expected
    assert all(
        row.n_words - row.n_removed == len(expected[row.doc_id]) for row in actual
    )


def test_kept_text_preserves_whitespace(spark):
    docs_df = make_documents_df(spark, ["a b c", " Title\n\na\tb  c\nénd.\n"])
    actual = remove_duplicate_spans(docs_df, window=3).orderBy("doc_id").collect()
    assert [row.kept_text for row in actual] == ["a b c", " Title\n\nénd.\n"]
