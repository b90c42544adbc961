"""Tests for sign-hash LSH, tiled pair comparison and embedding deduplication."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelscore.llm import embedding_duplicates, tiles
from reelscore.llm.embedding_duplicates import find_embedding_duplicates
from reelscore.llm.sign_hashes import SignHash, pack_sign_bits
from reelscore.sources.tables import create_local_df
from tests.llm import brute_force
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosines(vectors, cosines, rng):
    """Generate random unit vectors with the given cosine similarities to `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_cluster(size, min_cosine, rng):
    centre = np.tile(rng.normal(size=32), (size, 1))
    return make_vectors_at_cosines(centre, rng.uniform(min_cosine, 1, size), rng)


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**10])
def test_pairs_at_threshold_share_a_bucket_at_any_scale(n_vectors):
    rng = np.random.default_rng(1)
    hasher = SignHash.sized(n_vectors, 0.95, 1e-4)
    vectors = rng.normal(size=(3_000, 64))
    signs = hasher.signs(vectors), hasher.signs(
        make_vectors_at_cosines(vectors, 0.95, rng)
    )
    codes, neighbour_codes = map(hasher.codes, signs)
    is_close = (
        np.bitwise_count(pack_sign_bits(signs[0] ^ signs[1])).sum(axis=1)
        <= hasher.radius
    )
    assert ((codes == neighbour_codes).any(axis=1) & is_close).mean() >= 0.999
    # Random hyperplanes are not exactly orthogonal, so each bit separates just under half the pairs.
    assert (codes == codes[::-1]).mean() < 0.55**hasher.n_bits


@pytest.mark.parametrize("table", [0, 3, 100])
def test_screen_keeps_only_close_pairs_not_found_by_earlier_sketched_tables(table):
    hasher = SignHash.sized(10**10, 0.95, 1e-4)
    signs = hasher.signs(make_cluster(80, 0.8, np.random.default_rng(4)))
    earlier_codes = hasher.codes(signs)[:, : min(table, 256 // hasher.n_bits)]
    expected = [
        (a, b)
        for a, b in combinations(range(80), 2)
        if (signs[a] != signs[b])[:256].sum() <= hasher.radius
        and all(earlier_codes[a] != earlier_codes[b])
    ]
    candidate_mask = np.triu(np.ones((80, 80), bool), 1)
    assert (
        list(
            zip(
                *hasher.screen(
                    pack_sign_bits(signs), pack_sign_bits(signs), candidate_mask, table
                )
            )
        )
        == expected
    )
    assert 0 < len(expected) < candidate_mask.sum()


def test_each_candidate_pair_in_a_bucket_is_compared_in_exactly_one_tile(spark):
    rows = [
        (node % 3 // 2, node, node if node % 5 == 0 else -1, 1) for node in range(90)
    ]
    rows += [(2, node, -1, 1) for node in range(40)] + [
        (3, 0, 0, 1),
        (4, 0, 0, 99),
        (4, 1, 1, 99),
    ]

    def list_pairs(left, right, candidate_mask):
        left_idx, right_idx = np.nonzero(candidate_mask)
        return (
            left["bucket"].take(left_idx),
            left["node"].take(left_idx),
            right["node"].take(right_idx),
        )

    df = create_local_df(spark, rows, "bucket long, node long, clique long, load long")
    actual = tiles.compare_in_tiles(
        df, list_pairs, "bucket long, node long, other long", 4
    ).collect()
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert Counter((bucket, *sorted(nodes)) for bucket, *nodes in actual) == Counter(
        expected
    )


def test_link_counts_and_components_match_brute_force(spark, nothing_fits, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_BLOCK", 64)
    monkeypatch.setattr(embedding_duplicates, "ROWS_PER_PASS", 12_000)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(400, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(60):
        chain.append(make_vectors_at_cosines(chain[-1], 0.96, rng))
    parts = [
        base_vectors,
        make_vectors_at_cosines(base_vectors[:200], [0.9499, 0.9501] * 100, rng),
        *chain,
    ]
    parts += [
        make_cluster(300, 0.995, rng),
        make_cluster(400, 0.94, rng),
        8 * base_vectors[:9],
    ]
    vectors = np.vstack([*parts, *[base_vectors[:2]] * 250])
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    result_df = find_embedding_duplicates(create_local_df(spark, rows, SCHEMA))
    assert collect_sorted(result_df) == collect_sorted(
        brute_force.embedding_components(rows)
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    vectors = [[2.0**1000, 0, 0, 0, 0], [2.0**-1000 * x for x in (19, 5, 3, 2, 1)]]
    result_df = find_embedding_duplicates(
        create_local_df(spark, enumerate(vectors), SCHEMA)
    )
    assert collect_sorted(result_df) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    original_verify = embedding_duplicates._verify

    def verify_spy(left, right, candidate_mask, min_cosine):
        n_compared.add(candidate_mask.size)
        return original_verify(left, right, candidate_mask, min_cosine)

    def screen_spy(
        hasher, left, right, candidate_mask, table, original_screen=SignHash.screen
    ):
        n_compared.add(candidate_mask.size)
        return original_screen(hasher, left, right, candidate_mask, table)

    monkeypatch.setattr(embedding_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(SignHash, "screen", screen_spy)
    rng = np.random.default_rng(3)
    vectors = np.vstack([make_cluster(20_000, 0.99, rng), rng.normal(size=(200, 32))])
    result_df = find_embedding_duplicates(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert Counter(row[1:3] for row in result_df.collect())[19_999, 0] == 20_000
    assert 0 < n_compared.value < math.comb(20_000, 2) / 10


def test_full_vectors_are_shuffled_only_for_matches_and_about_once(spark, monkeypatch):
    n_shuffled = []
    original_compare = tiles.compare_in_tiles

    def compare_spy(entries_df, *args):
        n_shuffled.append(entries_df.count())
        return original_compare(entries_df, *args)

    monkeypatch.setattr(embedding_duplicates, "compare_in_tiles", compare_spy)
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(3_000, 64))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosines(base_vectors[:100], 0.98, rng)]
    )
    result_df = find_embedding_duplicates(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert Counter(row.n_links for row in result_df.collect()) == {0: 2_900, 1: 200}
    assert 200 <= sum(n_shuffled) < 220
