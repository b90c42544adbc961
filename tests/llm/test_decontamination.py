"""Tests that spaced seeds find exactly the overlaps within the substitution tolerance."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from reelscore.llm import benchmark_index, decontamination
from reelscore.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from reelscore.llm.spaced_seeds import SeedFamily
from reelscore.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    SCHEMAS,
    make_documents_df,
    replace_words,
    make_words,
    make_sentence,
)
from tests.support import physical_plan, collect_sorted

BENCHMARK_ITEM = make_words("item", 200)


@pytest.fixture
def benchmark(spark):
    items = [(7, " ".join(BENCHMARK_ITEM)), (8, make_sentence("short", 8))]
    return create_local_df(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize(
    "max_broadcast_seeds", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_random_excerpts_match_brute_force(spark, benchmark, max_broadcast_seeds):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        start = rng.randrange(190)
        size = rng.randint(11, 20)
        excerpt = replace_words(
            BENCHMARK_ITEM[start : start + size], rng.sample(range(size), doc_id % 6)
        )
        texts.append(
            " ".join(
                [
                    *make_words(doc_id, doc_id % 3),
                    excerpt,
                    *make_words(-doc_id, doc_id % 2),
                ]
            )
        )
    expected = [
        (i,)
        for i, text in enumerate(texts)
        if not brute_force.overlaps(text, " ".join(BENCHMARK_ITEM))
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, texts),
        benchmark,
        max_broadcast_seeds=max_broadcast_seeds,
    )
    assert (
        80 < len(expected) < 220
        and collect_sorted(clean_df.select("doc_id")) == expected
    )


def test_overlaps_report_positions_ignoring_case_and_punctuation(spark, benchmark):
    noisy_text = "Q: so, " + replace_words(
        BENCHMARK_ITEM[10:40], [7, 14, 21]
    ).upper().replace(" ", ",\n")
    short_item = make_sentence("short", 8)
    docs_df = make_documents_df(
        spark, [noisy_text, f"and {short_item}", short_item.rpartition(" ")[0]]
    )
    overlaps_df = find_overlaps(docs_df, benchmark).drop("row_key")
    assert collect_sorted(overlaps_df) == [(0, 7, 2, 10, 27, 3), (1, 8, 1, 0, 8, 0)]


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), SCHEMAS["benchmark"])


def make_texts_with_common_phrases(prefix, n_per_phrase):
    """Build texts with a shared phrase of 7, 12 or 30 words surrounded by filler words."""
    return [
        " ".join(
            [
                f"{prefix}{n}",
                *make_words(size, size),
                *(f"{prefix}{n}x{i}" for i in range(6)),
            ]
        )
        for size in (7, 12, 30)
        for n in range(n_per_phrase)
    ]


@pytest.fixture
def n_rows(monkeypatch):
    """Return a list whose last entry accumulates the row counts that the search checkpoints."""
    row_counts = []
    original_settle = decontamination.settle

    def settle_spy(df):
        df = original_settle(df)
        row_counts[-1] += df.count()
        return df

    monkeypatch.setattr(decontamination, "settle", settle_spy)
    return row_counts


def test_common_phrases_scale_linearly_in_documents_and_items(spark, n_rows):
    for n_per_phrase in (300, 600):
        n_rows.append(0)
        docs_df = make_documents_df(
            spark, make_texts_with_common_phrases("doc", n_per_phrase)
        )
        flagged_df = flag_contaminated(
            docs_df,
            make_benchmark_df(
                spark, make_texts_with_common_phrases("item", n_per_phrase)
            ),
        )
        expected = [(False, 0, 0)] * 2 * n_per_phrase + [
            (True, n_per_phrase, 30)
        ] * n_per_phrase
        assert [row[1:] for row in collect_sorted(flagged_df)] == expected
    assert n_rows[1] < 2.05 * n_rows[0]


def replace_every_fourth_word(words, prefix, **overrides):
    """Replace every fourth word, leaving each window one match below the overlap threshold."""
    replacements = {
        i: overrides.get(f"at{i}", f"{prefix}x{i}") for i in range(3, len(words), 4)
    }
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def test_templated_texts_are_verified_only_against_overlapping_items(
    spark, n_rows, monkeypatch
):
    template = make_words("template", 16)
    phrase = make_words("phrase", 20)
    n_verified = []
    original_verified = decontamination._verified

    def verified_spy(aligned_df, family):
        n_verified.append(aligned_df.count())
        return original_verified(aligned_df, family)

    monkeypatch.setattr(decontamination, "_verified", verified_spy)
    for group_size in (100, 200):
        n_rows.append(0)
        texts = [
            replace_every_fourth_word(template, f"doc{n}", at7=f"both{n}")
            for n in range(group_size)
        ]
        items = [
            replace_every_fourth_word(template, f"item{n}", at7=f"both{n}")
            for n in range(group_size)
        ]
        texts += [
            replace_every_fourth_word(phrase, f"doc{n}") for n in range(group_size)
        ]
        items += [" ".join([*phrase, f"item{n}"]) for n in range(group_size)]
        flagged_df = flag_contaminated(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
        expected = [(True, 1, 13)] * group_size + [(False, 0, 0)] * group_size
        assert [row[1:] for row in collect_sorted(flagged_df)] == expected
    assert n_verified == [200, 400] and n_rows[1] < 2.05 * n_rows[0]


@pytest.mark.parametrize(
    "max_broadcast_seeds", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_items_with_high_frequency_seeds_match_brute_force(
    spark, nothing_fits, max_broadcast_seeds
):
    rng = random.Random(2)

    def make_variant(n_substitutions):
        start = rng.choice([0, 0, 3, 40])
        words = BENCHMARK_ITEM[start : start + rng.choice([7, 9, 12, 14, 16, 20, 70])]
        for i in rng.sample(range(len(words)), n_substitutions):
            words[i] = rng.choice("ab")
        return words

    items = [" ".join(make_variant(n % 4)) for n in range(120)]
    texts = [
        " ".join(make_words(n, 100 * (n % 2)) + make_variant(n % 7)) for n in range(120)
    ]
    candidates = product(enumerate(texts), enumerate(items))
    pairs = [
        (i, j)
        for (i, text), (j, item) in candidates
        if brute_force.overlaps(text, item)
    ]
    input_dfs = make_documents_df(spark, texts), make_benchmark_df(spark, items)
    if max_broadcast_seeds:
        assert (
            collect_sorted(
                find_overlaps(*input_dfs).select("doc_id", "item_id").distinct()
            )
            == pairs
        )
    flagged_df = flag_contaminated(*input_dfs, max_broadcast_seeds=max_broadcast_seeds)
    counts_df = flagged_df.where("contaminated").select("doc_id", "n_items")
    assert dict(counts_df.collect()) == Counter(i for i, _ in pairs)


def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, benchmark, monkeypatch):
    plans = []
    original_settle = decontamination.settle
    for module in (benchmark_index, decontamination):
        monkeypatch.setattr(
            module,
            "settle",
            lambda df: plans.append(physical_plan(df)) or original_settle(df),
        )
    plans.append(
        physical_plan(drop_contaminated(make_documents_df(spark, ["a"]), benchmark))
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", "".join(plans))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        SeedFamily(masks=("1110111",))
