"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.llm.label_model import estimate_accuracies, train_classifier
from reelscore.llm.pii import detect_pii, fit_span_model, redact_pii
from reelscore.llm.pii_labelers import ENTITY_TYPES
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import physical_plan

HEX_KEY = "9f3b7c1d5e0a4f6b8c2d7e9a1b3c5d7e"
REDACTIONS = {
    "é\U0001f3ac ann@example.com, from 192.0.2.7.": "é\U0001f3ac [EMAIL], from [IP].",
    "Call +1 (555) 010-4477 or (555) 010-4488.": "Call [PHONE] or [LOCAL_PHONE].",
    "Paid by 4111 1111 1111 1111 today": "Paid by [CARD] today",
    "My IBAN is DE00 3704 0044 0532 0130 00.": "My IBAN is [ACCOUNT].",
    "SSN 219-09-9999 on file": "SSN [NATIONAL_ID] on file",
    f'token = "{HEX_KEY}"': 'token = "[SECRET]"',
    "ann [at] example [dot] org": "[SPELLED_EMAIL]",
    "We live at 12 Maple Street, Anytown 99999": "We live at [ADDRESS], Anytown 99999",
    "Dear Maria Exampleton, meet Dr. Nobody.": "Dear [NAME], meet [NAME].",
    "192.0.2.7@example.com!": "[EMAIL]!",
}
NON_PII_TEXTS = [
    None,
    "",
    f"See commit {HEX_KEY}.",
    "Order 1700000000123 left New Harbour in 2020, version 1.2.300.4.",
    "Top 10 Best Films at John Example University",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS]))


def test_redacts_each_entity_type_and_preserves_non_pii(spark, model):
    docs_df = make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS]).repartition(1)
    redacted_df = redact_pii(docs_df, model)
    assert [text for _, text in sorted(redacted_df.collect())] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Arrow|Pandas|Join", physical_plan(redacted_df))


def test_base_spans_match_reference_regexes_on_random_text(spark, model):
    fragments = [*"@@..  -+(1a\né", "255", "256", "007", "1.2.", "a@b.c", "+44"]
    fragments += ["4111 1111", "1111 1111"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "x@y.zz " * 700
    ]
    actual = detect_pii(make_documents_df(spark, texts), model).collect()
    for _, text, spans in actual:
        assert [
            span[:3] for span in spans if span.is_base
        ] == brute_force.find_base_pii_spans(text)
    assert set(brute_force.BASE_PATTERNS) <= {
        span.kind for row in actual for span in row.spans
    }


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(spark, model):
    runs = [
        fragment * 200_000
        for fragment in ("a", "1", "1 ", "1.", "+1", "a-", "Aa", "b.")
    ]
    texts = [f"{run} @ 5 [at] ." for run in runs] + ["a@" + "b." * 200_000]
    result_df = detect_pii(make_documents_df(spark, texts), model).orderBy("doc_id")
    span_counts = [n for (n,) in result_df.selectExpr("size(spans)").collect()]
    assert span_counts == [0, 0, 0, 50_000, 0, 0, 0, 0, 1]


def test_checksum_labelers_vote_on_account_numbers(spark):
    (account_type,) = (
        entity_type for entity_type in ENTITY_TYPES if entity_type.name == "account"
    )
    labeler_by_number = {
        "4222222222222": "luhn",
        "4222 2222 2222 3": "luhn_failed",
        "GB82 WEST 1234 5698 7654 32": "mod_97",
        "GB82WEST12345698765423": "mod_97_failed",
    }
    text_col = F.col("text")
    votes = (
        F.when(text_col.rlike(labeler.pattern) & labeler.test(text_col), labeler.name)
        for labeler in account_type.labelers
        if labeler.test
    )
    votes_df = make_documents_df(spark, labeler_by_number).select(
        text_col, F.concat_ws("", *votes)
    )
    assert dict(votes_df.collect()) == labeler_by_number


def test_fitting_identifies_unreliable_labelers_and_reduces_errors(spark):
    # Order numbers in this corpus are formatted like card numbers, and half have a card prefix.
    rng = random.Random(1)
    candidates = (f"{prefix}{rng.randrange(10**14, 10**15)}" for prefix in "49" * 200)
    order_numbers = [
        number for number in candidates if not brute_force.find_base_pii_spans(number)
    ]
    corpus = [f"Your order {number} has left." for number in order_numbers]
    corpus += [
        "Pay to account GB82 WEST 1234 5698 7654 32",
        "My card is 4222222222222",
    ] * 30
    labels = {
        f"From a@b.org: {number} to c@d.org": False
        for number in order_numbers
        if number[0] == "4"
    }
    labels |= {
        "Send it to GB82 WEST 1234 5698 7654 32": True,
        "Charge 4222222222222": True,
    }

    def count_errors(model):
        rows = detect_pii(make_documents_df(spark, labels), model).collect()
        return sum(
            ("account" in (s.kind for s in row.spans)) != labels[row.text]
            for row in rows
        )

    unfitted, fitted = (
        fit_span_model(make_documents_df(spark, texts)) for texts in ([], corpus)
    )
    accuracies = fitted.accuracies["account"]
    assert accuracies["format"] < 0.6 and accuracies["luhn_failed"] > 0.9
    assert count_errors(unfitted) > 100 and count_errors(fitted) == 0


def test_fitting_on_valid_cards_does_not_override_failed_checksum(spark):
    rng = random.Random(2)
    candidates = (str(rng.randrange(10**15, 10**16)) for _ in range(200))
    invalid_cards = [
        number for number in candidates if not brute_force.find_base_pii_spans(number)
    ]
    numbers = enumerate([*invalid_cards, *["4111111111111111"] * 200])
    docs_df = make_documents_df(
        spark, ["a@b.org and " * (n % 3 == 0) + number for n, number in numbers]
    )
    entity_types_df = detect_pii(docs_df, fit_span_model(docs_df)).selectExpr(
        "explode(spans.kind)"
    )
    assert {kind for (kind,) in entity_types_df.collect()} == {"card", "email"}


def test_estimates_labeler_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_classifier_learns_features_unused_by_labelers():
    votes = np.array([[1, 1], [-1, -1]])
    features = np.array([[1, 0], [0, 1]])
    weights = train_classifier(
        votes, features, np.array([900, 900]), np.array([0.8, 0.8])
    )
    assert weights[2] > 0.2 and weights[3] < -0.2
