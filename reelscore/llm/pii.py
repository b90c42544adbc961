"""Detect and redact PII using weak supervision, with native DataFrame operations and no shuffle.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
For fitting, votes are aggregated over the whole corpus. An entity type has at most 65,536 distinct
combinations of votes and features, so the aggregate is small for any corpus size. It is used to
fit labeler accuracies and a span classifier, whose weights are inlined in the query plan as
literals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.expressions import let, prefix_scan
from reelscore.llm.label_model import estimate_accuracies, train_classifier
from reelscore.llm.pii_labelers import ENTITY_TYPES, CANDIDATE_FEATURES, EntityType
from reelscore.llm.tables import text_or_empty

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies (by name) and classifier weights (labelers, then features) per entity type."""

    kinds: Sequence[EntityType]
    accuracies: dict[str, dict[str, float]]
    weights: list[list[float]]


def fit_span_model(
    docs: DataFrame, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> SpanModel:
    """Fit a model on all candidate spans in the corpus, falling back to priors if there are none."""
    candidates_df = docs.select(
        F.inline(_extract_candidates(text_or_empty(), entity_types))
    )
    signal_counts = np.array(
        candidates_df.groupBy("kind", "signals").count().collect(), int
    ).reshape(-1, 3)
    signal_counts = signal_counts[np.argsort(signal_counts[:, 1])]
    accuracies, weights = {}, []
    for type_idx, entity_type in enumerate(entity_types):
        _, signals, counts = signal_counts[signal_counts[:, 0] == type_idx].T
        signs = np.array(
            [labeler.vote for labeler in entity_type.labelers]
            + [1] * len(CANDIDATE_FEATURES)
        )
        inputs = (signals[:, None] >> np.arange(len(signs)) & 1) * signs
        votes, features = np.hsplit(inputs, [len(entity_type.labelers)])
        min_accuracies = np.array(
            [labeler.min_accuracy for labeler in entity_type.labelers]
        )
        estimates = estimate_accuracies(votes, counts, min_accuracies)
        labeler_names = (labeler.name for labeler in entity_type.labelers)
        accuracies[entity_type.name] = dict(zip(labeler_names, estimates.tolist()))
        weights.append(
            (train_classifier(votes, features, counts, estimates) * signs).tolist()
        )
    return SpanModel(entity_types, accuracies, weights)


def detect_pii(docs: DataFrame, model: SpanModel, min_score: float = 0.7) -> DataFrame:
    """Add `spans`, an array of `kind, start, end, is_base, score` sorted by start, then entity type.

    Offsets are in code points, and `end` is exclusive. Spans of base entity types are always
    included. Other candidates must score at least `min_score` and extend past all preceding spans.
    Null and empty texts have no spans. Each row, including duplicates, is evaluated independently
    on its full text. An existing `spans` column is overwritten; empty input returns an empty
    DataFrame.
    """
    output_fields = ("kind", "start", "end", "is_base", "score")
    spans = _detect_spans(text_or_empty(), model, min_score)
    return docs.withColumn(
        "spans",
        F.transform(
            spans, lambda span: F.struct(*(span[f].alias(f) for f in output_fields))
        ),
    )


def redact_pii(docs: DataFrame, model: SpanModel, min_score: float = 0.7) -> DataFrame:
    """Replace each PII span in `text` with an entity type placeholder such as `[EMAIL]`.

    Overlapping spans are merged under the first span's placeholder. All rows and all other columns
    are preserved, and null text stays null.
    """

    def redact(inputs: Column) -> Column:
        text_bytes = inputs["data"]
        spans = inputs["spans"]

        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = F.substring(
                text_bytes, prev_end + 1, span["first_byte"] - prev_end
            ).cast("string")
            segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["first_byte"] >= prev_end, segment)

        segments = F.zip_with(
            spans, prefix_scan(spans["end_byte"], _greatest), build_segment
        )
        last_end = F.zeroifnull(F.array_max(spans["end_byte"]))
        return F.concat(
            F.array_join(segments, ""),
            F.substr(text_bytes, last_end + 1).cast("string"),
        )

    # Slice by byte offset, since slicing by character scans from the start of the text each time.
    spans = _detect_spans(text_or_empty(), model, min_score).alias("spans")
    text_bytes = F.col("text").cast("string").cast("binary").alias("data")
    return docs.withColumn("text", let(F.struct(text_bytes, spans), redact))


def _greatest(left: Column, right: Column) -> Column:
    return F.greatest(left, right)


def _detect_spans(text: Column, model: SpanModel, min_score: float) -> Column:
    type_names = F.lit([entity_type.name for entity_type in model.kinds])
    is_base = F.lit([entity_type.check is not None for entity_type in model.kinds])

    def score_candidate(candidate: Column) -> Column:
        type_idx = candidate["kind"]
        signals = candidate["signals"]
        weights = F.lit(model.weights)[type_idx]
        terms = F.transform(
            weights, lambda weight, bit: weight * F.getbit(signals, bit)
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return (
            candidate.withField("kind", type_names[type_idx])
            .withField("is_base", is_base[type_idx])
            .withField("score", 1 / (1 + F.exp(-margin)))
        )

    def drop_nested_spans(spans: Column) -> Column:
        masked_spans = F.zip_with(
            spans,
            prefix_scan(spans["end"], _greatest),
            lambda span, prev_end: F.when(
                span["is_base"] | (span["end"] > prev_end), span
            ),
        )
        return F.array_compact(masked_spans)

    scored_spans = F.transform(
        F.sort_array(_extract_candidates(text, model.kinds)), score_candidate
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["is_base"] | (span["score"] >= min_score)
    )
    return let(accepted_spans, drop_nested_spans)


def _extract_candidates(text: Column, entity_types: Sequence[EntityType]) -> Column:
    """Return an array of `start, kind, end, first_byte, end_byte, signals`; `kind` is a type index."""
    triggers = list(dict.fromkeys(entity_type.trigger for entity_type in entity_types))

    def extract_matches(type_idx: int, is_triggered: Column) -> Column:
        pattern = entity_types[type_idx].pattern
        return F.when(
            is_triggered[triggers.index(entity_types[type_idx].trigger)],
            let(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda values: F.when(
                    F.size(values) > 0,
                    F.struct(
                        F.lit(type_idx).alias("kind"),
                        values.alias("values"),
                        F.split(text, pattern).alias("gaps"),
                    ),
                ),
            ),
        )

    matches_by_type = let(
        F.array(*map(text.rlike, triggers)),
        lambda flags: F.array(
            *(extract_matches(type_idx, flags) for type_idx in range(len(entity_types)))
        ),
    )
    candidates_by_type = F.transform(
        F.array_compact(matches_by_type),
        lambda matches: _locate_matches(matches, entity_types),
    )
    return F.array_compact(F.flatten(candidates_by_type))


def _locate_matches(matches: Column, entity_types: Sequence[EntityType]) -> Column:
    """Convert one entity type's matches to candidates, with null for those that fail its check.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """
    type_idx = matches["kind"]
    values = matches["values"]
    gaps = matches["gaps"]

    def compute_start_offsets(length_fn: Callable[[Column], Column]) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        prefix_sums = prefix_scan(segment_lengths, lambda acc, length: acc + length)
        return F.transform(prefix_sums, lambda offset, i: offset + length_fn(gaps[i]))

    def dispatch_by_type(build_expr: Callable[[EntityType], Column]) -> Column:
        case_expr = F.when(type_idx == 0, build_expr(entity_types[0]))
        for i in range(1, len(entity_types)):
            case_expr = case_expr.when(type_idx == i, build_expr(entity_types[i]))
        return case_expr

    def build_candidate(position: Column, i: Column) -> Column:
        value = values[i]
        context = F.struct(
            value.alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        signals = let(
            context,
            lambda ctx: dispatch_by_type(
                lambda entity_type: _encode_signals(ctx, entity_type)
            ),
        )
        candidate = F.struct(
            position["start"].alias("start"),
            type_idx.alias("kind"),
            (position["start"] + F.length(value)).alias("end"),
            position["first_byte"].alias("first_byte"),
            (position["first_byte"] + F.octet_length(value)).alias("end_byte"),
            signals.alias("signals"),
        )
        return F.when(
            dispatch_by_type(
                lambda entity_type: (entity_type.check or F.isnotnull)(value)
            ),
            candidate,
        )

    positions = F.zip_with(
        compute_start_offsets(F.length),
        compute_start_offsets(F.octet_length),
        lambda start, first_byte: F.struct(
            start.alias("start"), first_byte.alias("first_byte")
        ),
    )
    return F.transform(positions, build_candidate)


def _encode_signals(context: Column, entity_type: EntityType) -> Column:
    """Return a bitmask of the labelers that vote on a candidate and the features it has."""
    flags = []
    for labeler in entity_type.labelers:
        is_match = context[labeler.field].rlike(labeler.pattern)
        flags.append(
            is_match & labeler.test(context[labeler.field])
            if labeler.test
            else is_match
        )
    flags += [context[field].rlike(pattern) for field, pattern in CANDIDATE_FEATURES]
    return sum(flag.cast("int") * (1 << bit) for bit, flag in enumerate(flags))
