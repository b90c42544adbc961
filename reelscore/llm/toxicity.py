"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic documents.

Features are words and their prefixes, so that one stem covers its inflections. Only features that
are far more frequent in the positive (confirmed toxic) documents than in the whole corpus are
selected. Positives, the corpus and the class prior are all counted once per duplicate group.

Model size is independent of the corpus, yet no selected feature is dropped: the features are
stored in a Bloom filter and hashed to a fixed number of weights.
"""

import string
import warnings
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm import arrays
from reelscore.llm.batches import Columns, add_text_columns, map_slices
from reelscore.llm.copies import (
    find_duplicate_groups,
    select_representative_texts,
    select_texts_by_digest,
    compute_sketches,
)
from reelscore.llm.positive_unlabelled import SparseMatrix, fit_nnpu, sigmoid
from reelscore.llm.tables import settle
from reelscore.llm.words import TokenizedTexts, hash_strings
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import scratch_scope

STEM_BYTES = (4, 5, 6, 7, 8)
PUNCTUATION = string.punctuation + "“”‘’«»…¿¡"
# Feature values are rates per 100 words, smoothed by adding this many words to the text length.
LENGTH_SMOOTHING = 50
# Feature selection thresholds: the number of positive texts, the log-likelihood ratio against
# chance, and the estimated precision (the toxic fraction of all texts containing the feature).
MIN_EXAMPLES = 2
MIN_EVIDENCE = 5.0
MIN_PRECISION = 0.3
# A feature hash's low bits select a 64-bit filter word, and the bits at each shift select one bit
# in it. At 8 MB, the false positive rate is about one in a million with 200,000 selected features.
BLOOM_FILTER_WORDS = 2**20
BLOOM_FILTER_SHIFTS = range(20, 56, 6)
N_WEIGHTS = 2**16


@dataclass(frozen=True)
class ToxicityModel:
    """Bloom filter of selected features (`telling`), weights (intercept last), convergence flag."""

    telling: np.ndarray
    weights: np.ndarray
    converged: bool = True


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Fit like `fit_toxicity_model`, deriving the positives and the class prior from `labels`.

    A document is positive if any of its labels has `toxic = 1`. The prior is the mean fraction of
    positive documents across labelled duplicate groups, smoothed away from 0 and 1. Null labels,
    null ids and labels that match no document are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    with scratch_scope(docs.sparkSession):
        sketches = compute_sketches(docs.select("doc_id", "text"))
        groups = find_duplicate_groups(sketches)
        group_labels = _aggregate_group_labels(
            lookup(sketches, doc_labels, "doc_id", "inner"), groups
        )
        n_toxic, n_groups = group_labels.agg(F.sum("share"), F.count("share")).first()
        prior = (float(n_toxic or 0) + 0.1) / (n_groups + 1)
        positives = select_texts_by_digest(docs, group_labels.select("digest").dropna())
        return _fit_model(
            positives,
            select_representative_texts(docs, groups),
            prior,
            max_examples,
            penalty,
        )


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 30_000,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Fit a model on toxic texts and unlabelled texts, of which a fraction `prior` is toxic.

    Exact and near duplicates count once in both tables, and `prior` must be estimated the same way.
    Otherwise every word of a heavily duplicated text would look toxic if the text is a positive,
    and harmless if not. Features are counted over all duplicate groups. The weights are then fitted
    on deterministic samples of at most `max_examples` groups per table. If the positives contain no
    words or `unlabelled` is empty, the model scores every text with the prior. A fit that does not
    converge warns and returns its best weights so far, with `converged` set to false.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with scratch_scope(positives.sparkSession):
        tables = positives.select("text"), unlabelled.select("text")
        deduplicated = (
            select_representative_texts(
                texts, find_duplicate_groups(compute_sketches(texts))
            )
            for texts in tables
        )
        return _fit_model(*deduplicated, prior, max_examples, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full document. Only `text` is read.

    Null and empty texts get the minimum score, that of a text with no features. Length alone does
    not raise a score, and duplicate rows get the same score. An existing `score` column is
    overwritten; empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.telling, model.weights)
    )

    def score_batch(texts: pa.Array) -> Columns:
        bloom_filter, weights = broadcast_model.value
        return [sigmoid(_compute_feature_rates(texts, bloom_filter).margins(weights))]

    return add_text_columns(docs, score_batch, "score double")


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word: its hash, then its prefix hashes (0 where the word is too short)."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    data, offsets = arrays.get_bytes_and_offsets(normalized)
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = (
        np.lib.stride_tricks.sliding_window_view(padded, 8)[offsets[:-1]]
        .view("<u8")
        .ravel()
    )
    prefix_hashes = [
        arrays.mix64(prefixes << (64 - 8 * size)) * (lengths >= size)
        for size in STEM_BYTES
    ]
    return np.stack(
        [hash_strings(normalized) * (lengths > 0), *prefix_hashes], axis=1
    ).view(np.int64)


def _count_features(
    words: TokenizedTexts, columns: np.ndarray, n_columns: int
) -> SparseMatrix:
    """Count features per text, given each vocabulary word's feature `columns` (-1 for none)."""
    positions = np.flatnonzero((columns >= 0).any(axis=1)[words.codes])
    word_columns = columns[words.codes[positions]]
    flat_indices = (words.owners[positions, None] * n_columns + word_columns)[
        word_columns >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseMatrix(
        len(words.counts), *np.divmod(flat_indices, max(n_columns, 1)), counts
    )


def _compute_feature_rates(texts: pa.Array, bloom_filter: np.ndarray) -> SparseMatrix:
    words = TokenizedTexts.of(texts)
    hashes = _hash_features(words.vocabulary)
    bitmasks = reduce(
        np.bitwise_or, (1 << (hashes >> shift & 63) for shift in BLOOM_FILTER_SHIFTS)
    )
    is_selected = (bloom_filter[hashes % BLOOM_FILTER_WORDS] & bitmasks == bitmasks) & (
        hashes != 0
    )
    counts = _count_features(
        words, np.where(is_selected, hashes % N_WEIGHTS, -1), N_WEIGHTS
    )
    rates = 100 * counts.values / (words.counts[counts.rows] + LENGTH_SMOOTHING)
    return SparseMatrix(counts.n_rows, counts.rows, counts.columns, rates)


def _to_row_lists(matrix: SparseMatrix, values: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        values, np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
    )


def _aggregate_group_labels(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each labelled group's toxic `share` and the `digest` of a positive text, if any."""
    counts = F.count_if("toxic").alias("n_toxic"), F.count("toxic").alias("n")
    label_counts = (
        labelled.groupBy("digest").agg(*counts).filter("n > 0").join(groups, "digest")
    )
    # Cast to decimal so that later sums do not depend on row order.
    toxic_share = (F.sum("n_toxic") / F.sum("n")).cast("decimal(13, 12)").alias("share")
    positive_digest = F.min(F.when(F.col("n_toxic") > 0, F.col("digest"))).alias(
        "digest"
    )
    return settle(label_counts.groupBy("leader").agg(toxic_share, positive_digest))


def _fit_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int,
    penalty: float,
) -> ToxicityModel:
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    weights = np.zeros(N_WEIGHTS + 1)
    n_positives = positives.count()
    n_unlabelled = unlabelled.count()
    if n_positives and n_unlabelled:
        features = _select_features(
            positives, unlabelled, prior, n_positives / n_unlabelled
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(feature >> {shift} & 63))"
            for shift in BLOOM_FILTER_SHIFTS
        )
        filter_words = features.groupBy(
            F.pmod("feature", F.lit(BLOOM_FILTER_WORDS))
        ).agg(F.bit_or(F.expr(bitmask_sql)))
        indices, bitmasks = (
            column.to_numpy() for column in filter_words.toArrow().columns
        )
        bloom_filter[indices] = bitmasks
    if not bloom_filter.any():
        weights[-1] = np.log(prior / (1 - prior))
        return ToxicityModel(bloom_filter, weights)

    samples = [
        _sample_feature_rates(texts, bloom_filter, max_examples)
        for texts in (positives, unlabelled)
    ]
    # A weight index is a subset of the low hash bits that index the Bloom filter's words.
    active_indices = np.unique(np.flatnonzero(bloom_filter) % N_WEIGHTS)
    reindexed = (
        replace(sample, columns=np.searchsorted(active_indices, sample.columns))
        for sample in samples
    )
    weights[[*active_indices, -1]], converged = fit_nnpu(
        *reindexed, len(active_indices), prior, penalty
    )
    if not converged:
        warnings.warn(
            "the toxicity model's risk has not settled", RuntimeWarning, stacklevel=3
        )
    return ToxicityModel(bloom_filter, weights, converged)


def _select_features(
    positives: DataFrame, unlabelled: DataFrame, prior: float, positive_ratio: float
) -> DataFrame:
    """Select each `feature` that is strongly and significantly overrepresented in the positives."""
    observed = F.col("observed")
    candidates = _count_document_frequencies(positives, "observed").filter(
        observed >= MIN_EXAMPLES
    )
    counts = candidates.join(
        _count_document_frequencies(unlabelled, "in_corpus"), "feature", "left"
    )
    expected = (F.zeroifnull("in_corpus") + 1) * positive_ratio
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    precision = prior * observed / expected
    selected = counts.filter(
        (log_likelihood_ratio >= MIN_EVIDENCE)
        & (precision >= max(MIN_PRECISION, prior))
    )
    return selected.select("feature")


def _count_document_frequencies(texts: DataFrame, output_column: str) -> DataFrame:
    """Return each `feature` with its document frequency in `output_column`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        hashes = _hash_features(words.vocabulary)
        features = pc.unique(hashes[hashes != 0])
        columns = pc.index_in(hashes.ravel(), features).fill_null(-1).to_numpy()
        nonzero_columns = _count_features(
            words, columns.reshape(hashes.shape), len(features)
        ).columns
        return features, np.bincount(nonzero_columns, minlength=len(features))

    partial_counts = map_slices(texts, count_batch, "feature long, n long")
    return partial_counts.groupBy("feature").agg(F.sum("n").alias(output_column))


def _sample_feature_rates(
    texts: DataFrame, bloom_filter: np.ndarray, max_examples: int
) -> SparseMatrix:
    """Return the feature rates of up to `max_examples` texts, sampled deterministically by hash."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def featurize_batch(batch: pa.Array) -> Columns:
        rates = _compute_feature_rates(batch, broadcast_filter.value)
        return _to_row_lists(rates, rates.columns), _to_row_lists(rates, rates.values)

    hashes = texts.select(F.xxhash64("text").alias("draw"))
    sampled_hashes = hashes.distinct().orderBy("draw").limit(max_examples)
    sampled_texts = texts.withColumn("draw", F.xxhash64("text")).join(
        F.broadcast(sampled_hashes), "draw", "semi"
    )
    featurized = add_text_columns(
        sampled_texts, featurize_batch, "columns array<int>, rates array<float>"
    ).drop("text")
    table = featurized.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    columns, rates = (table[name].combine_chunks() for name in ("columns", "rates"))
    row_indices = arrays.owners(columns.value_lengths().to_numpy())
    return SparseMatrix(
        len(table),
        row_indices,
        columns.flatten().to_numpy(),
        rates.flatten().to_numpy(),
    )
