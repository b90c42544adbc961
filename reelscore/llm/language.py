"""Language identification by multinomial naive Bayes over hashed character n-grams.

The log-probability matrix is sparse: each language stores one default value for unseen buckets and
a gain over that default for each observed bucket. All languages can therefore share the same hash
space, however many there are, and rare languages add very little overhead.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.arrays import lengths_to_offsets, concat_ranges
from reelscore.llm.batches import Columns, add_text_columns, map_batches, split_batches
from reelscore.llm.tables import settle, unique_column_name, text_or_empty
from reelscore.operators.ranking import with_running_total
from reelscore.sources.scratch import release

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
# Slices are small because this operator holds several values per character rather than per word.
SLICE_BYTES = 2**18
# The bucket and the text's index within its slice are packed into 32 bits.
BUCKET_BITS, TEXT_BITS = 18, 14
N_BUCKETS = 2**BUCKET_BITS
# The matrix is broadcast in language blocks of about 50 MB, with one pass over the texts per block.
CELLS_PER_BLOCK, CELLS_PER_NAME = 2**22, 64
MAX_BUFFERED_COUNTS = 2**20
# Fibonacci hashing: an odd multiplier close to 2**32 divided by the golden ratio.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A `block, lang, log_prior, unseen, buckets, gains` table and a mask of observed buckets."""

    matrix: DataFrame
    n_blocks: int
    is_known: np.ndarray


class _LetterBatch:
    """A batch of texts as one array of lowercase code points, with 0 for all but letters and marks."""

    def __init__(self, texts: pa.Array):
        padded = (
            "".join(f" {text} " for text in texts.to_pylist()) + " " * MAX_NGRAM_LENGTH
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_counts = np.bincount(code_points)
        lowercase_map = np.zeros(len(char_counts), np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for code_point in np.flatnonzero(char_counts):
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            lowercase_map[code_point] = (
                ord(chr(code_point).lower()[0]) if category in "LM" else 0
            )
        self.points = lowercase_map[code_points]
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        self.has_letter = np.logical_or.reduceat(
            is_letter[code_points], self.offsets[:-1]
        )

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hash bucket at every position, as one array per n-gram length.

        A valid n-gram lies within one word, including its boundaries. Other positions get bucket 0.
        """
        size, in_word = self.offsets[-1], self.points != 0
        hashes = np.ones(size, np.uint32)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes * NGRAM_HASH_MULTIPLIER) ^ self.points[length - 1 :][:size]
            if length <= 2:
                is_valid = in_word[:size] | in_word[length - 1 :][:size]
            else:
                is_valid &= in_word[length - 2 :][:size]
            yield np.maximum(
                (hashes * NGRAM_HASH_MULTIPLIER) >> TEXT_BITS, 1
            ) * is_valid

    def count(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse n-gram counts as `(buckets, labels, counts)`, sorted by bucket."""
        char_labels = np.repeat(labels.astype(np.uint32), np.diff(self.offsets))
        packed_keys = [
            (buckets << TEXT_BITS | char_labels)[buckets > 0]
            for buckets in self.grams()
        ]
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        return *np.divmod(packed_keys.astype(np.intp), 1 << TEXT_BITS), counts

    def known_share(self, is_known: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's letters whose bucket was seen in training."""
        buckets = next(self.grams())
        n_known, n_letters = (
            np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)
            for mask in (is_known[buckets], buckets > 0)
        )
        return n_known / np.maximum(n_letters, 1)


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on the full text of every row that has a letter and a non-null `lang`.

    Duplicate rows are all counted. If no row qualifies, the model contains no languages.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    partial_counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, n long"
    )
    counts_df = settle(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    is_known = np.zeros(N_BUCKETS, bool)
    is_known[
        counts_df.filter("bucket > 0").select("bucket").distinct().toArrow()["bucket"]
    ] = True

    is_ngram = F.col("bucket") > 0
    n_known = max(is_known.sum().item(), 1)
    smoothed_total = (
        F.sum(F.when(is_ngram, F.col("n")).otherwise(0)) + smoothing * n_known
    )
    params_df = counts_df.groupBy("lang").agg(
        F.log(F.sum(F.when(~is_ngram, F.col("n")))).alias("log_prior"),
        F.log(smoothing / smoothed_total).alias("unseen"),
        F.sort_array(F.collect_list(F.when(is_ngram, F.struct("bucket", "n")))).alias(
            "cells"
        ),
    )
    gains = F.transform("cells.n", lambda n: F.log1p(n / smoothing))
    params_df = params_df.withColumns(
        {"buckets": F.col("cells.bucket"), "gains": gains}
    ).drop("cells")
    params_df = with_running_total(
        settle(params_df), ["lang"], F.size("buckets") + CELLS_PER_NAME, "block"
    )
    matrix = settle(
        params_df.withColumn("block", F.expr(f"block div {CELLS_PER_BLOCK}"))
    )
    release(counts_df)
    return LanguageModel(
        matrix, matrix.selectExpr("max(block) + 1").first()[0] or 0, is_known
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language, with document counts in bucket 0.

    Counts are pre-aggregated within the task and flushed whenever the buffer fills.
    """
    schema = pa.schema({"lang": pa.string(), "bucket": pa.int32(), "n": pa.int64()})

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "bucket"], use_threads=False
        )
        return (
            groups.aggregate([("n", "sum")]).rename_columns(schema.names).to_batches()
        )

    buffer = [schema.empty_table()]
    for batch in split_batches(batches, SLICE_BYTES):
        encoded_langs = batch["lang"].dictionary_encode()
        labels = encoded_langs.indices.to_numpy()
        doc_counts = np.zeros_like(labels), labels, np.ones_like(labels)
        for buckets, lang_ids, counts in (
            doc_counts,
            _LetterBatch(batch["text"]).count(labels),
        ):
            buffer.append(
                pa.table(
                    [encoded_langs.dictionary.take(lang_ids), buckets, counts],
                    schema=schema,
                )
            )
        if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = [schema.empty_table()]
    yield from aggregate_counts(buffer)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language of each full text and a score from 0 to 1 as `output_cols`.

    The score is the language's posterior times the fraction of the text's letters seen in training,
    so an unknown script scores near 0. Ties are broken alphabetically. Null texts and texts without
    letters get `und` with score 0, as do all texts if the model has no languages. Only `text` is
    read, so duplicate rows get identical results. Existing columns with the output names are
    overwritten. Empty input gives empty output.
    """
    state_cols = [
        unique_column_name(docs, name)
        for name in ("_best", "_joint", "_total", "_share")
    ]
    scored_df = docs.withColumns(
        dict(
            zip(state_cols, map(F.lit, (UNDETERMINED_LANGUAGE, -np.inf, -np.inf, 0.0)))
        )
    )
    checkpoints = []
    for block in range(model.n_blocks):
        if block:
            scored_df = settle(scored_df)
            release(*checkpoints)
            checkpoints = [scored_df]
        scored_df = _update_language_scores(scored_df, state_cols, model, block)
    best_lang, log_joint, log_total, known_fraction = map(F.col, state_cols)
    score = F.when(
        known_fraction > 0, F.exp(log_joint - log_total) * known_fraction
    ).otherwise(0.0)
    return scored_df.withColumns(dict(zip(output_cols, (best_lang, score)))).drop(
        *state_cols
    )


def _update_language_scores(
    df: DataFrame, state_cols: list[str], model: LanguageModel, block: int
) -> DataFrame:
    """Update each text's best language, its log joint probability and the running log-sum-exp."""
    table = model.matrix.filter(F.col("block") == block).toArrow().sort_by("lang")
    scalars = (table[name].to_pylist() for name in ("lang", "log_prior", "unseen"))
    arrays = (
        [row.values.to_numpy() for row in table[name]] for name in ("buckets", "gains")
    )
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.is_known, [*zip(*scalars, *arrays)])
    )

    def score_batch(texts: pa.Array, *state: pa.Array) -> Columns:
        (is_known, languages), letters = broadcast_model.value, _LetterBatch(texts)
        best_lang, best_log_joint, log_total = (
            column.to_numpy(zero_copy_only=False) for column in state
        )
        buckets, text_ids, counts = letters.count(np.arange(len(texts)))
        n_known = np.bincount(text_ids, counts * is_known[buckets], len(texts))
        bucket_sizes = np.bincount(buckets, minlength=N_BUCKETS)
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        for language, log_prior, unseen_log_prob, seen_buckets, gains in languages:
            indices = concat_ranges(
                bucket_offsets[seen_buckets], bucket_sizes[seen_buckets]
            )
            terms = counts[indices] * np.repeat(gains, bucket_sizes[seen_buckets])
            log_likelihood = n_known * unseen_log_prob + np.bincount(
                text_ids[indices], terms, len(texts)
            )
            # Each letter is counted once per n-gram length, so rescale to avoid overconfident posteriors.
            log_joint = log_prior + log_likelihood / MAX_NGRAM_LENGTH
            best_lang = np.where(
                letters.has_letter & (log_joint > best_log_joint), language, best_lang
            )
            best_log_joint = np.maximum(best_log_joint, log_joint)
            log_total = np.logaddexp(log_total, log_joint)
        return (
            best_lang,
            best_log_joint,
            log_total,
            letters.known_share(is_known) * letters.has_letter,
        )

    schema = "{} string, {} double, {} double, {} double".format(*state_cols)
    return add_text_columns(
        df, score_batch, schema, *state_cols[:3], max_bytes=SLICE_BYTES
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns.

    A null `lang` is filled with the prediction. Texts without letters are always dropped. If the
    model has no languages, all other rows are kept.
    """
    if not model.n_blocks:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    lang_col = unique_column_name(docs, "_language")
    score_col = unique_column_name(docs, "_score")
    scored_df = identify_language(docs, model, (lang_col, score_col))
    filtered_df = scored_df.filter(
        (F.col(score_col) >= min_score) & (F.col(lang_col) != UNDETERMINED_LANGUAGE)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", lang_col)).drop(
        lang_col, score_col
    )
