"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own dictionary: text is factorized against earlier reference blocks, and
factors at least one window long become duplicate spans.

1. A window's anchor is its minimizer, the short word n-gram with the lowest hash. Equal windows
   have equal anchors, so text whose anchors occur only once cannot be part of a match.
2. The remaining text is split into blocks, and all their windows are indexed. The index maps each
   block to earlier blocks that together contain all of its previously seen windows.
3. Each block is factorized greedily, word by word, against those blocks and its own prefix.

Hashes are only used to find candidates. Text is removed only if the words match exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm import arrays
from reelscore.llm.batches import Columns, add_text_columns, map_slices, split_batches
from reelscore.llm.shared_keys import KeyEntries, find_shared_keys
from reelscore.llm.tables import select_keyed_text, row_key, settle, unique_column_name
from reelscore.llm.words import TokenizedTexts
from reelscore.sources.scratch import release

# These two constants only tune performance; neither affects the result.
ANCHOR_WORDS = 8
WINDOWS_PER_BLOCK = 256
ROW_KEY = "row_key struct<id: long, text_hash: long>"


def find_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return duplicate spans as `row_key, start, end`, in word offsets with `end` exclusive.

    The spans cover exactly the windows that also occur earlier, in the same document or a previous
    one. Spans may overlap. Rows with the same ID and text are treated as one document.
    """
    docs = select_keyed_text(docs).select(
        "row_key", "text", F.xxhash64("row_key").alias("holder")
    )
    anchors = settle(_find_repeated_anchors(docs, window))
    unsorted = settle(
        _build_blocks(docs.join(anchors, "holder"), window).dropDuplicates(
            ["row_key", "start"]
        )
    )
    ordered = unsorted.orderBy("row_key.id", "row_key.text_hash", "start")
    blocks = settle(ordered.withColumn("holder", F.monotonically_increasing_id()))
    release(anchors, unsorted)
    sources = settle(_find_source_blocks(blocks, window))
    spans = settle(_factorize_blocks(blocks, sources, window))
    release(blocks, sources)
    return spans


def remove_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the text with duplicate spans removed.

    The first occurrence of a passage is kept, as is the whitespace after each kept word. Nothing is
    removed from null, empty or short texts, and null becomes an empty string. Duplicate rows get
    the same result and are not deduplicated against each other. Long texts are parsed in full,
    block by block. Existing columns with the output names are overwritten; empty input gives empty
    output.
    """
    key_col = unique_column_name(docs, "_row_key")
    spans_col = unique_column_name(docs, "_spans")
    duplicate_spans = find_duplicate_spans(docs, window)
    spans_by_doc = settle(
        duplicate_spans.groupBy(F.col("row_key").alias(key_col)).agg(
            F.collect_list(F.struct("start", "end")).alias(spans_col)
        )
    )
    release(duplicate_spans)
    joined = docs.withColumn(key_col, row_key()).join(spans_by_doc, key_col, "left")
    schema = "n_words long, n_removed long, kept_text string"
    return add_text_columns(joined, _remove_spans, schema, spans_col).drop(
        key_col, spans_col
    )


def _compute_anchors(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word, the window start positions and each window's anchor."""
    ngram_size = min(ANCHOR_WORDS, window)
    hashes = words.window_hashes(ngram_size)
    starts = words.window_starts(window)
    min_hashes = hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    return hashes, starts, min_hashes[starts]


def _find_repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Collect each document's anchors that occur more than once in the corpus."""

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyEntries]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            hashes, starts, anchors = _compute_anchors(words, window)
            is_anchor = np.zeros(len(hashes), bool)
            for shift in range(max(window - ANCHOR_WORDS, 0) + 1):
                is_anchor[starts[hashes[shift:][starts] == anchors] + shift] = True
            yield hashes[is_anchor], batch["holder"].to_numpy()[words.owners[is_anchor]]

    repeated = find_shared_keys(docs.select("holder", "text"), extract_entries)
    return repeated.groupBy("holder").agg(F.collect_set("key").alias("anchors"))


def _build_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Split runs of windows with a repeated anchor into blocks, each window in exactly one."""

    def split_into_blocks(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        _, starts, anchors = _compute_anchors(words, window)
        repeated = batch["anchors"].flatten()
        is_candidate = pc.is_in(anchors.view(np.int64), repeated).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_candidate]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(starts - np.arange(len(starts)))
            | arrays.run_start_mask(words.owners[starts])
        )
        offset_in_run = arrays.concat_ranges(0, np.diff(run_starts, append=len(starts)))
        block_starts = np.flatnonzero(offset_in_run % WINDOWS_PER_BLOCK == 0)
        first_word = starts[block_starts]
        n_words = np.diff(block_starts, append=len(starts)) + window - 1
        doc_idx = words.owners[first_word]
        texts = words.join(first_word, n_words)
        return (
            batch["row_key"].take(doc_idx),
            first_word - words.offsets[doc_idx],
            texts,
        )

    return map_slices(docs, split_into_blocks, f"{ROW_KEY}, start long, text string")


def _find_source_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Return each block's reference blocks as `holder, earlier`, at most one per window."""

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyEntries]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            starts = words.window_starts(window)
            block_ids = batch["holder"].to_numpy()[words.owners[starts]]
            yield words.window_hashes(window)[starts], block_ids

    shared_windows = find_shared_keys(blocks.select("holder", "text"), extract_entries)
    return (
        shared_windows.filter("earlier < holder").select("holder", "earlier").distinct()
    )


def _factorize_blocks(blocks: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    dictionaries = (
        sources.join(blocks.select(F.col("holder").alias("earlier"), "text"), "earlier")
        .groupBy("holder")
        .agg(F.sort_array(F.collect_set("text")).alias("dictionary"))
    )
    # One line per reference block, followed by the block to factorize.
    lines = F.concat_ws("\n", "dictionary", "text").alias("text")
    inputs = blocks.join(dictionaries, "holder", "left").select(
        "row_key", "start", lines
    )

    def factorize_batch(batch: pa.RecordBatch) -> Columns:
        block_texts = pc.split_pattern(batch["text"], "\n")
        row_idx, start, length = greedy_factorize(block_texts, window)
        start = start + batch["start"].to_numpy()[row_idx]
        return batch["row_key"].take(row_idx), start, start + length

    return map_slices(inputs, factorize_batch, f"{ROW_KEY}, start long, end long")


def greedy_factorize(
    rows: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize the last text of each row against the row's other texts and its own prefix.

    Returns the row index, start offset and length of each factor of at least `window` words. A
    factor starts at a previously seen window and extends while the words match. Another match may
    straddle its end, so parsing resumes at the first window not fully contained in the factor.
    """
    n_texts = rows.value_lengths().to_numpy()
    words = TokenizedTexts.of(rows.flatten())
    text_to_row = arrays.owners(n_texts)
    word_to_text = words.owners
    starts = words.window_starts(window)
    row_idx = text_to_row[word_to_text[starts]]
    keys = (
        words.window_hashes(window)[starts]
        ^ arrays.mix64(np.arange(len(rows)))[row_idx]
    )
    sources = starts[arrays.first_occurrence_indices(keys)]
    is_seed = (sources < starts) & (
        word_to_text[starts] == np.cumsum(n_texts)[row_idx] - 1
    )
    seeds, sources = starts[is_seed], sources[is_seed]
    ends = words.offsets[1:]
    max_lens = np.minimum(
        ends[word_to_text[seeds]] - seeds, ends[word_to_text[sources]] - sources
    )

    factors, seed_idx = [], 0
    while seed_idx < len(seeds):
        start = int(seeds[seed_idx])
        source = int(sources[seed_idx])
        max_len = int(max_lens[seed_idx])
        differs = (
            words.codes[start : start + max_len]
            != words.codes[source : source + max_len]
        )
        length = int(differs.argmax()) if differs.any() else max_len
        if length >= window:
            factors.append((start, length))
        seed_idx = seeds.searchsorted(start + max(length - window, 0) + 1)
    first_word, length = np.array(factors, np.int64).reshape(-1, 2).T
    text_idx = word_to_text[first_word]
    return text_to_row[text_idx], first_word - words.offsets[text_idx], length


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    data, offsets = arrays.get_bytes_and_offsets(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_space = np.concatenate([[True], is_space])
    follows_space[offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_starts, offsets)
    n_words = np.diff(word_offsets)

    base_offsets = np.repeat(
        word_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + base_offsets for field in spans.flatten().flatten()
    )
    is_removed = arrays.range_coverage_mask(starts, ends, len(word_starts))
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:], np.repeat(offsets[1:], n_words)
    )
    removed_bytes = (word_ends - word_starts) * is_removed
    kept_data = np.delete(data, arrays.concat_ranges(word_starts, removed_bytes))
    kept_offsets = offsets - arrays.lengths_to_offsets(removed_bytes)[word_offsets]
    kept_texts = arrays.to_binary_array(kept_data, kept_offsets, pa.string())
    return n_words, arrays.run_sums(is_removed, word_offsets), kept_texts
