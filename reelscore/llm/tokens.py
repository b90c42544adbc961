"""Tokenising documents and cutting them into pieces that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelscore.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reelscore.llm.batches import BATCH_BYTES, Columns, map_slices
from reelscore.llm.tables import select_keyed_text
from reelscore.llm.words import TokenizedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
# Frequent words come early, so a worker's cache simply stops growing at this size.
CACHE_BYTES = 32 * 2**20
STEMS_PER_CALL = 64
# A stem is a run of Latin letters, whose lower case is simple, before any of this punctuation.
STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
PUNCTUATION = "!#$%&*,.:;?"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """`doc_id, piece, start, length, ids`, with `ids` as little-endian unsigned 32-bit integers.

    A document is its token ids followed by `end_id`, so a null or empty text is one token. Only
    documents longer than `capacity` are cut, and only their last piece is shorter. Every row gives
    its own pieces, also if it is repeated or has no id. Other columns are ignored, and no rows give
    no pieces.

    The file is read where the application starts and sent to the executors. Set `by_word` if its
    tokenizer drops case and white space, parts letters from punctuation and marks word ends. Each
    distinct word is then encoded once rather than each time, which gives the same ids.
    """
    definition = {"json": Path(tokenizer_file).read_text(encoding="utf-8")}
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batch: pa.RecordBatch) -> Columns:
        # A worker keeps a broadcast value from task to task, and with it what is added here.
        state = shared.value
        if "encoder" not in state:
            state["encoder"] = (_CachedWordEncoder if by_word else _Encoder)(
                state["json"]
            )
        encoded = state["encoder"].encode(batch["text"])
        counts = encoded.value_lengths().to_numpy() + 1
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(counts - 1), end_id)

        n_pieces = -(-counts // capacity)
        owner = owners(n_pieces)
        piece = concat_ranges(0, n_pieces)
        length = np.minimum(counts[owner] - piece * capacity, capacity)
        byte_offsets = lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
        packed = to_binary_array(ids.astype(TOKEN_ID_DTYPE), byte_offsets, pa.binary())
        return batch["doc_id"].take(owner), piece, piece * capacity, length, packed

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_keyed_text(docs).select("doc_id", "text"), cut, schema, 2 * BATCH_BYTES
    )


class _Encoder:
    """Turns a batch of texts into a list of ids each."""

    def __init__(self, definition: str):
        # A task has one core, so the tokenizer should not start a thread for each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # An encoding takes far more memory than its ids, so only one is held at a time.
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for (encoding,) in encodings],
            TOKEN_ID_LIST_TYPE,
        )


class _CachedWordEncoder(_Encoder):
    """Asks the tokenizer only for the stems, and other parts of words, that it has not yet seen."""

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("by_word needs a tokenizer that marks word ends")
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([token.endswith(suffix) for token in tokens])
        self.cache = pa.schema(
            {"part": pa.string(), "ids": TOKEN_ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.of(texts)
        parts = TokenizedTexts.of(
            _split_case_and_punctuation(words.vocabulary.cast(pa.string()))
        )
        ids = self._look_up(parts.vocabulary)
        for level in (parts, words):
            pieces = ids.take(level.codes)
            ids = to_list_array(pieces.values, pieces.offsets.to_numpy()[level.offsets])
        return ids

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        found = self.cache.filter(pc.is_in(self.cache["part"], parts))
        new = parts.filter(pc.invert(pc.is_in(parts, found["part"])))
        is_stem = pc.match_substring_regex(new, STEM_PATTERN)
        stems = new.filter(is_stem)
        others = new.filter(pc.invert(is_stem))
        learned = [
            pa.table([stems, self._encode_stems(stems)], schema=self.cache.schema),
            pa.table([others, super().encode(others)], schema=self.cache.schema),
        ]
        if self.cache.nbytes < CACHE_BYTES:
            self.cache = pa.concat_tables([self.cache, *learned]).combine_chunks()
        known = pa.concat_tables([found, *learned])
        return known["ids"].take(pc.index_in(parts, known["part"])).combine_chunks()

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode many stems as one text, which halves the cost, and cut the ids at word ends."""
        calls = np.append(np.arange(0, len(stems), STEMS_PER_CALL), len(stems))
        ids = super().encode(pc.binary_join(to_list_array(stems, calls), " ")).flatten()
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self.ends_word[ids.to_numpy()]) + 1)
        )


def _split_case_and_punctuation(words: pa.Array) -> pa.Array:
    """Write `Word,` as `word ,`, since most words differ from another in nothing more."""
    stems = pc.ascii_rtrim(words, PUNCTUATION)
    data, offsets = get_bytes_and_offsets(words)
    sizes = np.diff(offsets) - pc.binary_length(stems).to_numpy()
    tails = to_binary_array(
        data[concat_ranges(offsets[1:] - sizes, sizes)],
        lengths_to_offsets(sizes),
        pa.string(),
    )
    spaced = pc.binary_join_element_wise(pc.utf8_lower(stems), tails, " ")
    return pc.if_else(pc.match_substring_regex(stems, STEM_PATTERN), spaced, words)
