"""Quality filtering: remove low-quality lines, then flag documents by how much text was removed."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelscore.llm.arrays import (
    range_coverage_mask,
    first_occurrence_indices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    run_sums,
)
from reelscore.llm.batches import Columns, add_text_columns
from reelscore.llm.words import TokenizedTexts

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISY_WORD_PATTERN = rf"{SYMBOL_PATTERN}|[!?]{{2}}"
SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*"""
# Tokens that separate menu or breadcrumb entries.
MENU_SEPARATORS = ("|", "||", ">", ">>", "»", "›", "·", "•", "/", "::")
# Patterns for lines that contain only a navigation link label.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "share",
    "about us",
    "contact us",
    "read more",
    "back to top",
    "(log|sign) ?(in|out|up)",
    "(next|previous)( page)?",
    "skip to (main )?content",
)
# Phrases typical of legal, cookie and browser notices.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    r"copyright (\(c\) )?[0-9]{4}",
    "licensed under",
    "public license",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long, "
    "n_boilerplate_lines long, lost_share double, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # Lines with at least this many words are treated as prose: they may contain boilerplate
    # phrases, and need no terminal punctuation if they contain a complete sentence.
    paragraph_words: int = 25
    max_noisy_share: float = 0.3
    max_separator_share: float = 0.2

    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the underlying quality metrics (see `SCHEMA`).

    A non-blank line is removed if it fails any of three rules:

    - punctuation: it lacks terminal punctuation, or too many words contain symbols or `!!`;
    - navigation: it is a link label, or its words are delimited by menu separators;
    - boilerplate: it is a short notice, or duplicates an earlier line in the document.

    `base_failed` is true if the original text is too short or too repetitive. `kept` is true unless
    `base_failed` is set or more than `max_lost_share` of the word characters were removed. Null and
    empty texts have zero counts and are not kept. Each row, including duplicates, is evaluated
    independently on its full text. Existing columns with the output names are overwritten; empty
    input returns an empty DataFrame.
    """
    return add_text_columns(docs, partial(_evaluate_quality, rules=rules), SCHEMA)


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    n_lines = lines_by_doc.value_lengths().to_numpy()
    line_offsets = lengths_to_offsets(n_lines)
    words = TokenizedTexts.of(lines)
    sum_per_doc = partial(run_sums, offsets=line_offsets)

    line_codes = lines.dictionary_encode().indices.to_numpy() + owners(n_lines) * len(
        lines
    )
    is_duplicate = (first_occurrence_indices(line_codes) < np.arange(len(lines))) & (
        words.counts > 0
    )
    failures = _flag_failed_lines(lines, words, is_duplicate, rules)
    is_removed = failures.any(axis=0)
    retained_lines = to_list_array(
        lines.filter(~is_removed).cast(pa.string()),
        lengths_to_offsets(sum_per_doc(~is_removed)),
    )

    line_chars = _sum_per_line(words, pc.utf8_length(words.vocabulary))
    n_words = sum_per_doc(words.counts)
    word_chars = sum_per_doc(line_chars)
    n_repeat_words = _count_repeated_words(
        replace(words, offsets=words.offsets[line_offsets]), rules.repeat_window
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_per_doc(line_chars * is_removed) / np.maximum(word_chars, 1)
    return (
        n_words,
        word_chars,
        sum_per_doc(
            _sum_per_line(
                words, pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
            )
        ),
        sum_per_doc(is_duplicate),
        n_repeat_words,
        base_failed,
        ~base_failed & (lost_share <= rules.max_lost_share),
        *map(sum_per_doc, failures),
        lost_share,
        pc.binary_join(retained_lines, "\n"),
    )


def _sum_per_line(words: TokenizedTexts, values: pa.Array) -> np.ndarray:
    return run_sums(words.spread(values), words.offsets)


def _flag_failed_lines(
    lines: pa.Array,
    words: TokenizedTexts,
    is_duplicate: np.ndarray,
    rules: QualityRules,
) -> np.ndarray:
    """Return a (3, n_lines) mask of punctuation, navigation and boilerplate rule failures."""

    def matches(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(lines, pattern, ignore_case=True)
        return is_match.to_numpy(zero_copy_only=False)

    n_words = words.counts
    is_paragraph = n_words >= rules.paragraph_words
    n_noisy = _sum_per_line(
        words, pc.match_substring_regex(words.vocabulary, NOISY_WORD_PATTERN)
    )
    n_separators = _sum_per_line(
        words, pc.is_in(words.vocabulary, pa.array(MENU_SEPARATORS))
    )

    has_sentence = matches(rf"{SENTENCE_END_PATTERN}\s*$") | (
        is_paragraph & matches(rf"{SENTENCE_END_PATTERN}\s")
    )
    has_bad_punctuation = ~has_sentence | (n_noisy > rules.max_noisy_share * n_words)
    is_navigation = matches(rf"^\PL*({'|'.join(MENU_LABELS)})\PL*$") | (
        (n_separators > 1) & (n_separators > rules.max_separator_share * n_words)
    )
    is_boilerplate = is_duplicate | (
        ~is_paragraph & matches("|".join(BOILERPLATE_PHRASES))
    )
    return np.stack([has_bad_punctuation, is_navigation, is_boilerplate]) & (
        n_words > 0
    )


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.window_starts(ngram_size)
    text_salts = mix64(np.arange(len(words.counts)))
    first_indices = first_occurrence_indices(
        words.window_hashes(ngram_size)[starts] ^ text_salts[words.owners[starts]]
    )
    starts = starts[np.bincount(first_indices)[first_indices] > 1]
    return run_sums(
        range_coverage_mask(starts, starts + ngram_size, len(words.codes)),
        words.offsets,
    )
