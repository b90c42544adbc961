"""Brute-force reference implementations of the operators."""

import hashlib
import heapq
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import pairwise, takewhile

import numpy as np
from tokenizers import Tokenizer

from reelscore.llm import quality

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text: str | None) -> tuple:
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 8)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def shingles(text: str | None) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return (
        frozenset(sliding_windows(words, min(5, len(words)))) if words else frozenset()
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, kept)`, comparing all pairs sharing a shingle."""
    shingle_sets = {i: shingles(text) for i, text in texts.items()}
    index = defaultdict(list)
    edges = []
    for i, doc_shingles in shingle_sets.items():
        for j, n in Counter(
            j for shingle in doc_shingles for j in index[shingle]
        ).items():
            if 100 * n >= 75 * (len(doc_shingles) + len(shingle_sets[j]) - n):
                edges.append((i, j))
        for shingle in doc_shingles:
            index[shingle].append(i)
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in components(shingle_sets, edges).items()
    ]


def remove_repeated_windows(
    texts: Mapping[int, str | None], size: int = 20
) -> dict[int, list[str]]:
    """Return each text's words, excluding those covered by a repeat of an earlier window."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for i, window in enumerate(sliding_windows(words, size)):
            if window in seen:
                removed.update(range(i, i + size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return deduplicated


def overlaps(text: str | None, item: str | None) -> bool:
    """Return whether 13 of 16 aligned tokens match, or an item of 7-12 tokens appears in full."""
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    min_matches = min(13, len(item_tokens))
    for i, token in enumerate(item_tokens):
        item_positions[token].append(i)
    for i, token in enumerate(doc_tokens):
        for item_pos in item_positions.get(token, ()):
            diagonals[i - item_pos].append(i)
    windows = (
        window
        for matches in diagonals.values()
        for window in sliding_windows(matches, min_matches)
    )
    return min_matches >= 7 and any(window[-1] - window[0] < 16 for window in windows)


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(
            len(part.lstrip("0")) < 4 and int(part[-3:]) < 256
            for part in value.split(".")
        )
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def pieces(tokenizer: Tokenizer, text: str | None, capacity: int = 4096) -> list[tuple]:
    """Encode the whole text at once and return `(piece, start, length, ids_crc32)` per chunk."""
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    chunks = [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
    return [
        (
            i,
            i * capacity,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for i, chunk in enumerate(chunks)
    ]


def embedding_components(
    rows: Sequence[tuple], min_cosine: float = 0.95
) -> list[tuple]:
    """Return `(vec_id, n_links, component_id, kept)` using all-pairs cosine similarity."""
    indices_by_dim, edges = defaultdict(list), []
    for i, (_, vector) in enumerate(rows):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            indices_by_dim[len(vector)].append(i)
    for indices in map(np.array, indices_by_dim.values()):
        vectors = np.array([rows[i][1] for i in indices], float)
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
        edges += indices[np.argwhere(np.triu(is_similar, 1))].tolist()
    degrees = Counter(i for edge in edges for i in edge)
    roots = components(range(len(rows)), edges)
    ids_by_root = defaultdict(list)
    for i, (vec_id, _) in enumerate(rows):
        ids_by_root[roots[i]] += [] if vec_id is None else [vec_id]
    min_ids = {root: min(ids, default=None) for root, ids in ids_by_root.items()}
    labeled = (
        (vec_id, degrees[i], min_ids[roots[i]]) for i, (vec_id, _) in enumerate(rows)
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in labeled
    ]


def periodic_runs(
    items: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return `(start, length, period)` for every run by testing each period on the whole text."""
    codes = np.unique(np.array(items, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(codes) // min_repeats + 1):
        breaks = np.flatnonzero(np.r_[True, codes[period:] != codes[:-period], True])
        lengths = np.diff(breaks) - 1 + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(breaks[:-1][is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def collapse_runs(items: Sequence, runs: Iterable[tuple]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [item for i, item in enumerate(items) if i not in dropped]


def find_turn_violations(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    def find_violation(i: int, text: str) -> str | None:
        if not split_words(text):
            return "blank"
        if turns[i] in turns[:i]:
            return "duplicate"
        return None if split_words(text)[-1][-1] in ".!?" else "truncated"

    return [find_violation(i, text) for i, (_, text) in enumerate(turns)]


def min_cost_repair(turns: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired `(role, text)` pairs via uniform-cost search."""
    violations = find_turn_violations(turns)
    queue = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, audit, i, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in repaired)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials[-1:]) in seen:
            continue
        seen.add((i, initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if i < len(turns):
            edits.append((4, "D", 1, []))
        if i < len(turns) and violations[i] in (None, "truncated"):
            penalty = 3 if violations[i] else 0
            edits.append((penalty, "K", 1, [turns[i]]))
            edits += [
                (penalty + 3, "R", 1, [(role, turns[i][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, opcode, step, added in edits:
            heapq.heappush(
                queue, (cost + edit_cost, audit + opcode, i + step, (*repaired, *added))
            )


def conversation_repairs(rows: Iterable[tuple]) -> dict[int | None, tuple]:
    """Map each id to its gap, violation and illegal-turn counts and `min_cost_repair` result."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-math.inf if turn is None else turn, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = [row[1:] for row in sorted(conv_rows)]
        turn_numbers = {row[0] for row in conv_rows} - {-math.inf}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_turn_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        results[conv_id] = (
            n_gaps,
            *violation_counts,
            n_illegal,
            *min_cost_repair(turns),
        )
    return results


def remove_boilerplate(pages: Sequence[tuple], n_neighbours: int = 8) -> list[str]:
    """Strip boilerplate from each `(host, path, lines, is_marked)`; assumes a common line order."""

    def is_dominant(subset: Iterable[str], all_lines: Sequence[str]) -> bool:
        sums = (
            [sum(len(line) ** n for line in lines) for lines in (subset, all_lines)]
            for n in (1, 2)
        )
        return any(subtotal >= 0.8 * total for subtotal, total in sums)

    def common_path_depth(left_path: str, right_path: str) -> int:
        segments = zip(left_path.split("/")[:-1], right_path.split("/")[:-1])
        return len(list(takewhile(lambda pair: pair[0] == pair[1], segments)))

    first_paths = {
        (host, *content): path for host, path, *content in sorted(pages, reverse=True)
    }
    texts = {}
    for (host, lines, is_marked), path in first_paths.items():
        host_pages = sorted(
            (other_path, page[1])
            for page, other_path in first_paths.items()
            if page[0] == host
        )
        page_index = host_pages.index((path, lines))
        neighbours = sorted(
            (-common_path_depth(path, other_path), abs(i - page_index), i, other_lines)
            for i, (other_path, other_lines) in enumerate(host_pages)
            if 0 < abs(i - page_index) <= n_neighbours
            and not any(
                is_dominant(set(lines) & set(other_lines), side)
                for side in (lines, other_lines)
            )
        )
        neighbours = [
            entry[3]
            for entry in neighbours[:n_neighbours]
            if is_marked or entry[0] == neighbours[0][0]
        ]
        min_votes = max(len(neighbours), 2) if is_marked else len(neighbours) // 2 + 1
        shared = [
            line
            for line in lines
            if sum(line in other_lines for other_lines in neighbours) >= min_votes
        ]
        content_lines = (
            line for line in lines if line not in shared or is_dominant(shared, lines)
        )
        texts[host, lines, is_marked] = "\n".join(content_lines)
    return [texts[host, lines, is_marked] for host, _, lines, is_marked in pages]


def apply_quality_filter(text: str | None) -> tuple[bool, str]:
    """Filter line by line and return whether the document passes, along with its cleaned text."""

    def is_valid_line(line: str, is_duplicate: bool) -> bool:
        words = split_words(line)
        is_prose = len(words) >= 25
        end_pattern = quality.SENTENCE_END_PATTERN
        ends_sentence = [bool(re.search(f"{end_pattern}$", word)) for word in words]
        n_noisy = sum(
            bool(re.search(quality.NOISY_WORD_PATTERN, word)) for word in words
        )
        n_separators = sum(word in quality.MENU_SEPARATORS for word in words)
        menu_pattern = rf"[\W\d_]*({'|'.join(quality.MENU_LABELS)})[\W\d_]*"
        is_boilerplate = any(
            re.search(phrase, line.lower()) for phrase in quality.BOILERPLATE_PHRASES
        )
        return not words or not (
            is_duplicate
            or not (ends_sentence[-1] or (is_prose and any(ends_sentence)))
            or n_noisy > 0.3 * len(words)
            or n_separators > max(1, 0.2 * len(words))
            or re.fullmatch(menu_pattern, line.lower())
            or (is_boilerplate and not is_prose)
        )

    lines = (text or "").split("\n")
    cleaned = "\n".join(
        line for i, line in enumerate(lines) if is_valid_line(line, line in lines[:i])
    )
    _, n_chars, *_, base_failed = quality_counts(text)
    return (
        not base_failed and 2 * sum(map(len, split_words(cleaned))) >= n_chars,
        cleaned,
    )


def shuffled_position(index: int, size: int, seed: int = 0) -> int:
    """Permute an index in pure Python with eight SplitMix64 Feistel rounds and cycle walking."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    base = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        for round_index in range(8):
            left, right = divmod(index, base)
            key = splitmix64(splitmix64(seed) + round_index)
            index = right * base + (left ^ splitmix64(right ^ key) * base // 2**64)
        if index < size:
            return index


def optimal_sequence_count(lengths: Sequence[int], capacity: int) -> int:
    """Return the minimum sequence count, trying each piece in every open sequence and a new one."""

    @cache
    def search(n_placed: int, remaining: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(remaining)
        length = lengths[n_placed]
        states = [
            (*remaining[:i], free - length, *remaining[i + 1 :])
            for i, free in enumerate(remaining)
        ]
        states.append((*remaining, capacity - length))
        return min(
            search(n_placed + 1, tuple(sorted(state)))
            for state in states
            if min(state) >= 0
        )

    return search(0, ())


def best_fit_sequence_count(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in remaining):
            remaining.append(capacity)
        remaining[
            remaining.index(min(free for free in remaining if free >= length))
        ] -= length
    return len(remaining)
