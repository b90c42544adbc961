"""Tests for every corpus query on sample, empty and edge-case data with column name collisions."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import pyarrow.parquet as pq
import pytest

from reelscore.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import LARGE_ID, edge_case_texts, make_sentence
from tests.support import NO_BROADCAST, collect_sorted

QUERIES = [
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.line_quality,
    queries.document_languages,
    queries.document_shards,
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.embedding_components,
]


@pytest.fixture(scope="module")
def run(spark, sample_dir, odd_corpus, empty_corpus):
    """Run all queries concurrently and yield a function that returns a query's rows.

    Automatic broadcast joins are disabled for the edge-case corpus.
    """

    def collect_query(query, corpus_dir):
        session = spark.newSession()
        for setting in NO_BROADCAST.items() if corpus_dir == odd_corpus else ():
            session.conf.set(*setting)
        return query(session, corpus_dir).collect()

    cases = product(QUERIES, (sample_dir, odd_corpus, empty_corpus))
    with ThreadPoolExecutor(5) as pool:
        futures = {case: pool.submit(collect_query, *case) for case in cases}
        yield lambda *case: futures[case].result()


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


def read(corpus_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(run, empty_corpus, query):
    assert run(query, empty_corpus) == []


def test_contamination_matches_brute_force(run, corpus):
    benchmark_items = [text for (text,) in read(corpus, "benchmark", ["text"])]
    expected = [
        (doc_id, any(brute_force.overlaps(text, item) for item in benchmark_items))
        for doc_id, text in read(corpus)
    ]
    actual = run(queries.benchmark_contamination, corpus)
    assert collect_sorted(row[:2] for row in actual) == collect_sorted(expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_quality_counts_match_brute_force(run, corpus):
    actual = run(queries.line_quality, corpus)
    expected = [
        (
            doc_id,
            *brute_force.quality_counts(text),
            brute_force.apply_quality_filter(text)[0],
        )
        for doc_id, text in read(corpus)
    ]
    assert collect_sorted(row[:8] for row in actual) == collect_sorted(expected)


def test_quality_filter_matches_labels(run, sample_dir):
    labels = dict(read(sample_dir, "labels", ["doc_id", "quality"]))
    eligible_rows = [
        row for row in run(queries.line_quality, sample_dir) if not row.base_failed
    ]
    assert all(
        row.kept == labels[row.doc_id] for row in eligible_rows if row.doc_id in labels
    )


def test_predicts_language_of_held_out_documents(run, sample_dir):
    languages = dict(read(sample_dir, columns=["doc_id", "lang"]))
    actual = run(queries.document_languages, sample_dir)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert all(row.lang_pred == languages[row.doc_id] for row in actual if row.held_out)


def test_language_is_undetermined_only_for_texts_without_letters(run, odd_corpus):
    actual = run(queries.document_languages, odd_corpus)
    expected = [
        (doc_id, "ka" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in read(odd_corpus)
    ]
    assert collect_sorted(
        (row.doc_id, row.lang_pred) for row in actual
    ) == collect_sorted(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_shards_are_balanced_with_contiguous_slots(run, corpus):
    actual = run(queries.document_shards, corpus)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in read(corpus)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert collect_sorted(row[:4] for row in actual) == collect_sorted(expected)
    assert sorted(row.slot * 40 + row.shard for row in actual) == list(
        range(len(encoded_docs))
    )


def test_shard_report_matches_written_shard_files(spark, odd_corpus):
    report_df, shard_rows = queries.document_shards(spark, odd_corpus), []
    for file in report_df.inputFiles():
        (shard,) = re.findall(r"/shard=(\d+)/", file)
        shard_rows += [
            {**row, "shard": int(shard)} for row in pq.read_table(file).to_pylist()
        ]
    assert collect_sorted(
        (row["doc_id"], row["text"]) for row in shard_rows
    ) == collect_sorted(read(odd_corpus))
    checksums = [
        (row["shard"], row["slot"], zlib.crc32((row["text"] or "").encode()))
        for row in shard_rows
    ]
    assert collect_sorted(
        report_df.select("shard", "slot", "text_crc32")
    ) == collect_sorted(checksums)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.repeated_passages]
)
def test_deduplication_queries_match_reference_sql(run, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).fetchall()
    assert collect_sorted(run(query, sample_dir)) == collect_sorted(expected)


def test_near_duplicates_on_edge_case_rows(run, odd_corpus):
    expected = brute_force.near_duplicates(edge_case_texts())
    expected += [(100, 36, 100, True), (101, 36, 101, True), (None, 0, None, True)] * 2
    expected += [(None, 36, 100, False)]
    assert collect_sorted(
        run(queries.near_duplicate_components, odd_corpus)
    ) == collect_sorted(expected)


def test_repeated_passages_on_edge_case_rows(run, odd_corpus):
    texts = edge_case_texts()
    deduped_docs = [
        (i, texts[i], " ".join(words))
        for i, words in brute_force.remove_repeated_windows(texts).items()
    ]
    unchanged_docs = [(100, "twice"), (100, "twice"), (101, "first"), (101, "second")]
    deduped_docs += [
        (i, make_sentence(seed, 40), make_sentence(seed, 40))
        for i, seed in unchanged_docs
    ]
    deduped_docs += [
        (None, make_sentence("twice", 40), ""),
        (None, None, ""),
        (None, None, ""),
    ]
    word_counts = [
        (i, *(len(brute_force.split_words(text)) for text in pair), pair[1])
        for i, *pair in deduped_docs
    ]
    expected = [
        (i, n, n - n_kept, brute_force.sha256(kept_text))
        for i, n, n_kept, kept_text in word_counts
    ]
    assert collect_sorted(run(queries.repeated_passages, odd_corpus)) == collect_sorted(
        expected
    )


def test_main_text_matches_article_content(run, sample_dir):
    def extract_article(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (i, extract_article(page))
        for i, page in read(sample_dir, "pages", ["page_id", "html"])
    ]
    actual = run(queries.page_main_texts, sample_dir)
    assert collect_sorted((row.page_id, row.text) for row in actual) == collect_sorted(
        expected
    )


def test_main_text_on_edge_case_pages(run, odd_corpus):
    texts = [(None, "Lost"), *[(1, "Text & more")] * 2, (2, ""), (3, "")]
    texts.append((4, " ".join(["word"] * 50_000)))
    actual = run(queries.page_main_texts, odd_corpus)
    expected = [(page_id, text, len(text)) for page_id, text in texts]
    assert (
        collect_sorted((row.page_id, row.text, row.n_chars) for row in actual)
        == expected
    )


def test_every_row_gets_a_toxicity_score(run, corpus):
    actual = run(queries.toxicity_scores, corpus)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in read(corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )


def test_packing_preserves_all_tokens_and_fills_sequences(run, corpus, tokenizer):
    actual = run(queries.packed_pieces, corpus)
    expected = [
        (i, *piece)
        for i, text in read(corpus)
        for piece in brute_force.pieces(tokenizer, text)
    ]
    assert collect_sorted(row[:5] for row in actual) == collect_sorted(expected)
    seq_lengths = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) < seq_lengths.total() / 4096 + 2
    )


def test_base_spans_match_reference_regexes(run, corpus):
    expected = []
    for doc_id, text in read(corpus):
        spans = brute_force.find_base_pii_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, brute_force.sha256(serialized_spans)))
    actual = run(queries.personal_data_spans, corpus)
    assert collect_sorted(row[:6] for row in actual) == collect_sorted(expected)
    assert not any(row.spans for row in actual if row.doc_id == LARGE_ID)


def test_embedding_components_match_brute_force(run, corpus):
    expected = brute_force.embedding_components(
        read(corpus, "embeddings", ["vec_id", "embedding"])
    )
    assert collect_sorted(run(queries.embedding_components, corpus)) == collect_sorted(
        expected
    )
