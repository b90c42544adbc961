"""Per-stage and end-to-end pipeline tests. The email address in the corpus is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelscore.llm.tables import read_corpus
from tests.llm import brute_force
from tests.llm.corpus import replace_words, make_words, make_sentence, write_corpus
from tests.support import collect_sorted

# Document IDs that each stage drops from the edge-case corpus, with one entry per dropped row.
DROPPED_IDS_BY_STAGE = {
    "language_id": [None, None, -2, -1, 0, 1],
    "near_dedup": [None, None, 3, 5, 8, 9, 100],
    "decontamination": [13],
    "pii": [],
}


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus, empty_corpus):
    """Yield a lookup of stage results (edge-case corpus) and the pipeline result (empty corpus)."""

    def run_stage(stage):
        session = spark.newSession()
        result_df = stage(session, read_corpus(session, odd_corpus), odd_corpus)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_stage, stage)
            for name, stage in corpus_pipeline.STAGES
        }
        futures["empty"] = pool.submit(
            corpus_pipeline.run, spark.newSession(), empty_corpus
        )
        yield lambda name: futures[name].result()


def test_packed_tokens_reflect_filtering_and_redaction(spark, tmp_path, tokenizer):
    benchmark_text = make_sentence("item", 30)
    story_words = make_words("story", 200)
    retained_texts = {n: make_sentence(n, 50) for n in range(20)} | {
        20: " ".join(story_words)
    }
    dropped_texts = {
        21: replace_words(story_words, [100]),
        22: retained_texts[3],
        23: f"{make_sentence(23, 50)} {benchmark_text}",
        24: "1 2 3",
    }
    pii_text = f"{make_sentence(25, 50)} ann@example.com"
    docs = [
        (n, text, "ka")
        for n, text in (retained_texts | dropped_texts | {25: pii_text}).items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=[(0, benchmark_text)])

    retained_texts[25] = pii_text.replace("ann@example.com", "[EMAIL]")
    expected = [
        (n, *piece)
        for n in retained_texts
        for piece in brute_force.pieces(tokenizer, retained_texts[n])
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        collect_sorted(
            packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_preserves_columns_and_drops_only_expected_rows(
    spark, odd_corpus, outputs, name
):
    docs_df = read_corpus(spark, odd_corpus)
    dtypes, rows = outputs(name)
    assert dtypes == docs_df.dtypes and {row[5:] for row in rows} == {
        docs_df.first()[5:]
    }
    ids = [row.doc_id for row in rows] + DROPPED_IDS_BY_STAGE[name]
    assert collect_sorted(zip(ids)) == collect_sorted(docs_df.select("doc_id"))


def test_redaction_updates_n_chars_and_preserves_nulls(outputs):
    _, rows = outputs("pii")
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    texts = {row.doc_id: row.text for row in rows}
    assert texts[-2] is None
    assert texts[12] == "\U0001f3ac mail [EMAIL] or [PHONE], é [IP] | [CARD] #$"


def test_packing_includes_every_edge_case_row(spark, odd_corpus, outputs):
    _, rows = outputs("packing")
    expected_df = read_corpus(spark, odd_corpus).select("doc_id")
    assert collect_sorted(
        (row.doc_id,) for row in rows if row.piece == 0
    ) == collect_sorted(expected_df)


def test_pipeline_handles_empty_corpus(outputs):
    assert outputs("empty").isEmpty()


def test_training_shards_contain_packed_sequences(
    spark, tmp_path, tokenizer, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    texts = {n: make_sentence(n, 300 + n) for n in range(20)}
    corpus_dir = write_corpus(tmp_path / "corpus", documents=texts.items())
    corpus_pipeline.write_training_shards(
        spark, corpus_dir, str(tmp_path / "shards"), n_shards=2
    )
    sequences = pq.read_table(tmp_path / "shards").to_pylist()
    actual = {}
    for row in sequences:
        pieces = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        actual |= {
            doc_id: piece.tolist() for doc_id, piece in zip(row["doc_ids"], pieces)
        }
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert actual == {n: [*encoding.ids, 1] for n, encoding in enumerate(encodings)}
    assert {row["shard"] for row in sequences} == {0, 1}
