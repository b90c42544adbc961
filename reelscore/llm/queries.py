"""Queries that run each operator on a full corpus table and return a per-row report."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm import toxicity
from reelscore.llm.decontamination import flag_contaminated
from reelscore.llm.embedding_duplicates import find_embedding_duplicates
from reelscore.llm.language import fit_language_model, identify_language
from reelscore.llm.near_duplicates import find_near_duplicates
from reelscore.llm.packing import place_pieces
from reelscore.llm.page_text import extract_main_text
from reelscore.llm.pii import detect_pii, fit_span_model
from reelscore.llm.pii_labelers import ENTITY_TYPES
from reelscore.llm.quality import clean_lines
from reelscore.llm.sharding import assign_shards, write_shards
from reelscore.llm.substrings import remove_duplicate_spans
from reelscore.llm.tables import read_corpus, text_or_empty
from reelscore.llm.tokens import tokenize_and_chunk, tokenizer_path
from reelscore.llm.words import WORD_PATTERN, normalize_whitespace
from reelscore.sources.scratch import new_scratch_path, scratch_scope

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap benchmark items, with the item count and overlap extent."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, failing lines and filter decision."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with its size and checksum read back from the shard.

    Shards are written to scratch storage. Null text counts as zero bytes.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        sharded = assign_shards(
            read_corpus(spark, data_dir).select("doc_id", "text"), N_SHARDS
        )
        write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    payload = text_or_empty().cast("binary")
    return stored.select(
        "doc_id",
        (F.length(payload).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(payload).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, identified by its minimum document ID."""
    components = find_near_duplicates(read_corpus(spark, data_dir))
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), "is_first")
    return components.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}')
               AS words
    FROM documents),
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                          FOR i IN range(greatest(len(words) - 4, sign(len(words)), 0))]) AS members
    FROM texts),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, len(members) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicate spans per document and hash the remaining text."""
    docs = remove_duplicate_spans(read_corpus(spark, data_dir).select("doc_id", "text"))
    normalized = normalize_whitespace("kept_text")
    return docs.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words),
judged AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
                  AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
                  AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the texts and labels from training.

    `converged` indicates whether model training converged.
    """
    held_out = _in_fold(0, of=5)
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    train_docs = docs.filter(~held_out)
    model = toxicity.fit_from_labels(train_docs, labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model).withColumn(
        "converged", F.lit(model.converged)
    )
    return scored.select("doc_id", "held_out", "score", predicted, "converged")


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most one sequence, with `ids` and their checksum."""
    path = tokenizer_path(TOKENIZER)
    chunks = tokenize_and_chunk(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chunk's position in the packed training sequences and its token ID checksum."""
    packed = place_pieces(token_pieces(read_corpus(spark, data_dir)), SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base entity types."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in ENTITY_TYPES
            if kind.check
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and its component, identified by minimum ID."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
