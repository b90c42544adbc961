"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.decontamination import drop_contaminated
from reelscore.llm.language import fit_language_model, filter_by_language_score
from reelscore.llm.near_duplicates import drop_near_duplicates
from reelscore.llm.packing import assemble_sequences, place_pieces
from reelscore.llm.pii import fit_span_model, redact_pii
from reelscore.llm.queries import SEQUENCE_TOKENS, token_pieces
from reelscore.llm.sharding import assign_shards, write_shards
from reelscore.llm.tables import read_corpus, settle
from reelscore.sources.scratch import release, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in `lang`.

    Every row, including duplicates, is scored on its full text. A null `lang` is filled in; all
    other columns pass through regardless of name. Empty input gives empty output.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near or exact duplicates.

    Texts that are null or have no words are not clustered, but rows with the same id and text are
    still deduplicated. All shingles of a long text are used. Columns pass through regardless of
    name. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the corpus's benchmark table.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows are kept or
    dropped together. Columns pass through regardless of name. Empty input gives empty output.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. Null texts stay null and long texts are searched in
    full. Other columns pass through regardless of name. Empty input gives empty output.
    """
    redacted = redact_pii(docs, fit_span_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and packed position.

    A null or empty text yields one token, a long text is split into as many chunks as needed, and
    duplicate rows are each packed. Other columns are ignored. Empty input gives empty output.
    """
    return place_pieces(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            docs = retain(settle(stage(spark, docs, sf_dir)))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def write_training_shards(
    spark: SparkSession, sf_dir: str, folder: str, n_shards: int
) -> None:
    """Run the pipeline and write the packed sequences to a new `folder` as shuffled shards."""
    with scratch_scope(spark):
        sequences = settle(assemble_sequences(run(spark, sf_dir)))
        write_shards(assign_shards(sequences, n_shards, order=["sequence_id"]), folder)
