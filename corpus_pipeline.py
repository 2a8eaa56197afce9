"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet
and read back, so losing an executor recomputes at most part of one stage.

Documents without text are dropped in the first stage. The third stage drops documents without an
ID and deduplicates rows. Columns not in ``DOCUMENT_COLUMNS`` are dropped. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from barflow.llm import (
    jaccard_join,
    jobs,
    language_id,
    packing,
    quality_rules,
    secret_scan,
)
from barflow.llm.inputs import load_documents
from barflow.llm.vocabulary import resolve_vocabulary_path
from barflow.sources import storage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail as too short."""
    assessed = quality_rules.assess(docs.select(*DOCUMENT_COLUMNS))
    return assessed.filter("kept").select(*DOCUMENT_COLUMNS)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, using a model trained on the corpus's own labels.

    Drops texts with no letters, in unknown scripts or in heavily mixed languages. If no document
    is labelled, there is no training data and every text with a letter is kept. Labels are not
    modified.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = language_id.predict_languages(docs, model, keep=DOCUMENT_COLUMNS)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SHARE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group of exact or near duplicates, and all texts without words."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where redacted. Keeps all rows."""
    secrets = col("secrets")
    n_chars = when(size(secrets) > 0, length("text")).otherwise(col("n_chars"))
    return (
        secret_scan.scan(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("text", secret_scan.redacted(col("text"), secrets))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, one output row per segment."""
    segments = packing.pack(
        docs, resolve_vocabulary_path(jobs.WORD_TOKENIZER), jobs.PACKING_END_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = load_documents(spark, sf_dir)
    staging_dir = storage.new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        with storage.scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
