"""Jobs that run the corpus operators with production settings on the tables in a directory.

The jobs return counts and digests, which are small enough to store with a dataset and to compare
between runs. Call the operators directly to get texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from barflow.functions.columns import any_of
from barflow.llm import (
    byte_bpe,
    language_id,
    nearest,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    token_files,
    url_filter,
)
from barflow.llm.inputs import load_documents
from barflow.llm.jaccard_join import JaccardJoin
from barflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from barflow.llm.vocabulary import count_ids, resolve_vocabulary_path
from barflow.sources import storage
from barflow.sources.tables import Tables

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LANGUAGE_FOLDS = 5
QUERY_EVERY = 20


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, using site rules with a model as fallback.

    The pages are unlabelled, so the model is trained on weak labels from host name keywords.
    """
    pages = Tables(spark, data_dir).as_stored("pages").select("page_id", "url")
    model = url_filter.train(url_filter.label_by_host_words(pages))
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. One fold in five is ``held_out`` for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = load_documents(spark, data_dir).withColumn("held_out", fold == 0)
    model = language_id.train(docs.filter(~col("held_out")))
    predictions = language_id.predict_languages(
        docs, model, keep=["doc_id", "held_out"]
    )
    spans = transform(
        "spans", lambda s: concat_ws(":", s["lang"], s["start"], s["end"])
    )
    return predictions.withColumn("spans", array_join(spans, ","))


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document, with ``base_failed`` and ``kept`` flags."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    base_failed = any_of(rule.rejects(col) for rule in quality_rules.BASE_RULES)
    assessed = quality_rules.assess(docs, report=REPORTED_MEASURES)
    return assessed.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.scan(
        load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(secret_scan.format_matches(filter_secrets(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_matches(col("secrets")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its cluster of exact and near-duplicates."""
    components = JaccardJoin(load_documents(spark, data_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = Tables(spark, data_dir).as_stored("embeddings")
    return nearest.search(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the ids and decoded text."""
    ranks_path = resolve_vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir)
    return byte_bpe.encode_and_decode(
        load_documents(spark, data_dir), ranks_path
    ).select(
        "doc_id",
        count_ids().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document, for budgeting a training mix."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return token_counts.count_tokens(load_documents(spark, data_dir), model_path)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    return packing.pack(
        load_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow files of token ids, then read them back and summarise each one."""
    output_folder = storage.resolve_output_folder(spark, out_dir, "token-files")
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    docs = Tables(spark, data_dir).as_stored("documents")
    token_files.write_token_files(
        docs, output_folder, tokenizer_path, TOKEN_FILE_END_ID
    )
    return token_files.read_documents(spark, output_folder).select(
        "doc_id",
        "start",
        count_ids().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
