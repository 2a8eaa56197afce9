"""Shingle counts are the same whether batches query buckets directly or through a relay stage."""

import pytest
from pyspark.sql.functions import col

from barflow.llm import prefixes
from barflow.llm.jaccard_join import text_key
from barflow.llm.workers import sanitize_text
from barflow.sources.storage import materialize
from tests.llm.corpus import to_multiset, make_edge_case_documents, generate_text, table


def compute_prefixes(docs_df):
    keyed_df = docs_df.select(
        "doc_id", text_key().alias("text_key"), sanitize_text().alias("text")
    )
    prefixes_df = prefixes.with_prefixes(keyed_df, width=5, percent=75)
    return prefixes_df.withColumn("prefix", col("prefix").cast("string"))


def test_relayed_and_direct_lookups_return_same_prefixes(spark, monkeypatch):
    overlapping_docs = [
        (100 + n, f"{generate_text(n % 9, 60)} {generate_text(n, n % 30)}")
        for n in range(120)
    ]
    docs_df = materialize(
        table(spark, [*make_edge_case_documents(), *overlapping_docs], 7).select(
            "doc_id", "text"
        )
    )
    direct_prefixes = to_multiset(compute_prefixes(docs_df))
    assert sum(prefix != "[]" for *_, prefix in direct_prefixes) > 50
    monkeypatch.setattr(prefixes, "MAX_FAN_OUT", 1)
    assert to_multiset(compute_prefixes(docs_df)) == direct_prefixes
    assert compute_prefixes(table(spark, [])).collect() == []


def test_relays_limit_bucket_skew_from_hot_shingle(spark, monkeypatch, capsys):
    captured_requests = []
    original_lookup = prefixes._ask_buckets

    def capture_requests(requests_df):
        captured_requests.append(requests_df)
        return original_lookup(requests_df)

    monkeypatch.setattr(prefixes, "_ask_buckets", capture_requests)
    monkeypatch.setattr(prefixes, "MAX_FAN_OUT", 1)
    docs_df = spark.range(24, numPartitions=24).selectExpr(
        "id AS doc_id", "concat('all rights are reserved by ', id) AS text"
    )
    prefixes_df = compute_prefixes(docs_df)
    assert {(row.n_shingles, row.n_private) for row in prefixes_df.collect()} == {
        (2, 1)
    }
    # The 32 buckets are grouped into regions of five.
    assert (
        max(n for _, n in captured_requests[0].groupBy("bucket").count().collect()) <= 5
    )
    prefixes_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("MapInArrow") == 1
    )
