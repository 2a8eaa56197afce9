"""Tests for URL parsing, longest-match rules and the gradient-boosted tree fallback classifier."""

import random

import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, struct

from barflow.functions.columns import alias_columns
from barflow.llm import boosted_trees, jobs, url_filter
from tests.llm.corpus import (
    generate_text,
    uses_python_worker,
    make_df_with_conflicting_columns,
)


def make_pages_df(spark, urls):
    columns = {
        "page_id": pa.array(range(len(urls)), pa.int64()),
        "url": pa.array(urls, pa.string()),
    }
    return make_df_with_conflicting_columns(spark, columns)


def generate_urls(seeds):
    """Yield labelled URLs; blocked ones have a random host, many parameters or a suspicious TLD."""
    for seed in seeds:
        rng, (name, page) = random.Random(seed), generate_text(seed, 2).split()
        yield f"https://www.{name}.{rng.choice(['example', 'test'])}/{page}", False
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}.example/{page}",
            f"https://www.{name}.test/{page}?a=1&b=2&c=3&d={seed}",
            f"https://www.{name}.invalid/{page}",
        ]
        yield rng.choice(blocked_urls), True


@pytest.fixture(scope="module")
def untrained(spark):
    return url_filter.train(spark.createDataFrame([], "url string, blocked boolean"))


def test_parses_host_and_path_and_matches_longest_rule(spark, untrained):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/1",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("ftp://net/#x", "net", "/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x://É.org/fr/a://b\nc", "É.org", "/fr/a://b\nc", "org/fr/", "allow"),
        (
            "https://example.com/de/" + "x" * 50_000,
            "example.com",
            "/de/" + "x" * 50_000,
            "example.com/de/",
            "block",
        ),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [case[0] for case in cases]), untrained, jobs.URL_RULES
    )
    sorted_df = classified_df.sort("page_id").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sorted_df.collect() == cases


def test_lexical_features_match_known_values(spark):
    url = lit("s://aa-1/x/y?p=1&q#r&s")
    features = url_filter.lexical_features(
        url, url_filter.extract_host(url), url_filter.extract_path(url)
    )
    row = spark.range(1).select(*alias_columns(features)).first()
    assert (row.url_length, row.path_depth, row.n_parameters, row.host_hyphens) == (
        22,
        2,
        2,
        1,
    )
    assert (row.digit_ratio, row.host_digit_ratio, row.host_entropy) == (
        2 / 22,
        0.25,
        1.5,
    )


def test_classifier_is_accurate_on_held_out_urls(spark):
    training_rows = [
        *generate_urls(range(400)),
        (None, True),
        ("http://no.label/", None),
    ]
    model = url_filter.train(
        spark.createDataFrame(training_rows, "url string, blocked boolean"), 300
    )
    held_out = dict(generate_urls(range(1000, 1200)))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, list(held_out)), model
    )
    assert not uses_python_worker(classified_df)
    correct = [
        held_out[row.url] == (row.verdict == "block") for row in classified_df.collect()
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_sql_tree_probabilities_match_spark_ml(spark):
    training_df = spark.range(300, numPartitions=1).selectExpr(
        "id % 17 / 3 AS x", "id % 5 AS y", "id % 17 > id % 5 * 3 AS hit"
    )
    trees = boosted_trees.fit(training_df, ["x", "y"], "hit", n_trees=3, max_depth=2)
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        training_df
    )
    features_df = features_df.withColumn("label", col("hit").cast("double"))
    reference_model = GBTClassifier(maxIter=3, maxDepth=2, stepSize=0.3, seed=0).fit(
        features_df
    )
    probabilities_df = reference_model.transform(features_df).select(
        "probability", trees.probability(struct("x", "y"))
    )
    assert all(
        actual == pytest.approx(expected[1])
        for expected, actual in probabilities_df.collect()
    )


def test_job_blocks_abusive_hosts_and_allows_others(spark, sample_data):
    rows = jobs.judge_urls(spark, sample_data["medium"]).collect()
    assert (
        len(rows)
        == spark.read.parquet(f"{sample_data['medium']}/pages.parquet").count()
    )
    verdicts = {("-" in row.host, row.verdict) for row in rows if row.rule is None}
    assert verdicts == {(True, "block"), (False, "allow")}


def test_empty_input_returns_no_rows(spark, untrained):
    assert url_filter.classify_urls(make_pages_df(spark, []), untrained).collect() == []
