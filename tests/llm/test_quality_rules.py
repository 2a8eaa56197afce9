"""Quality metrics match a Python reference, and the cascade orders and short-circuits its rules."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from barflow.llm import jobs, quality_rules
from barflow.llm.quality_rules import RULES, QualityRule, RuleProfile
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    uses_python_worker,
    read_documents,
    table,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_metrics(spark, documents):
    metrics_df = quality_rules.apply_rule_cascade(
        table(spark, documents), RULES, jobs.REPORTED_MEASURES
    )
    return to_multiset(metrics_df.select("doc_id", *jobs.REPORTED_MEASURES))


def test_metrics_match_known_values(spark):
    ngram = "a b c d e f g h"
    documents = [
        (1, f"{ngram} X {ngram}"),
        (2, "o " * 8),
        (3, "o " * 9),
        (4, "#é\n \n \n#é\n#é\r"),
    ]
    expected = [
        (1, 17, 17, 0, 0, 16),
        (2, 8, 8, 0, 0, 0),
        (3, 9, 9, 0, 0, 9),
        (4, 3, 6, 3, 1, 0),
    ]
    assert compute_metrics(spark, documents) == to_multiset(expected)


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\t"], k=size)) for size in range(120)
    ]
    documents = [*make_edge_case_documents(), *enumerate(random_texts, 100)]
    assert compute_metrics(spark, documents) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in documents
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(1, 100)
    texts_by_reason = {
        None: clean_text,
        "too_short": generate_text(1, 19),
        "repetitive": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
        "symbols": clean_text + "#" * 11,
        "shouting": clean_text.upper(),
        "repeated_lines": clean_text + "\nbuy" * 4,
        "not_words": " ".join(map(str, range(100))),
        "overlong_words": " ".join(word * 9 for word in clean_text.split()),
    }
    boundary_texts = [
        generate_text(1, 20),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
        clean_text + "#" * 10,
    ]
    docs_df = table(
        spark, list(enumerate([*texts_by_reason.values(), *boundary_texts]))
    )
    assessed_df = quality_rules.assess(docs_df).orderBy("doc_id")
    assert not uses_python_worker(assessed_df)
    reasons = [*texts_by_reason, None, None, None]
    assert assessed_df.select("rejected_by", "kept").collect() == [
        (reason, not reason) for reason in reasons
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    divide_by_zero_rule = QualityRule(
        "ratio", lambda metric: metric("word_chars") / metric("n_words") > 50
    )
    assessed_df = quality_rules.apply_rule_cascade(
        table(spark, [(1, "")]), [RULES[0], divide_by_zero_rule]
    )
    assert assessed_df.first().rejected_by == "too_short"


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    seconds_by_rule = {"slow": 10.0, "quick": 1.0, "shadow": 1.5, "idle": 0.1}
    outcomes = {
        frozenset({"quick", "shadow"}): 30,
        frozenset({"slow"}): 40,
        frozenset(): 30,
    }
    ordered_rules = RuleProfile(seconds_by_rule, outcomes).order(
        [QualityRule(name, lit) for name in seconds_by_rule]
    )
    assert [rule.name for rule in ordered_rules] == ["quick", "slow", "idle", "shadow"]


def test_profiling_uses_bounded_sample(spark):
    docs_df = table(spark, [(doc_id, "short") for doc_id in range(200)])
    profile = quality_rules.profile_rules(docs_df, RULES[:2], sample_rows=30)
    assert profile.outcomes == {frozenset({"too_short"}): 30}


def test_job_matches_reference_metrics_and_quality_labels(spark, sample_data):
    data_dir = sample_data["medium"]
    rows_by_id = {
        row.doc_id: row for row in jobs.assess_quality(spark, data_dir).collect()
    }
    for doc_id, text in read_documents(data_dir):
        n_words, *_, n_repeated = metrics = reference_metrics(text)
        assert rows_by_id[doc_id][1:7] == (
            *metrics,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    high_quality, low_quality = (
        [rows_by_id[label["doc_id"]] for label in labels if label["quality"] == q]
        for q in (1, 0)
    )
    assert all(row.kept or row.base_failed for row in high_quality)
    assert sum(row.kept for row in low_quality) < 0.05 * len(low_quality)


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.assess(table(spark, [])).collect() == []
