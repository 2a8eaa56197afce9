"""The trigram-indexed scan returns the same matches as a full scan.

All credentials in this file are fake test data.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barflow.llm import jobs, secret_scan, trigram_index
from barflow.llm.secret_scan import RULES, SecretRule
from barflow.llm.trigram_query import MATCH_ALL, all_of, any_of, regex_to_query
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    uses_python_worker,
    read_documents,
    table,
)

HEX_SECRET = "0123456789abcdef01234567"
EXAMPLE_SECRETS = {
    "assign": "Api_Key' : \"not-a-real-one",
    "access": "AKIA" + "X" * 16,
    "hex": HEX_SECRET,
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nXXXX\n-----END FAKE PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "google_key": "AIza" + "x" * 35,
    "stripe_key": "sk_live_" + "x" * 16,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 24,
    "url_password": "db://user:made-up@host",
}
EDGE_CASE_TEXTS = [
    f'🙂é token = "{HEX_SECRET}" and\nsecret:{HEX_SECRET}{HEX_SECRET}',
    "password=short token=token = skipped-because-the-short-match-took-its-name",
    f"{HEX_SECRET[1:]} AKIA{'X' * 15} AKIAAKIA{'X' * 12}",
    "to\u212aen=kelvin-sign paſſword=long-s",
    f"{HEX_SECRET} " * 5000,
]


def reference_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_regex_to_query_returns_expected_trigram_queries():
    assert regex_to_query("AKIA[A-Z]+") == all_of(["aki", "kia"])
    assert regex_to_query("ab_?c.*xyz") == all_of(
        [any_of([all_of(["abc"]), all_of(["ab_", "b_c"])]), "xyz"]
    )
    assert regex_to_query("(?:abc)+(?:def)*") == all_of(["abc"])
    assert {
        regex_to_query(p) for p in ("[0-9a-f]{24,}", "abc|de", r"\p{L}abc", "äöü")
    } == {MATCH_ALL}


@settings(deadline=None, max_examples=500)
@given(
    pattern=st.recursive(
        st.sampled_from(
            ["a", "b", "ab", "abc", "Bca", "[ab]", "[^a]", ".", "(?=a)", r"\b"]
        ),
        lambda inner: st.builds(
            str.format,
            st.sampled_from(
                [
                    "{}{}",
                    "(?:{}|{})",
                    "(?:{})?{}",
                    "{}(?:{})+",
                    "({})*{}",
                    "(?:{}){{2}}{}",
                ]
            ),
            inner,
            inner,
        ),
        max_leaves=6,
    ),
    text=st.text("abcB ", max_size=12),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    if re.search(pattern, text):
        assert matches_query(regex_to_query(pattern), text)


def test_postings_are_intersected_per_document(spark):
    documents = [
        (-1, "ABCD"),
        (63, "abc"),
        (64, "bcd abc"),
        (65, "bcd"),
        (2**40, "xyz"),
        (None, "xyz"),
    ]
    postings_df = trigram_index.build_postings(table(spark, documents))
    candidates_df = trigram_index.search(
        postings_df, {"one": regex_to_query("abcd"), "two": regex_to_query("xyz|bcd")}
    )
    assert dict(candidates_df.collect()) == {
        -1: ["one", "two"],
        64: ["one", "two"],
        65: ["two"],
        2**40: ["two"],
    }


@pytest.mark.usefixtures("either_join_plan")
def test_scan_matches_full_scan_on_edge_case_documents(spark):
    assert all(
        reference_spans(text).startswith(kind) for kind, text in EXAMPLE_SECRETS.items()
    )
    documents = [
        *make_edge_case_documents(),
        *enumerate([*EXAMPLE_SECRETS.values(), *EDGE_CASE_TEXTS], 100),
    ]
    documents += [(None, EXAMPLE_SECRETS["access"]), (100, EXAMPLE_SECRETS["bearer"])]
    docs_df = table(spark, documents)
    expected = to_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in documents
    )
    for postings_df in (None, trigram_index.build_postings(docs_df)):
        scanned_df = secret_scan.scan(docs_df, postings=postings_df)
        assert not uses_python_worker(scanned_df)
        assert (
            to_multiset(
                scanned_df.select("doc_id", secret_scan.format_matches(col("secrets")))
            )
            == expected
        )


def test_redaction_replaces_values_and_merges_overlaps(spark):
    cases = {
        f'🙂 token = "{HEX_SECRET}"\ufeff end': '🙂 token = "[SECRET]"\ufeff end',
        f"{HEX_SECRET}\ufeff{HEX_SECRET}": "[SECRET]\ufeff[SECRET]",
        f"secret=x{HEX_SECRET}x{HEX_SECRET}x {HEX_SECRET}AKIA{'X' * 16}!": "secret=[SECRET] [SECRET]!",
        "db://user:made-up@host": "db://user:[SECRET]@host",
        "clean": "clean",
        "": "",
        None: None,
    }
    scanned_df = secret_scan.scan(table(spark, list(enumerate(cases))))
    redacted_col = secret_scan.redacted(col("text"), col("secrets"))
    assert dict(scanned_df.select("text", redacted_col).collect()) == cases


def test_job_reports_counts_and_digest_for_base_rules(spark, sample_data):
    base_rules = [
        RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
        SecretRule("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (
            doc_id,
            *(spans.count(rule.kind) for rule in base_rules),
            sha256(spans.encode()).hexdigest(),
            reference_spans(text),
        )
        for doc_id, text in read_documents(sample_data["medium"])
        for spans in [reference_spans(text, base_rules)]
    ]
    assert sum(row[1] for row in expected) > 0
    assert to_multiset(jobs.find_secrets(spark, sample_data["medium"])) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan(table(spark, [])).collect() == []
