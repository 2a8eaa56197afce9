"""Detect and redact credentials with a trigram index, using only built-in SQL functions.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting their posting lists
leaves the few candidate documents that the regex has to run on. A rule with no required trigrams
runs on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from barflow.functions.columns import unique_column_name
from barflow.llm import trigram_index
from barflow.llm.expressions import (
    bind_once,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from barflow.llm.trigram_query import MATCH_ALL, regex_to_query
from barflow.operators.joins import lookup_join
from barflow.sources import storage

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost, non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. Capture group ``group`` holds the secret and must
    end where the match ends. Matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/=-]{24,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)

_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string,secret_start:int>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def scan(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: all matches in the full ``text``, sorted by start offset, then rule order.

    Each match has a ``kind`` and the code point offsets ``start``, ``secret_start`` and ``end``
    (exclusive). ``postings`` is a prebuilt index of ``docs``; if omitted, one is built for ``rules``.

    Null text is treated as empty and has no secrets. Rows with a null id cannot be indexed, so all
    rules run on them. Rows with duplicate ids are each scanned. Runtime is ``O(n log n)`` in the
    matches per text. Other columns pass through, and empty input returns an empty DataFrame.
    """
    queries = {
        str(rule_id): regex_to_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    df = docs
    candidate_rules_col = unique_column_name(docs, "_candidate_for")
    if indexed_queries:
        if postings is None:
            query_trigrams = set().union(
                *(query.trigrams for query in indexed_queries.values())
            )
            postings = trigram_index.build_postings(docs, query_trigrams)
        candidates = trigram_index.search(postings, indexed_queries).toDF(
            "doc_id", candidate_rules_col
        )
        df = lookup_join(df, storage.materialize(candidates), ["doc_id"], "left")

    def match_candidates(rule_id: int, rule: SecretRule) -> Column:
        spans = _find_rule_matches(text_or_empty(), rule_id, rule)
        if str(rule_id) not in indexed_queries:
            return spans
        is_candidate = (
            array_contains(candidate_rules_col, str(rule_id)) | col("doc_id").isNull()
        )
        return when(is_candidate, spans)

    spans_by_rule = array(
        array().cast(_SPANS_SCHEMA),
        *[match_candidates(*entry) for entry in enumerate(rules)]
    )
    secrets = sort_array(flatten(array_compact(spans_by_rule)))
    return with_struct_fields(df, struct(secrets.alias("secrets"))).drop(
        candidate_rules_col
    )


def redacted(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping or adjacent spans."""
    sorted_spans = sort_array(
        transform(
            secrets,
            lambda s: struct(s["secret_start"].alias("start"), s["end"].alias("end")),
        )
    )

    def redact(context: Column) -> Column:
        def segment_before(start: Column, index: Column) -> Column:
            prev_end = coalesce(get(context["covered"], index - 1), lit(0))
            segment_bytes = substring(
                context["wide"], prev_end * 4 + 1, (start - prev_end) * 4
            )
            is_first_or_last = (index == 0) | (index == F.size(secrets))
            segment = decode(concat(lit(_BYTE_ORDER_MARK), segment_bytes), "UTF-32")
            return when(is_first_or_last | (start > prev_end), segment)

        return array_join(transform(context["starts"], segment_before), placeholder)

    # UTF-32 allows constant-time offset lookups; UTF-8 would rescan from the start for each segment.
    redaction_context = struct(
        encode(text, "UTF-32").alias("wide"),
        array_append(sorted_spans["start"], length(text)).alias("starts"),
        prefix_scan(sorted_spans["end"], greatest).alias("covered"),
    )
    return when(F.size(secrets) > 0, bind_once(redaction_context, redact)).otherwise(
        text
    )


def format_matches(secrets: Column) -> Column:
    """Format the matches as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _find_rule_matches(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's matches, or null. Offsets are cumulative sums of match and gap lengths."""

    def string_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def to_span(match: Column) -> Column:
        end = match["end"]
        return struct(
            end - match["size"],
            lit(rule_id),
            end,
            lit(rule.kind),
            end - match["secret"],
        )

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            string_lengths(split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_scan(
            zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size),
            operator.add,
        )
        secret_lengths = string_lengths(
            regexp_extract_all(text, lit(rule.pattern), rule.group)
        )
        matches = arrays_zip(
            ends, match_lengths, secret_lengths if rule.group else match_lengths
        ).cast("array<struct<end:int,size:int,secret:int>>")
        valid_matches = F.filter(
            matches, lambda match: match["secret"] >= rule.min_length
        )
        return when(
            F.size(match_lengths) > 0,
            transform(valid_matches, to_span).cast(_SPANS_SCHEMA),
        )

    return bind_once(
        string_lengths(regexp_extract_all(text, lit(rule.pattern), 0)), build_spans
    )
