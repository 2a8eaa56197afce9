"""Judging URLs by explicit rules and, where none fits, by boosted trees on how they are spelt.

Parsing, features and scoring are SQL functions alone. Pages are not shuffled as long as the table
of their top-level domains is counted small enough to broadcast.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from barflow.functions.columns import alias_columns
from barflow.llm import boosted_trees
from barflow.llm.expressions import text_or_empty, with_struct_fields
from barflow.llm.sampling import bounded_sample
from barflow.operators.joins import lookup_join
from barflow.sources import storage

ALLOW, BLOCK = "allow", "block"
URLS_PER_CLASS = 10_000
# Words in host names that mark gambling, adult, pill, advertising and spam sites.
ABUSE_WORDS = (
    "ads adult bet bets casino pharma pills poker porn spam viagra xxx".split()
)

# A suffix's block rate starts from the overall rate, as if from this many URLs.
_SMOOTHING_URLS = 20
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """The verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """The trees, and the statistics of the top-level domains in the URLs that they learnt from."""

    trees: boosted_trees.BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What can be told from the spelling of a URL alone."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "n_parameters": _count_matches(query, "[^&]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Labels for want of curated ones: a ``url`` is ``blocked`` if its host has a listed word."""
    host_words = split(extract_host(col("url")), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(words))).alias("blocked")
    )


def train(
    labelled: DataFrame,
    per_class: int = URLS_PER_CLASS,
    n_trees: int = 12,
    max_depth: int = 3,
) -> UrlModel:
    """Learn from rows of ``url`` and ``blocked``.

    Suffix statistics cover all of them; the trees are fitted on at most ``per_class`` distinct URLs
    of either class. Rows with a null are left out. Without any labels, everything is allowed.
    """
    examples = labelled.select("url", "blocked").dropna()
    counts = storage.materialize(
        _with_url_parts(examples)
        .groupBy("_suffix")
        .agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
    )
    n_urls, n_blocked = counts.agg(F.sum("urls"), F.sum("blocked")).first()
    block_rate = n_blocked / n_urls if n_urls else 0.0
    smoothed = (col("blocked") + _SMOOTHING_URLS * block_rate) / (
        col("urls") + _SMOOTHING_URLS
    )
    statistics = struct(
        (col("urls") / n_urls).alias("share"), smoothed.alias("block_rate")
    )
    suffixes = counts.select("_suffix", statistics.alias("_statistics"))

    sample = _with_url_parts(
        storage.materialize(bounded_sample(examples, per_class, "blocked"))
    )
    described = _with_features(sample, suffixes, block_rate).select(
        "_features.*", "blocked"
    )
    features = described.columns[:-1]
    trees = boosted_trees.fit(
        storage.materialize(described), features, "blocked", n_trees, max_depth
    )
    return UrlModel(trees, suffixes, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to rows with a ``url``.

    The longest rule that fits decides, the first listed of equally long ones. If none does,
    ``rule`` is null and the URL is blocked if the model's score is above ``threshold``.

    A URL that is null or has no ``://`` has an empty host and path, and the model judges it. Rows
    are independent, so null and repeated ids pass through, as do other columns unless a result has
    their name. No rows give no rows.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    ruling = coalesce(*fitting, lit(None).cast("array<string>"))
    learnt = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    results = ("host", "path", "rule", "block_score", "verdict")
    others = [name for name in pages.columns if name.lower() not in results]
    packed = pages.select("url", struct("*").alias("page"))
    return (
        _with_features(_with_url_parts(packed), model.suffixes, model.block_rate)
        .withColumn("block_score", model.trees.probability(col("_features")))
        .withColumns({"rule": ruling[0], "verdict": coalesce(ruling[1], learnt)})
        .select(*[col("page")[name].alias(name) for name in others], *results)
    )


def _with_url_parts(rows: DataFrame) -> DataFrame:
    url = text_or_empty("url")
    located = rows.withColumns({"host": extract_host(url), "path": extract_path(url)})
    # Host names have labels of at most 63 characters, which keeps the table of suffixes narrow.
    suffix = regexp_extract("host", r"\.([a-z][a-z0-9-]{0,62})\.?(?::[0-9]*)?$", 1)
    return located.withColumn("_suffix", suffix)


def _with_features(
    parsed: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    """Add the struct ``_features``."""
    features = {
        **lexical_features(text_or_empty("url"), col("host"), col("path")),
        "suffix_length": length("_suffix"),
        "suffix_share": coalesce("_statistics.share", lit(0.0)),
        "suffix_block_rate": coalesce("_statistics.block_rate", lit(block_rate)),
    }
    joined = lookup_join(parsed, suffixes, ["_suffix"], "left")
    record = struct(struct(*alias_columns(features)).alias("_features"))
    return with_struct_fields(joined, record).drop("_suffix", "_statistics")


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Bits per character, given how often each character occurs in the text."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    shares = transform(
        characters, lambda one: 1 - length(replace(text, one)) / length(text)
    )
    return aggregate(shares, lit(0.0), lambda bits, share: bits - share * log2(share))
