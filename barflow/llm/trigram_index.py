"""An inverted index from trigrams to documents, in SQL functions alone.

A posting list is stored in blocks of 64 consecutive ids, as one bit mask per block. So the
commonest trigram is spread over the cluster like any other, and a Boolean query is evaluated with
one bitwise operation per block and trigram.
"""

import operator
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
)

from barflow.llm.trigram_query import Query

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def build_postings(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Rows of ``trigram``, ``block`` and ``members``, for the documents that have an id.

    Without ``only``, every trigram of printable ASCII is indexed, which is worth storing if later
    patterns are to be searched. For a single search, name the trigrams that it asks about.
    """
    pattern = "[ -~]{3}" if only is None else _build_trie_regex(sorted(only))
    found = regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1)
    doc_id = col("doc_id").cast("long")
    member = call_function("shiftleft", lit(1).cast("long"), pmod(doc_id, _BLOCK_SIZE))
    return (
        docs.filter(doc_id.isNotNull())
        .select("doc_id", explode(array_distinct(found)).alias("trigram"))
        .groupBy(
            lower("trigram").alias("trigram"),
            shiftright(doc_id, _BLOCK_BITS).alias("block"),
        )
        .agg(bit_or(member).alias("members"))
    )


def search(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Each ``doc_id`` that satisfies some query, with the names of those queries in ``matched``.

    Every query must name a trigram.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    lists = map_from_entries(collect_list(struct("trigram", "members")))
    asked_for = postings.filter(col("trigram").isin(trigrams))
    blocks = asked_for.groupBy("block").agg(lists.alias("lists"))
    answers = [
        struct(lit(name).alias("name"), _members(query).alias("members"))
        for name, query in queries.items()
    ]
    hits = F.filter(array(*answers), lambda answer: answer["members"] != 0)
    slot = col("slot")
    matched = F.filter("hits", lambda hit: bit_get(hit["members"], slot) == 1)["name"]
    return (
        blocks.select("block", hits.alias("hits"))
        .withColumn("slot", explode(sequence(lit(0), lit(_BLOCK_SIZE - 1))))
        .select(
            (col("block") * _BLOCK_SIZE + slot).alias("doc_id"),
            matched.alias("matched"),
        )
        .filter(size("matched") > 0)
    )


def _members(query: Query | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("lists")[query], lit(0))
    masks = map(_members, sorted(query.parts, key=str))
    if query.needs_all:
        return reduce(lambda left, right: left.bitwiseAND(right), masks)
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _build_trie_regex(strings: list[str]) -> str:
    """A pattern for sorted strings of one length, in which they share their common beginnings."""
    if strings == [""]:
        return ""
    options = [
        f"\\x{ord(first):02x}{_build_trie_regex([string[1:] for string in group])}"
        for first, group in groupby(strings, operator.itemgetter(0))
    ]
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options) or '(?!)'})"
