"""Prefix filtering: select each document's rarest shingles by corpus-wide frequency.

Two sets with Jaccard similarity ``t`` share a shingle among the first ``n - ceil(t * n) + 1`` of
each, under any fixed ordering. With the rarest first, most prefixes contain only shingles that
occur in no other document, so those documents are pruned from the join immediately.

Counting shingles is the most expensive step, so it shuffles six bytes per shingle instead of a row:

1. Each batch of documents pre-aggregates its shingles as *tokens*: a bucket id plus 32 more hash
   bits. It sends each bucket one packed request row with all its tokens for that bucket. A passage
   that occurs in millions of documents is therefore sent only once per batch.
2. Each bucket sums the counts and responds only for tokens that occur more than once.
3. The responses are grouped with the batch's document list (``roster``), which passes through the
   same shuffles, to build the prefixes.

The number of buckets grows with the corpus. Above ``MAX_FAN_OUT`` buckets, packed rows would be
nearly empty, and a common passage would skew its bucket with a row from each of millions of
batches. Buckets are then grouped into regions, and requests go through *relays*: intermediate
aggregators that each merge the requests from a subset of batches to one region. This limits the
fan-in and fan-out of any batch, relay or bucket to a few times the square root of their number,
which is in the thousands at 100 TB.

Token hash collisions only overestimate shingle frequencies, which cannot cause false negatives.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from barflow.llm import buffers
from barflow.llm.shingles import ShingleSets
from barflow.llm.workers import Batches, limit_batch_bytes, map_batches
from barflow.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 16 << 20
MAX_FAN_OUT = 8192

_TOKEN_BITS = 56
_MAX_BUCKETS = 1 << (_TOKEN_BITS - 32)
_MAX_BATCH_ROWS = np.iinfo(np.int16).max
_DOCUMENT = pa.struct(
    {"doc_id": pa.int64(), "text_key": pa.binary(), "n_shingles": pa.int64()}
)
# In requests and responses, `holders` is the index of the only batch row containing each token, or
# the negated row count if there are several. The roster message lists all rows for those tokens.
_MESSAGE = pa.schema(
    {
        "bucket": pa.int64(),
        "batch": pa.int64(),
        "tokens": pa.binary(),
        "holders": pa.binary(),
        "roster": pa.list_(_DOCUMENT),
    }
)
_PREFIXED = pa.schema(
    [*_DOCUMENT, ("n_private", pa.int64()), ("prefix", pa.list_(pa.int64()))]
)


def with_prefixes(keyed_docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the shingle prefix of each row's ``text``.

    Of a row's ``n_shingles``, the first ``n_private`` occur in no other text. ``prefix`` holds the
    rest of the prefix as ascending ranks. Among rows with identical text, at least one has it set.
    """
    (n_bytes,) = keyed_docs.agg(F.sum(octet_length("text"))).first()
    target_buckets = max(
        (n_bytes or 0) // TEXT_BYTES_PER_BUCKET,
        4 * get_shuffle_partitions(keyed_docs.sparkSession),
    )
    n_buckets = min(target_buckets, _MAX_BUCKETS)
    buckets_per_region = 1 if n_buckets <= MAX_FAN_OUT else math.isqrt(n_buckets)

    def emit_requests(batches: Batches) -> Batches:
        batch_ids = count(TaskContext.get().partitionId() << 32)
        for batch in limit_batch_bytes(batches):
            for start in range(0, len(batch), _MAX_BATCH_ROWS):
                rows = batch.slice(start, _MAX_BATCH_ROWS)
                yield from _build_requests(
                    rows, next(batch_ids), width, n_buckets, buckets_per_region
                )

    # Sort so that a task retried after an executor failure builds the same batches.
    sorted_df = keyed_docs.select("doc_id", "text_key", "text").sortWithinPartitions(
        "text_key", "doc_id"
    )
    requests = map_batches(sorted_df, emit_requests, from_arrow_schema(_MESSAGE))
    responses = (
        _ask_buckets(requests)
        if buckets_per_region == 1
        else _resolve_via_relays(requests, buckets_per_region)
    )
    return responses.groupBy("batch").applyInArrow(
        lambda messages: _build_prefixes(messages, percent),
        from_arrow_schema(_PREFIXED),
    )


def _ask_buckets(questions: DataFrame) -> DataFrame:
    return questions.groupBy("bucket").applyInArrow(
        _rank_shared_tokens, questions.schema
    )


def _resolve_via_relays(questions: DataFrame, buckets_per_region: int) -> DataFrame:
    """Resolve requests whose ``bucket`` is a region id. A region has as many relays as buckets.

    Buckets treat a relay like any other batch. Its requests are shuffled once and read twice.
    """
    region = col("bucket")
    relay = region * buckets_per_region + pmod(
        xxhash64("batch"), lit(buckets_per_region)
    )
    routed = questions.withColumn("relay", when(region < 0, region).otherwise(relay))
    merged = routed.groupBy("relay").applyInArrow(_merge_requests, questions.schema)
    cogrouped = routed.groupBy("relay").cogroup(_ask_buckets(merged).groupBy("batch"))
    return cogrouped.applyInArrow(_forward_responses, questions.schema)


def _build_requests(
    rows: pa.RecordBatch,
    batch_id: int,
    width: int,
    n_buckets: int,
    buckets_per_region: int,
) -> Iterator[pa.RecordBatch]:
    text_runs = buffers.run_offsets(
        rows["text_key"].dictionary_encode().indices.to_numpy()
    )
    shingle_sets = ShingleSets.of(rows["text"].take(text_runs[:-1]), width)
    tokens = (shingle_sets.hashes() % np.uint64(n_buckets << 32)).astype(np.int64)[
        shingle_sets.members
    ]
    order = np.argsort(tokens)
    tokens = tokens[order]
    holders = text_runs.astype(np.int16)[
        buffers.offsets_to_segment_ids(shingle_sets.bounds)[order]
    ]

    token_runs = buffers.run_offsets(tokens)
    distinct_tokens = tokens[token_runs[:-1]]
    counts = np.diff(token_runs)
    encoded_holders = np.where(
        counts == 1, holders[token_runs[:-1]], -np.minimum(counts, _MAX_BATCH_ROWS)
    )
    yield _route_requests(
        distinct_tokens, encoded_holders, batch_id, buckets_per_region
    )

    n_shingles = np.repeat(np.diff(shingle_sets.bounds), np.diff(text_runs))
    documents = pa.StructArray.from_arrays(
        [rows["doc_id"], rows["text_key"], n_shingles], _DOCUMENT.names
    )
    roster = pa.ListArray.from_arrays([0, len(rows)], documents)
    is_repeated = np.repeat(counts > 1, counts)
    packed = [[tokens[is_repeated].tobytes()], [holders[is_repeated].tobytes()]]
    yield pa.record_batch([[-1 - batch_id], [batch_id], *packed, roster], _MESSAGE)


def _route_requests(
    tokens: np.ndarray, holders: np.ndarray, sender_id: int, buckets_per_region: int = 1
) -> pa.RecordBatch:
    """Pack sorted tokens into one request per region. A single bucket needs only the low 32 bits."""
    token_regions = (tokens >> 32) // buckets_per_region
    offsets = buffers.run_offsets(token_regions)
    regions = token_regions[offsets[:-1]]
    packed = [
        buffers.split(
            tokens.astype(np.uint32) if buckets_per_region == 1 else tokens, offsets
        ),
        buffers.split(holders.astype(np.int16), offsets),
    ]
    null_roster = pa.nulls(len(regions), pa.list_(_DOCUMENT))
    return pa.record_batch(
        [regions, np.full_like(regions, sender_id), *packed, null_roster], _MESSAGE
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Merge a relay's incoming requests so that each token appears once, with its partial count."""
    relay = questions["relay"][0].as_py()
    if relay < 0:
        return _MESSAGE.empty_table()
    tokens, holders, _ = _unpack_messages(questions, np.int64)
    distinct_tokens, codes = np.unique(tokens, return_inverse=True)
    counts = np.bincount(codes, np.maximum(-holders, 1))
    return pa.table(
        _route_requests(distinct_tokens, -np.minimum(counts, _MAX_BATCH_ROWS), relay)
    )


def _rank_shared_tokens(messages: pa.Table) -> pa.Table:
    """Rank a bucket's repeated tokens by frequency class, then by token value."""
    bucket = messages["bucket"][0].as_py()
    if bucket < 0:
        return messages
    tokens, holders, offsets = _unpack_messages(messages, np.uint32)
    _, codes = np.unique(tokens, return_inverse=True)
    frequency = np.bincount(codes, np.maximum(-holders, 1))[codes]
    shared_idx = np.flatnonzero(frequency > 1)
    # Power-of-two classes order shingles well enough and give near-duplicates identical prefixes.
    frequency_classes = np.log2(frequency[shared_idx]).astype(np.int64)
    ranks = frequency_classes << _TOKEN_BITS | bucket << 32 | tokens[shared_idx]
    return _build_responses(
        messages, ranks, holders[shared_idx], np.searchsorted(shared_idx, offsets)
    )


def _forward_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Forward the ranks that a relay received to the batches that requested them."""
    if questions["relay"][0].as_py() < 0:
        return questions.select(_MESSAGE.names)
    if not len(answers):
        return _MESSAGE.empty_table()
    tokens, holders, offsets = _unpack_messages(questions, np.int64)
    ranks, _, _ = _unpack_messages(answers.sort_by("bucket"), np.int64)
    ranked_tokens = ranks % (1 << _TOKEN_BITS)
    positions = np.searchsorted(ranked_tokens[:-1], tokens)
    shared_idx = np.flatnonzero(ranked_tokens[positions] == tokens)
    shared_ranks = ranks[positions[shared_idx]]
    return _build_responses(
        questions,
        shared_ranks,
        holders[shared_idx],
        np.searchsorted(shared_idx, offsets),
    )


def _build_responses(
    questions: pa.Table, ranks: np.ndarray, holders: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one response for each request whose slice of ``ranks`` is non-empty."""
    packed = [buffers.split(ranks, offsets), buffers.split(holders, offsets)]
    columns = [questions["bucket"], questions["batch"], *packed, questions["roster"]]
    return pa.table(columns, schema=_MESSAGE).filter(np.diff(offsets) > 0)


def _build_prefixes(messages: pa.Table, percent: int) -> pa.Table:
    is_roster = pc.less(messages["bucket"], 0)
    roster = messages.filter(is_roster)
    responses = messages.filter(pc.invert(is_roster))
    documents = roster["roster"][0].values
    ranks, holders, _ = _unpack_messages(responses.sort_by("bucket"), np.int64)
    repeated_tokens, repeated_holders, _ = _unpack_messages(roster, np.int64)

    is_single_row = holders >= 0
    multi_row_ranks = ranks[~is_single_row]
    repeated_ranks = multi_row_ranks[
        np.searchsorted(multi_row_ranks % (1 << _TOKEN_BITS), repeated_tokens)
    ]
    ranks = np.append(ranks[is_single_row], repeated_ranks)
    holders = np.append(holders[is_single_row], repeated_holders)
    order = np.lexsort((ranks, holders))
    ranks, holders = ranks[order], holders[order]

    n_shingles = documents.field("n_shingles").to_numpy()
    n_shared = np.bincount(holders, minlength=len(documents))
    min_overlap = -(-percent * n_shingles // 100)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    positions = np.arange(len(ranks)) - buffers.sizes_to_offsets(n_shared)[holders]
    prefix = pa.ListArray.from_arrays(
        buffers.sizes_to_offsets(prefix_lengths),
        ranks[positions < prefix_lengths[holders]],
    )
    return pa.table(
        [*documents.flatten(), n_shingles - n_shared, prefix], schema=_PREFIXED
    )


def _unpack_messages(
    messages: pa.Table, token_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated ``tokens`` and ``holders`` of all messages, with message offsets."""
    tokens, _ = buffers.flatten(messages["tokens"].combine_chunks())
    holders, byte_offsets = buffers.flatten(messages["holders"].combine_chunks())
    return tokens.view(token_dtype), holders.view(np.int16), byte_offsets // 2
