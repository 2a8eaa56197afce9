"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Texts with the same shingle count and prefix behave identically in every filter, so they are
collapsed into one *group*. Groups that share a prefix shingle are filtered by size and position,
and only the remaining pairs are expanded to their members and verified against the full texts. See
P. Bouros et al., "Spatio-textual similarity joins" (2012), and C. Xiao et al., "Efficient
similarity joins for near duplicate detection" (2008).

A million near-duplicates form half a trillion edges, but a million edges are enough to connect
them. ``components`` therefore first verifies each group against one leader per shingle, and then
checks only the candidate pairs that are not yet connected. ``links`` verifies every candidate pair.

Edge cases: a text that is null or has no words has no shingles and matches nothing. Rows are
distinguished by text, so a duplicate id gets a result for each of its rows. A row with a null id is
matched like any other but never supplies a component id. Long texts are not truncated. Other
columns are ignored, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from barflow.functions.columns import quoted, unique_column_name
from barflow.llm.components import connected_components
from barflow.llm.prefixes import with_prefixes
from barflow.llm.shingles import ShingleSets
from barflow.llm.workers import (
    BATCH_BYTES,
    Batches,
    limit_batch_bytes,
    map_batches,
    sanitize_text,
)
from barflow.operators.joins import join_aggregate, lookup_join
from barflow.sources.storage import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75

_KEY_BYTES = 16
_POSTINGS_PER_SALT = 256


class JaccardJoin:
    """Match documents whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The constructor reads the corpus and materializes prefixes and candidates in the shared folder.
    """

    def __init__(
        self, docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent must be from 1 to 100")
        self._width, self._percent = width, percent
        keyed = docs.select(
            col("doc_id").cast("long"),
            text_key().alias("text_key"),
            sanitize_text().alias("text"),
        )
        self._rows = materialize(with_prefixes(keyed, width, percent))
        grouped = self._rows.filter(size("prefix") > 0).withColumn(
            "group", xxhash64("n_shingles", "prefix")
        )
        self._postings = materialize(_shared_prefix_postings(grouped))
        self._members = materialize(_candidate_texts(keyed, grouped, self._postings))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component, including its own.
        """
        seed_roots = connected_components(
            self._verify(self._leader_pairs()).select("left", "right")
        )
        seed_labels = self._labelled(seed_roots)
        extra_edges = self._verify(self._open_pairs(seed_labels)).select(
            "left", "right"
        )
        labels = self._labelled(connected_components(seed_roots.union(extra_edges)))

        texts = self._distinct_texts()
        labelled_texts = texts.join(labels.select("text_key", "label"), "text_key")
        min_ids = labelled_texts.groupBy("label").agg(
            F.min("first_id").alias("least_id")
        )
        id_map = join_aggregate(labels, min_ids, "label").select("text_key", "least_id")
        component_id = coalesce("least_id", "first_id", "doc_id").alias("component_id")
        rows = join_aggregate(
            self._rows, texts.join(id_map, "text_key", "left"), "text_key", "left"
        )
        return rows.select("doc_id", "text_key", "n_shingles", component_id)

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``left_id``, ``right_id``, ``overlap``, ``union``.

        Each text is identified by the minimum id of its rows; see ``copies``. The output size is
        quadratic in the number of mutually similar texts.
        """
        id_map = self._members.join(self._distinct_texts(), "text_key").select(
            "node", "first_id"
        )
        edges = self._verify(
            self._open_pairs(self._members.withColumn("label", col("node")))
        )
        edges = edges.join(id_map.toDF("left", "one"), "left")
        with_ids = edges.join(id_map.toDF("right", "two"), "right")
        ids = sort_array(array("one", "two"))
        return with_ids.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "union"
        )

    def copies(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``representative_id`` used for its text in ``links``."""
        joined = join_aggregate(self._rows, self._distinct_texts(), "text_key", "left")
        return joined.select(
            "doc_id", coalesce("first_id", "doc_id").alias("representative_id")
        )

    def _distinct_texts(self) -> DataFrame:
        with_shingles = self._rows.filter(col("n_shingles") > 0)
        return with_shingles.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))

    def _labelled(self, roots: DataFrame) -> DataFrame:
        members = self._members.drop("text").join(roots, "node", "left")
        return materialize(members.withColumn("label", coalesce("root", "node")))

    def _reach(self, posting: Column) -> Column:
        """Return the largest set size a posting can match, assuming no earlier shingle is shared."""
        return posting["rest"] * (100 + self._percent) / self._percent - posting["size"]

    def _may_link(self, left: Column, right: Column) -> Column:
        return (right["size"] <= self._reach(left)) & (
            left["size"] <= self._reach(right)
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each text with its group's head node, and each group with its shingles' leaders."""
        heads = self._members.groupBy("group").agg(F.min("node").alias("head"))
        intra_group = join_aggregate(self._members, heads, "group").select(
            "head", "node"
        )
        is_candidate = self._may_link(col("own"), col("leading"))
        followers = (
            self._postings.filter(is_candidate & (col("group") != col("leader")))
            .select("group", "leader")
            .distinct()
            .join(heads.toDF("group", "node"), "group")
        )
        inter_group = join_aggregate(followers, heads.toDF("leader", "head"), "leader")
        pairs = intra_group.union(inter_group.select("head", "node")).toDF(
            "left", "right"
        )
        return pairs.filter(col("left") != col("right"))

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs of texts with different ``label`` values.

        For each shingle, postings with the most frequent label are joined only to postings with
        other labels, never to each other. In any matching pair, the smaller text passes the
        positional filter against itself, so postings that fail this check are likewise not joined
        to each other. Postings that cannot match any other are pruned. Long posting lists are
        salted to limit skew.
        """
        group_labels = members.select("group", "label").distinct()
        postings = self._postings.select("shingle", "group", "own").join(
            group_labels, "group"
        )
        postings = postings.withColumn("early", self._may_link(col("own"), col("own")))
        shingle_stats = (
            postings.groupBy("shingle", "label")
            .agg(
                count("*").alias("n"),
                F.min("own.size").alias("size"),
                F.max(self._reach(col("own"))).alias("reach"),
            )
            .groupBy("shingle")
            .agg(
                F.max(struct("n", "label"))["label"].alias("commonest"),
                ceil(F.sum("n") / _POSTINGS_PER_SALT).alias("salts"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("widest_reach"),
                count("*").alias("n_labels"),
            )
            .filter(col("n_labels") > 1)
        )
        can_match = (self._reach(col("own")) >= col("least_size")) & (
            col("own.size") <= col("widest_reach")
        )
        postings = materialize(
            join_aggregate(postings, shingle_stats, "shingle").filter(can_match)
        )

        is_early = col("early")
        is_minority = col("label") != col("commonest")
        posting = struct(struct("group", "label").alias("cell"), "own")
        probe_side = postings.filter(is_minority).select(
            "shingle",
            is_early.alias("meets_all"),
            explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
            posting.alias("one"),
        )
        join_flags = when(is_early & ~is_minority, lit([True, False])).otherwise(
            lit([True])
        )
        index_side = postings.select(
            "shingle",
            explode(join_flags).alias("meets_all"),
            pmod(xxhash64("group", "label"), col("salts")).alias("salt"),
            posting.alias("other"),
        )
        group_label_pairs = (
            probe_side.join(index_side, ["shingle", "meets_all", "salt"])
            .filter(col("one.cell.label") != col("other.cell.label"))
            .filter(self._may_link(col("one.own"), col("other.own")))
            .select(least("one.cell", "other.cell"), greatest("one.cell", "other.cell"))
            .toDF("one", "other")
            .distinct()
        )
        nodes = members.select(struct("group", "label"), "node")
        expanded = group_label_pairs.join(nodes.toDF("one", "left"), "one")
        return expanded.join(nodes.toDF("other", "right"), "other").select(
            "left", "right"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs that meet the threshold, with their ``overlap`` and ``union`` sizes."""
        width = self._width
        texts = self._members.select("node", "text")
        with_texts = (
            pairs.join(texts.toDF("right", "right_text"), "right")
            .join(texts.toDF("left", "left_text"), "left")
            .select("left", "right", "left_text", "right_text")
        )
        compared = map_batches(
            with_texts,
            lambda batches: _compare_candidate_pairs(batches, width),
            "left long, right long, overlap long, union long",
        )
        return compared.filter(100 * col("overlap") >= self._percent * col("union"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Deduplicate each component to the row with its minimum id. Rows with a null id are dropped.

    Only the keys of duplicates are joined to the documents, so usually no text is shuffled.
    """
    keys = ["doc_id", unique_column_name(docs, "_text_key")]
    components = (
        JaccardJoin(docs, width, percent)
        .components()
        .withColumnRenamed("text_key", keys[1])
    )
    # Materialize first: aggregating directly after the join would send all copies of a text to one task.
    duplicates = (
        materialize(components)
        .groupBy(
            *keys, (col("doc_id") == col("component_id")).alias("_repeated_keeper")
        )
        .count()
        .filter(~col("_repeated_keeper") | (col("count") > 1))
    )
    duplicates = materialize(duplicates.drop("count"))
    rows = docs.filter(col("doc_id").isNotNull()).withColumn(keys[1], text_key())
    unique = lookup_join(rows, duplicates.select(*keys), keys, "left_anti")
    repeated = lookup_join(
        rows, duplicates.filter("_repeated_keeper").select(*keys), keys, "left_semi"
    )
    return unique.unionByName(repeated.dropDuplicates(keys)).select(
        *map(quoted, docs.columns)
    )


def text_key() -> Column:
    """Return a 128-bit digest of the full text, for use as a join key."""
    return substring(unhex(sha2(sanitize_text(), 256)), 1, _KEY_BYTES)


def _shared_prefix_postings(grouped: DataFrame) -> DataFrame:
    """Return one row per group and prefix shingle, for shingles in the prefixes of multiple texts.

    ``own`` holds the group's set ``size`` and ``rest``, the number of shingles from this one onward.
    ``leader`` is the group in which the shingle appears earliest. That group has the fewest rarer
    shingles, so it is closest to the centre of a near-duplicate cluster.
    """
    groups = grouped.groupBy("group", "n_shingles", "n_private", "prefix").agg(
        count_distinct("text_key").alias("n_texts")
    )
    position = col("n_private") + col("pos")
    postings = groups.select("*", posexplode("prefix")).select(
        col("col").alias("shingle"),
        "group",
        "n_texts",
        col("n_shingles").alias("size"),
        (col("n_shingles") - position).alias("rest"),
        (shiftleft(position, 32) + pmod("group", lit(1 << 32))).alias("turn"),
    )
    leader_sizes = struct(
        *[min_by(name, "turn").alias(name) for name in ("size", "rest")]
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(
            min_by("group", "turn").alias("leader"),
            leader_sizes.alias("leading"),
            F.sum("n_texts").alias("n_holders"),
        )
        .filter(col("n_holders") > 1)
    )
    group_sizes = struct("size", "rest").alias("own")
    with_leaders = join_aggregate(postings, leaders, "shingle")
    return with_leaders.select("shingle", "group", group_sizes, "leader", "leading")


def _candidate_texts(
    keyed: DataFrame, grouped: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the distinct texts of groups that have postings, with ``group`` and a ``node`` id."""
    members = grouped.select("text_key", "group").distinct()
    candidates = materialize(
        join_aggregate(members, postings.select("group").distinct(), "group")
    )
    texts = (
        lookup_join(keyed, candidates, ["text_key"])
        .select("text_key", "group", "text")
        .distinct()
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _compare_candidate_pairs(batches: Batches, width: int) -> Batches:
    for pairs in limit_batch_bytes(batches, BATCH_BYTES // 2):
        texts = pa.concat_arrays(
            [pairs["left_text"], pairs["right_text"]]
        ).dictionary_encode()
        shingle_sets = ShingleSets.of(texts.dictionary, width)
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        overlap = np.fromiter(
            map(shingle_sets.overlap, *pair_indices), np.int64, len(pairs)
        )
        union = np.diff(shingle_sets.bounds)[pair_indices].sum(axis=0) - overlap
        columns = [pairs["left"], pairs["right"], overlap, union]
        yield pa.record_batch(columns, names=["left", "right", "overlap", "union"])
