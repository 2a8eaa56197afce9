"""The grouped prefix join returns the same edges and components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from barflow.llm import jobs
from barflow.llm.components import connected_components
from barflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    read_documents,
    table,
)


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(shingle_sets, percent=75):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (union := len(left) + len(right) - overlap):
                yield i, j, overlap, union


def reference_components(documents, width=5, percent=75):
    shingle_sets = [get_shingles(text, width) for _, text in documents]
    components = [{index} for index in range(len(shingle_sets))]
    for i, j, *_ in reference_similar_pairs(shingle_sets, percent):
        for index in (merged := components[i] | components[j]):
            components[index] = merged
    return to_multiset(
        (
            doc_id,
            len(shingles),
            min({documents[n][0] for n in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(documents, shingle_sets, components)
    )


def generate_near_duplicates(seed, size=260):
    """Generate documents by repeated small edits, so many pairs are near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + i, rng.randint(3, 70), "a b c").split() for i in range(8)
    ]
    while len(texts) < size:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            inserted = generate_text(rng.randint(0, 30), rng.randint(0, 2))
            words[pos : pos + rng.randint(0, 2)] = inserted.split()
        texts.append(words)
    return list(zip(rng.sample(range(10_000), size), map(" ".join, texts)))


def collect_components(join):
    return to_multiset(join.components().drop("text_key"))


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    def make_word_range(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    documents = [
        (5, make_word_range(0, 11)),
        (4, make_word_range(1, 12)),
        (3, make_word_range(2, 13)),
        (2, make_word_range(4, 15)),
    ]
    documents += [
        (7, "Two\tWORDS "),
        (8, "two words"),
        (9, "two"),
        (10, "É"),
        (11, "é"),
        (12, ""),
        (13, ""),
    ]
    expected = [
        (5, 7, 3),
        (4, 7, 3),
        (3, 7, 3),
        (2, 7, 2),
        (7, 1, 7),
        (8, 1, 7),
        (9, 1, 9),
    ]
    expected += [(10, 1, 10), (11, 1, 11), (12, 0, 12), (13, 0, 13)]
    assert collect_components(JaccardJoin(table(spark, documents))) == to_multiset(
        expected
    )


def test_edge_case_documents_match_reference(spark):
    documents = make_edge_case_documents()
    documents += [(90, "NO  ID"), (None, "alone"), (91, documents[11][1] + " more")]
    assert collect_components(
        JaccardJoin(table(spark, documents))
    ) == reference_components(documents)


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 5, 75), (2, 2, 90), (3, 3, 60)]
)
def test_generated_near_duplicates_match_reference(spark, seed, width, percent):
    documents = generate_near_duplicates(seed)
    join = JaccardJoin(table(spark, documents, partitions=5), width, percent)
    assert collect_components(join) == reference_components(documents, width, percent)

    min_id_by_text = {text: doc_id for doc_id, text in sorted(documents, reverse=True)}
    ids = list(min_id_by_text.values())
    shingle_sets = [get_shingles(text, width) for text in min_id_by_text]
    expected_edges = [
        (*sorted([ids[a], ids[b]]), *sizes)
        for a, b, *sizes in reference_similar_pairs(shingle_sets, percent)
    ]
    assert to_multiset(join.links()) == to_multiset(expected_edges)
    assert to_multiset(join.copies()) == to_multiset(
        (doc_id, min_id_by_text[text] if text else doc_id) for doc_id, text in documents
    )


def test_candidate_pair_count_is_linear_for_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    base_words = generate_text(1, 200).split()
    boilerplate = generate_text(2, 80)
    near_duplicates = [
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    templated = [f"{boilerplate} {generate_text(n, 18)}" for n in range(10, 1510)]
    pair_counts = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verify(join, pairs),
    )
    components_df = JaccardJoin(
        table(spark, list(enumerate([*near_duplicates, *templated])))
    ).components()
    assert to_multiset(components_df.select("doc_id", "component_id")) == to_multiset(
        (n, n * (n >= 1500)) for n in range(3000)
    )
    assert sum(pair_counts) < 10 * 3000


def test_long_chains_and_hubs_are_connected_across_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5000, leaf) for leaf in range(4000, 4100)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), at_once=16
    )
    expected = dict.fromkeys(set(nodes) - {min(nodes)}, min(nodes))
    assert to_multiset(components_df) == to_multiset(
        (expected | dict.fromkeys([*range(4001, 4100), 5000], 4000)).items()
    )


@pytest.mark.usefixtures("either_join_plan")
def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 50)
    documents = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, None),
        (None, "no id"),
    ]
    docs_df = table(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, text), (4, None), (5, None)]
    )


def test_job_matches_reference_on_sample_data(spark, sample_data):
    expected = reference_components(read_documents(sample_data["medium"]))
    assert (
        to_multiset(jobs.group_near_duplicates(spark, sample_data["medium"]))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(table(spark, [])).components().collect() == []
