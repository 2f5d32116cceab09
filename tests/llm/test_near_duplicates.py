"""Test the Chosen Path similarity join and its clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest

from paddock.llm import clusters, near_duplicates, queries
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    apply_random_edits,
    ascii_lowercase,
    find_component_roots,
    generate_random_text,
    split_words,
)


def groups(texts, length):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lowercase(text))
        shingles[doc_id] = {
            tuple(words[i : i + length])
            for i in range(max(bool(words), len(words) - length + 1))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = find_component_roots(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def run_near_duplicates(docs, length):
    return collect_by_id(
        near_duplicates.near_duplicates(docs, shingle_words=length),
        "n_shingles",
        "component_id",
        "kept",
    )


def frame(spark, texts):
    return spark.createDataFrame(
        [(*row, None) for row in texts.items()], DOCUMENT_SCHEMA
    ).coalesce(2)


@pytest.mark.parametrize("length", [2, 5])
def test_edge_case_documents(odd_docs, odd_texts, length):
    assert run_near_duplicates(odd_docs, length) == groups(odd_texts, length)


def test_threshold_is_inclusive(spark):
    texts = {1: "a b c d", 2: "a b c d e", 3: "p q r", 4: "p q r s"}
    assert {
        doc_id: row[1]
        for doc_id, row in run_near_duplicates(frame(spark, texts), 1).items()
    } == {1: 1, 2: 1, 3: 3, 4: 4}


def test_dense_cluster_includes_documents_matching_only_one_member(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", 24)
    monkeypatch.setattr(near_duplicates, "TASK_NODE_SIZE", 36)
    calls = []

    def spy_cluster_roots(edges):
        calls.append(edges)
        return clusters.cluster_roots(edges)

    monkeypatch.setattr(near_duplicates, "cluster_roots", spy_cluster_roots)
    rng = random.Random(3)
    original = generate_random_text(rng, 200)
    core_texts = [apply_random_edits(rng, original, 2) for _ in range(150)]
    border_texts = [
        apply_random_edits(rng, rng.choice(core_texts), rng.randrange(9, 15))
        for _ in range(70)
    ]
    texts = (
        core_texts + border_texts + [generate_random_text(rng, 200) for _ in range(50)]
    )
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    assert run_near_duplicates(frame(spark, texts), 2) == groups(texts, 2)
    assert (
        len(calls) == 2
    ), "the tiles alone found every link, so the crowd's outsiders were not put to the test"


def test_finds_isolated_pairs_at_threshold_among_texts_sharing_a_passage(spark):
    # Jaccard similarity is 80/100 within a pair, 79/101 across pairs and 79/113 between unpaired documents.
    passage = [f"p{i}" for i in range(79)]
    n_paired = 200
    texts, expected = {}, {}
    for doc_id in range(20_000):
        unique_words = [f"d{doc_id}w{i}" for i in range(17)]
        texts[doc_id] = " ".join(
            passage
            + (
                [f"pair{doc_id // 2}", *unique_words[:10]]
                if doc_id < n_paired
                else unique_words
            )
        )
        expected[doc_id] = doc_id - doc_id % 2 if doc_id < n_paired else doc_id
    actual = run_near_duplicates(frame(spark, texts), 1)
    assert sum(actual[doc_id][1] != root for doc_id, root in expected.items()) == 0


@pytest.mark.parametrize("task_node_size", [12, 1000])
def test_variable_length_texts_in_unsplittable_tree_nodes(
    spark, monkeypatch, no_broadcasts, task_node_size
):
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", 16)
    monkeypatch.setattr(near_duplicates, "TASK_NODE_SIZE", task_node_size)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    other_words = [f"w{i}" for i in range(400)]
    texts = {
        doc_id: " ".join(
            rng.sample(passage, rng.randint(55, 60))
            + rng.sample(other_words, rng.randint(7, 13))
        )
        for doc_id in range(400)
    }
    assert run_near_duplicates(frame(spark, texts), 1) == groups(texts, 1)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert near_duplicates.choose_tree_count(1.0, 0.999) == 1
    assert near_duplicates.choose_tree_count(
        0.8, 0.9
    ) < near_duplicates.choose_tree_count(0.8, 0.999)
    assert near_duplicates.choose_tree_count(
        0.8, 0.999
    ) < near_duplicates.choose_tree_count(0.5, 0.999)


def test_connected_components_of_long_chains_and_large_star_graph(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(clusters, "_LINKS_AT_ONCE", 50)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 500)),
        (900, 900),
    ]
    edges += [(800, leaf) for leaf in range(500, 800)]
    rng.shuffle(edges)
    expected = {
        node: root
        for node, root in find_component_roots(range(901), edges).items()
        if node != root
    }
    assert (
        collect_by_id(
            clusters.cluster_roots(spark.createDataFrame(edges, clusters.EDGE_SCHEMA)),
            "root",
        )
        == expected
    )


def test_empty_table(no_docs):
    assert run_near_duplicates(no_docs, 5) == {}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = groups(collect_by_id(queries.load(spark, sample_dir), "text"), 2)
    assert (
        collect_by_id(
            queries.minhash_dedup(spark, sample_dir),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
