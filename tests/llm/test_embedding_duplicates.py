"""Test tiled embedding deduplication against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from paddock.llm import embedding_duplicates, queries
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, find_component_roots

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, topic int"
RESULT_COLUMNS = "n_links", "component_id", "kept"


def compute_expected_duplicates(rows, threshold):
    valid_vectors = [
        (vec_id, (label, len(vector)), np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(valid_vectors, 2)
        if a[1] == b[1] and a[2] @ b[2] >= threshold
    ]
    endpoints = [vec_id for edge in edges for vec_id in edge]
    roots = find_component_roots([row[0] for row in rows], edges)
    return {
        vec_id: (endpoints.count(vec_id), root, root == vec_id)
        for vec_id, root in roots.items()
    }


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24)) * np.linspace(2, 0.2, 24)
    vectors = (
        centroids[rng.zipf(1.3, 500) % 60] + rng.normal(0, 0.3, (500, 24))
    ).tolist()
    vectors += [vectors[0]] * 40 + [
        [scale * x for x in vectors[1]] for scale in (1e200, 1e-200, -1)
    ] * 3
    vectors += [None, [], [0.0] * 24, [1.0, 2.0], [1.0, 2.1]] * 4
    vectors += [
        [invalid_value, *vectors[0][1:]]
        for invalid_value in (None, math.nan, -math.inf)
    ] * 4
    ids = rng.permutation(999).tolist()
    return [
        (vec_id, vector, [1, 1, 1, 2, None][vec_id % 5])
        for vec_id, vector in zip(ids, vectors)
    ]


@pytest.mark.parametrize("tile, threshold", [(2048, 0.93), (50, 0.93), (2048, 0.98)])
def test_edge_case_vectors(spark, rows, monkeypatch, tile, threshold):
    monkeypatch.setattr(embedding_duplicates, "TILE_VECTORS", tile)
    vectors_df = spark.createDataFrame(
        [*rows, *rows[:3], (None, rows[0][1], 1)], EMBEDDING_SCHEMA
    ).coalesce(2)
    vectors_df = vectors_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
    result_df = embedding_duplicates.embedding_duplicates(
        vectors_df, threshold=threshold, within="topic"
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == compute_expected_duplicates(
        rows, threshold
    )


def test_compares_all_rows_without_group_column(spark, rows, no_broadcasts):
    result_df = embedding_duplicates.embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(2)
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == compute_expected_duplicates(
        [(*row[:2], 0) for row in rows], 0.95
    )


def test_high_dimensional_vectors_are_compared_on_all_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MOST_AXES", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3, 30_000))[np.arange(9) % 3] + rng.normal(
        0, 0.1, (9, 30_000)
    )
    vectors[:, :16] = 1
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = embedding_duplicates.embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(2)
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {
        vec_id: (2, vec_id % 3, vec_id < 3) for vec_id in range(9)
    }


def test_empty_table(spark):
    assert (
        embedding_duplicates.embedding_duplicates(
            spark.createDataFrame([], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = compute_expected_duplicates(
        queries.load(spark, sample_dir, "embeddings").collect(), 0.93
    )
    assert (
        collect_by_id(queries.embedding_dedup(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )
