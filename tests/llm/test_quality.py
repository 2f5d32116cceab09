"""Test the factorisation machine against its definition, and the quality classifier on held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from paddock.llm import queries
from paddock.llm.factorisation import FactorisationMachine, SparseRows
from paddock.llm.quality import QualityModel
from tests.llm.corpora import collect_by_id


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    features = np.array([8, 1, 4, 2])
    values = rng.normal(size=4)
    terms = model.factors[:, features] * values
    expected = model.weights[features] @ values + sum(
        left @ right for left, right in combinations(terms.T, 2)
    )
    assert model.log_odds(SparseRows(features, values, np.array([0, 4, 0])))[
        0
    ] == pytest.approx([0, expected, 0])


def test_feature_interactions_learn_xor():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, labels, 4, rank=8, epochs=30_000, seed=0)
    assert np.abs(model.probabilities(rows) - labels).max() < 0.2


def test_edge_case_documents_and_labels(spark, odd_docs, odd_texts):
    labels = [
        (doc_id, [int(len(text or "") > 50), None][doc_id % 9 == 0])
        for doc_id, text in odd_texts.items()
    ]
    labels = spark.createDataFrame(
        [*labels, *labels[:5], (5000, 1), (None, 0)], "doc_id bigint, quality int"
    )
    model = QualityModel.fit(odd_docs, labels, max_examples=60)
    scores = collect_by_id(model.score(odd_docs), "score")
    assert scores.keys() == odd_texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert len({scores[doc_id] for doc_id, text in odd_texts.items() if not text}) == 1
    filtered_df = model.keep(odd_docs.dropna(subset="doc_id"), 0.5)
    assert filtered_df.columns == odd_docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, score in scores.items() if score >= 0.5
    }


def test_classifies_identical_texts_by_metadata(spark):
    columns = "id AS doc_id", "'same' AS text", "IF(id < 50, 'a', NULL) AS kind"
    docs = spark.range(100, numPartitions=2).selectExpr(*columns)
    model = QualityModel.fit(
        docs,
        docs.selectExpr("doc_id", "int(kind IS NULL) AS quality"),
        metadata=["kind"],
    )
    assert sorted(row.doc_id for row in model.keep(docs, 0.5).collect()) == list(
        range(50, 100)
    )


def test_no_labels_and_no_documents(odd_docs, no_docs):
    model = QualityModel.fit(odd_docs, no_docs.withColumn("quality", lit(1)))
    assert set(collect_by_id(model.score(odd_docs), "score").values()) == {0.5}
    assert model.score(no_docs).count() == 0


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    predictions = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted", "score"
    )
    labels_df = queries.load(spark, sample_dir, "labels")
    is_correct = [
        predictions[doc_id][1] == label
        for doc_id, label in collect_by_id(labels_df, "quality").items()
        if predictions[doc_id][0]
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.load(spark, sample_dir).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_id(
            queries.quality_scores(spark, str(tmp_path)),
            "held_out",
            "predicted",
            "score",
        )
        == predictions
    )
