"""Test the pipeline stages in sequence, running each on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from paddock.llm import queries
from paddock.sources.scratch import materialize
from tests.llm.corpora import collect_by_id


def collect_ids_by_stage(spark, docs, data_dir):
    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_df = docs.filter("piece = 0") if "piece" in docs.columns else docs
        ids_by_stage.append(
            Counter(row.doc_id for row in stage_df.select("doc_id").collect())
        )
    return ids_by_stage


def test_every_stage_takes_effect(spark, sample_dir):
    docs, labels = queries.load(spark, sample_dir), collect_by_id(
        queries.load(spark, sample_dir, "labels"), "quality"
    )
    text = max(
        (
            text
            for doc_id, text in collect_by_id(docs, "text").items()
            if labels.get(doc_id) == 1
        ),
        key=len,
    )
    exact_dup_id, near_dup_id = 10**6, 10**6 + 1
    duplicate_rows = [
        (exact_dup_id, text.replace(" ", "  "), "en", "src0", 0),
        (near_dup_id, f"{text} Added.", "en", "src0", 0),
    ]
    docs = materialize(
        docs.union(spark.createDataFrame(duplicate_rows, docs.schema)).coalesce(2)
    )
    filtered, exact_deduped, near_deduped, mixed, packed = collect_ids_by_stage(
        spark, docs, sample_dir
    )
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert (
        exact_dup_id in filtered
        and exact_dup_id not in exact_deduped
        and near_dup_id in exact_deduped
        and near_dup_id not in near_deduped
    )
    assert set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    assert set(mixed.values()) == {1, 2, 3} and packed == mixed


def test_edge_case_documents_without_labels(spark, odd_docs, odd_texts, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered, exact_deduped, _, mixed, packed = collect_ids_by_stage(
        spark, odd_docs, str(tmp_path)
    )
    assert (
        filtered.keys() == odd_texts.keys()
        and set(exact_deduped.values()) == {1}
        and packed == mixed
    )


def test_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
