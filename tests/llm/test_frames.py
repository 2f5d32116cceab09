"""Test applying an operator's results to its input documents."""

from paddock.llm.frames import documents, replicate_documents
from tests.llm.corpora import collect_by_id


def test_duplicate_ids_resolve_to_the_evaluated_row_regardless_of_extra_columns(spark):
    rows = [
        (1, "z", {"k": 1}, "a", "s", 1),
        (1, "y", {"k": 2}, "b", "s", 2),
        (1, "x", {"k": 3}, "b", "t", 3),
    ]
    schema = "doc_id bigint, lang string, tags map<string, int>, text string, source string, n int"
    docs = spark.createDataFrame(
        [*rows, (2, None, None, None, None, None)], schema
    ).withColumnRenamed("n", "lang")
    replicated_df = replicate_documents(
        docs,
        spark.createDataFrame([(1, 2), (2, 0)], "doc_id bigint, copies int"),
        "copies",
    )
    assert collect_by_id(documents(docs), "text") == {1: "b", 2: ""}
    assert (
        replicated_df.columns == docs.columns
        and list(map(tuple, replicated_df.collect())) == [rows[2]] * 2
    )
