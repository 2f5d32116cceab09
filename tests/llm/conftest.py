"""Edge-case and empty corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql.functions import lit

from paddock.llm.frames import BROADCAST_ROWS_SETTING
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_texts(odd_rows):
    return {doc_id: text for doc_id, text, _ in sorted(odd_rows)}


@pytest.fixture(scope="session")
def repeated_rows(odd_rows):
    return odd_rows[13:16]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, repeated_rows, tmp_path_factory):
    """Return the edge-case rows plus a few duplicates, a row with a null id and extra columns with conflicting names."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    docs = spark.createDataFrame(
        [*odd_rows, *repeated_rows, (None, "no id", "a")], DOCUMENT_SCHEMA
    )
    docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS}).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins and partition coalescing to exercise the shuffle joins used for large tables."""
    configure(BROADCAST_ROWS_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
