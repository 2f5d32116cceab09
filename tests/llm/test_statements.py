"""Test queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from paddock.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
