"""Test the full-table queries against their reference SQL and on empty tables."""

import inspect
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries, queries_sql
from tests.llm.support import collect_multiset, write_corpus

TABLES = ["documents", "embeddings", "benchmark", "conversations"]
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries_sql, name.upper())]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = QUERIES[name](spark, sample)
        assert result_df.columns == expected.columns
        assert collect_multiset(result_df) == Counter(expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample, tmp_path, name):
    empty_tables = {
        table: pq.read_schema(f"{sample}/{table}.parquet").empty_table()
        for table in TABLES
    }
    assert not collect_multiset(
        QUERIES[name](spark, write_corpus(tmp_path, **empty_tables))
    )
