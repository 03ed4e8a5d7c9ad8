"""Test that every job with a uniquely defined result matches the schema and rows of its reference SQL."""

import pytest

from skytally.catalog import JOBS
from tests.support import assert_matches_sql, query_arrow_table, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward, name):
    assert query_arrow_table(awkward, get_reference_sql(JOBS[name])).num_rows > 0


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
