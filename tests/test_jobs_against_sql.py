"""Check each built-in job ``name`` against its ``NAME_SQL`` reference query, if it has one."""

import pytest

from tests.sql_cases import sql_cases
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(("tables", "sql"), sql_cases(["sample_data", "odd_data"]))
def test_job_matches_reference_sql(request, result, tables, sql):
    expected = run_sql(sql, request.getfixturevalue(tables))
    assert expected.num_rows or tables == "sample_data"
    assert_same_rows(result, expected)
