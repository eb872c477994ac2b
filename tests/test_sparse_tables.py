"""Test that jobs with no minimum data requirement match their SQL on empty and tiny tables."""

import pytest

from featuresieve import SelectionError
from featuresieve.queries import splitting
from tests import made_up
from tests.sql_cases import sql_cases
from tests.support import assert_same_rows, run_sql

JOBS_REQUIRING_BOTH_CLASSES = [splitting.class_weights]


def write_truncated_tables(tmp_path_factory, n_rows: int) -> str:
    tables = {
        name: table.slice(0, n_rows)
        for name, table in made_up.make_standard_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("sparse"), tables)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory) -> str:
    return write_truncated_tables(tmp_path_factory, 0)


@pytest.fixture(scope="module")
def four_rows(tmp_path_factory) -> str:
    return write_truncated_tables(tmp_path_factory, 4)


@pytest.mark.parametrize(
    ("tables", "sql"), sql_cases(["no_rows", "four_rows"], JOBS_REQUIRING_BOTH_CLASSES)
)
def test_job_matches_reference_sql(request, result, tables, sql):
    assert_same_rows(result, run_sql(sql, request.getfixturevalue(tables)))


@pytest.mark.parametrize("job", JOBS_REQUIRING_BOTH_CLASSES)
def test_job_requiring_both_classes_raises_on_empty_input(spark, no_rows, job):
    with pytest.raises(SelectionError, match="no row of class 0 or 1"):
        job(spark, no_rows)
