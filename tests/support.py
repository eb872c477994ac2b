"""Test helpers for comparing results and inspecting query plans and reports."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from featuresieve.sources.tables import create_summary_df


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from row tuples."""
    return create_summary_df(spark, rows, schema).repartition(3)


def normalize_rows(df: DataFrame) -> list[str]:
    """Return sorted row reprs, so comparisons ignore order and treat NaNs as equal."""
    return sorted(map(repr, df.collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run the query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right), f"{left} != {right}"


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Read a CSV report written as a single part file, including its header row."""
    (part_file,) = report_dir.glob("part-*.csv")
    with part_file.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def _sorted_rows(table: pa.Table) -> list[list]:
    return sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(value) -> str:
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
