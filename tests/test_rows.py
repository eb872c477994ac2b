"""Test row validation and deduplication."""

import math
from collections import Counter

import pytest

from featuresieve import Layout, SelectionError
from featuresieve.operators import bitmap, lookup, rows
from tests import brute_force
from tests.support import normalize_rows, make_df, get_query_plan

ID_LAYOUT = Layout(keys=("id",), label="y")


def test_valid_rows_match_brute_force(candidate_table, odd_data):
    expected = brute_force.usable(brute_force.read(odd_data, "potential_features"))
    actual = [row.asDict() for row in rows.get_valid_rows(candidate_table).collect()]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected.values()))


@pytest.mark.parametrize("n_words", [1, bitmap.BITMAP_WORDS])
def test_bitmap_collisions_do_not_change_materialized_rows(
    candidate_table, monkeypatch, n_words
):
    monkeypatch.setattr(bitmap, "BITMAP_WORDS", n_words)
    materialized_df = rows.materialize_valid_rows(
        candidate_table, features=["segment", "income_amt"]
    )
    expected_df = rows.get_valid_rows(
        candidate_table, features=["segment", "income_amt"]
    )
    assert normalize_rows(materialized_df) == normalize_rows(expected_df)


def test_unique_key_rows_are_read_in_place_when_duplicate_keys_exceed_broadcast_limit(
    spark, candidate_table, monkeypatch, shared, capsys
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    materialized_df = rows.materialize_valid_rows(candidate_table)
    plan = get_query_plan(materialized_df.select("segment"), capsys)
    assert "potential_features" in plan and "income_amt" not in plan
    assert "hashpartitioning" not in plan and "Sort" not in plan
    (staged_path,) = shared.glob("staged-*")
    assert spark.read.parquet(str(staged_path)).count() < materialized_df.count() / 50


@pytest.mark.parametrize("check", [rows.repeated_keys, rows.with_verdict])
def test_bitmap_collisions_do_not_change_validation_results(
    candidate_table, monkeypatch, check
):
    expected = normalize_rows(check(candidate_table))
    monkeypatch.setattr(bitmap, "BITMAP_WORDS", 1)
    assert normalize_rows(check(candidate_table)) == expected


def test_rows_differing_only_in_missing_values_are_conflicts(spark):
    rows_by_key = {
        1: [(1.0, None, []), (None, 1.0, [])],
        2: [(None, 1.0, []), (math.nan, 1.0, [])],
        3: [(1.0, 1.0, ["a", None]), (1.0, 1.0, [None, "a"])],
        4: [(1.0, 1.0, []), (1.0, 1.0, None)],
        5: [(math.nan, None, [None])] * 2,
        6: [(0.0, 1.0, []), (-0.0, 1.0, [])],
    }
    df = make_df(
        spark,
        [
            (key, 1, *values)
            for key, key_rows in rows_by_key.items()
            for values in key_rows
        ],
        "id int, y int, a double, b double, codes array<string>",
    )
    assert sorted(row.id for row in rows.get_valid_rows(df, ID_LAYOUT).collect()) == [
        5,
        6,
    ]


def test_every_input_row_gets_one_status(spark, monkeypatch, either_join):
    monkeypatch.setattr(rows, "COPIES_PER_CHUNK", 7)
    input_rows = [(1, 1, "a")] * 50 + [
        (2, 0, "b"),
        (3, 0, "c"),
        (3, 7, "c"),
        (None, 1, "d"),
    ]
    input_rows += [(4, None, "e")] * 2
    actual = rows.with_verdict(
        make_df(spark, input_rows, "id int, y int, x string"), ID_LAYOUT
    ).collect()

    assert Counter(row[:3] for row in actual) == Counter(input_rows)
    assert Counter((row.x, row.verdict) for row in actual) == {
        ("a", "usable"): 1,
        ("a", "copy"): 49,
        ("b", "usable"): 1,
        ("c", "conflicting_key"): 2,
        ("d", "null_key"): 1,
        ("e", "bad_label"): 2,
    }


def test_empty_table_reports_zero_counts_for_every_status(spark):
    status_df = rows.with_verdict(
        make_df(spark, [], "id int, y int, x string"), ID_LAYOUT
    )
    counts = rows.count_by_status(status_df, ID_LAYOUT).collect()
    assert sorted(counts) == [(status, 0, 0, 0) for status in sorted(rows.ROW_STATUSES)]


def test_missing_key_column_raises(candidate_table):
    with pytest.raises(SelectionError, match="report_dt"):
        rows.get_valid_rows(candidate_table.drop("report_dt"))
