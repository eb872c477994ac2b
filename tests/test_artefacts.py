"""Tests that read back the artefacts the built-in jobs write alongside their results."""

import csv
import json
from bisect import bisect_right
from collections import Counter

import pytest

from featuresieve.queries import preparing, publishing, run_logs, splitting
from featuresieve.settings import DEFAULT_SEED
from tests import brute_force
from tests.brute_force import get_key


def read_csv_artefact(shared_dir, prefix: str) -> list[dict]:
    part_files = shared_dir.glob(f"{prefix}-*/part-*.csv")
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]


def read_json_artefact(shared_dir, pattern: str) -> dict:
    (path,) = shared_dir.glob(pattern)
    return json.loads(path.read_text())


def read_parquet_artefact(spark, shared_dir, pattern: str) -> list[dict]:
    (path,) = shared_dir.glob(pattern)
    return spark.read.parquet(str(path)).toArrow().to_pylist()


@pytest.fixture(scope="module")
def mart(odd_data) -> list[dict]:
    return brute_force.read(odd_data, "feature_mart")


def test_importance_history_is_written_with_one_column_per_fit(spark, odd_data, shared):
    rows = run_logs.importance_history_report(spark, odd_data).collect()
    written = {
        (int(line.pop("run_id")), line.pop("feature")): [
            float(x) for x in line.values() if x
        ]
        for line in read_csv_artefact(shared, "importance-history")
    }
    assert rows and written == {
        row[:2]: [x for x in row[2] if x is not None] for row in rows
    }


def test_selection_report_is_written_in_selection_order(spark, odd_data, shared):
    rows = run_logs.selection_report(spark, odd_data).collect()
    written = [
        (int(line["run_id"]), int(line["round_no"]), line["feature"], float(line["f1"]))
        for line in read_csv_artefact(shared, "selection*")
    ]
    assert rows and sorted(written, key=lambda line: line[0]) == sorted(
        row[:4] for row in rows
    )


def test_split_metadata_records_seed_and_bucket_edges(spark, odd_data, shared):
    splitting.stratified_tiles(spark, odd_data)
    assert read_json_artefact(shared, "tiles-*/*.json") == {"seed": DEFAULT_SEED}
    rows = splitting.quantile_target_split(spark, odd_data).collect()
    metadata = read_json_artefact(shared, "[!t]*/*.json")
    assert metadata["seed"] == DEFAULT_SEED
    assert all(
        row.bucket == bisect_right(metadata["edges"], row.target) for row in rows
    )


def test_vector_metadata_records_slots_and_unrouted_features(
    spark, odd_data, shared, mart
):
    features = list(mart[0])[3:]
    preparing.assemble_feature_vectors(spark, odd_data)
    assert read_json_artefact(shared, "vectors-*/slots.json") == {"slots": features}
    vector = preparing.routed_design_matrix(spark, odd_data).first().features
    metadata = read_json_artefact(shared, "design-*/slots.json")
    assert metadata["unrouted"] == ["age_years"] and len(metadata["slots"]) == len(
        vector
    )
    assert sorted(metadata["slots"] + metadata["unrouted"]) == sorted(features)


def test_upsert_quarantines_null_key_rows_unchanged(spark, odd_data, shared):
    publishing.selected_table_upsert(spark, odd_data)
    feed = spark.read.parquet(f"{odd_data}/feature_feed.parquet").toArrow().to_pylist()
    expected = Counter(repr(row) for row in feed if None in get_key(row))
    assert (
        expected
        and Counter(
            map(repr, read_parquet_artefact(spark, shared, "upsert-*/null-keys"))
        )
        == expected
    )


def test_sample_is_written_with_all_columns(spark, odd_data, shared, mart):
    sampled_rows = (
        splitting.fixed_size_sample(spark, odd_data).filter("sampled").collect()
    )
    valid_rows = brute_force.usable(mart)
    written = read_parquet_artefact(spark, shared, "sample-*")
    assert sorted(map(repr, written)) == sorted(
        repr(valid_rows[get_key(row)]) for row in sampled_rows
    )


def test_key_list_split_is_written_with_all_columns(spark, odd_data, shared, mart):
    split_sizes = Counter(
        row.set_name for row in splitting.split_by_key_list(spark, odd_data).collect()
    )
    written = read_parquet_artefact(spark, shared, "listed-split-*")
    assert Counter(row.pop("set_name") for row in written) == split_sizes
    assert written and set(map(repr, written)) <= set(map(repr, mart))
