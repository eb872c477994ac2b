"""Test randomized and approximate built-in jobs against brute-force results on edge-case data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from featuresieve.queries import evaluation, preparing, splitting, validation
from tests import brute_force
from tests.brute_force import is_present, get_key, tile_sizes


def index_by_key(df) -> dict:
    rows = df.collect()
    rows_by_key = {get_key(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def group_values(rows, group_col: str, value_col: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[group_col]].append(row[value_col])
    return groups


def get_valid_spend_rows(data_dir: str) -> dict:
    rows = brute_force.read(data_dir, "spend_mart")
    return brute_force.usable(
        rows, lambda label: label is not None and math.isfinite(label)
    )


def test_stratified_tiles_are_balanced_per_class_and_uncorrelated_with_key(
    spark, odd_data
):
    valid_rows = brute_force.usable(brute_force.read(odd_data, "feature_mart"))
    actual = index_by_key(splitting.stratified_tiles(spark, odd_data))

    assert {key: row.target for key, row in actual.items()} == {
        key: row["target"] for key, row in valid_rows.items()
    }
    for tiles in group_values(actual.values(), "target", "tile").values():
        assert Counter(tiles) == tile_sizes(len(tiles))
    client_ids, tiles = zip(*[(row.epk_id, row.tile) for row in actual.values()])
    assert abs(statistics.correlation(client_ids, tiles)) < 0.15


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (splitting.stratified_tiles, "feature_mart"),
        (splitting.fixed_size_sample, "feature_mart"),
        (splitting.holdout_split, "potential_features"),
        (splitting.bucketed_target_split, "spend_mart"),
    ],
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, odd_data, tmp_path, job, table
):
    arrow_table = pq.read_table(f"{odd_data}/{table}.parquet").sort_by(
        [("epk_id", "descending")]
    )
    (table_dir := tmp_path / f"{table}.parquet").mkdir()
    for start in range(0, arrow_table.num_rows, 300):
        pq.write_table(arrow_table.slice(start, 300), table_dir / f"{start}.parquet")

    expected, actual = (
        job(spark, data_dir).collect() for data_dir in (odd_data, str(tmp_path))
    )
    assert sorted(map(repr, expected)) == sorted(map(repr, actual))


def test_holdout_split_preserves_all_values(spark, odd_data):
    valid_rows = brute_force.usable(brute_force.read(odd_data, "potential_features"))
    actual = index_by_key(splitting.holdout_split(spark, odd_data))

    assert actual.keys() == valid_rows.keys()
    for key, row in actual.items():
        assert repr(row.asDict()) == repr({**valid_rows[key], "set_name": row.set_name})
    for set_names in group_values(actual.values(), "target", "set_name").values():
        assert set_names.count("test") == math.ceil(len(set_names) / 5)


def test_fixed_size_sample_selects_exactly_half_of_small_table(spark, odd_data):
    valid_rows = brute_force.usable(brute_force.read(odd_data, "feature_mart"))
    actual = index_by_key(splitting.fixed_size_sample(spark, odd_data))

    assert actual.keys() == valid_rows.keys()
    assert sum(row.sampled for row in actual.values()) == len(valid_rows) // 2
    for flags in group_values(actual.values(), "report_dt", "sampled").values():
        assert 0.4 < statistics.mean(flags) < 0.6


def test_fixed_buckets_assign_boundary_values_to_upper_bucket(spark, odd_data):
    valid_rows = get_valid_spend_rows(odd_data)
    actual = index_by_key(splitting.bucketed_target_split(spark, odd_data))

    assert {0, 500, 1000, 2500} <= {row["target"] for row in valid_rows.values()}
    assert {key: row.bucket for key, row in actual.items()} == {
        key: bisect_right([0, 500, 1000, 2500], row["target"])
        for key, row in valid_rows.items()
    }
    for tiles in group_values(actual.values(), "bucket", "tile").values():
        assert Counter(tiles) == tile_sizes(len(tiles))


def test_decile_buckets_match_ranks_with_duplicate_boundaries(spark, odd_data):
    valid_rows = get_valid_spend_rows(odd_data)
    actual = index_by_key(splitting.quantile_target_split(spark, odd_data))

    assert actual.keys() == valid_rows.keys()
    sorted_targets = sorted(row["target"] for row in valid_rows.values())
    rank_tolerance = 0.001 * len(sorted_targets) + 1
    decile_size = len(sorted_targets) / 10
    for row in actual.values():
        rank = bisect_right(sorted_targets, row.target)
        assert (rank - rank_tolerance) // decile_size <= row.bucket + (row.bucket == 9)
        assert row.bucket <= (rank + rank_tolerance) // decile_size
    assert min(row.bucket for row in actual.values()) >= 2
    for set_names in group_values(actual.values(), "bucket", "set_name").values():
        assert set_names.count("test") == math.ceil(len(set_names) / 5)


def test_approx_medians_are_observed_values_within_rank_tolerance(spark, odd_data):
    mart_rows = brute_force.read(odd_data, "feature_mart")
    actual = preparing.approx_medians(spark, odd_data).collect()

    assert len(actual) == 7
    for feature, n_present, median in actual:
        values = sorted(
            float(row[feature]) for row in mart_rows if is_present(row[feature])
        )
        assert n_present == len(values) and median in values
        rank_tolerance = 0.001 * len(values) + 1
        assert bisect_left(values, median) + 1 - rank_tolerance <= len(values) / 2
        assert len(values) / 2 <= bisect_right(values, median) + rank_tolerance


def test_approx_category_counts_are_close_to_exact_counts(spark, odd_data):
    tables = {
        name: brute_force.read(odd_data, name)
        for name in ("feature_mart", "legacy_mart")
    }
    actual = validation.approx_category_counts(spark, odd_data).collect()

    assert len(actual) == 16 and {row.fits_bins for row in actual} == {True, False}
    for table, feature, n_present, estimate, fits_bins in actual:
        values = [row[feature] for row in tables[table] if row[feature] is not None]
        assert n_present == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)
        assert fits_bins == (estimate < 128)


def test_approx_roc_and_pr_auc_are_within_tolerance(spark, odd_data):
    scores_by_group = defaultdict(list)
    for row in brute_force.read(odd_data, "model_scores"):
        target, prob = row["target"], row["probability"]
        if target in (0, 1) and prob is not None and 0 <= prob <= 1:
            scores_by_group[row["run_name"], row["n_features"], row["set_name"]].append(
                (target, prob)
            )
    actual = {
        row[:3]: row[3:]
        for row in evaluation.approx_curve_areas(spark, odd_data).collect()
    }

    assert actual.keys() == scores_by_group.keys()
    for group, scores in scores_by_group.items():
        expected = (
            len(scores),
            brute_force.roc_area(scores),
            brute_force.pr_area(scores),
        )
        assert actual[group] == pytest.approx(expected, abs=0.01)
