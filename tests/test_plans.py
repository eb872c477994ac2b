"""Physical plan tests: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from featuresieve.operators.rows import get_valid_rows
from featuresieve.queries import evaluation, preparing, run_logs, splitting, validation
from tests.support import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (validation.run_settings_check, 0),
        (run_logs.elimination_schedule, 0),
        (validation.feature_discovery, 1),
        (evaluation.confusion_metrics, 1),
        (preparing.ordinal_encode, 1),
        (run_logs.candidate_mean_scores, 1),
        (run_logs.importance_quantile_cut, 1),
    ],
)
def test_job_has_expected_shuffle_count(spark, odd_data, capsys, job, most):
    plan = get_query_plan(job(spark, odd_data), capsys)
    assert count_shuffles(plan) == most
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_metrics_push_down_filters_and_prune_columns(spark, sample_data, capsys):
    plan = get_query_plan(evaluation.confusion_metrics(spark, sample_data), capsys)
    assert re.search(r"PushedFilters: .*In\(target, \[0,1\]\)", plan)
    assert "scored_at" not in plan and "epk_id" not in plan


@pytest.mark.parametrize(
    "job", [splitting.stratified_tiles, evaluation.roc_pr_curve_points]
)
def test_row_level_windows_are_partitioned_by_slice(spark, odd_data, capsys, job):
    plan = get_query_plan(job(spark, odd_data), capsys)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    row_windows = [
        window for window in windows if re.search("_order_|threshold", window)
    ]
    assert row_windows and all("_slice" in window for window in row_windows)
    assert "SinglePartition" not in plan


def test_hot_key_is_partially_aggregated_before_single_shuffle(candidate_table, capsys):
    plan = get_query_plan(get_valid_rows(candidate_table), capsys)
    assert count_shuffles(plan) == 1 and "partial_first" in plan
