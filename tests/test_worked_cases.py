"""Test jobs against hand-calculated results on small synthetic datasets."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from featuresieve.queries import evaluation, run_logs, validation
from tests import made_up

IMPORTANCES_SCHEMA = "run_id bigint, iteration int, feature string, importance double"
FOLD_SCORES_SCHEMA = "run_id bigint, round_no int, feature string, fold int, f1 double"
SCORES_SCHEMA = (
    "run_name string, n_features int, set_name string, target int, probability double"
)


def make_table(rows: list[tuple], schema: str):
    column_names = StructType.fromDDL(schema).names
    return made_up.make_arrow_table(
        [dict(zip(column_names, row)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    base_config = {"input_name": "in", "output_name": "out", "input_rows": 100}
    rfe_config = {"job_kind": "rfe", "step": Decimal("0.20"), **base_config}
    run_configs = [
        {"run_id": 1, "input_features": 8, "num_features": 3, **rfe_config},
        {
            "run_id": 2,
            "input_features": 4,
            "num_features": 1,
            "num_trees": 10,
            **rfe_config,
        },
        {"run_id": 4, "input_features": 2, "num_features": 3, **rfe_config},
        {"run_id": 5, "input_features": 9, "job_kind": "sfs", **base_config},
    ]
    fit_importances = {
        (1, 0): {"a": 0.1, "b": 0.2, "c": 0.3, "d": 0.4},
        (1, 1): {"b": 0.5, "c": 0.125, "d": 0.375},
        (2, 0): dict.fromkeys("wxyz", 0.25),
    }
    f1_scores = {(1, "a"): [0.5] * 5, (1, "b"): [0.25] * 4 + [1.0], (1, "c"): [0.0] * 5}
    f1_scores |= {(2, "b"): [0.5] * 5, (2, "c"): [0.75] * 5}
    # The true labels are 1, 1, 0, 0 in each split.
    probabilities = {
        (2, "train"): [0.9, 0.8, 0.7, 0.1],
        (2, "test"): [0.9, 0.3, 0.6, 0.1],
        (1, "train"): [0.9, 0.8, 0.2, 0.1],
        (1, "test"): [0.9, 0.8, 0.2, 0.1],
    }
    importance_rows = [
        (*key, *entry)
        for key, importances in fit_importances.items()
        for entry in importances.items()
    ]
    fold_rows = [
        (3, *key, *fold)
        for key, f1 in f1_scores.items()
        for fold in enumerate(f1, start=1)
    ]
    score_rows = [
        ("r", *key, *row)
        for key, p in probabilities.items()
        for row in zip([1, 1, 0, 0], p)
    ]
    tables = {
        "selection_runs": made_up.make_arrow_table(
            run_configs, made_up.LAUNCHES_SCHEMA
        ),
        "importance_log": make_table(importance_rows, IMPORTANCES_SCHEMA),
        "fold_scores": make_table(fold_rows, FOLD_SCORES_SCHEMA),
        "model_scores": make_table(score_rows, SCORES_SCHEMA),
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda job, *columns: sorted(
        job(spark, data_dir).selectExpr(*columns).collect()
    )


def test_elimination_reduces_eight_features_to_three_in_four_fits(run):
    schedule = run(run_logs.elimination_schedule, "run_id", "iteration", "n_features")
    assert [row.n_features for row in schedule] == [8, 6, 4, 3] + [4, 3, 2, 1]
    costs = run(run_logs.launch_costs, "run_id", "n_forests", "n_trees")
    assert costs == [(1, 4, 800), (2, 4, 40)]


def test_run_settings_check_applies_defaults_and_flags_invalid_runs(run):
    assert run(
        validation.run_settings_check, "run_id", "num_features", "num_trees", "verdict"
    ) == [
        (1, 3, 200, "ok"),
        (2, 1, 10, "ok"),
        (4, 3, 200, "too_few_features"),
        (5, 1, None, "missing_argument"),
    ]


def test_quantile_cut_interpolates_threshold_and_drops_all_tied_features(run):
    cuts = run(
        run_logs.importance_quantile_cut,
        "run_id",
        "round(threshold, 9)",
        "worst",
        "n_kept",
    )
    assert cuts == [
        (1, 0.16, ["a"], 3),
        (1, 0.225, ["c"], 2),
        (2, 0.25, list("wxyz"), 0),
    ]


def test_ties_never_leave_fewer_features_than_requested(run):
    assert run(run_logs.next_feature_set, "run_id", "features") == [
        (1, list("cdb")),
        (2, ["z"]),
    ]
    top_features = run(
        run_logs.importance_top_k, "run_id", "iteration", "slot", "feature"
    )
    assert "".join(row.feature for row in top_features) == "bcd" + "cdb" + "z"


def test_features_are_ranked_by_elimination_order_then_importance(run):
    ranking = run(run_logs.elimination_ranking, "run_id", "place", "feature")
    assert "".join(row.feature for row in ranking) == "bdca" + "zyxw"
    history = run(run_logs.importance_history_report, "feature", "importances")
    assert history[:2] == [("a", [0.1, None]), ("b", [0.2, 0.5])]


def test_highest_mean_f1_is_selected_and_pruning_would_drop_later_selected_feature(run):
    mean_scores = run(run_logs.candidate_mean_scores, "round_no", "feature", "mean_f1")
    assert [row.mean_f1 for row in mean_scores] == [0.5, 0.4, 0, 0.5, 0.75]
    selected = run(
        run_logs.selection_report, "round_no", "feature", "f1", "n_candidates"
    )
    assert selected == [(1, "a", 0.5, 3), (2, "c", 0.75, 2)]
    assert run(run_logs.best_selection_size, "best_round", "best_f1") == [(2, 0.75)]
    assert run(run_logs.useless_candidate_pruning, "feature", "pruned_round") == [
        ("c", 1)
    ]


def test_larger_model_overfits_and_benefits_from_higher_threshold(run):
    gaps = run(evaluation.overfit_gap, "n_features", "roc_gap", "round(f1_gap, 9)")
    assert gaps == [(1, 0, 0), (2, 0.25, 0.3)]
    best = run(evaluation.best_feature_count, "best_n_features", "best_f1", "full_f1")
    assert best == [(1, 1, 0.5)]
    assert run(evaluation.tuned_cut_off, "n_features", "cut_off") == [
        (1, 0.8),
        (2, 0.8),
    ]
