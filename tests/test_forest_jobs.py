"""Tests for the built-in random forest jobs, using edge-case tables with known signal features."""

import math

import pytest
from pyspark.sql import Row

from featuresieve.queries import streams
from tests import brute_force, made_up
from tests.brute_force import get_key
from tests.made_up import SIGNAL_FEATURES

N_ROUTED_FEATURES = 9


@pytest.fixture(scope="module")
def candidates(odd_data) -> dict:
    return brute_force.usable(brute_force.read(odd_data, "potential_features"))


@pytest.fixture(scope="module")
def few_candidates(tmp_path_factory) -> str:
    """Write a table with nine features, of which forward selection can select up to four."""
    noise_schema = ", ".join(f"noise_{i} double" for i in range(5))
    features_schema = f"income_amt double, segment string, card_util_rate double, calls_qty int, {noise_schema}"
    tables = {"potential_features": made_up.make_labelled_table(features_schema, 600)}
    return made_up.write_tables(tmp_path_factory.mktemp("few"), tables)


@pytest.fixture
def rows(result) -> list[Row]:
    return [Row(**row) for row in result.to_pylist()]


def assert_elimination_keeps_signal(fits, n_features: list[int]) -> None:
    assert [(fit.iteration, fit.n_features) for fit in fits] == list(
        enumerate(n_features)
    )
    for previous, fit in zip([fits[0], *fits], fits):
        assert fit.features == sorted(fit.features) and set(fit.features) <= set(
            previous.features
        )
        assert math.fsum(fit.importances) == pytest.approx(1)
    assert SIGNAL_FEATURES <= set(fits[-1].features)


def assert_all_deliveries_scored_accurately(scored_rows, data_dir: str) -> None:
    feed = {
        row["delivery_id"]: row for row in brute_force.read(data_dir, "feature_feed")
    }
    assert sorted(row.delivery_id for row in scored_rows) == sorted(feed)
    for row in scored_rows:
        assert get_key(row) == get_key(feed[row.delivery_id])
        assert 0 <= row.probability <= 1 and row.prediction == int(
            row.probability > 0.5
        )
    pairs = [(feed[row.delivery_id]["target"], row.probability) for row in scored_rows]
    assert brute_force.roc_area(pairs) > 0.9


def assert_scores_match_brute_force(selections, valid_rows: dict) -> None:
    expected_f1 = brute_force.cross_validated_f1(
        valid_rows, [selection.feature for selection in selections]
    )
    assert selections[-1].f1 == pytest.approx(expected_f1, abs=0.05)


@pytest.mark.job(function=streams.stream_model_scoring)
def test_saved_model_scores_stream(rows, odd_data):
    assert_all_deliveries_scored_accurately(rows, odd_data)
