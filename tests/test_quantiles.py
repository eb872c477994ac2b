"""Check order statistics computed by range narrowing against a full sort."""

import math
import random
import statistics
from decimal import Decimal

import pytest

from featuresieve.operators import quantiles
from featuresieve.operators.folds import NO_FOLD, Folds
from tests.brute_force import is_present
from tests.support import make_df

SCHEMA = """spread double, close double, lumpy int, extreme double, long bigint,
            money decimal(30, 2), single float, empty double"""


@pytest.fixture(scope="module")
def columns() -> dict[str, list]:
    rng = random.Random(1)
    generators = {
        "spread": lambda: rng.choice([-1, 1, 1]) * math.exp(rng.gauss(0, 30)),
        "close": lambda: rng.choice([1e9 + rng.random() / 1000] * 8 + [None, math.nan]),
        "lumpy": lambda: rng.choice([0, 0, 0, 1, -3, None]),
        "extreme": lambda: rng.choice(
            [-math.inf, math.inf, 1.7e308, -1.7e308, 5e-324, 0.0]
        ),
        "long": lambda: 2**62 + rng.randrange(500),
        "money": lambda: Decimal(10**20 + rng.randrange(500)) / 100,
        "single": lambda: rng.randrange(1000) / 8,
        "empty": lambda: rng.choice([None, math.nan]),
    }
    return {
        name: [generate() for _ in range(601)] for name, generate in generators.items()
    }


@pytest.mark.parametrize("values_per_task", [quantiles.MAX_VALUES_PER_TASK, 10])
def test_quartiles_match_full_sort(spark, columns, monkeypatch, values_per_task):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", values_per_task)
    df = make_df(spark, zip(*columns.values()), SCHEMA)

    actual = quantiles.order_statistics(df, list(columns), quantiles.QUARTILES)

    for name, values in columns.items():
        present = sorted(filter(is_present, values))
        expected = tuple(
            present[math.ceil(len(present) * q / 4) - 1] for q in (1, 2, 3) if present
        )
        assert actual[name, NO_FOLD] == (len(present), expected), name


def test_lower_and_interpolated_medians_differ_for_even_count(spark):
    df = make_df(spark, [(1,), (2,), (3,), (10,)], "x int")
    assert quantiles.lower_medians(df, ["x"]) == {"x": 2}
    assert quantiles.interpolated_medians(df, ["x"]) == {("x", NO_FOLD): (4, 2.5)}


def test_fold_median_excludes_held_out_rows(spark):
    rows = [
        (1 + n % 3, n * n * (1.0 + n % 3), 1.0 if n % 3 == 0 else None)
        for n in range(40)
    ]
    df = make_df(spark, rows, "fold int, x double, only_in_first double")

    actual = quantiles.interpolated_medians(
        df, ["x", "only_in_first"], Folds("fold", 3)
    )

    for held_out in (1, 2, 3):
        train_values = [x for fold, x, _ in rows if fold != held_out]
        assert actual["x", held_out] == (
            len(train_values),
            statistics.median(train_values),
        )
    assert actual["only_in_first", 1] == (0, None)


@pytest.mark.parametrize("error", [0.001, 0.05])
def test_approximate_median_is_within_error_bound(spark, error):
    (actual,) = quantiles.approximate_medians(
        spark.range(1, 20_001), ["id"], error
    ).collect()
    assert actual.n_present == 20_000 and actual.median_value.is_integer()
    assert abs(actual.median_value - 10_000) <= error * 20_000
