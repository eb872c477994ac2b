"""Tests for fitting a single random forest: determinism, partitioning and input validation."""

import math

import pytest
from pyspark.sql import functions as F

from featuresieve import ForestSettings, Layout, SelectionError
from featuresieve.operators import forest
from tests.support import make_df

ID_LAYOUT = Layout(keys=("id",), label="y")
SMALL_FOREST = ForestSettings(num_trees=50, max_depth=3)
FEATURES = ["a.b `c`", "is new", "kind.name", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label depends on the first feature.

    Covers special characters in column names, a boolean column, missing values and infinity.
    """
    return spark.range(400).selectExpr(
        "id",
        "int(id % 100 >= 70) AS y",
        "CASE id WHEN 99 THEN double('inf') WHEN 3 THEN NULL ELSE id % 100 END AS `a.b ``c```",
        "IF(id = 4, NULL, id % 2 = 0) AS `is new`",
        "nullif(string(id % 3), '0') AS `kind.name`",
        "IF(id = 5, double('nan'), hash(id)) AS noise",
    )


def importances(df, **options) -> dict[str, float]:
    with forest.training_set(
        df, FEATURES, ID_LAYOUT, SMALL_FOREST, **options
    ) as training:
        return training.fit(FEATURES).importances


def test_importances_are_independent_of_held_out_rows_and_partitioning(rows):
    expected = importances(rows.filter("id < 300"))
    corrupted_df = rows.withColumns(
        {
            "noise": F.expr("IF(id < 300, noise, 1e12)"),
            "y": F.expr("IF(id < 300, y, 1)"),
        }
    )

    assert importances(corrupted_df.repartition(5), is_train="id < 300") == expected
    assert max(expected, key=expected.get) == FEATURES[0]
    assert math.fsum(expected.values()) == pytest.approx(1)


def test_fit_is_deterministic_after_unpersist(rows):
    with forest.training_set(rows, FEATURES, ID_LAYOUT, SMALL_FOREST) as training:
        expected = training.fit(FEATURES).importances
        training.rows.unpersist(blocking=True)
        assert training.fit(FEATURES).importances == expected


def test_partition_count_scales_to_bound_partition_size():
    counts = [forest.choose_num_partitions(10**power) for power in range(12)]
    assert counts == sorted(counts) and counts[0] == 1
    assert 10**11 / counts[-1] <= forest.MAX_ROWS_PER_PARTITION


def test_rejects_more_categories_than_bins(spark):
    df = make_df(
        spark, [(n, n % 2, str(n)) for n in range(8)], "id int, y int, word string"
    )
    with pytest.raises(SelectionError, match=r"word \(too_many_categories\)"):
        with forest.training_set(df, ["word"], ID_LAYOUT, ForestSettings(max_bins=8)):
            pass
