"""Check jointly computed metrics against Spark ML's evaluators, which need one pass per metric."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from featuresieve.operators import metrics
from tests.support import make_df


@pytest.fixture(scope="module")
def scores(spark):
    probabilities_df = spark.range(3000, numPartitions=3).selectExpr(
        "round(rand(1), 3) AS probability"
    )
    return probabilities_df.selectExpr(
        "'model' AS name",
        "probability",
        "double(rand(2) < probability) AS target",
        "double(probability > 0.5) AS prediction",
    )


def test_classification_metrics_match_spark_ml(scores, many_slices):
    report = metrics.unpivot_metrics(
        metrics.exact_metrics(scores, ["name"]), ["name"]
    ).collect()

    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    )
    multiclass_evaluator = MulticlassClassificationEvaluator(
        metricLabel=1.0, probabilityCol="unused"
    )
    assert len(report) == 6
    for _, metric, value in report:
        evaluator = (
            binary_evaluator if metric.startswith("area") else multiclass_evaluator
        ).setLabelCol("target")
        assert value == pytest.approx(
            evaluator.setMetricName(metric).evaluate(scores), abs=1e-12
        )


def test_regression_metrics_match_spark_ml(scores):
    actual = metrics.regression_metrics(scores, ["name"]).first()
    for metric in ("r2", "rmse", "mae"):
        expected = RegressionEvaluator(labelCol="target", metricName=metric).evaluate(
            scores
        )
        assert actual[metric] == pytest.approx(expected)


def test_mean_recall_weights_classes_equally(spark):
    pairs = [(0, 0)] * 8 + [(1, 0), (1, 1), (2, 0)]
    df = make_df(
        spark,
        [("m", *pair) for pair in pairs],
        "name string, target int, prediction int",
    )
    assert metrics.multiclass_metrics(df, ["name"]).first() == ("m", 9 / 11, 0.5)


def test_auc_counts_tied_probabilities_as_half(spark):
    rows = [("m", 0, 0.3), ("m", 1, 0.3), ("m", 1, 0.9), ("m", 0, 0.5)]
    df = make_df(spark, rows, "name string, target int, probability double")
    actual = metrics.exact_metrics(df, ["name"]).first()
    assert (actual.roc_area, actual.pr_area) == (0.625, 0.75)


def test_approximate_metrics_are_exact_when_probabilities_are_too_close_to_bin(scores):
    narrow_range_df = scores.selectExpr(
        "name", "target", "0.3 + probability / 1e6 AS probability"
    )
    approx = metrics.approximate_metrics(narrow_range_df, ["name"]).first()
    exact = metrics.exact_metrics(scores, ["name"]).first()
    assert (approx.roc_area, approx.pr_area) == pytest.approx(
        (exact.roc_area, exact.pr_area)
    )
