"""Evaluation metrics for scored rows, computed for multiple models and datasets at once.

The binary metrics read the columns ``target`` and ``probability`` (of class 1), count every valid
row once, unweighted, and return one result per group in ``group_cols``.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import quote_all
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.quantiles import approximate_edges
from featuresieve.operators.ranking import SLICES_PER_PARTITION, with_running_totals
from featuresieve.sources.workspace import checkpoint, get_shuffle_partitions

# A row is predicted as class 1 if its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

# Metric names used in reports, matching those of Spark ML's evaluators.
REPORT_NAMES = {
    "roc_area": "areaUnderROC",
    "pr_area": "areaUnderPR",
    "accuracy": "accuracy",
    "precision_1": "precisionByLabel",
    "recall_1": "recallByLabel",
    "f1": "fMeasureByLabel",
}

MAX_SLICES = 10_000

# Approximate curves bin by log-odds to preserve resolution for probabilities near 0 and 1.
BINS_PER_LOG_ODDS = 512
_MIN_PROBABILITY = 1e-12

_CLASS_COUNTS = (
    "count_if(target = 1) AS positives",
    "count_if(target = 0) AS negatives",
)


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that evaluates to 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1_score(tp: str, fp: str, n_positive: str) -> str:
    return safe_divide(f"2 * {tp}", f"{tp} + {fp} + {n_positive}")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1], which excludes null and NaN."""
    return scores_df.filter("target IN (0, 1) AND probability BETWEEN 0 AND 1")


def confusion_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy and class 1 precision, recall and F1. Supports streaming."""
    counts_df = (
        filter_valid_scores(scores_df)
        .groupBy(*quote_all(group_cols))
        .agg(
            F.expr(
                f"count_if(probability > {DECISION_THRESHOLD} AND target = 1) AS tp"
            ),
            F.expr(
                f"count_if(probability > {DECISION_THRESHOLD} AND target = 0) AS fp"
            ),
            F.expr(
                f"count_if(probability <= {DECISION_THRESHOLD} AND target = 1) AS fn"
            ),
            F.expr(
                f"count_if(probability <= {DECISION_THRESHOLD} AND target = 0) AS tn"
            ),
        )
    )
    return _with_ratios(counts_df)


def curve_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC and precision-recall curve point for each distinct probability."""
    return _exact_curve(scores_df, group_cols).selectExpr(
        *quote_all(group_cols),
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS recall_1",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
        "running_positives / (running_positives + running_negatives) AS precision_1",
    )


def exact_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``confusion_metrics``, ``roc_area`` and ``pr_area`` over all distinct probabilities.

    An area is null if a class it requires is absent.
    """
    return _summarize_curve(_exact_curve(scores_df, group_cols), group_cols)


def approximate_metrics(
    scores_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Approximate ``exact_metrics`` in one pass that shuffles only a histogram.

    Areas are accurate to within ``tolerance``. The histogram bounds the error caused by the unknown
    order within each bin. In the rare case that this bound exceeds the tolerance, the exact curves
    are computed instead.
    """
    clipped = (
        f"least(greatest(probability, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    )
    bin_index = F.expr(
        f"ceil(ln({clipped} / (1 - {clipped})) * {BINS_PER_LOG_ODDS}) AS bin"
    )
    bin_stats = [
        "min(probability) AS threshold",
        "min(probability) < max(probability) AS is_mixed",
    ]
    histogram = filter_valid_scores(scores_df).groupBy(
        *quote_all(group_cols), bin_index
    )
    histogram = histogram.agg(*map(F.expr, [*_CLASS_COUNTS, *bin_stats]))

    partition_by = f"PARTITION BY {', '.join(quote_all(group_cols))}"
    count_cols = ("positives", "negatives")
    curve_df = histogram.selectExpr(
        "*",
        *[
            f"sum({name}) OVER ({partition_by} ORDER BY bin DESC) AS running_{name}"
            for name in count_cols
        ],
        *[f"sum({name}) OVER ({partition_by}) AS total_{name}" for name in count_cols],
    )
    max_precision = (
        "running_positives / (running_positives + running_negatives - negatives)"
    )
    min_precision = """coalesce(try_divide(running_positives - positives,
                                   running_positives - positives + running_negatives), 1)"""
    bin_error = f"greatest({max_precision} - {min_precision}, try_divide(negatives, 2 * total_negatives))"
    error_bound = f"sum(IF(is_mixed AND positives > 0, positives / total_positives * {bin_error}, 0))"
    summary_df = checkpoint(
        _summarize_curve(curve_df, group_cols, f"{error_bound} AS _error_bound")
    )
    if summary_df.selectExpr(f"bool_or(_error_bound > {tolerance})").first()[0]:
        return exact_metrics(scores_df, group_cols)
    return summary_df.drop("_error_bound")


def unpivot_metrics(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the six ``REPORT_NAMES`` metrics to ``metric`` and ``value``, keeping nulls."""
    metric_cols = [F.col(column).alias(name) for column, name in REPORT_NAMES.items()]
    return metrics_df.unpivot(quote_all(group_cols), metric_cols, "metric", "value")


def overfit_gaps(scores_df: DataFrame, model: Sequence[str]) -> DataFrame:
    """Compute each model's ROC area and F1 by ``set_name``: train, test, and train minus test."""
    train_test_df = scores_df.filter("set_name IN ('train', 'test')")
    agg_exprs = []
    for metric, name in (("roc_area", "roc"), ("f1", "f1")):
        train_expr, test_expr = (
            f"max(IF(set_name = '{split}', {metric}, NULL))"
            for split in ("train", "test")
        )
        agg_exprs += [f"{train_expr} AS train_{name}", f"{test_expr} AS test_{name}"]
        agg_exprs += [f"{train_expr} - {test_expr} AS {name}_gap"]
    metrics_df = exact_metrics(train_test_df, [*model, "set_name"])
    return metrics_df.groupBy(*quote_all(model)).agg(*map(F.expr, agg_exprs))


def best_feature_counts(scores_df: DataFrame, run_col: str) -> DataFrame:
    """For each run, compare the ``n_features`` with the best test F1 against the largest model.

    Ties go to the model with fewer features.
    """
    metrics_df = confusion_metrics(
        scores_df.filter("set_name = 'test'"), [run_col, "n_features"]
    )
    return metrics_df.groupBy(run_col).agg(
        F.expr("int(count(*)) AS n_models"),
        F.expr("min_by(n_features, struct(-f1, n_features)) AS best_n_features"),
        F.expr("max(f1) AS best_f1"),
        F.expr("max(n_features) AS full_n_features"),
        F.expr("max_by(f1, n_features) AS full_f1"),
    )


def tune_thresholds(scores_df: DataFrame, model: Sequence[str]) -> DataFrame:
    """For each model, find the threshold (``cut_off``) that maximizes train F1 and report test F1.

    Rows at or above the threshold are predicted as class 1, and ties go to the highest threshold.
    ``default_test_f1`` is the F1 at ``DECISION_THRESHOLD``. Both test scores are null if there are
    no test rows.
    """
    f1 = f1_score("running_positives", "running_negatives", "total_positives")
    curve_df = _exact_curve(scores_df.filter("set_name = 'train'"), model)
    threshold_lookup = Lookup.of(
        curve_df.groupBy(*quote_all(model)).agg(
            F.expr(f"max_by(threshold, struct({f1}, threshold)) AS cut_off"),
            F.expr(f"max({f1}) AS train_f1"),
        )
    )

    def build_f1_sql(predicted_positive: str) -> str:
        tp, fp = (
            f"count_if({predicted_positive} AND target = {label})" for label in (1, 0)
        )
        return f1_score(tp, fp, "count_if(target = 1)")

    test_df = threshold_lookup.attach_to(
        filter_valid_scores(scores_df).filter("set_name = 'test'"), model
    )
    test_metrics_df = test_df.groupBy(*quote_all(model)).agg(
        F.expr(f"{build_f1_sql('probability >= cut_off')} AS test_f1"),
        F.expr(
            f"{build_f1_sql(f'probability > {DECISION_THRESHOLD}')} AS default_test_f1"
        ),
    )
    return threshold_lookup.table.join(test_metrics_df, list(model), "left")


def multiclass_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``accuracy`` and ``meanRecall`` from ``prediction``, over the classes present."""
    class_counts_df = scores_df.groupBy(*quote_all(group_cols), "target").agg(
        F.expr("count(*) AS n_rows"), F.expr("count_if(prediction = target) AS n_right")
    )
    return class_counts_df.groupBy(*quote_all(group_cols)).agg(
        F.expr("sum(n_right) / sum(n_rows) AS accuracy"),
        F.expr("avg(n_right / n_rows) AS meanRecall"),
    )


def regression_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``r2``, ``rmse`` and ``mae`` of ``prediction``; ``r2`` is null for a constant target."""
    mse = "avg(pow(prediction - target, 2))"
    return scores_df.groupBy(*quote_all(group_cols)).agg(
        F.expr(f"1 - try_divide({mse}, var_pop(target)) AS r2"),
        F.expr(f"sqrt({mse}) AS rmse"),
        F.expr("avg(abs(prediction - target)) AS mae"),
    )


def _exact_curve(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct probability, with running totals in descending order.

    Buckets follow the probability quantiles, so they stay balanced on skewed distributions.
    """
    valid_df = filter_valid_scores(scores_df)
    n_buckets = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(scores_df.sparkSession),
        MAX_SLICES,
    )
    edges = approximate_edges(
        valid_df, "probability", n_buckets, relative_error=0.5 / n_buckets
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, DECISION_THRESHOLD, *edges, math.inf}),
        inputCol="threshold",
        outputCol="bucket",
    )
    points = valid_df.groupBy(
        *quote_all(group_cols), F.expr("double(probability) AS threshold")
    )
    points = bucketizer.transform(points.agg(*map(F.expr, _CLASS_COUNTS)))
    count_cols = ["positives", "negatives"]
    return with_running_totals(
        points, group_cols, "-bucket", [F.desc("threshold")], count_cols
    )


def _summarize_curve(
    curve_df: DataFrame, group_cols: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Compute trapezoidal ROC and PR areas and confusion counts in one aggregation over a curve."""
    tp, fp = "running_positives", "running_negatives"
    precision = f"{tp} / ({tp} + {fp})"
    prev_precision = (
        f"try_divide({tp} - positives, {tp} - positives + {fp} - negatives)"
    )
    concordant_pairs = f"sum(negatives * ({tp} - positives / 2))"
    total_pairs = "double(sum(positives)) * sum(negatives)"
    trapezoid_sum = (
        f"sum(positives * ({precision} + coalesce({prev_precision}, {precision})) / 2)"
    )
    agg_exprs = [
        "count(*) AS n_points",
        "sum(positives) AS n_positive",
        "sum(negatives) AS n_negative",
        f"try_divide({concordant_pairs}, {total_pairs}) AS roc_area",
        f"try_divide({trapezoid_sum}, sum(positives)) AS pr_area",
        f"sum(IF(threshold > {DECISION_THRESHOLD}, positives, 0)) AS tp",
        f"sum(IF(threshold > {DECISION_THRESHOLD}, negatives, 0)) AS fp",
        f"sum(IF(threshold <= {DECISION_THRESHOLD}, positives, 0)) AS fn",
        f"sum(IF(threshold <= {DECISION_THRESHOLD}, negatives, 0)) AS tn",
    ]
    return _with_ratios(
        curve_df.groupBy(*quote_all(group_cols)).agg(
            *map(F.expr, [*agg_exprs, *extra_exprs])
        )
    )


def _with_ratios(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        f"{safe_divide('tp', 'tp + fp')} AS precision_1",
        f"{safe_divide('tp', 'tp + fn')} AS recall_1",
        f"{f1_score('tp', 'fp', 'tp + fn')} AS f1",
    )
