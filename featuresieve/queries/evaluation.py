"""Evaluation metrics for previously trained models, computed from their scored rows."""

from pyspark.sql import DataFrame, SparkSession

from featuresieve.operators import metrics
from featuresieve.queries.common import read_table
from featuresieve.sources.reports import write_csv_per_run
from featuresieve.sources.workspace import make_unique_path

MODEL_KEYS = ["run_name", "n_features"]
MODEL_SET_KEYS = [*MODEL_KEYS, "set_name"]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


# Exclude NaN explicitly: DuckDB skips a range filter if Parquet statistics suggest all rows match.
VALID_SCORES_SQL = """(
    FROM model_scores
    WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
CONFUSION_SQL = """
    count(*) FILTER (probability > 0.5 AND target = 1) AS tp,
    count(*) FILTER (probability > 0.5 AND target = 0) AS fp,
    count(*) FILTER (probability <= 0.5 AND target = 1) AS fn,
    count(*) FILTER (probability <= 0.5 AND target = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_1,
    if(tp = 0, 0, tp / (tp + fn)) AS recall_1,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and class-1 precision, recall and F1 per model and set."""
    return metrics.confusion_metrics(_read_scores(spark, data_dir), MODEL_SET_KEYS)


CONFUSION_METRICS_SQL = f"""
SELECT run_name, n_features, set_name, {CONFUSION_SQL} FROM {VALID_SCORES_SQL} GROUP BY 1, 2, 3
"""


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and set."""
    metrics_df = metrics.exact_metrics(_read_scores(spark, data_dir), MODEL_SET_KEYS)
    return metrics_df.select(*MODEL_SET_KEYS, "n_positive", "n_negative", "roc_area")


ROC_AREA_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER model + count(*) OVER model) / 2 AS mid_rank FROM {VALID_SCORES_SQL}
    WINDOW model AS (PARTITION BY run_name, n_features, set_name ORDER BY probability))
SELECT run_name, n_features, set_name,
       count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_area
FROM ranked GROUP BY 1, 2, 3
"""


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC and precision-recall curve points for plots or threshold tuning."""
    return metrics.curve_points(_read_scores(spark, data_dir), MODEL_SET_KEYS)


ROC_PR_CURVE_POINTS_SQL = f"""
SELECT DISTINCT run_name, n_features, set_name, probability AS threshold,
       (sum(target) OVER above)::BIGINT AS tp, (sum(1 - target) OVER above)::BIGINT AS fp,
       tp / nullif(sum(target) OVER model, 0) AS recall_1,
       fp / nullif(sum(1 - target) OVER model, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_1
FROM {VALID_SCORES_SQL}
WINDOW model AS (PARTITION BY run_name, n_features, set_name),
       above AS (PARTITION BY run_name, n_features, set_name ORDER BY probability DESC)
"""


def pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve per model and set."""
    metrics_df = metrics.exact_metrics(_read_scores(spark, data_dir), MODEL_SET_KEYS)
    return metrics_df.select(*MODEL_SET_KEYS, "n_points", "pr_area")


PR_AREA_SQL = f"""
WITH trapezoids AS (
    SELECT *, (recall_1 - lag(recall_1, 1, 0) OVER curve)
              * (precision_1 + lag(precision_1, 1, precision_1) OVER curve) / 2 AS area
    FROM ({ROC_PR_CURVE_POINTS_SQL})
    WINDOW curve AS (PARTITION BY run_name, n_features, set_name ORDER BY threshold DESC))
SELECT run_name, n_features, set_name, count(*) AS n_points, sum(area) AS pr_area
FROM trapezoids GROUP BY 1, 2, 3
"""


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC in one pass, each with a guaranteed error bound of 0.01."""
    metrics_df = metrics.approximate_metrics(
        _read_scores(spark, data_dir), MODEL_SET_KEYS
    )
    n_rows_expr = "n_positive + n_negative AS n_rows"
    return metrics_df.selectExpr(*MODEL_SET_KEYS, n_rows_expr, "roc_area", "pr_area")


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six exact metrics per model and set to one CSV per run, and return the stored rows."""
    metrics_df = metrics.exact_metrics(_read_scores(spark, data_dir), MODEL_SET_KEYS)
    report_df = metrics.unpivot_metrics(metrics_df, MODEL_SET_KEYS).withColumnRenamed(
        "set_name", "set"
    )
    sort_columns = ["n_features", "set", "metric"]
    stored_df = write_csv_per_run(
        report_df, make_unique_path(spark, "metrics"), "run_name", sort_columns
    )
    # The CSV reader converts empty strings to null. Set names are never null, so restore them.
    return stored_df.fillna({"set": ""})


_ALL_METRICS_SQL = f"""(
    FROM ({CONFUSION_METRICS_SQL}) JOIN ({ROC_AREA_SQL}) USING (run_name, n_features, set_name)
    JOIN ({PR_AREA_SQL}) USING (run_name, n_features, set_name))"""

METRIC_REPORT_SQL = f"""
SELECT run_name, n_features, set_name AS "set",
       unnest(['areaUnderROC', 'areaUnderPR', 'accuracy',
               'precisionByLabel', 'recallByLabel', 'fMeasureByLabel']) AS metric,
       unnest([roc_area, pr_area, accuracy, precision_1, recall_1, f1]) AS value
FROM {_ALL_METRICS_SQL}
"""


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test ROC AUC and F1 to detect overfitting."""
    return metrics.overfit_gaps(_read_scores(spark, data_dir), MODEL_KEYS)


OVERFIT_GAP_SQL = f"""
WITH quality AS {_ALL_METRICS_SQL}
SELECT run_name, n_features,
       a.roc_area AS train_roc, b.roc_area AS test_roc, train_roc - test_roc AS roc_gap,
       a.f1 AS train_f1, b.f1 AS test_f1, train_f1 - test_f1 AS f1_gap
FROM (FROM quality WHERE set_name = 'train') a
FULL JOIN (FROM quality WHERE set_name = 'test') b USING (run_name, n_features)
"""


def best_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best feature count by holdout F1 and compare it with the largest model."""
    return metrics.best_feature_counts(_read_scores(spark, data_dir), "run_name")


BEST_FEATURE_COUNT_SQL = f"""
SELECT run_name, count(*)::INT AS n_models,
       first(n_features ORDER BY f1 DESC, n_features) AS best_n_features, max(f1) AS best_f1,
       max(n_features) AS full_n_features, first(f1 ORDER BY n_features DESC) AS full_f1
FROM ({CONFUSION_METRICS_SQL}) WHERE set_name = 'test' GROUP BY run_name
"""


def tuned_cut_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold on the training set and compare it with 0.5 on the holdout set.

    Balanced class weights inflate predicted probabilities, so 0.5 rarely maximizes F1.
    """
    return metrics.tune_thresholds(_read_scores(spark, data_dir), MODEL_KEYS)


TUNED_CUT_OFF_SQL = f"""
WITH tuned AS (
    SELECT run_name, n_features, threshold AS cut_off,
           2 * tp / (tp + fp + max(tp) OVER (PARTITION BY run_name, n_features)) AS train_f1
    FROM ({ROC_PR_CURVE_POINTS_SQL}) WHERE set_name = 'train'),
best AS (
    FROM tuned QUALIFY row_number() OVER (
        PARTITION BY run_name, n_features ORDER BY train_f1 DESC, cut_off DESC) = 1),
test AS (FROM {VALID_SCORES_SQL} WHERE set_name = 'test')
SELECT run_name, n_features, cut_off, train_f1,
       2 * sum(target * (probability >= cut_off)::INT)
         / list_max([sum(target + (probability >= cut_off)::INT), 1]) AS test_f1,
       2 * sum(target * (probability > 0.5)::INT)
         / list_max([sum(target + (probability > 0.5)::INT), 1]) AS default_test_f1
FROM best LEFT JOIN test USING (run_name, n_features) GROUP BY 1, 2, 3, 4
"""
