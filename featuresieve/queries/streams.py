"""Streaming jobs that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featuresieve.functions.expressions import get_fields, string_columns
from featuresieve.plans.refresh import snapshot_table
from featuresieve.queries.backward import fit_and_save
from featuresieve.queries.common import (
    SELECTED_FEATURES,
    categories_sql,
    read_table,
    table_path,
)
from featuresieve.queries.evaluation import (
    CONFUSION_SQL,
    MODEL_SET_KEYS,
    VALID_SCORES_SQL,
)
from featuresieve.queries.publishing import LATEST_DELIVERIES_SQL
from featuresieve.sources import reports
from featuresieve.sources.workspace import make_unique_path
from featuresieve.streaming import deliveries, monitors
from featuresieve.streaming.runner import read_stream

DELIVERY_SCHEMA = "delivery_id bigint, loaded_at timestamp"
SELECTED_FEED_SCHEMA = f"""{DELIVERY_SCHEMA}, epk_id bigint, report_dt date, target int,
    payroll_nflag tinyint, segment string, login_qty_30d int, income_amt decimal(18, 2),
    card_util_rate double"""
SCORES_SCHEMA = """run_name string, n_features int, set_name string, target int,
    probability double, scored_at timestamp"""
SCORED_DELIVERY_SCHEMA = """delivery_id bigint, epk_id bigint, report_dt date,
    probability double, prediction int"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest on the selected features, then score incoming deliveries."""
    return score_feed(spark, data_dir, make_unique_path(spark, "stream-scoring"))


def score_feed(spark: SparkSession, data_dir: str, base_path: str) -> DataFrame:
    """Run the scoring job in ``base_path``. Reruns score only new data, using the pinned model."""
    if not (
        model_path := deliveries.get_pinned_model_path(spark, f"{base_path}/progress")
    ):
        model_path = reports.model_folder(base_path, reports.start_time())
        fit_and_save(
            read_table(spark, data_dir, "feature_mart"), SELECTED_FEATURES, model_path
        )
    feed_df = read_stream(
        spark, table_path(data_dir, "feature_feed"), SELECTED_FEED_SCHEMA
    )
    query = deliveries.score_deliveries(
        feed_df, model_path, f"{base_path}/scores", f"{base_path}/progress"
    )
    query.awaitTermination()
    return spark.read.schema(SCORED_DELIVERY_SCHEMA).parquet(f"{base_path}/scores")


def stream_selected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new, corrected and duplicate snapshots into the selected feature table."""
    base_path = make_unique_path(spark, "stream-table")
    feed_df = read_stream(
        spark, table_path(data_dir, "feature_feed"), SELECTED_FEED_SCHEMA
    )
    target_table = snapshot_table(feed_df, SELECTED_FEATURES, f"{base_path}/table")
    deliveries.upsert_deliveries(
        feed_df, target_table, f"{base_path}/progress"
    ).awaitTermination()
    return target_table.read()


STREAM_SELECTED_TABLE_SQL = LATEST_DELIVERIES_SQL


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's confusion counts, accuracy and F1 per day as scored rows arrive."""
    base_path = make_unique_path(spark, "stream-metrics")
    scores_df = read_stream(spark, table_path(data_dir, "model_scores"), SCORES_SCHEMA)
    query, target_table = monitors.track_daily_metrics(
        scores_df, MODEL_SET_KEYS, f"{base_path}/table", f"{base_path}/progress"
    )
    query.awaitTermination()
    return target_table.read().drop("precision_1", "recall_1")


STREAM_DAILY_METRICS_SQL = f"""
SELECT * EXCLUDE (precision_1, recall_1) FROM (
    SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_day, run_name, n_features, set_name,
           {CONFUSION_SQL}
    FROM {VALID_SCORES_SQL} GROUP BY 1, 2, 3, 4)
"""


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed for categories not seen in the mart, as a signal to refit the encoders."""
    base_path = make_unique_path(spark, "stream-unseen")
    mart_df = read_table(spark, data_dir, "feature_mart")
    string_features = string_columns(mart_df, mart_df.columns)
    schema = StructType(
        [*StructType.fromDDL(DELIVERY_SCHEMA), *get_fields(mart_df, string_features)]
    )
    feed_df = read_stream(spark, table_path(data_dir, "feature_feed"), schema)
    query, target_table = monitors.track_unseen_categories(
        feed_df, mart_df, string_features, f"{base_path}/table", f"{base_path}/progress"
    )
    query.awaitTermination()
    return target_table.read()


STREAM_UNSEEN_CATEGORIES_SQL = f"""
SELECT feature, category, count(DISTINCT delivery_id) AS n_deliveries,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM {categories_sql("feature_feed", keep="delivery_id, loaded_at,")}
ANTI JOIN {categories_sql("feature_mart")} USING (feature, category) GROUP BY ALL
"""
