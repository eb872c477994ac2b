"""Publish the currently selected features as a table and keep it up to date with upserts."""

from pyspark.sql import DataFrame, SparkSession

from featuresieve.plans import refresh
from featuresieve.queries.common import (
    SELECTED_FEATURES,
    output_table_name,
    read_table,
    table_path,
    valid_rows_sql,
)
from featuresieve.sources.tables import external_table, write_selected_table
from featuresieve.sources.workspace import make_unique_path

_SELECTED_SQL = f"epk_id, report_dt, target, {', '.join(SELECTED_FEATURES)}"


def selected_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalog table of selected features and return the stored rows."""
    with external_table(spark, table_path(data_dir, "feature_mart")) as mart_table:
        target_table = output_table_name(spark, "selected_features")
        return write_selected_table(spark, mart_table, target_table, SELECTED_FEATURES)


SELECTED_TABLE_WRITE_SQL = f"SELECT {_SELECTED_SQL} FROM feature_mart"


def selected_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart's selected features into a table, then upsert new and corrected snapshots."""
    base_path = make_unique_path(spark, "upsert")
    feed_df = read_table(spark, data_dir, "feature_feed")
    target_table = refresh.snapshot_table(
        feed_df, SELECTED_FEATURES, f"{base_path}/table"
    )
    refresh.load_mart(target_table, read_table(spark, data_dir, "feature_mart"))
    refresh.merge_deliveries(target_table, feed_df, f"{base_path}/null-keys")
    return target_table.read().drop(refresh.LOADED_AT)


LATEST_DELIVERIES_SQL = f"""
SELECT {_SELECTED_SQL}, delivery_id, loaded_at FROM feature_feed
WHERE epk_id IS NOT NULL AND report_dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY epk_id, report_dt ORDER BY loaded_at DESC, delivery_id DESC) = 1
"""

SELECTED_TABLE_UPSERT_SQL = f"""
WITH latest AS ({LATEST_DELIVERIES_SQL})
SELECT * EXCLUDE loaded_at FROM latest
UNION ALL
SELECT {_SELECTED_SQL}, NULL
FROM {valid_rows_sql("feature_mart", "true")} ANTI JOIN latest USING (epk_id, report_dt)
"""
