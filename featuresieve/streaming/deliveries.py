"""Streaming queries that score and upsert snapshot deliveries.

Late and duplicate deliveries are counted exactly once. These queries do not use a watermark, since
it would drop late rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuresieve.errors import SelectionError
from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.operators import scoring
from featuresieve.operators.forest import binary_scores
from featuresieve.plans.refresh import DELIVERY_ID, distinct_deliveries
from featuresieve.sources import files
from featuresieve.sources.keyed_table import KeyedTable
from featuresieve.sources.models import load_model
from featuresieve.streaming.runner import start, upsert_into

_MODEL_RECORD = "model.json"


def get_pinned_model_path(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """Return the path of the model pinned to a scoring stream, or None if it has never started."""
    record_path = f"{checkpoint_dir}/{_MODEL_RECORD}"
    return (
        files.read_json(spark, record_path)["folder"]
        if files.exists(spark, record_path)
        else None
    )


def score_deliveries(
    deliveries_df: DataFrame,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score deliveries with a saved model and append to Parquet. State holds only delivery IDs.

    The model is pinned in the checkpoint directory. Restarting with a different model raises an
    error, so the output never mixes scores from two models.
    """
    spark = deliveries_df.sparkSession
    model = load_model(model_dir)
    record_path = f"{checkpoint_dir}/{_MODEL_RECORD}"
    model_metadata = {"folder": files.qualify_path(spark, model_dir), "uid": model.uid}
    if not files.exists(spark, record_path):
        files.write_json(spark, record_path, model_metadata)
    elif (pinned := files.read_json(spark, record_path)) != model_metadata:
        raise SelectionError(
            f"{checkpoint_dir} was started with another model: {pinned['folder']}"
        )
    predictions_df = scoring.transform(model.stages, distinct_deliveries(deliveries_df))
    scores_df = binary_scores(predictions_df, [DELIVERY_ID, *layout.keys])
    writer = scores_df.writeStream.format("parquet").option("path", output_dir)
    return start(spark, writer, checkpoint_dir, trigger_interval)


def upsert_deliveries(
    deliveries_df: DataFrame,
    target_table: KeyedTable,
    checkpoint_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert deliveries with non-null keys into a ``snapshot_table``. The query is stateless."""
    writer = upsert_into(target_table, deliveries_df.filter(layout.key_is_filled))
    return start(deliveries_df.sparkSession, writer, checkpoint_dir, trigger_interval)
