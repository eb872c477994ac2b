"""Helpers for reading Parquet streams and starting checkpointed streaming queries."""

import re
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from featuresieve.sources.files import is_file
from featuresieve.sources.keyed_table import KeyedTable
from featuresieve.sources.tables import get_recursive_lookup_options

# Without a watermark, state grows unbounded. RocksDB keeps it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory tree, reading at most ``max_files`` files per trigger."""
    reader = spark.readStream.schema(schema).options(
        **get_recursive_lookup_options(spark, path)
    )
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express the single file as a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_dir``.

    With a ``trigger_interval`` such as "1 minute" the query keeps running; otherwise it processes
    the available data and stops. ``STATE_SETTINGS`` apply unless the session overrides them.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config when it starts.
    with _start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def upsert_into(
    target_table: KeyedTable,
    updates_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into the table. Replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target_table.upsert(transform(batch_df) if transform else batch_df)

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
