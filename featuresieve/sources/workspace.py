"""Checkpointing and staging to truncate lineage, in the shared ``spark.checkpoint.dir`` directory.

Data that must survive executor loss is written there, never to an executor's local disk.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from featuresieve.errors import SelectionError
from featuresieve.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SelectionError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featuresieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/featuresieve/{purpose}-{uuid.uuid4().hex[:16]}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the files written by ``checkpoint`` and ``stage`` inside the block.

    DataFrames backed by those files must not be used outside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with few columns, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if cleanup := _cleanup_stack.get():
        checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
        if checkpoint_path.isDefined():
            cleanup.callback(files.remove, df.sparkSession, checkpoint_path.get())
    return checkpointed_df


def stage(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning.

    The data is written to a new directory, which is deleted when the enclosing ``scratch_space``
    exits, or otherwise when the application ends.
    """
    spark = df.sparkSession
    staging_dir = make_unique_path(spark, "staged")
    df.write.parquet(staging_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    if cleanup := _cleanup_stack.get():
        cleanup.callback(files.remove, spark, staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)
