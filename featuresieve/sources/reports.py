"""CSV report I/O and naming conventions for run artefacts."""

import logging
import threading
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuresieve.functions.expressions import quote, quote_all
from featuresieve.sources import files

logger = logging.getLogger(__name__)

IMPORTANCES = "importances"
METRICS = "metrics"
SELECTED_FEATURES = "selected-features"

# Artefact name templates; {started} is the run's start time in START_TIME_FORMAT.
START_TIME_FORMAT = "%Y-%m-%dT%H-%M-%S"
REPORT_NAMES = {
    IMPORTANCES: "rfe-{started}-importances.csv",
    METRICS: "rfe-{started}-metrics.csv",
    SELECTED_FEATURES: "sfs-{started}-selected-features.csv",
}
MODEL_FOLDER = "model-rfe-{started}"

# Use RFC 4180 quoting and preserve whitespace so that names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A path is not reserved until its write starts, so serialize publishing within an application.
_publish_lock = threading.RLock()


def start_time() -> str:
    """Return the current UTC time formatted for artefact names."""
    return datetime.now(UTC).strftime(START_TIME_FORMAT)


def model_folder(model_path: str, started: str) -> str:
    return f"{model_path}/{MODEL_FOLDER.format(started=started)}"


def default_folder(spark: SparkSession) -> str:
    """Return the default report directory, under the Spark warehouse.

    The warehouse is shared by all executors and, unlike scratch space, is persistent.
    """
    return (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/featuresieve/reports"
    )


def publish_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str | None,
    started: str,
) -> dict[str, str]:
    """Write a run's reports, log their full paths and return the paths by report type.

    If the names collide with a run that started in the same second, the next free second is used.
    """
    folder = files.qualify_path(spark, folder or default_folder(spark))
    paths = {
        kind: f"{folder}/{REPORT_NAMES[kind].format(started=started)}"
        for kind in reports
    }
    with _publish_lock:
        if any(files.exists(spark, path) for path in paths.values()):
            next_second = datetime.strptime(started, START_TIME_FORMAT) + timedelta(
                seconds=1
            )
            return publish_reports(
                spark, reports, folder, next_second.strftime(START_TIME_FORMAT)
            )
        for kind, report in reports.items():
            write_csv(report.coalesce(1), paths[kind])
            logger.info("wrote %s", paths[kind])
    return paths


def read_reports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read a run's reports in long format: ``report``, ``n_features``, ``item``, ``value``.

    ``item`` is a feature name or ``<set>_<metric>``. ``n_features`` is the number of features in
    the corresponding fit or selection.
    """

    def read_report(kind: str, path: str) -> DataFrame:
        raw_df = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path)
        if kind == METRICS:
            long_df = raw_df.selectExpr(
                "n_features", "concat(set, '_', metric) AS item", "value"
            )
        elif kind == IMPORTANCES:
            non_null_df = raw_df.unpivot("feature", None, "fit", "value").filter(
                "value IS NOT NULL"
            )
            n_features_expr = "count(*) OVER (PARTITION BY fit) AS n_features"
            long_df = non_null_df.selectExpr(
                n_features_expr, "feature AS item", "value"
            )
        else:
            # The report is a single file read by a single task, so row order is preserved.
            n_features_expr = "monotonically_increasing_id() + 1 AS n_features"
            long_df = raw_df.selectExpr(
                n_features_expr, "feature AS item", "f1 AS value"
            )
        return long_df.selectExpr(
            f"'{kind}' AS report", "int(n_features)", "item", "double(value)"
        )

    return reduce(
        DataFrame.union, (read_report(kind, path) for kind, path in paths.items())
    )


def write_csv(report: DataFrame, path: str) -> None:
    """Write a new CSV directory, creating its parents. Nulls are written as empty fields."""
    report.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.options(multiLine=True, **_CSV_OPTIONS).schema(schema).csv(path)


def write_csv_per_run(
    report: DataFrame, folder: str, run_col: str, order: list[str]
) -> DataFrame:
    """Write one sorted CSV per value of ``run_col``, without that column, and read them all back.

    The run name is prefixed and URL-encoded in the partition directory name, so that any string,
    including an empty one, round-trips.
    """
    partitioned_df = report.withColumn(
        "report", F.expr(f"concat('run-', url_encode({quote(run_col)}))")
    )
    partitioned_df = (
        partitioned_df.drop(run_col)
        .repartition("report")
        .sortWithinPartitions("report", *order)
    )
    partitioned_df.write.options(**_CSV_OPTIONS).partitionBy("report").csv(folder)
    written_df = read_csv(report.sparkSession, folder, partitioned_df.schema)
    written_df = written_df.withColumn(
        run_col, F.expr("url_decode(substring(report, length('run-') + 1))")
    )
    return written_df.select(*quote_all(report.columns))
