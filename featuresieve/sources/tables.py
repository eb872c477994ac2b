"""Readers and writers for catalog tables and Parquet directories."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import quote_all
from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.sources.files import glob_exists


def read_catalog_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table, including files in subdirectories of its location.

    Partitioned tables skip the recursive lookup, since Spark resolves their partitions itself.
    """
    if _is_partitioned(spark, table_name):
        return spark.read.table(table_name)
    # The session may have cached the file listing from an earlier non-recursive read.
    spark.catalog.refreshTable(table_name)
    return spark.read.option("recursiveFileLookup", "true").table(table_name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, including its partitions or other subdirectories."""
    return spark.read.options(**get_recursive_lookup_options(spark, path)).parquet(path)


@contextmanager
def external_table(spark: SparkSession, path: str) -> Iterator[str]:
    """Register Parquet data as a uniquely named external table; drop it on exit, keeping files."""
    table_name = f"featuresieve_input_{uuid.uuid4().hex[:16]}"
    spark.catalog.createTable(
        table_name,
        path=path,
        source="parquet",
        **get_recursive_lookup_options(spark, path),
    )
    try:
        if _is_partitioned(spark, table_name):
            spark.catalog.recoverPartitions(table_name)
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def require_different_tables(
    spark: SparkSession, input_table: str, output_table: str
) -> None:
    """Raise if the output location contains any input file or is inside the input location.

    Compares locations rather than names, since a view or another table can point to the same files.
    """
    if not spark.catalog.tableExists(output_table):
        return
    if not (output_dir := _get_table_location(spark, output_table)):
        raise SelectionError(f"the output {output_table} is not a table of files")
    input_files = read_catalog_table(spark, input_table).inputFiles()
    input_dir = _get_table_location(spark, input_table)
    if any(_is_subpath(file, output_dir) for file in input_files) or (
        input_dir and _is_subpath(output_dir, input_dir)
    ):
        raise SelectionError(
            f"the output {output_table} would overwrite the input {input_table}"
        )


def write_selected_table(
    spark: SparkSession,
    input_table: str,
    output_table: str,
    features: Sequence[str],
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Overwrite the output table with the key, label and given features of every input row.

    Rows are written to a staging table first, so a failed write leaves the existing table intact.
    """
    require_different_tables(spark, input_table, output_table)
    input_df = read_catalog_table(spark, input_table)
    unknown_features = sorted(set(features) - set(layout.features(input_df)))
    if unknown_features:
        raise SelectionError(f"{input_table} has no features {unknown_features}")
    if len(set(features)) < len(features):
        raise SelectionError(f"features are listed twice in {list(features)}")
    selected_df = input_df.select(*quote_all([*layout.key_and_label, *features]))
    staging_table = re.sub(
        "`?$", rf"_draft_{uuid.uuid4().hex[:8]}\g<0>", output_table, count=1
    )
    selected_df.write.saveAsTable(staging_table)
    spark.sql(f"DROP TABLE IF EXISTS {output_table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {output_table}")
    return spark.read.table(output_table)


def write_parquet(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``output_dir`` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(output_dir)
    written_df = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    return written_df.selectExpr(*quote_all(df.columns))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of per-feature or per-fit results, using Arrow to avoid a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_recursive_lookup_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return reader options that enable recursive file lookup unless the path is partitioned."""
    return {} if glob_exists(spark, f"{path}/*=*") else {"recursiveFileLookup": "true"}


def _is_partitioned(spark: SparkSession, table_name: str) -> bool:
    description = spark.sql(f"DESCRIBE TABLE {table_name}").collect()
    return any(row.col_name == "# Partition Information" for row in description)


def _get_table_location(spark: SparkSession, table_name: str) -> str | None:
    """Return the table's location, or None for a view.

    Skips the column rows of the DESCRIBE output, since a column may also be named ``Location``.
    """
    description = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    metadata_rows = description[len(spark.read.table(table_name).columns) :]
    return next(
        (row.data_type for row in metadata_rows if row.col_name == "Location"), None
    )


def _is_subpath(path: str, parent_dir: str) -> bool:
    """Check if ``path`` is within ``parent_dir``. ``file:/a`` and ``file:///a`` are equivalent."""
    return PurePosixPath(unquote(path)).is_relative_to(unquote(parent_dir))
