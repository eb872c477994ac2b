"""Table helpers and SQL fragments shared by the predefined jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.functions.expressions import text_literal
from featuresieve.layout import DEFAULT_LAYOUT, LabelKind, Layout
from featuresieve.sources.tables import read_parquet
from featuresieve.sources.workspace import make_unique_path

DATABASE = "featuresieve"
KEYS = list(DEFAULT_LAYOUT.keys)
LABEL = DEFAULT_LAYOUT.label
CONTINUOUS = Layout(label_kind=LabelKind.CONTINUOUS)
MULTICLASS = Layout(label_kind=LabelKind.MULTICLASS)

# The features currently in use, in table order.
SELECTED_FEATURES = [
    "payroll_nflag",
    "segment",
    "login_qty_30d",
    "income_amt",
    "card_util_rate",
]

# Bucket edges for stratifying by monthly spend.
SPEND_EDGES = (0, 500, 1000, 2500)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def output_table_name(spark: SparkSession, name: str) -> str:
    """Return the qualified table name, creating the jobs' database in shared storage if needed."""
    location = text_literal(make_unique_path(spark, "tables"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION {location}")
    return f"{DATABASE}.{name}"


def summarize_tables(
    spark: SparkSession, data_dir: str, names: list[str], summary_fn
) -> DataFrame:
    """Apply ``summary_fn`` to each table and union the results with a leading ``table_name``."""
    summary_dfs = (
        summary_fn(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.union, summary_dfs)


MART_STRING_COLUMNS = (
    "segment",
    "region_code",
    "channel",
    "occupation",
    "education",
    "family_status",
    "device_kind",
    "tariff_name",
)
MART_NUMERIC_COLUMNS_SQL = (
    f"* EXCLUDE (epk_id, report_dt, target, {', '.join(MART_STRING_COLUMNS)})"
)
FOLD_SQL = "(ntile(5) OVER (PARTITION BY target ORDER BY epk_id, report_dt))::INT"


def valid_rows_sql(table: str, label_predicate: str = "target IN (0, 1)") -> str:
    return f"""(
        SELECT * FROM (
            SELECT * FROM (SELECT DISTINCT * FROM {table})
            QUALIFY count(*) OVER (PARTITION BY epk_id, report_dt) = 1)
        WHERE epk_id IS NOT NULL AND report_dt IS NOT NULL AND {label_predicate})"""


def categories_sql(
    table: str, columns: tuple[str, ...] = MART_STRING_COLUMNS, keep: str = ""
) -> str:
    """Build SQL that unpivots non-null strings into (feature, category) rows.

    ``keep`` lists any passthrough columns and must end with a comma.
    """
    column_list = ", ".join(columns)
    return f"""(UNPIVOT (SELECT {keep} {column_list} FROM {table})
                ON {column_list} INTO NAME feature VALUE category)"""
