"""Helpers for adding result columns to a DataFrame without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import quote


def column(name: str) -> Column:
    return F.col(quote(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8: nulls become empty strings and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def pack(input_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased_columns = (expr.alias(name) for name, expr in temp_columns.items())
    return input_df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    passthrough_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *(result.alias(name) for name, result in results.items()),
    )
