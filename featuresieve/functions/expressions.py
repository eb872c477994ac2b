"""SQL fragments for per-feature expressions.

Feature tables have hundreds of columns. A SQL string takes one JVM call, whereas the equivalent
``Column`` takes dozens, so per-feature expressions are built as strings.
"""

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

Number = int | float | Decimal


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unquote(identifier: str) -> str:
    return identifier[1:-1].replace("``", "`")


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal(value: Number | str | None, sql_type: str = "double") -> str:
    """Build a typed SQL literal that preserves full precision and supports infinities."""
    return (
        f"CAST({'NULL' if value is None else text_literal(str(value))} AS {sql_type})"
    )


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct_of(items: Iterable[str]) -> str:
    return f"struct({', '.join(items)})"


def count_true(conditions: Iterable[str]) -> str:
    """Build an expression that counts the true conditions, treating null as false."""
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0"


def is_finite(value: str) -> str:
    """Build a finiteness check: false for NaN (Spark sorts it above infinity), null for null."""
    return f"abs(double({value})) < double('inf')"


def is_string(field: StructField) -> bool:
    return isinstance(field.dataType, StringType | VarcharType | CharType)


def is_number(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_boolean(field: StructField) -> bool:
    return isinstance(field.dataType, BooleanType)


def is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType | VariantType)


def get_fields(df: DataFrame, names: Iterable[str]) -> list[StructField]:
    fields_by_name = {field.name: field for field in df.schema}
    return [fields_by_name[name] for name in names]


def string_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [field.name for field in get_fields(df, names) if is_string(field)]


def non_string_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [field.name for field in get_fields(df, names) if not is_string(field)]


def nan_to_null(field: StructField) -> str:
    """Build an expression that replaces NaN with null, preserving the column type."""
    name = quote(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return f"IF(isnan({name}), NULL, {name})"
    return name


def row_fingerprint(fields: Sequence[StructField], salt: int = 0) -> str:
    """Build a null-safe 64-bit row hash: null matches null, NaN matches NaN, and the two differ.

    ``xxhash64`` skips nulls, so (1, null) would collide with (null, 1). Each value is therefore
    prefixed with a null flag, and nested values are hashed as JSON to capture their inner nulls.
    """
    hash_inputs = [str(salt)]
    for field in fields:
        name = quote(field.name)
        hash_inputs += [
            f"isnull({name})",
            f"to_json({name})" if is_nested(field) else name,
        ]
    return f"xxhash64({', '.join(hash_inputs)})"


def deterministic_random(keys: Sequence[str], seed: int) -> str:
    """Build an expression for a uniformly distributed bigint derived only from the key and seed.

    Unlike ``rand()``, it is stable across task retries, repartitioning and restarts.
    """
    return f"xxhash64(bigint({seed:d}), {', '.join(quote_all(keys))})"
