"""Join a lookup table with unique keys to a DataFrame whose join keys may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from featuresieve.functions.expressions import is_nested, is_string, quote, quote_all
from featuresieve.sources.workspace import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if it is small and a salted join otherwise."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        table = checkpoint(table)
        row_size_sql = " + ".join(_byte_size_sql(field) for field in table.schema)
        n_bytes = table.selectExpr(f"sum({row_size_sql})").first()[0] or 0
        return cls(table, n_bytes <= BROADCAST_BYTES)

    def view(self, condition: str, columns: Sequence[str]) -> "Lookup":
        """Filter and project the table without re-estimating its size."""
        return replace(self, table=self.table.filter(condition).selectExpr(*columns))

    def attach_to(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Left join the table to ``df``. Each input row appears once, with its own columns first."""
        join_keys = list(join_keys)
        if self.is_small:
            joined_df = df.join(F.broadcast(self.table), join_keys, "left")
        else:
            joined_df = _salted_left_join(df, self.table, join_keys)
        value_cols = [name for name in self.table.columns if name not in join_keys]
        return joined_df.selectExpr(*quote_all([*df.columns, *value_cols]))


def _byte_size_sql(field: StructField) -> str:
    name = quote(field.name)
    if is_nested(field):
        return f"16 + coalesce(octet_length(to_json({name})), 0)"
    if is_string(field) or isinstance(field.dataType, BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    return "16"


def _salted_left_join(
    df: DataFrame, table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join, salting hot keys across several tasks and replicating their lookup rows per salt.

    Only the hashes of the ``MAX_SALTED_KEYS`` most frequent keys are broadcast, regardless of key
    length. Other keys are too rare to cause stragglers and are joined unsalted. The salt comes from
    the row's input partition ID, which is stable across task retries and, unlike a content hash,
    also distributes duplicate rows.
    """
    key_hash = f"xxhash64({', '.join(quote_all(join_keys))}) AS _key_hash"
    n_salts = F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _n_salts")
    hot_keys_df = (
        df.selectExpr(key_hash).groupBy("_key_hash").agg(n_salts).filter("_n_salts > 1")
    )
    hot_keys_df = F.broadcast(
        checkpoint(hot_keys_df.orderBy(F.desc("_n_salts")).limit(MAX_SALTED_KEYS))
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.selectExpr("*", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined_df.selectExpr(
            *quote_all(input_df.columns), f"{salt_expr} AS _salt"
        )

    left_df = add_salt(df, "spark_partition_id() % coalesce(_n_salts, 1)")
    right_df = add_salt(table, "explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
    return left_df.join(right_df, [*join_keys, "_salt"], "left")
