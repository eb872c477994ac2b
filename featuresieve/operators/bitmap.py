"""Approximate key membership test for prefiltering wide rows without shuffling them.

Keys are hashed into a fixed-size bitmap, so it can be broadcast regardless of the number of keys.
As in a Bloom filter, a fuller bitmap gives more false positives but never false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import quote_all
from featuresieve.sources.workspace import checkpoint

# Maximum number of 64-bit words in the bitmap. Ten million keys set 7% of the bits.
BITMAP_WORDS = 1 << 21

_BIT_MASK_SQL = "(1L << int(_hash & 63))"


def flag_members(
    df: DataFrame, hash_sql: str, hashes: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key hash may be in ``hashes``.

    The flag is false only if the value of ``hash_sql`` is absent from the single-column ``hashes``.
    """
    word_idx = F.expr(f"pmod(_hash >> 6, {BITMAP_WORDS}) AS _word")
    bitmap = checkpoint(
        hashes.toDF("_hash")
        .groupBy(word_idx)
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )
    return (
        df.selectExpr("*", f"{hash_sql} AS _hash")
        .select("*", word_idx)
        .join(F.broadcast(bitmap), "_word", "left")
        .selectExpr(
            *quote_all(df.columns),
            f"coalesce(_bits & {_BIT_MASK_SQL}, 0) != 0 AS {flag_column}",
        )
    )
