"""Balanced class weights, which give every class the same total weight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import quote
from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import checkpoint

SAMPLE_WEIGHT = "sample_weight"

_WEIGHT_UNIT = 2.0**-16


def count_by_class(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy(quote(label_col)).agg(F.expr("count(*) AS n_rows"))


def with_balanced_weight(
    counts_df: DataFrame, count_col: str = "n_rows", n_classes: int | None = None
) -> DataFrame:
    """Add ``weight`` = total rows / (n_classes * class rows) to the per-class counts.

    ``n_classes`` defaults to the number of non-empty classes. Empty classes get a null weight.
    """
    counts_df = checkpoint(counts_df)
    total, n_present = counts_df.selectExpr(
        f"sum({count_col})", f"count_if({count_col} > 0)"
    ).first()
    weight_expr = (
        f"try_divide(double({total or 0}), {n_classes or n_present} * {count_col})"
    )
    return counts_df.withColumn("weight", F.expr(weight_expr))


def compute_binary_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return counts and weights for labels 0 and 1, which must both occur. Others are ignored."""
    weights_df = with_balanced_weight(
        count_by_class(df.filter(f"{quote(label_col)} IN (0, 1)"), label_col)
    )
    require_both_classes({row[0] for row in weights_df.collect()})
    return weights_df


def compute_quantized_weights(class_sizes: Sequence[int]) -> list[float]:
    """Quantize balanced weights so that sums are exact and task order cannot affect tree splits."""
    weights = (
        sum(class_sizes) / (len(class_sizes) * max(size, 1)) for size in class_sizes
    )
    return [round(weight / _WEIGHT_UNIT) * _WEIGHT_UNIT for weight in weights]


def require_both_classes(labels: set) -> None:
    missing = sorted({0, 1} - labels)
    if missing:
        raise SelectionError(
            f"there is no row of class {' or '.join(map(str, missing))}"
        )


def with_sample_weight(
    df: DataFrame, label_col: str, n_classes: int | None = None
) -> DataFrame:
    """Add each row's class weight, computed from ``df`` only, as ``SAMPLE_WEIGHT``."""
    weights_df = with_balanced_weight(
        count_by_class(df, label_col), n_classes=n_classes
    )
    weights_df = weights_df.selectExpr(quote(label_col), f"weight AS {SAMPLE_WEIGHT}")
    return Lookup.of(weights_df).attach_to(df, [label_col])
