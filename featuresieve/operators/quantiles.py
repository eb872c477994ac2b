"""Medians and other quantiles of many columns at once.

Spark's exact ``percentile`` collects all of a column's distinct values in one task, and its sketch
is slow for dozens of columns. This module uses iterative histogram refinement instead: each pass
counts the values in a bounded number of bins and keeps the bin containing the target rank. No
values are sorted, and only counts are shuffled. The search usually converges in two passes, and an
exact result takes three for billions of rows.
"""

from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
)

from featuresieve.functions.expressions import (
    Number,
    array_of,
    get_fields,
    nan_to_null,
    quote,
)
from featuresieve.operators.folds import NO_FOLD, Folds
from featuresieve.sources.tables import create_summary_df

# 1-based ascending ranks among a column's n non-missing values.
LOWER_MIDDLE = "(n + 1) div 2"
UPPER_MIDDLE = "n div 2 + 1"
QUARTILES = ("(n + 3) div 4", "(n + 1) div 2", "(3 * n + 3) div 4")
DECILES = tuple(f"({i} * n + 9) div 10" for i in range(1, 10))

BINS_PER_DOUBLING = 32
BINS_PER_REFINEMENT = 8192
MAX_VALUES_PER_TASK = 500_000

# Number of decimal digits a double can represent without loss of precision.
_EXACT_DIGITS = 15


class OrderStatistics(NamedTuple):
    """The count of non-null, non-NaN values, and the values at the requested ranks, if any."""

    n_present: int = 0
    values: tuple[Number, ...] = ()


def order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    folds: Folds | None = None,
    relative_error: float = 0,
) -> dict[tuple[str, int], OrderStatistics]:
    """Return the values at ``ranks``, keyed by column and held-out fold.

    A value's rank may be up to ``relative_error * n`` below the requested rank. With ``folds``,
    each fold's entry is computed from all other folds. Otherwise, a single ``NO_FOLD`` entry
    covers all rows.
    """
    held_out_folds = folds.numbers if folds else [NO_FOLD]
    fields = get_fields(rows, columns)
    stats = (
        _search_order_statistics(rows, fields, "double", ranks, folds, relative_error)
        if fields
        else {}
    )

    result = {}
    for field in fields:
        keys = [(field.name, fold) for fold in held_out_folds]
        values = [
            value for key in keys for value in stats.get(key, OrderStatistics()).values
        ]
        if any(exceeds_double_precision(value, field.dataType) for value in values):
            stats.update(
                _search_order_statistics(
                    rows, [field], field.dataType.simpleString(), ranks, folds
                )
            )
        for key in keys:
            n_present, values = stats.get(key, OrderStatistics())
            typed_values = tuple(
                _cast_to_type(value, field.dataType) for value in values
            )
            result[key] = OrderStatistics(n_present, typed_values)
    return result


def lower_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, Number | None]:
    """Return each column's exact lower median, preserving the column's type."""
    stats = order_statistics(rows, columns, [LOWER_MIDDLE])
    return {
        column: next(iter(stats[column, NO_FOLD].values), None) for column in columns
    }


def interpolated_medians(
    rows: DataFrame, columns: Sequence[str], folds: Folds | None = None
) -> dict[tuple[str, int], tuple[int, float | None]]:
    """Return the non-missing count and exact interpolated median per column and held-out fold."""
    stats = order_statistics(rows, columns, [LOWER_MIDDLE, UPPER_MIDDLE], folds)
    return {
        key: (n_present, _midpoint(*map(float, values)) if values else None)
        for key, (n_present, values) in stats.items()
    }


def approximate_medians(
    rows: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Return an observed value per column whose quantile is within ``relative_error`` of 0.5."""
    stats = order_statistics(
        rows, columns, [LOWER_MIDDLE], relative_error=relative_error
    )
    medians = [
        (column, n_present, float(values[0]) if values else None)
        for (column, _), (n_present, values) in stats.items()
    ]
    schema = "feature string, n_present bigint, median_value double"
    return create_summary_df(rows.sparkSession, medians, schema)


def approximate_edges(
    rows: DataFrame, column: str, n_buckets: int, relative_error: float = 0.001
) -> list[float]:
    """Estimate equal-frequency bucket edges in one pass. The result may contain duplicates."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    # Halve the requested error to allow for the error from merging per-task sketches.
    return rows.approxQuantile(quote(column), probabilities, relative_error / 2)


def exceeds_double_precision(value: Number, data_type: DataType) -> bool:
    """Check whether a double may not distinguish ``value`` from adjacent ``data_type`` values."""
    if isinstance(data_type, DecimalType):
        return abs(value) >= 10 ** (_EXACT_DIGITS - data_type.scale)
    return isinstance(data_type, LongType) and abs(value) >= 10**_EXACT_DIGITS


def _search_order_statistics(
    rows: DataFrame,
    fields: Sequence[StructField],
    sql_type: str,
    ranks: Sequence[str],
    folds: Folds | None,
    relative_error: float = 0,
) -> dict[tuple[str, int], OrderStatistics]:
    """Refine a bracket per column, held-out fold and rank until its minimum is within tolerance."""

    def has_converged(bracket: Row) -> bool:
        return (
            bracket.low == bracket.high
            or bracket.rank - 1 <= relative_error * bracket.n
        )

    converged = []
    brackets = _initial_brackets(
        _unpivot_values(rows, fields, sql_type, folds), ranks, folds
    )
    while brackets:
        converged += [bracket for bracket in brackets if has_converged(bracket)]
        brackets = [bracket for bracket in brackets if not has_converged(bracket)]
        if brackets:
            pending_slots = {bracket.slot for bracket in brackets}
            pending_fields = [
                field if slot in pending_slots else None
                for slot, field in enumerate(fields)
            ]
            brackets = _refine_brackets(
                _unpivot_values(rows, pending_fields, sql_type, folds),
                brackets,
                sql_type,
            )

    brackets_by_key = defaultdict(list)
    for bracket in sorted(converged, key=lambda bracket: bracket.wanted):
        brackets_by_key[fields[bracket.slot].name, bracket.held_out].append(bracket)
    return {
        key: OrderStatistics(group[0].n, tuple(bracket.low for bracket in group))
        for key, group in brackets_by_key.items()
    }


def _unpivot_values(
    rows: DataFrame,
    fields: Sequence[StructField | None],
    sql_type: str,
    folds: Folds | None,
) -> DataFrame:
    """Unpivot non-missing values to (fold, slot, value). A None field only reserves its slot."""
    values_expr = array_of(
        f"CAST({nan_to_null(f) if f else 'NULL'} AS {sql_type})" for f in fields
    )
    return rows.selectExpr(
        f"{quote(folds.column) if folds else -1} AS fold",
        f"posexplode({values_expr}) AS (slot, value)",
    ).filter("value IS NOT NULL")


def _initial_brackets(
    values_df: DataFrame, ranks: Sequence[str], folds: Folds | None
) -> list[Row]:
    """Bracket each rank using log-scale bins, which need no known range and merge across folds."""
    magnitude = f"rint((log2(abs(double(value))) + 1100) * {BINS_PER_DOUBLING})"
    binned_df = values_df.withColumn(
        "bin", F.expr(f"coalesce(sign(value) * {magnitude}, 0)")
    )
    histogram_df = _histogram(binned_df, ["slot", "fold"])
    if folds:
        histogram_df = (
            histogram_df.withColumn("held_out", F.expr(f"explode({folds.all_numbers})"))
            .filter("held_out != fold")
            .repartition("slot", "held_out")
            .groupBy("slot", "held_out", "bin")
            .agg(
                *map(
                    F.expr,
                    ["sum(size) AS size", "min(low) AS low", "max(high) AS high"],
                )
            )
        )
    else:
        histogram_df = histogram_df.withColumn("held_out", F.lit(NO_FOLD))
    cumulative_df = histogram_df.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY slot, held_out) AS n",
        "sum(size) OVER (PARTITION BY slot, held_out ORDER BY bin) - size AS before",
    )
    return _find_rank_bins(
        cumulative_df.selectExpr(
            "*", f"posexplode({array_of(ranks)}) AS (wanted, rank)"
        )
    )


def _refine_brackets(
    values_df: DataFrame, brackets: list[Row], sql_type: str
) -> list[Row]:
    """Narrow brackets using equal-width bins, or one bin per value once each fits in one task."""
    schema = f"""slot int, held_out int, wanted int, n bigint,
                 rank bigint, size bigint, low {sql_type}, high {sql_type}"""
    in_range_df = values_df.join(
        F.broadcast(create_summary_df(values_df.sparkSession, brackets, schema)), "slot"
    )
    in_range_df = in_range_df.filter("value BETWEEN low AND high AND fold != held_out")
    if max(bracket.size for bracket in brackets) <= MAX_VALUES_PER_TASK:
        bin_expr = "value"
    else:
        bin_expr = (
            f"floor(double(value - low) / double(high - low) * {BINS_PER_REFINEMENT})"
        )
    binned_df = in_range_df.withColumn("bin", F.expr(bin_expr))
    histogram_df = _histogram(binned_df, ["slot", "held_out", "wanted", "n", "rank"])
    offset_expr = "sum(size) OVER (PARTITION BY slot, held_out, wanted ORDER BY bin) - size AS before"
    return _find_rank_bins(histogram_df.selectExpr("*", offset_expr))


def _histogram(binned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return binned_df.groupBy(*group_cols, "bin").agg(
        *map(F.expr, ["count(*) AS size", "min(value) AS low", "max(value) AS high"])
    )


def _find_rank_bins(histogram_df: DataFrame) -> list[Row]:
    """Collect the bin containing each target rank per column and fold, with the rank within it."""
    matched_df = histogram_df.filter("before < rank AND rank <= before + size")
    return matched_df.selectExpr(
        "slot",
        "held_out",
        "wanted",
        "n",
        "rank - before AS rank",
        "size",
        "low",
        "high",
    ).collect()


def _cast_to_type(value: Number, data_type: DataType) -> Number:
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return value if isinstance(data_type, FloatType | DoubleType) else int(value)


def _midpoint(lower: float, upper: float) -> float:
    return lower if lower == upper else lower / 2 + upper / 2
