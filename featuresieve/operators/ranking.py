"""Row numbers and running totals within groups that are too large for one task.

``Window.partitionBy(label)`` would sort an entire class in a single task. Instead, each group is
range-partitioned into slices that are processed in parallel, and only one subtotal per slice passes
through a per-group window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresieve.functions.expressions import quote_all, struct_of
from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import checkpoint, get_shuffle_partitions

POSITION = "_position"
GROUP_SIZE = "_group_size"

# Slices are hash-partitioned, so many are needed per partition to avoid skew.
SLICES_PER_PARTITION = 16

_PRECEDING_SLICES_WINDOW = "(PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_GROUP_WINDOW = "(PARTITION BY _group)"


def with_position(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``POSITION`` (the 0-based row number within the group by ``order``) and ``GROUP_SIZE``.

    The slices are the partitions of one distributed sort. Spark determines their boundaries by
    sampling, so they are checkpointed before they are counted.
    """
    sorted_df = checkpoint(
        rows.orderBy(*quote_all(groups), *order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _index",
        )
    ).withColumn("_group", _group_key(groups))
    slice_stats_df = sorted_df.groupBy("_group", "_slice").agg(
        F.expr("count(*) AS n_rows"), F.expr("min(_index) AS first_index")
    )
    offsets_df = slice_stats_df.selectExpr(
        "_group",
        "_slice",
        f"coalesce(sum(n_rows) OVER {_PRECEDING_SLICES_WINDOW}, 0) - first_index AS _offset",
        f"sum(n_rows) OVER {_GROUP_WINDOW} AS {GROUP_SIZE}",
    )
    joined_df = Lookup.of(offsets_df).attach_to(sorted_df, ["_group", "_slice"])
    return joined_df.selectExpr(
        *quote_all(rows.columns), f"_index + _offset AS {POSITION}", GROUP_SIZE
    )


def with_drawn_position(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the ``with_position`` columns when the first sort key is a uniform random bigint.

    The key's leading bits give evenly sized slices, so no sampling or checkpointing is needed.
    ``rows`` is read twice.
    """
    n_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    slice_expr = f"shiftright({order[0]}, {64 - n_bits})"
    ones_df = rows.selectExpr("*", "1L AS _one")
    cumulative_df = with_running_totals(ones_df, groups, slice_expr, order, ["_one"])
    return cumulative_df.selectExpr(
        *quote_all(rows.columns),
        f"running__one - 1 AS {POSITION}",
        f"total__one AS {GROUP_SIZE}",
    )


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    slice_expr: str,
    order: Sequence[str | Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` sums.

    ``slice_expr`` must be non-decreasing when the rows are sorted by ``order``.
    """
    sliced_df = rows.withColumns(
        {
            "_group": _group_key(groups),
            "_slice": F.expr(f"coalesce(bigint({slice_expr}), 0)"),
        }
    )
    subtotals_df = sliced_df.groupBy("_group", "_slice").agg(
        *[F.expr(f"sum({c}) AS {c}") for c in count_cols]
    )
    offsets_df = subtotals_df.selectExpr(
        "_group",
        "_slice",
        *[
            f"coalesce(sum({c}) OVER {_PRECEDING_SLICES_WINDOW}, 0) AS _earlier_{c}"
            for c in count_cols
        ],
        *[f"sum({c}) OVER {_GROUP_WINDOW} AS total_{c}" for c in count_cols],
    )
    window = Window.partitionBy("_group", "_slice").orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced_df.join(offsets_df, ["_group", "_slice"], "left").select(
        *quote_all(rows.columns),
        *[
            (F.sum(c).over(window) + F.col(f"_earlier_{c}")).alias(f"running_{c}")
            for c in count_cols
        ],
        *[f"total_{c}" for c in count_cols],
    )


def _group_key(groups: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct for use as a null-safe join key."""
    return F.expr(struct_of(quote_all(groups)))
