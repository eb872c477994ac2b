"""Stratified tiles, folds and holdout sets of exact sizes, and splits by a supplied key list.

Except for the key-list functions, these require unique, non-null keys, as returned by
``get_valid_rows``. A split is determined by the keys and the seed, so it is unaffected by input
order, partitioning or retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import (
    count_true,
    literal,
    quote,
    quote_all,
    deterministic_random,
    struct_of,
)
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.ranking import (
    GROUP_SIZE,
    POSITION,
    with_drawn_position,
    with_position,
)

N_TILES = 5
TEST_TILE = 1


@dataclass(frozen=True)
class RowOrder:
    """Sort expressions that order rows without ties, and whether the first one is random."""

    parts: list[str]
    is_random: bool


def random_order(keys: Sequence[str], seed: int) -> RowOrder:
    """Return a seeded random ordering with the key as a tiebreaker."""
    return RowOrder(
        [deterministic_random(keys, seed), *quote_all(keys)], is_random=True
    )


def key_order(keys: Sequence[str]) -> RowOrder:
    """Return an ordering by key, used for unshuffled folds."""
    return RowOrder(quote_all(keys), is_random=False)


def set_name_expr(tile_col: str) -> str:
    return f"IF({quote(tile_col)} = {TEST_TILE}, 'test', 'train')"


def assign_tiles_by_sort(
    df: DataFrame,
    stratum_col: str,
    order: RowOrder,
    tile_col: str = "tile",
    n_tiles: int = N_TILES,
) -> DataFrame:
    """Add ``ntile(n_tiles) OVER (PARTITION BY stratum_col ORDER BY order)``, using all executors.

    This sorts entire rows, so it suits narrow tables. Use ``assign_tiles_by_boundaries`` for wide
    tables.
    """
    sort_keys = {f"_order_{i}": F.expr(expr) for i, expr in enumerate(order.parts)}
    rank_fn = with_drawn_position if order.is_random else with_position
    ranked_df = rank_fn(df.withColumns(sort_keys), [stratum_col], list(sort_keys))
    base_size = f"({GROUP_SIZE} div {n_tiles})"
    remainder = f"({GROUP_SIZE} % {n_tiles})"
    tile_index = f"""IF({POSITION} < {remainder} * ({base_size} + 1),
                   {POSITION} div ({base_size} + 1),
                   ({POSITION} - {remainder}) div {base_size})"""
    return ranked_df.selectExpr(
        *quote_all(df.columns), f"int({tile_index}) + 1 AS {quote(tile_col)}"
    )


def assign_tiles_by_boundaries(
    df: DataFrame,
    stratum_col: str,
    order: RowOrder,
    tile_col: str = "tile",
    n_tiles: int = N_TILES,
) -> DataFrame:
    """Assign the same tiles as ``assign_tiles_by_sort`` without shuffling entire rows.

    Only the sort keys are sorted, to find each tile's lower bound. A row's tile is the number of
    lower bounds in its stratum that are at or below its sort key. ``df`` is read twice.
    """
    sort_cols = [f"_part_{i}" for i in range(len(order.parts))]
    sort_exprs = [f"{expr} AS {name}" for expr, name in zip(order.parts, sort_cols)]
    sort_keys_df = df.selectExpr(quote(stratum_col), *sort_exprs)
    tiled_df = assign_tiles_by_sort(
        sort_keys_df, stratum_col, replace(order, parts=sort_cols), "_tile", n_tiles
    )
    bound_cols = {f"_start_{tile}": tile for tile in range(1, n_tiles + 1)}
    bounds_df = tiled_df.groupBy(quote(stratum_col)).agg(
        *[
            F.expr(
                f"min({struct_of(sort_cols)}) FILTER (WHERE _tile = {tile}) AS {bound_col}"
            )
            for bound_col, tile in bound_cols.items()
        ]
    )
    tile_expr = count_true(
        f"{bound_col} <= {struct_of(sort_exprs)}" for bound_col in bound_cols
    )
    joined_df = Lookup.of(bounds_df).attach_to(df, [stratum_col])
    return joined_df.selectExpr(
        *quote_all(df.columns), f"{tile_expr} AS {quote(tile_col)}"
    )


def compute_tile_distribution(
    tiled_df: DataFrame, stratum_col: str, tile_col: str = "tile"
) -> DataFrame:
    """Return the row count per stratum and tile, and the stratum's share of that tile."""
    grouped = tiled_df.groupBy(quote(stratum_col), F.col(quote(tile_col)).alias("tile"))
    return grouped.agg(F.expr("count(*) AS n_rows")).selectExpr(
        "*",
        f"{set_name_expr('tile')} AS set_name",
        "n_rows / sum(n_rows) OVER (PARTITION BY tile) AS class_share",
    )


def compute_holdout_sizes(df: DataFrame, stratum_col: str) -> DataFrame:
    """Return the number of test and training rows for each stratum."""
    n_test = f"(count(*) + {N_TILES - 1}) div {N_TILES}"
    return df.groupBy(quote(stratum_col)).agg(
        F.expr(f"{n_test} AS n_test"), F.expr(f"count(*) - {n_test} AS n_train")
    )


def with_bucket(
    df: DataFrame, column: str, edges: Sequence[float], bucket_col: str = "bucket"
) -> DataFrame:
    """Bucket a continuous column into strata by counting the edges at or below each value.

    Unlike ``Bucketizer``, this accepts duplicate edges, which occur in the quantiles of a target
    with many tied values.
    """
    bucket_expr = count_true(f"{literal(edge)} <= {quote(column)}" for edge in edges)
    return df.withColumn(bucket_col, F.expr(bucket_expr))


def require_disjoint(
    split_df: DataFrame, keys: Sequence[str], set_col: str = "set_name"
) -> None:
    """Raise ``SelectionError`` if any key is in both the train and test sets."""
    is_test = f"{quote(set_col)} = 'test'"
    in_both = F.expr(f"bool_or({is_test}) AND NOT bool_and({is_test}) AS _in_both")
    n_shared = (
        split_df.groupBy(*quote_all(keys)).agg(in_both).filter("_in_both").count()
    )
    if n_shared:
        raise SelectionError(f"train and test share {n_shared} keys")


def get_key_membership(
    keys_df: DataFrame, keys: Sequence[str], tile_col: str = "tile"
) -> DataFrame:
    """Return one row per key with ``_in_train`` and ``_in_test`` flags. Both may be true."""
    is_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in quote_all([*keys, tile_col])
    )
    return (
        keys_df.filter(is_not_null)
        .groupBy(*quote_all(keys))
        .agg(
            F.expr(f"bool_or({quote(tile_col)} != {TEST_TILE}) AS _in_train"),
            F.expr(f"bool_or({quote(tile_col)} = {TEST_TILE}) AS _in_test"),
        )
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row once per ``set_name`` containing its key, doing both semi joins in one pass."""
    joined_df = Lookup.of(get_key_membership(keys_df, keys)).attach_to(df, keys)
    sets_expr = "explode(array(IF(_in_train, 'train', NULL), IF(_in_test, 'test', NULL))) AS set_name"
    return joined_df.selectExpr(sets_expr, *quote_all(df.columns)).filter(
        "set_name IS NOT NULL"
    )


def filter_training_rows_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in the training set and not in the test set."""
    train_keys_df = get_key_membership(keys_df, keys).filter(
        "_in_train AND NOT _in_test"
    )
    joined_df = Lookup.of(train_keys_df.drop("_in_test")).attach_to(df, keys)
    return joined_df.filter("_in_train").drop("_in_train")


def audit_split_overlap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarize train/test leakage in one row. Pairs are counted per key, never materialized."""
    key_counts_df = df.groupBy(*quote_all(keys)).agg(F.expr("count(*) AS _n_rows"))
    joined_df = key_counts_df.join(
        get_key_membership(keys_df, keys), list(keys), "left"
    )

    def sum_if(expr: str, condition: str) -> str:
        return f"coalesce(sum(IF({condition}, {expr}, 0)), 0)"

    in_both = "_in_train AND _in_test"
    return joined_df.selectExpr(
        f"{sum_if('_n_rows', '_in_train')} AS train_rows",
        f"{sum_if('_n_rows', '_in_test')} AS test_rows",
        f"{sum_if('_n_rows', '_in_test IS NULL')} AS unassigned_rows",
        f"{sum_if('1', in_both)} AS shared_keys",
        f"{sum_if('_n_rows * _n_rows', in_both)} AS overlap_pairs",
    ).selectExpr("*", "overlap_pairs = 0 AS disjoint")
