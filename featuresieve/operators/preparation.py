"""Impute and encode raw features, choosing the strategy by column type or by column name.

Backward elimination preprocesses by type: strings are indexed by frequency and numeric features
are imputed with the lower median. Forward selection preprocesses by name, using interpolated
medians and ordinal encoding. Both are fitted on training rows only.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from featuresieve.concurrency import run_concurrently
from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import (
    Number,
    array_of,
    get_fields,
    is_boolean,
    is_number,
    literal,
    non_string_columns,
    nan_to_null,
    quote,
    quote_all,
    string_columns,
)
from featuresieve.functions.routing import Route, routes_of
from featuresieve.operators import dictionaries
from featuresieve.operators.dictionaries import HELD_OUT
from featuresieve.operators.folds import NO_FOLD, Folds
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.quantiles import interpolated_medians, lower_medians


def fill_missing(df: DataFrame, fill_values: dict[str, Number | None]) -> DataFrame:
    """Replace null and NaN in each given column with its fill value, preserving the column's type."""
    fill_exprs = {}
    for field in get_fields(df, fill_values):
        fill_value = literal(fill_values[field.name], field.dataType.simpleString())
        fill_exprs[field.name] = f"coalesce({nan_to_null(field)}, {fill_value})"
    return _replace_columns(df, fill_exprs)


def prepare_by_type(
    train: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Index string features and impute numeric features of ``df`` using statistics from ``train``."""
    string_cols = string_columns(train, features)
    numeric_cols = non_string_columns(train, features)
    medians, dictionary = run_concurrently(
        train.sparkSession,
        [
            lambda: lower_medians(train, numeric_cols),
            lambda: (
                Lookup.of(dictionaries.build_frequency_dictionary(train, string_cols))
                if string_cols
                else None
            ),
        ],
    )
    imputed_df = fill_missing(df, medians)
    return (
        dictionaries.index_strings(imputed_df, dictionary, string_cols)
        if string_cols
        else imputed_df
    )


def assemble_features(
    df: DataFrame, keep: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and a ``features`` array of doubles, with the feature names in its metadata."""
    vector = F.expr(
        f"CAST({array_of(f'double({name})' for name in quote_all(features))} AS array<double>)"
    )
    return df.select(
        *quote_all(keep), vector.alias("features", metadata={"slots": list(features)})
    )


@dataclass(frozen=True)
class Routing:
    """Features grouped by preprocessing route in column order, plus those matching no route."""

    by_route: dict[Route, list[str]]
    unrouted: list[str]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Routing":
        """Route features by name and type. Raise on multiple matches or an incompatible type."""
        routing = cls({route: [] for route in Route}, [])
        for field in get_fields(df, features):
            routes = routes_of(field)
            if routes:
                _validate_feature_route(field, routes)
            (routing.by_route[routes[0]] if routes else routing.unrouted).append(
                field.name
            )
        return routing

    @property
    def features(self) -> list[str]:
        """All routed features, ordered by route."""
        return [name for route in Route for name in self.by_route[route]]


def prepare_by_name(
    train: DataFrame, df: DataFrame, routing: Routing, folds: Folds | None = None
) -> DataFrame:
    """Impute and encode the routed features of ``df`` using statistics from ``train``.

    With ``folds``, each held-out fold's statistics are computed from the other folds of ``train``
    in shared passes. The ``HELD_OUT`` column of ``df`` selects which statistics apply to each row.
    """
    median_cols = routing.by_route[Route.MEDIAN]
    string_cols = routing.by_route[Route.ORDINAL]
    medians, dictionary = run_concurrently(
        train.sparkSession,
        [
            lambda: interpolated_medians(train, median_cols, folds),
            lambda: (
                Lookup.of(
                    dictionaries.build_ordinal_dictionary(train, string_cols, folds)
                )
                if string_cols
                else None
            ),
        ],
    )

    def build_median_sql(name: str) -> str:
        if not folds:
            return literal(medians[name, NO_FOLD][1])
        fold_medians = array_of(
            literal(medians[name, fold][1]) for fold in folds.numbers
        )
        return f"element_at({fold_medians}, {HELD_OUT})"

    fill_exprs = {
        field.name: f"coalesce(double({nan_to_null(field)}), {build_median_sql(field.name)})"
        for field in get_fields(df, median_cols)
    }
    df = fill_missing(
        _replace_columns(df, fill_exprs), dict.fromkeys(routing.by_route[Route.ZERO], 0)
    )
    return (
        dictionaries.encode_ordinals(df, dictionary, string_cols) if string_cols else df
    )


def _validate_feature_route(field: StructField, routes: list[Route]) -> None:
    if len(routes) > 1:
        raise SelectionError(
            f"rename {field.name}: it matches the routes {', '.join(routes)}"
        )
    if routes != [Route.ORDINAL] and not (is_number(field) or is_boolean(field)):
        type_name = field.dataType.simpleString()
        raise SelectionError(
            f"{field.name} is named like a number but has the type {type_name}"
        )


def _replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quote(name)}"
                if name in expressions
                else quote(name)
            )
            for name in df.columns
        ]
    )
