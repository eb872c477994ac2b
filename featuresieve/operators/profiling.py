"""Feature profiling and validation checks to run before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import (
    array_of,
    get_fields,
    is_boolean,
    is_number,
    is_string,
    nan_to_null,
    quote,
    string_columns,
    struct_of,
    text_literal,
)
from featuresieve.functions.routing import routes_of
from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.operators.dictionaries import category_values
from featuresieve.operators.weights import SAMPLE_WEIGHT
from featuresieve.sources.tables import create_summary_df

# Columns that training and scoring add to a table, and the suffixes of prepared features.
RESERVED_NAMES = (SAMPLE_WEIGHT, "features", "prediction", "probability")
INDEXED_SUFFIX = "_indexed"
IMPUTED_SUFFIX = "_imputed"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def prepared_name(field: StructField) -> str:
    return field.name + (INDEXED_SUFFIX if is_string(field) else IMPUTED_SUFFIX)


def summarize_columns(
    table: DataFrame, summary_exprs: Sequence[Sequence[str]], schema: str
) -> DataFrame:
    """Compute one row per list of SQL aggregates or literals, in a single pass over the table."""
    structs = (
        struct_of(f"{expr} AS c{i}" for i, expr in enumerate(row))
        for row in summary_exprs
    )
    packed_df = table.agg(
        F.expr("count(*)"),
        F.expr(f"CAST({array_of(structs)} AS array<struct<{schema}>>) AS packed"),
    )
    return packed_df.selectExpr("inline(packed)")


def describe_features(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each feature's slot, kind, prepared name, and missing and non-missing counts."""
    summary_exprs = [
        [
            text_literal(field.name),
            str(slot),
            text_literal("string" if is_string(field) else "numeric"),
            text_literal(prepared_name(field)),
            f"count(*) - count({nan_to_null(field)})",
            f"count({nan_to_null(field)})",
        ]
        for slot, field in enumerate(get_fields(table, layout.features(table)))
    ]
    schema = """feature string, slot int, kind string, prepared_name string,
                n_missing bigint, n_present bigint"""
    return summarize_columns(table, summary_exprs, schema)


def describe_routes(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each feature's matching routes and its status: dropped, routed or ambiguous."""
    rows = []
    for field in get_fields(table, layout.features(table)):
        routes = [route.value for route in routes_of(field)]
        rows.append(
            (
                field.name,
                routes,
                {0: "dropped", 1: "routed"}.get(len(routes), "ambiguous"),
            )
        )
    schema = "feature string, routes array<string>, status string"
    return create_summary_df(table.sparkSession, rows, schema)


def describe_label(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row with the label distribution and whether the label is valid for training."""
    label_expr = nan_to_null(table.schema[layout.label])
    return table.selectExpr(
        f"count_if({label_expr} = 0) AS n_zero",
        f"count_if({label_expr} = 1) AS n_one",
        f"count_if({label_expr} IS NULL) AS n_missing",
        f"count_if({label_expr} NOT IN (0, 1)) AS n_other",
    ).selectExpr(
        "*",
        "try_divide(n_one, n_zero + n_one) AS positive_share",
        "n_zero > 0 AND n_one > 0 AND n_missing = 0 AND n_other = 0 AS trainable",
    )


def estimate_categories(table: DataFrame, max_bins: int) -> DataFrame:
    """Estimate each string column's cardinality with HyperLogLog and check it fits ``max_bins``."""
    summary_exprs = []
    for name in string_columns(table, table.columns):
        # Hash the values first because the sketch ignores empty strings.
        hash_expr = f"IF({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"
        estimate_expr = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"
        )
        summary_exprs.append(
            [text_literal(name), f"count({quote(name)})", estimate_expr]
        )
    schema = "feature string, n_present bigint, approx_categories bigint"
    estimates_df = summarize_columns(table, summary_exprs, schema)
    return estimates_df.selectExpr(
        "*", f"approx_categories + 1 <= {max_bins:d} AS fits_bins"
    )


def preflight(
    table: DataFrame, max_bins: int, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each feature's missing count, exact cardinality and first failed check, if any."""
    features = layout.features(table)
    schema_errors = schema_verdicts(table, features)
    summary_exprs = []
    for field in get_fields(table, features):
        n_present = f"count({nan_to_null(field)})"
        default_verdict = text_literal("needs_cast" if is_boolean(field) else "ok")
        verdict = f"IF({n_present} = 0, 'all_missing', {default_verdict})"
        if field.name in schema_errors:
            verdict = text_literal(schema_errors[field.name])
        default_cardinality = "0" if is_string(field) else "NULL"
        summary_exprs.append(
            [
                text_literal(field.name),
                f"count(*) - {n_present}",
                default_cardinality,
                verdict,
            ]
        )
    schema = "feature string, n_missing bigint, no_categories bigint, verdict string"

    exceeds_max_bins = f"verdict = 'ok' AND n_categories + 1 > {max_bins:d}"
    return (
        summarize_columns(table, summary_exprs, schema)
        .join(_count_categories(table, features), "feature", "left")
        .selectExpr(
            "feature",
            "n_missing",
            "coalesce(n_categories, no_categories) AS n_categories",
            f"IF({exceeds_max_bins}, 'too_many_categories', verdict) AS verdict",
        )
    )


def schema_verdicts(table: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Flag features with a name collision or an unsupported type, using only the schema."""
    fields = get_fields(table, features)
    derived_names = {
        field.name + suffix
        for field in fields
        for suffix in (INDEXED_SUFFIX, IMPUTED_SUFFIX)
    }
    verdicts = {}
    for field in fields:
        if field.name in RESERVED_NAMES or field.name in derived_names:
            verdicts[field.name] = "name_clash"
        elif not (is_number(field) or is_string(field) or is_boolean(field)):
            verdicts[field.name] = "bad_type"
    return verdicts


def raise_on_invalid_features(verdicts: dict[str, str]) -> None:
    """Raise a single ``SelectionError`` listing all invalid features, if there are any."""
    if verdicts:
        details = ", ".join(
            f"{name} ({verdict})" for name, verdict in sorted(verdicts.items())
        )
        raise SelectionError(f"unusable features: {details}")


def find_unusable_features(
    table: DataFrame, max_bins: int, layout: Layout
) -> dict[str, str]:
    """Return ``preflight`` failures, ignoring ``needs_cast`` as training casts booleans to 0/1."""
    unusable_df = preflight(table, max_bins, layout).filter(
        "verdict NOT IN ('ok', 'needs_cast')"
    )
    return {row.feature: row.verdict for row in unusable_df.collect()}


def validate_cardinality(
    train_df: DataFrame, features: Sequence[str], max_bins: int
) -> None:
    """Raise if a string feature's cardinality, plus one for unknowns, exceeds ``max_bins``."""
    invalid_df = _count_categories(train_df, features).filter(
        f"n_categories + 1 > {max_bins:d}"
    )
    raise_on_invalid_features(
        {row.feature: "too_many_categories" for row in invalid_df.collect()}
    )


def _count_categories(table: DataFrame, features: Sequence[str]) -> DataFrame:
    categories_df = category_values(table, string_columns(table, features)).distinct()
    return categories_df.groupBy("feature").agg(F.expr("count(*) AS n_categories"))
