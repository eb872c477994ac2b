"""Validate job launches and estimate their cost from their arguments, before using cluster time.

A launch row has ``run_id``, ``job_kind`` (rfe for backward elimination, sfs for forward selection),
the names and size of its tables, and one column per setting, which is null if not specified.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions import elimination_rule as rule
from featuresieve.functions.expressions import literal
from featuresieve.settings import RANGES, CrossValidationSettings, EliminationSettings

_DEFAULTS = EliminationSettings()
_CV_DEFAULTS = CrossValidationSettings()
_BACKWARD_DEFAULTS = {
    "step": _DEFAULTS.step,
    "num_trees": _DEFAULTS.forest.num_trees,
    "max_depth": _DEFAULTS.forest.max_depth,
    "max_bins": _DEFAULTS.forest.max_bins,
    "min_instances_per_node": _DEFAULTS.forest.min_instances_per_node,
}
_IS_BACKWARD = "job_kind = 'rfe'"
_IS_FORWARD = "job_kind = 'sfs'"


def with_defaults(launches_df: DataFrame) -> DataFrame:
    """Fill nulls in the existing setting columns with their default values."""
    defaults = {"num_features": _DEFAULTS.num_features, **_BACKWARD_DEFAULTS}
    return launches_df.withColumns(
        {
            name: F.expr(f"coalesce({name}, {literal(defaults[name], sql_type)})")
            for name, sql_type in launches_df.dtypes
            if name in defaults
        }
    )


def filter_valid_elimination_settings(launches_df: DataFrame) -> DataFrame:
    """Apply defaults and keep the launches whose ``num_features`` and ``step`` are in range."""
    return with_defaults(launches_df).filter(
        f"NOT {_out_of_range_sql('num_features', 'step')}"
    )


def check_settings(launches_df: DataFrame) -> DataFrame:
    """Return each launch's effective settings and the first reason it would fail or never finish."""
    return with_defaults(launches_df).selectExpr(
        "run_id",
        "num_features",
        *[f"IF({_IS_BACKWARD}, {name}, NULL) AS {name}" for name in _BACKWARD_DEFAULTS],
        f"{_verdict_sql()} AS verdict",
    )


def elimination_schedules(launches_df: DataFrame) -> DataFrame:
    """List the fits for each feasible backward launch, assuming no importance ties. No shuffle."""
    feasible_df = filter_valid_elimination_settings(
        launches_df.filter(_IS_BACKWARD)
    ).filter("input_features >= num_features")
    iterations_df = feasible_df.selectExpr(
        "*", f"posexplode({_feature_counts_sql()}) AS (iteration, n_features)"
    )
    return iterations_df.selectExpr(
        "run_id",
        "iteration",
        "n_features",
        f"{rule.action_after('n_features')} AS action",
    )


def launch_costs(launches_df: DataFrame) -> DataFrame:
    """Estimate the forests and trees trained by each valid launch with a known feature count.

    Ignores ties and pruning. Forward selection trains one forest per fold for every remaining
    candidate at every step.
    """
    valid_df = with_defaults(launches_df).filter(
        f"{_verdict_sql()} = 'ok' AND input_features IS NOT NULL"
    )
    n_feature_sets = "num_features * (2L * input_features - num_features + 1) div 2"
    n_forests = f"""IF({_IS_BACKWARD}, size({_feature_counts_sql()}),
                       ({n_feature_sets}) * {_CV_DEFAULTS.num_folds})"""
    return valid_df.selectExpr("*", f"{n_forests} AS n_forests").selectExpr(
        "run_id",
        "job_kind",
        "n_forests",
        f"n_forests * IF({_IS_BACKWARD}, num_trees, {_CV_DEFAULTS.num_trees}) AS n_trees",
    )


def _verdict_sql() -> str:
    return f"""CASE
        WHEN job_kind IS NULL OR NOT ({_IS_BACKWARD} OR {_IS_FORWARD}) THEN 'unknown_job'
        WHEN coalesce(input_name, '') = ''
            OR {_IS_BACKWARD} AND coalesce(output_name, '') = ''
            OR {_IS_FORWARD} AND subsample IS NULL THEN 'missing_argument'
        WHEN {_out_of_range_sql("num_features")}
            OR {_IS_BACKWARD} AND {_out_of_range_sql(*_BACKWARD_DEFAULTS)}
            OR {_IS_FORWARD} AND ({_out_of_range_sql("subsample")} OR subsample > input_rows)
            THEN 'out_of_range'
        WHEN {_IS_BACKWARD} AND lower(input_name) = lower(output_name) THEN 'overwrites_input'
        WHEN input_features < num_features
            OR {_IS_FORWARD} AND input_features = num_features THEN 'too_few_features'
        ELSE 'ok' END"""


def _feature_counts_sql() -> str:
    """Return a SQL array of feature counts per fit, from ``input_features`` to ``num_features``."""
    # Each iteration scales (features - 1) by at most (1 - step), which bounds the iteration count.
    max_iterations = (
        "int(coalesce(try_divide(ln(input_features), -ln(1 - step)), 0)) + 2"
    )
    last_count = "element_at(counts, -1)"
    return f"""IF(step = 0,
        sequence(input_features, num_features, -1),
        aggregate(sequence(1, {max_iterations}), array(input_features), (counts, cut) ->
            IF({last_count} = num_features, counts, array_append(counts, {rule.count_after(last_count)}))))
    """


def _out_of_range_sql(*names: str) -> str:
    conditions = []
    for name in names:
        lower_bound, upper_bound = RANGES[name]
        conditions.append(f"{name} < {lower_bound}")
        if math.isfinite(upper_bound):
            conditions.append(f"{name} > {upper_bound}")
    return f"({' OR '.join(conditions)})"
