"""Fit medians and category dictionaries on a training table and apply them to other rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.functions.expressions import (
    non_string_columns,
    quote,
    quote_all,
    string_columns,
)
from featuresieve.functions.routing import Route
from featuresieve.layout import DEFAULT_LAYOUT
from featuresieve.operators import dictionaries, preparation, quantiles
from featuresieve.operators.folds import Folds
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.preparation import Routing
from featuresieve.operators.profiling import IMPUTED_SUFFIX, INDEXED_SUFFIX
from featuresieve.operators.rows import materialize_valid_rows
from featuresieve.plans.refresh import DELIVERY_ID, distinct_deliveries
from featuresieve.queries.common import (
    FOLD_SQL,
    KEYS,
    LABEL,
    MART_NUMERIC_COLUMNS_SQL,
    MART_STRING_COLUMNS,
    categories_sql,
    read_table,
    valid_rows_sql,
)
from featuresieve.sources.files import write_json
from featuresieve.sources.tables import create_summary_df
from featuresieve.sources.workspace import make_unique_path

logger = logging.getLogger(__name__)


def _read_mart(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    mart_df = read_table(spark, data_dir, "feature_mart")
    return mart_df, DEFAULT_LAYOUT.features(mart_df)


def _select_distinct_deliveries(
    prepared_df: DataFrame, columns: list[str], suffix: str = ""
) -> DataFrame:
    """Select and suffix columns, deduplicating last, when rows are narrow and have no strings."""
    alias_exprs = [f"{quote(name)} AS {quote(name + suffix)}" for name in columns]
    return distinct_deliveries(prepared_df.selectExpr(DELIVERY_ID, *alias_exprs))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median of each numeric mart feature, usually in two counting passes."""
    mart_df, features = _read_mart(spark, data_dir)
    return quantiles.approximate_medians(mart_df, non_string_columns(mart_df, features))


def fold_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's exact imputation medians from the other four folds to avoid leakage."""
    mart_df, features = _read_mart(spark, data_dir)
    median_features = Routing.of(mart_df, features).by_route[Route.MEDIAN]
    folds = Folds()
    valid_df = materialize_valid_rows(mart_df, features=median_features)
    medians = quantiles.interpolated_medians(
        folds.assign(valid_df, DEFAULT_LAYOUT), median_features, folds
    )
    rows = [(fold, name, *stats) for (name, fold), stats in medians.items()]
    schema = "fold int, feature string, n_present bigint, median_value double"
    return create_summary_df(spark, rows, schema)


FOLD_MEDIANS_SQL = f"""
WITH folded AS (
    SELECT {FOLD_SQL} AS own, COLUMNS('_amt|_nv|_rate')::DOUBLE FROM {valid_rows_sql("feature_mart")}
    UNION ALL BY NAME SELECT 0 AS own),
long AS (FROM folded UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE own))))
SELECT fold::INT AS fold, feature, count(v) FILTER (own != fold AND NOT isnan(v)) AS n_present,
       median(v) FILTER (own != fold AND NOT isnan(v)) AS median_value
FROM (SELECT *, unnest(range(1, 6)) AS fold FROM long) GROUP BY ALL
"""


def frequency_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories of each string feature in the mart by descending frequency."""
    mart_df, features = _read_mart(spark, data_dir)
    dictionary_df = dictionaries.build_frequency_dictionary(
        mart_df, string_columns(mart_df, features)
    )
    return dictionary_df.withColumn("code", F.expr("int(code)"))


def _frequency_dictionary_sql(table: str) -> str:
    return f"""
SELECT feature, category, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) - 1)::INT AS code
FROM {categories_sql(table)} GROUP BY feature, category
"""


FREQUENCY_DICTIONARY_SQL = _frequency_dictionary_sql("feature_mart")


def sorted_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each legacy string column's values in sorted order, for any cardinality or length."""
    legacy_df = read_table(spark, data_dir, "legacy_mart")
    return dictionaries.build_ordinal_dictionary(
        legacy_df, string_columns(legacy_df, legacy_df.columns)
    )


def _sorted_dictionary_sql(source_sql: str) -> str:
    return f"""
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
FROM {source_sql} GROUP BY feature, category
"""


_LEGACY_CATEGORIES_SQL = """(
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_mart)
          ON COLUMNS(*) INTO NAME feature VALUE category)
    WHERE feature IN (
        SELECT column_name FROM (DESCRIBE legacy_mart) WHERE column_type = 'VARCHAR'))"""
SORTED_DICTIONARY_SQL = _sorted_dictionary_sql(_LEGACY_CATEGORIES_SQL)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the feed with the mart's exact medians, preserving types."""
    mart_df, features = _read_mart(spark, data_dir)
    medians = quantiles.lower_medians(mart_df, non_string_columns(mart_df, features))
    imputed_df = preparation.fill_missing(
        read_table(spark, data_dir, "feature_feed"), medians
    )
    return _select_distinct_deliveries(imputed_df, list(medians), IMPUTED_SUFFIX)


def _impute_sql(columns: str, quantile_func: str, train_filter: str = "true") -> str:
    """Build SQL that imputes each column with its median over rows matching ``train_filter``."""
    value_expr = f"if(isnan(COLUMNS({columns})::DOUBLE), NULL, COLUMNS({columns}))"
    return f"coalesce({value_expr}, {quantile_func}(if({train_filter}, {value_expr}, NULL), 0.5) OVER ())"


_MART_AND_FEED_SQL = """(
    FROM feature_mart UNION ALL BY NAME SELECT DISTINCT * EXCLUDE loaded_at FROM feature_feed)"""

MEDIAN_IMPUTE_SQL = rf"""
SELECT delivery_id, COLUMNS(* EXCLUDE delivery_id) AS "\0_imputed"
FROM (SELECT delivery_id,
             {_impute_sql("* EXCLUDE delivery_id", "quantile_disc", "delivery_id IS NULL")}
      FROM (SELECT {MART_NUMERIC_COLUMNS_SQL} FROM {_MART_AND_FEED_SQL}))
WHERE delivery_id IS NOT NULL
"""


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing counts in the feed with zero and pass flag columns through unchanged."""
    feed_df = read_table(spark, data_dir, "feature_feed")
    by_route = Routing.of(feed_df, feed_df.columns).by_route
    imputed_df = preparation.fill_missing(
        feed_df, dict.fromkeys(by_route[Route.ZERO], 0)
    )
    return _select_distinct_deliveries(
        imputed_df, by_route[Route.PASSTHROUGH] + by_route[Route.ZERO]
    )


ZERO_FILL_COUNTS_SQL = """
SELECT DISTINCT delivery_id, COLUMNS('_nflag'), coalesce(COLUMNS('_qty'), 0) FROM feature_feed
"""


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index feed strings by mart frequency rank; null and unseen values share the last code."""
    mart_df, features = _read_mart(spark, data_dir)
    string_features = string_columns(mart_df, features)
    feed_df = read_table(spark, data_dir, "feature_feed")
    lookup = Lookup.of(
        dictionaries.build_frequency_dictionary(mart_df, string_features)
    )
    indexed_df = dictionaries.index_strings(feed_df, lookup, string_features)
    return _select_distinct_deliveries(indexed_df, string_features, INDEXED_SUFFIX)


def _encode_sql(fallback: str, suffix: str = "") -> str:
    """Build SQL to look up mart strings in ``codes``; ``fallback`` may use {0} for the column."""
    return ", ".join(
        f"""coalesce((SELECT code FROM codes WHERE feature = '{name}' AND category = {name}),
                     {fallback.format(name)})::INT AS {name}{suffix}"""
        for name in MART_STRING_COLUMNS
    )


_NEXT_CODE_SQL = "(SELECT count(*) FROM codes WHERE feature = '{0}')"
_UNSEEN_OR_MISSING_SQL = "if({0} IS NULL, -2, -1)"

FREQUENCY_INDEX_SQL = f"""
WITH codes AS ({FREQUENCY_DICTIONARY_SQL})
SELECT DISTINCT delivery_id, {_encode_sql(_NEXT_CODE_SQL, "_indexed")} FROM feature_feed
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode feed strings by the mart's sorted categories; unseen is -1 and null is -2."""
    mart_df, features = _read_mart(spark, data_dir)
    string_features = string_columns(mart_df, features)
    feed_df = read_table(spark, data_dir, "feature_feed")
    lookup = Lookup.of(dictionaries.build_ordinal_dictionary(mart_df, string_features))
    encoded_df = dictionaries.encode_ordinals(feed_df, lookup, string_features)
    return _select_distinct_deliveries(encoded_df, string_features, "_ordinal")


ORDINAL_ENCODE_SQL = f"""
WITH codes AS ({_sorted_dictionary_sql(categories_sql("feature_mart"))})
SELECT DISTINCT delivery_id, {_encode_sql(_UNSEEN_OR_MISSING_SQL, "_ordinal")} FROM feature_feed
"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess valid mart rows by column type, assemble vectors and record the feature order."""
    mart_df, features = _read_mart(spark, data_dir)
    write_json(
        spark, f"{make_unique_path(spark, 'vectors')}/slots.json", {"slots": features}
    )
    valid_df = materialize_valid_rows(mart_df)
    prepared_df = preparation.prepare_by_type(valid_df, valid_df, features)
    return preparation.assemble_features(prepared_df, [*KEYS, LABEL], features)


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH usable AS {valid_rows_sql("feature_mart")},
codes AS ({_frequency_dictionary_sql("usable")}),
filled AS (
    SELECT epk_id, report_dt, target,
           {_impute_sql("* EXCLUDE (epk_id, report_dt, target)", "quantile_disc")}::DOUBLE
    FROM (SELECT * REPLACE ({_encode_sql(_NEXT_CODE_SQL)}) FROM usable))
SELECT epk_id, report_dt, target, [*COLUMNS(* EXCLUDE (epk_id, report_dt, target))] AS features
FROM filled
"""


def routed_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one vector per delivery, and record the feature order and omitted columns.

    Preprocessing is chosen by column name and fitted on the mart.
    """
    mart_df, features = _read_mart(spark, data_dir)
    routing = Routing.of(mart_df, features)
    if routing.unrouted:
        logger.warning("no slot, as they match no name pattern: %s", routing.unrouted)
    metadata = {"slots": routing.features, "unrouted": routing.unrouted}
    write_json(spark, f"{make_unique_path(spark, 'design')}/slots.json", metadata)
    feed_df = read_table(spark, data_dir, "feature_feed")
    prepared_df = _select_distinct_deliveries(
        preparation.prepare_by_name(mart_df, feed_df, routing), routing.features
    )
    return preparation.assemble_features(prepared_df, [DELIVERY_ID], routing.features)


ROUTED_DESIGN_MATRIX_SQL = f"""
WITH codes AS ({_sorted_dictionary_sql(categories_sql("feature_mart"))}),
doubles AS (
    SELECT delivery_id, COLUMNS('_nflag|_amt|_nv|_rate|_qty')::DOUBLE, {", ".join(MART_STRING_COLUMNS)}
    FROM {_MART_AND_FEED_SQL}),
prepared AS (
    SELECT delivery_id, COLUMNS('_nflag'),
           {_impute_sql("'_amt|_nv|_rate'", "quantile_cont", "delivery_id IS NULL")},
           coalesce(COLUMNS('_qty'), 0), {_encode_sql(_UNSEEN_OR_MISSING_SQL)}
    FROM doubles)
SELECT delivery_id, [*COLUMNS(* EXCLUDE delivery_id)] AS features
FROM prepared WHERE delivery_id IS NOT NULL
"""


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each candidate row for cross-validation using statistics from the other folds."""
    candidates_df = read_table(spark, data_dir, "potential_features")
    routing = Routing.of(candidates_df, DEFAULT_LAYOUT.features(candidates_df))
    folds = Folds("fold")
    folds_df = folds.assign(materialize_valid_rows(candidates_df), DEFAULT_LAYOUT)
    held_out_df = folds_df.withColumn(dictionaries.HELD_OUT, F.col(folds.column))
    prepared_df = preparation.prepare_by_name(folds_df, held_out_df, routing, folds)
    return prepared_df.selectExpr(
        *KEYS, LABEL, folds.column, *quote_all(routing.features)
    )


_OUT_OF_FOLD_MEDIANS_SQL = ", ".join(
    f"""coalesce(if(isnan({name}), NULL, {name}),
        (SELECT median(o.{name}) FROM folded o WHERE o.fold != f.fold AND NOT isnan(o.{name})))
        AS {name}"""
    for name in ("income_amt", "card_util_rate", "travel_amt_12m", "loyalty_nv")
)
_OUT_OF_FOLD_CODES_SQL = ", ".join(f"""if({name} IS NULL, -2, coalesce(list_position(
        (SELECT list_sort(list(DISTINCT o.{name})) FROM folded o WHERE o.fold != f.fold), {name}
        ), 0) - 1) AS {name}""" for name in ("segment", "branch_code"))
OUT_OF_FOLD_FEATURES_SQL = f"""
WITH folded AS (SELECT *, {FOLD_SQL} AS fold FROM {valid_rows_sql("potential_features")})
SELECT epk_id, report_dt, target, fold, payroll_nflag, closed_nflag, {_OUT_OF_FOLD_MEDIANS_SQL},
       if(calls_qty IS NULL OR isnan(calls_qty), 0, calls_qty) AS calls_qty,
       {_OUT_OF_FOLD_CODES_SQL}
FROM folded f
"""
