"""Pre-training validation of rows, keys, labels, features and job arguments."""

from pyspark.sql import DataFrame, SparkSession

from featuresieve.operators import launches, profiling, rows
from featuresieve.queries.common import (
    MART_STRING_COLUMNS,
    summarize_tables,
    read_table,
)
from featuresieve.settings import ForestSettings
from featuresieve.sources.tables import write_parquet
from featuresieve.sources.workspace import make_unique_path

_LABELLED_TABLES = [
    "feature_mart",
    "potential_features",
    "spend_mart",
    "product_mart",
    "legacy_mart",
]


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's valid rows, quarantine the rest, and return counts of all written rows.

    A single pass writes both partitions, ``status=usable`` and ``status=quarantine``.
    """
    validated_df = rows.with_verdict(read_table(spark, data_dir, "feature_mart"))
    status_df = validated_df.selectExpr(
        "*", "IF(verdict = 'usable', 'usable', 'quarantine') AS status"
    )
    written_df = write_parquet(
        status_df, make_unique_path(spark, "checked-rows"), partition_by=["status"]
    )
    return rows.count_by_status(written_df)


ROW_QUARANTINE_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM feature_mart GROUP BY ALL),
counted AS (
    SELECT epk_id, report_dt, target, n, count(*) OVER (PARTITION BY epk_id, report_dt) AS differing
    FROM versions),
judged AS (
    SELECT epk_id, target, CASE
        WHEN epk_id IS NULL OR report_dt IS NULL THEN 'null_key'
        WHEN differing > 1 THEN 'conflicting_key'
        WHEN target IS NULL OR target NOT IN (0, 1) THEN 'bad_label'
        WHEN copy_no > 0 THEN 'copy' ELSE 'usable' END AS found
    FROM (SELECT *, unnest(range(n)) AS copy_no FROM counted))
SELECT verdict, count(found) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
       count(DISTINCT epk_id) AS n_clients
FROM (VALUES ('null_key'), ('conflicting_key'), ('bad_label'), ('copy'), ('usable')) v(verdict)
LEFT JOIN judged ON found = verdict GROUP BY verdict
"""


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mart keys that would leak between train and test or be silently dropped in a split."""
    return rows.repeated_keys(read_table(spark, data_dir, "feature_mart"))


REPEATED_KEY_REPORT_SQL = """
SELECT epk_id, report_dt, sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
       count(DISTINCT target) AS n_labels,
       CASE WHEN epk_id IS NULL OR report_dt IS NULL THEN 'null_key'
            WHEN count(*) > 1 THEN 'conflict' ELSE 'copies' END AS problem
FROM (SELECT *, count(*) AS n FROM feature_mart GROUP BY ALL)
GROUP BY epk_id, report_dt HAVING sum(n) > 1 OR epk_id IS NULL OR report_dt IS NULL
"""


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each labelled table's target is valid for binary classification as is."""
    return summarize_tables(spark, data_dir, _LABELLED_TABLES, profiling.describe_label)


LABEL_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{table_name}' AS table_name, count(*) FILTER (t = 0) AS n_zero, count(*) FILTER (t = 1) AS n_one,
       count(*) FILTER (t IS NULL OR isnan(t)) AS n_missing,
       count(*) - n_zero - n_one - n_missing AS n_other,
       n_one / nullif(n_zero + n_one, 0) AS positive_share,
       n_zero > 0 AND n_one > 0 AND n_zero + n_one = count(*) AS trainable
FROM (SELECT target::DOUBLE AS t FROM {table_name})"""
    for table_name in _LABELLED_TABLES
)


def feature_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features in the mart's schema with their types and missing-value counts."""
    return profiling.describe_features(read_table(spark, data_dir, "feature_mart"))


FEATURE_DISCOVERY_SQL = f"""
WITH features AS (
    SELECT column_name AS feature, (row_number() OVER () - 1)::INT AS slot,
           column_type = 'VARCHAR' AS is_string
    FROM (DESCRIBE SELECT * EXCLUDE (epk_id, report_dt, target) FROM feature_mart)),
present AS (
    SELECT * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM feature_mart)
                   ON COLUMNS(*) INTO NAME feature VALUE v)
    WHERE feature IN {MART_STRING_COLUMNS} OR v NOT IN ('nan', '-nan'))
SELECT feature, slot, if(is_string, 'string', 'numeric') AS kind,
       feature || if(is_string, '_indexed', '_imputed') AS prepared_name,
       (SELECT count(*) FROM feature_mart) - count(v) AS n_missing, count(v) AS n_present
FROM features LEFT JOIN present USING (feature) GROUP BY feature, slot, is_string
"""


def feature_name_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's forward-selection preprocessing, flagging dropped or ambiguous ones."""
    table_names = ["feature_mart", "potential_features", "legacy_mart"]
    return summarize_tables(spark, data_dir, table_names, profiling.describe_routes)


FEATURE_NAME_ROUTING_SQL = """
SELECT table_name, column_name AS feature,
       list_filter([if(contains(column_name, '_nflag'), 'passthrough', NULL),
                    if(regexp_matches(column_name, '_amt|_nv|_rate'), 'median', NULL),
                    if(contains(column_name, '_qty'), 'zero', NULL),
                    if(data_type = 'VARCHAR', 'ordinal', NULL)], lambda r: r IS NOT NULL) AS routes,
       CASE len(routes) WHEN 0 THEN 'dropped' WHEN 1 THEN 'routed' ELSE 'ambiguous' END AS status
FROM information_schema.columns
WHERE table_name IN ('feature_mart', 'potential_features', 'legacy_mart')
  AND column_name NOT IN ('epk_id', 'report_dt', 'target')
"""


def feature_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy mart columns would fail a long-running elimination job, and why."""
    return profiling.preflight(
        read_table(spark, data_dir, "legacy_mart"), ForestSettings.max_bins
    )


FEATURE_PREFLIGHT_SQL = """
WITH features AS (
    SELECT column_name AS feature, column_type AS kind
    FROM (DESCRIBE SELECT * EXCLUDE (epk_id, report_dt, target) FROM legacy_mart)),
counts AS (
    SELECT feature, kind, count(v) FILTER (kind = 'VARCHAR' OR v NOT IN ('nan', '-nan')) AS n,
           if(kind = 'VARCHAR', count(DISTINCT v), NULL) AS n_categories
    FROM features LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_mart)
                             ON COLUMNS(*) INTO NAME feature VALUE v) USING (feature)
    GROUP BY feature, kind)
SELECT feature, (SELECT count(*) FROM legacy_mart) - n AS n_missing, n_categories, CASE
    WHEN feature IN ('sample_weight', 'features', 'prediction', 'probability')
      OR feature IN (SELECT feature || unnest(['_indexed', '_imputed']) FROM features)
        THEN 'name_clash'
    WHEN NOT regexp_full_match(kind, 'VARCHAR|BOOLEAN|FLOAT|DOUBLE|[A-Z]*INT(EGER)?|DECIMAL[^[]*')
        THEN 'bad_type'
    WHEN n = 0 THEN 'all_missing'
    WHEN kind = 'BOOLEAN' THEN 'needs_cast'
    WHEN n_categories + 1 > 128 THEN 'too_many_categories' ELSE 'ok' END AS verdict
FROM counts
"""


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to choose ``max_bins`` without a shuffle."""
    return summarize_tables(
        spark,
        data_dir,
        ["feature_mart", "legacy_mart"],
        lambda df: profiling.estimate_categories(df, ForestSettings.max_bins),
    )


def run_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each run's settings and flag runs that would fail or never terminate."""
    return launches.check_settings(read_table(spark, data_dir, "selection_runs"))


RUN_SETTINGS_CHECK_SQL = """
WITH runs AS (
    SELECT * REPLACE (
        coalesce(num_features, 1) AS num_features,
        if(job_kind = 'rfe', coalesce(step, 0.20), NULL) AS step,
        if(job_kind = 'rfe', coalesce(num_trees, 200), NULL) AS num_trees,
        if(job_kind = 'rfe', coalesce(max_depth, 7), NULL) AS max_depth,
        if(job_kind = 'rfe', coalesce(max_bins, 128), NULL) AS max_bins,
        if(job_kind = 'rfe', coalesce(min_instances_per_node, 5), NULL) AS min_instances_per_node)
    FROM selection_runs)
SELECT run_id, num_features, step, num_trees, max_depth, max_bins, min_instances_per_node, CASE
    WHEN job_kind IS NULL OR job_kind NOT IN ('rfe', 'sfs') THEN 'unknown_job'
    WHEN nullif(input_name, '') IS NULL
      OR if(job_kind = 'rfe', nullif(output_name, '') IS NULL, subsample IS NULL)
        THEN 'missing_argument'
    WHEN num_features < 1 OR step NOT BETWEEN 0 AND 1 OR num_trees < 1 OR max_bins < 2
      OR min_instances_per_node < 1 OR max_depth NOT BETWEEN 0 AND 30
      OR job_kind = 'sfs' AND (subsample < 1 OR subsample > input_rows) THEN 'out_of_range'
    WHEN job_kind = 'rfe' AND lower(input_name) = lower(output_name) THEN 'overwrites_input'
    WHEN if(job_kind = 'rfe', input_features < num_features, input_features <= num_features)
        THEN 'too_few_features'
    ELSE 'ok' END AS verdict
FROM runs
"""
