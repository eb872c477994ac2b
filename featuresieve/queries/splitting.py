"""Train/test splits, cross-validation folds, sampling and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.operators import splits, weights
from featuresieve.operators.quantiles import approximate_edges
from featuresieve.operators.rows import materialize_valid_rows, get_valid_rows
from featuresieve.operators.sampling import sample_exactly
from featuresieve.queries.common import (
    CONTINUOUS,
    FOLD_SQL,
    KEYS,
    LABEL,
    MULTICLASS,
    SPEND_EDGES,
    read_table,
    valid_rows_sql,
)
from featuresieve.settings import DEFAULT_SEED
from featuresieve.sources.files import write_json
from featuresieve.sources.tables import write_parquet
from featuresieve.sources.workspace import checkpoint, make_unique_path

SAMPLE_SIZE = 200_000

_RANDOM_ORDER = splits.random_order(KEYS, DEFAULT_SEED)


def _get_valid_labels(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return get_valid_rows(df, layout, features=[])


def stratified_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each class in the mart into five equal tiles, and record the seed."""
    write_json(
        spark, f"{make_unique_path(spark, 'tiles')}/split.json", {"seed": DEFAULT_SEED}
    )
    labels_df = _get_valid_labels(read_table(spark, data_dir, "feature_mart"))
    return splits.assign_tiles_by_sort(labels_df, LABEL, _RANDOM_ORDER)


def tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show and return the row counts per class and tile in the ``stratified_tiles`` output."""
    distribution_df = checkpoint(
        splits.compute_tile_distribution(stratified_tiles(spark, data_dir), LABEL)
    )
    report_df = distribution_df.orderBy(LABEL, "tile")
    report_df.show()
    return report_df


TILE_COUNTS_SQL = f"""
SELECT target, tile, count(*) AS n_rows, if(tile = 1, 'test', 'train') AS set_name,
       count(*) / sum(count(*)) OVER (PARTITION BY tile) AS class_share
FROM (SELECT target, {FOLD_SQL} AS tile FROM {valid_rows_sql("feature_mart")}) GROUP BY target, tile
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidates' train/test split, verify it is disjoint, and return the stored rows."""
    valid_df = materialize_valid_rows(read_table(spark, data_dir, "potential_features"))
    tiled_df = splits.assign_tiles_by_boundaries(valid_df, LABEL, _RANDOM_ORDER)
    split_df = tiled_df.withColumn(
        "set_name", F.expr(splits.set_name_expr("tile"))
    ).drop("tile")
    stored_df = write_parquet(
        split_df, make_unique_path(spark, "holdout"), partition_by=["set_name"]
    )
    splits.require_disjoint(stored_df, KEYS)
    return stored_df


def split_by_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mart using another team's key-to-tile mapping, and write both sets in full."""
    mart_df, split_keys_df = (
        read_table(spark, data_dir, name) for name in ("feature_mart", "split_keys")
    )
    split_df = splits.split_by_keys(mart_df, split_keys_df, KEYS)
    stored_df = write_parquet(
        split_df, make_unique_path(spark, "listed-split"), partition_by=["set_name"]
    )
    return stored_df.select("set_name", *KEYS, LABEL, "segment", "income_amt")


_KEY_LIST_SPLIT_SQL = """
WITH train AS (
    FROM feature_mart SEMI JOIN (FROM split_keys WHERE tile != 1) USING (epk_id, report_dt)),
test AS (FROM feature_mart SEMI JOIN (FROM split_keys WHERE tile = 1) USING (epk_id, report_dt))"""

SPLIT_BY_KEY_LIST_SQL = f"""{_KEY_LIST_SPLIT_SQL}
SELECT 'train' AS set_name, epk_id, report_dt, target, segment, income_amt FROM train
UNION ALL SELECT 'test', epk_id, report_dt, target, segment, income_amt FROM test
"""


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the supplied keys split the mart into disjoint sets, and measure leakage."""
    mart_df, split_keys_df = (
        read_table(spark, data_dir, name) for name in ("feature_mart", "split_keys")
    )
    return splits.audit_split_overlap(mart_df, split_keys_df, KEYS)


SPLIT_OVERLAP_AUDIT_SQL = f"""{_KEY_LIST_SPLIT_SQL},
shared AS (
    SELECT count(*) AS m FROM train SEMI JOIN test USING (epk_id, report_dt)
    GROUP BY epk_id, report_dt),
unassigned AS (
    FROM feature_mart ANTI JOIN (FROM split_keys WHERE tile IS NOT NULL) USING (epk_id, report_dt))
SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(*) FROM unassigned) AS unassigned_rows, count(*) AS shared_keys,
       coalesce(sum(m * m), 0)::BIGINT AS overlap_pairs, count(*) = 0 AS disjoint
FROM shared
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the candidate table's rows to five stratified folds in key order."""
    labels_df = _get_valid_labels(read_table(spark, data_dir, "potential_features"))
    return splits.assign_tiles_by_sort(labels_df, LABEL, splits.key_order(KEYS), "fold")


STRATIFIED_FOLDS_SQL = f"""
SELECT epk_id, report_dt, target, {FOLD_SQL} AS fold FROM {valid_rows_sql("potential_features")}
"""


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of ``SAMPLE_SIZE`` valid mart rows (at most half) and flag sampled rows."""
    mart_df = read_table(spark, data_dir, "feature_mart")
    labels_df = checkpoint(_get_valid_labels(mart_df))
    n_rows = labels_df.count()
    sample_size = min(SAMPLE_SIZE, n_rows // 2)
    sample_df = sample_exactly(
        get_valid_rows(mart_df), sample_size, KEYS, DEFAULT_SEED, n_rows
    )
    sampled_keys_df = write_parquet(
        sample_df, make_unique_path(spark, "sample")
    ).selectExpr(*KEYS, "true AS sampled")
    return labels_df.join(sampled_keys_df, KEYS, "left").fillna({"sampled": False})


def bucketed_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify spending by fixed buckets, and randomly split each bucket into five tiles."""
    labels_df = _get_valid_labels(read_table(spark, data_dir, "spend_mart"), CONTINUOUS)
    return splits.assign_tiles_by_sort(
        splits.with_bucket(labels_df, LABEL, SPEND_EDGES), "bucket", _RANDOM_ORDER
    )


def quantile_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each approximate spending decile, and record the bucket edges and seed."""
    labels_df = checkpoint(
        _get_valid_labels(read_table(spark, data_dir, "spend_mart"), CONTINUOUS)
    )
    edges = approximate_edges(labels_df, LABEL, n_buckets=10)
    metadata = {"edges": edges, "seed": DEFAULT_SEED}
    write_json(spark, f"{make_unique_path(spark, 'decile-split')}/split.json", metadata)
    tiled_df = splits.assign_tiles_by_sort(
        splits.with_bucket(labels_df, LABEL, edges), "bucket", _RANDOM_ORDER
    )
    return tiled_df.selectExpr(
        *KEYS, LABEL, "bucket", f"{splits.set_name_expr('tile')} AS set_name"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced weights for the mart's two classes; fail if either class is missing."""
    return weights.compute_binary_class_weights(
        read_table(spark, data_dir, "feature_mart"), LABEL
    )


CLASS_WEIGHTS_SQL = """
SELECT target, count(*) AS n_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM feature_mart WHERE target IN (0, 1) GROUP BY target
"""


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced sample weights for rows the key list assigns only to the training set."""
    mart_df = read_table(spark, data_dir, "feature_mart").select(*KEYS, LABEL)
    labeled_df = mart_df.filter(DEFAULT_LAYOUT.label_is_valid)
    train_df = splits.filter_training_rows_by_keys(
        labeled_df, read_table(spark, data_dir, "split_keys"), KEYS
    )
    return weights.with_sample_weight(checkpoint(train_df), LABEL, n_classes=2)


SAMPLE_WEIGHTS_SQL = f"""{_KEY_LIST_SPLIT_SQL}
SELECT epk_id, report_dt, target,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS sample_weight
FROM train ANTI JOIN test USING (epk_id, report_dt) WHERE target IN (0, 1)
"""


def multiclass_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout size and balanced training weight for each next-product class."""
    labels_df = _get_valid_labels(
        read_table(spark, data_dir, "product_mart"), MULTICLASS
    )
    return weights.with_balanced_weight(
        splits.compute_holdout_sizes(labels_df, LABEL), "n_train"
    )


MULTICLASS_WEIGHTS_SQL = f"""
SELECT *, sum(n_train) OVER () / nullif(count_if(n_train > 0) OVER () * n_train, 0) AS weight
FROM (SELECT target, ceil(count(*) / 5)::BIGINT AS n_test, count(*) - n_test AS n_train
      FROM {valid_rows_sql("product_mart", "target IS NOT NULL")} GROUP BY target)
"""
