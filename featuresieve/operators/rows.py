"""Validation and deduplication of training rows.

A split by key is only disjoint if every key is non-null and unique. All checks here aggregate by
key, so even a skewed key covering a third of the rows is reduced to one row per task before any
shuffle. Rows sharing a key are compared by a fingerprint of all their columns, so only the features
the caller needs are shuffled.

Most keys in a wide table are unique, and their rows need no comparison. The keys alone are counted
first, and duplicates are recorded in a fixed-size broadcast bitmap. Only rows whose key maps to a
set bit are compared. False positives increase the runtime but do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import (
    array_of,
    quote,
    quote_all,
    row_fingerprint,
    struct_of,
    text_literal,
)
from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.operators.bitmap import flag_members
from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import get_shuffle_partitions, stage

ROW_STATUSES = ("null_key", "conflicting_key", "bad_label", "copy", "usable")
COPIES_PER_CHUNK = 100_000


def get_valid_rows(
    table: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows from ``deduplicate_rows`` that have a valid label."""
    return deduplicate_rows(table, layout, features).filter(layout.label_is_valid)


def materialize_valid_rows(
    table: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``get_valid_rows`` eagerly so that the result is cheap to read repeatedly.

    Only duplicate candidates are compared and staged. All other rows are read from the source.
    """
    candidates_df, remaining_df = _split_duplicate_candidates(table, layout)
    deduplicated_df = stage(get_valid_rows(candidates_df, layout, features))
    valid_df = remaining_df.filter(
        f"{layout.key_is_filled} AND {layout.label_is_valid}"
    )
    return valid_df.selectExpr(*quote_all(deduplicated_df.columns)).union(
        deduplicated_df
    )


def deduplicate_rows(
    table: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate rows, dropping null keys and keys whose rows differ in any column.

    The result contains the key, the label and ``features`` (all by default), in table column order.
    """
    grouped_df = _aggregate_by_key(
        table, layout, layout.features(table) if features is None else features
    )
    return grouped_df.filter("NOT _conflict").drop("_conflict", "_n_rows")


def with_verdict(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add a ``verdict`` column with the first of ``ROW_STATUSES`` that applies to each row.

    Among otherwise valid identical rows, one is marked ``usable`` and the rest ``copy``.
    """
    columns = quote_all(table.columns)
    candidates_df, remaining_df = _split_duplicate_candidates(table, layout)
    candidates_df = stage(candidates_df)
    duplicate_keys = _aggregate_by_key(candidates_df, layout, features=[]).filter(
        "_n_rows > 1"
    )
    duplicate_keys = Lookup.of(
        duplicate_keys.select(*quote_all(layout.keys), "_conflict")
    )
    status_expr = f"""CASE WHEN NOT ({layout.key_is_filled}) THEN 'null_key'
                       WHEN _conflict THEN 'conflicting_key'
                       WHEN NOT {layout.label_is_valid} THEN 'bad_label'
                       WHEN NOT _conflict THEN 'copy'
                       ELSE 'usable' END AS verdict"""
    non_candidates_df = remaining_df.withColumn(
        "_conflict", F.expr("boolean(NULL)")
    ).selectExpr(*columns, status_expr)
    classified_df = duplicate_keys.attach_to(candidates_df, layout.keys).selectExpr(
        *columns, status_expr
    )
    duplicates_df = classified_df.filter("verdict = 'copy'").drop("verdict")
    numbered_df = _explode_groups(
        _aggregate_by_key(duplicates_df, layout, layout.features(table)), layout
    )
    copies_df = numbered_df.selectExpr(*columns, "IF(_copy_no = 1, 'usable', 'copy')")
    return non_candidates_df.union(classified_df.filter("verdict != 'copy'")).union(
        copies_df
    )


def count_by_status(
    classified_df: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count rows, positives and distinct clients (first key column) for all ``ROW_STATUSES``."""
    count_exprs = [
        f"{quote(layout.keys[0])} AS client",
        "1 AS n_rows",
        f"IF({quote(layout.label)} = 1, 1, 0) AS n_positive",
    ]
    all_statuses_df = classified_df.sparkSession.sql(
        f"SELECT explode({array_of(map(text_literal, ROW_STATUSES))}), NULL, 0, 0"
    )
    return (
        classified_df.selectExpr("verdict", *count_exprs)
        .union(all_statuses_df)
        .groupBy("verdict")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_positive) AS n_positive"),
            F.expr("count(DISTINCT client) AS n_clients"),
        )
    )


def repeated_keys(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Report duplicate keys, which can cause train/test leakage, and null keys, which joins drop."""
    keys = quote_all(layout.keys)
    label = quote(layout.label)
    value_fields = [field for field in table.schema if field.name not in layout.keys]
    table = _flag_duplicate_candidates(table, layout).filter(
        f"_may_repeat OR NOT ({layout.key_is_filled})"
    )
    # A key can have billions of versions, so a single 64-bit hash would risk collisions.
    version_hashes = [
        F.expr(f"{row_fingerprint(value_fields, salt)} AS _version_{salt}")
        for salt in (0, 1)
    ]
    versions_df = table.groupBy(*keys, label, *version_hashes).agg(
        F.expr("count(*) AS n_rows")
    )
    key_stats_df = versions_df.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.expr(f"count(DISTINCT {label}) AS n_labels"),
    )
    problem_expr = f"""CASE WHEN NOT ({layout.key_is_filled}) THEN 'null_key'
                       WHEN n_versions > 1 THEN 'conflict'
                       WHEN n_rows > 1 THEN 'copies' END"""
    return key_stats_df.withColumn("problem", F.expr(problem_expr)).filter(
        "problem IS NOT NULL"
    )


def _split_duplicate_candidates(
    table: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Split the table into rows whose key may be duplicated and all remaining rows."""
    flagged_df = _flag_duplicate_candidates(table, layout)
    candidates_df = flagged_df.filter("_may_repeat")
    remaining_df = flagged_df.filter("NOT _may_repeat")
    return candidates_df.drop("_may_repeat"), remaining_df.drop("_may_repeat")


def _flag_duplicate_candidates(table: DataFrame, layout: Layout) -> DataFrame:
    """Add ``_may_repeat``, true for all non-null duplicate keys. False positives are possible."""
    layout.require_columns(table)
    key_hash = f"xxhash64({', '.join(quote_all(layout.keys))})"
    hashes_df = table.filter(layout.key_is_filled).selectExpr(f"{key_hash} AS _hash")
    duplicate_hashes_df = (
        hashes_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return flag_members(table, key_hash, duplicate_hashes_df, "_may_repeat")


def _aggregate_by_key(
    table: DataFrame, layout: Layout, features: Sequence[str]
) -> DataFrame:
    """Return one arbitrary row per non-null key, with the key's row count and a conflict flag."""
    value_fields = [field for field in table.schema if field.name not in layout.keys]
    label = quote(layout.label)
    # Aggregating one struct is about twice as fast as aggregating its fields separately.
    packed_df = table.filter(layout.key_is_filled).selectExpr(
        *quote_all(layout.key_and_label),
        f"{struct_of(quote_all(features))} AS _features",
        f"{row_fingerprint(value_fields)} AS _fingerprint",
    )
    grouped_df = packed_df.groupBy(*quote_all(layout.keys)).agg(
        F.expr("count(*) AS _n_rows"),
        F.expr("min(_fingerprint) != max(_fingerprint) AS _conflict"),
        F.expr(f"first({label}) AS {label}"),
        F.expr("first(_features) AS _features"),
    )
    exprs_by_name = {
        name: f"_features.{quote(name)} AS {quote(name)}" for name in features
    }
    exprs_by_name.update({name: quote(name) for name in layout.key_and_label})
    select_exprs = [
        exprs_by_name[name] for name in table.columns if name in exprs_by_name
    ]
    return grouped_df.selectExpr(*select_exprs, "_n_rows", "_conflict")


def _explode_groups(grouped_df: DataFrame, layout: Layout) -> DataFrame:
    """Explode groups into rows with a 1-based ``_copy_no``, spreading large groups across tasks."""
    chunk_end = f"least(_start + {COPIES_PER_CHUNK - 1}, _n_rows)"
    return (
        grouped_df.selectExpr(
            "*", f"explode(sequence(1L, _n_rows, {COPIES_PER_CHUNK}L)) AS _start"
        )
        .repartition(
            get_shuffle_partitions(grouped_df.sparkSession),
            *quote_all(layout.keys),
            "_start",
        )
        .selectExpr("*", f"explode(sequence(_start, {chunk_end})) AS _copy_no")
    )
