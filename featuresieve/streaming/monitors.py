"""Streaming monitors for a deployed model: daily metrics and unseen categories.

Both monitors keep running totals in Spark's state store and upsert changed rows into a table.
Totals only increase, so the row with the higher count is the latest. There is no watermark, so late
rows are included.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuresieve.operators.dictionaries import category_counts, category_values
from featuresieve.operators.metrics import confusion_metrics
from featuresieve.plans.refresh import DELIVERY_ID, LOADED_AT
from featuresieve.sources.keyed_table import KeyedTable
from featuresieve.sources.workspace import checkpoint
from featuresieve.streaming.runner import start, upsert_into

# Limits on the number of known categories to broadcast and on the size of each.
MAX_BROADCAST_VALUES = 100_000
MAX_BROADCAST_VALUE_BYTES = 256

_MICROS_PER_DAY = 86_400_000_000


class Monitor(NamedTuple):
    query: StreamingQuery
    table: KeyedTable


def track_daily_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    table_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> Monitor:
    """Track ``confusion_metrics`` per group and ``score_day``, the UTC date of ``scored_at``."""
    micros = "unix_micros(scored_at)"
    epoch_day = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    dated_df = scores_df.withColumn(
        "score_day", F.expr(f"date_from_unix_date(int({epoch_day}))")
    )
    key_cols = ["score_day", *group_cols]
    daily_df = confusion_metrics(dated_df, key_cols)
    count_cols = ["tp", "fp", "fn", "tn"]
    table = KeyedTable(
        scores_df.sparkSession, table_dir, daily_df.schema, key_cols, count_cols
    )
    return Monitor(
        start(
            table.spark, upsert_into(table, daily_df), checkpoint_dir, trigger_interval
        ),
        table,
    )


def track_unseen_categories(
    deliveries_df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    table_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> Monitor:
    """Track delivery counts and first and last load times for categories not in ``train_df``.

    A size-limited broadcast anti-join drops the most frequent known categories up front, keeping
    them out of the state store. The remaining known categories are dropped after aggregation, where
    each has a single row and the join is not skewed.
    """
    key_cols = ["feature", "category"]
    known_df = checkpoint(category_counts(train_df, columns))
    frequent_df = known_df.filter(
        f"octet_length(category) <= {MAX_BROADCAST_VALUE_BYTES}"
    )
    frequent_df = checkpoint(
        frequent_df.orderBy(F.desc("n_rows"), *key_cols).limit(MAX_BROADCAST_VALUES)
    )
    stats_df = (
        category_values(deliveries_df, columns, keep=[DELIVERY_ID, LOADED_AT])
        .join(F.broadcast(frequent_df), key_cols, "left_anti")
        .dropDuplicates([DELIVERY_ID, "feature"])
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr(f"min({LOADED_AT}) AS first_loaded_at"),
            F.expr(f"max({LOADED_AT}) AS last_loaded_at"),
        )
    )
    table = KeyedTable(
        deliveries_df.sparkSession,
        table_dir,
        stats_df.schema,
        key_cols,
        ["n_deliveries"],
    )
    writer = upsert_into(
        table, stats_df, lambda batch_df: batch_df.join(known_df, key_cols, "left_anti")
    )
    return Monitor(start(table.spark, writer, checkpoint_dir, trigger_interval), table)
