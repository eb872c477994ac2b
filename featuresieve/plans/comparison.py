"""Compare backward elimination, forward selection and an all-features baseline on one holdout."""

from functools import cache, partial

from pyspark.sql import DataFrame, Row

from featuresieve.concurrency import run_concurrently
from featuresieve.functions.expressions import quote
from featuresieve.layout import DEFAULT_LAYOUT, Layout
from featuresieve.operators import forest, metrics
from featuresieve.plans import elimination
from featuresieve.plans.elimination import SET
from featuresieve.plans.forward import find_candidates, select_forward
from featuresieve.settings import EliminationSettings, ForwardSettings
from featuresieve.sources.tables import create_summary_df
from featuresieve.sources.workspace import checkpoint, scratch_space


@scratch_space()
def compare_selections(
    table: DataFrame,
    backward: EliminationSettings,
    forward: ForwardSettings,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the sorted ``features`` and test metrics per ``method`` (all, backward, forward).

    A stratified 20% of the valid rows is held out once and excluded from selection, imputation,
    weighting and training. Every feature set is evaluated with the random forest settings from
    ``backward``, so identical sets get identical scores.
    """
    find_candidates(table, forward, layout)
    valid_df, _ = elimination.checked_rows(table, backward, layout)
    spark = table.sparkSession
    features = layout.features(valid_df)
    split_df = elimination.hold_out(valid_df, backward, layout)

    with elimination.training_set_of(
        split_df, features, backward, layout
    ) as training_set:

        @cache
        def evaluate_on_test(selected: tuple[str, ...]) -> Row:
            predictions_df = training_set.predict(training_set.fit(selected)).filter(
                f"{SET} = 'test'"
            )
            scores_df = forest.binary_scores(predictions_df, [SET, layout.label])
            target_expr = f"{quote(layout.label)} AS target"
            metrics_df = metrics.exact_metrics(
                checkpoint(scores_df.selectExpr(SET, target_expr, "probability")), [SET]
            )
            return metrics_df.selectExpr("tp + fp + fn + tn", "roc_area", "f1").first()

        forests, forward_result = run_concurrently(
            spark,
            [
                partial(
                    list,
                    elimination.shrinking_forests(training_set, features, backward),
                ),
                partial(
                    select_forward,
                    split_df.filter(f"{SET} = 'train'").drop(SET),
                    forward,
                    layout,
                ),
            ],
        )
        selections = {
            "all": sorted(features),
            "backward": sorted(forests[-1].importances),
            "forward": sorted(forward_result.selected),
        }
        results = [
            (method, names, *evaluate_on_test(tuple(names)))
            for method, names in selections.items()
        ]
    schema = "method string, features array<string>, n_test bigint, roc_area double, f1 double"
    return create_summary_df(spark, results, schema)
