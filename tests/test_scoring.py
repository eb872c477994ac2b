"""Test that batch scoring exactly matches Spark ML's row-by-row random forest predictions."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel

from featuresieve import ForestSettings, LabelKind, Layout
from featuresieve.operators import forest
from featuresieve.streaming.deliveries import score_deliveries

FEATURES = ["amount", "flag", "few", "many", "constant"]
LABELS = {
    LabelKind.BINARY: "int(id % 7 + id % 40 > 30)",
    LabelKind.MULTICLASS: "10 * ((id % 7 + id % 40) div 12)",
    LabelKind.CONTINUOUS: "sqrt(id % 7) - id % 40 / 3",
}


def forbid_model_transform(monkeypatch) -> None:
    for model_cls in (RandomForestClassificationModel, RandomForestRegressionModel):
        monkeypatch.setattr(
            model_cls, "transform", lambda *_: pytest.fail("scored row by row")
        )


@pytest.mark.parametrize("kind", LABELS)
def test_batch_scoring_exactly_matches_spark_ml(spark, shared, monkeypatch, kind):
    """Holdout rows contain unseen categories, and the second forest has no splits."""
    df = spark.range(900).selectExpr(
        "id",
        f"{LABELS[kind]} AS y",
        "CASE id % 97 WHEN 0 THEN double('-inf') WHEN 1 THEN NULL ELSE hash(id) END AS amount",
        "id % 7 > 3 AS flag",
        "nullif(string(id % 3), '0') AS few",
        "string(IF(id > 880, id, id % 40)) AS many",
        "1 AS constant",
    )
    layout = Layout(("id",), "y", kind)
    settings = ForestSettings(num_trees=20, max_bins=600)
    with forest.training_set(
        df, FEATURES, layout, settings, is_train="id < 700"
    ) as training:
        models = [training.fit(FEATURES), training.fit(["constant"])]
        expected = []
        for model in models:
            reference_df = PipelineModel([model.assembler, *model.stages]).transform(
                training.rows
            )
            expected.append(
                reference_df.drop(*model.assembler.getInputCols()).collect()
            )
        forbid_model_transform(monkeypatch)
        assert [training.predict(model).collect() for model in models] == expected
    assert not list(shared.glob("trees-*"))
