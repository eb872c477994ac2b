"""Test that feature vectors built from arrays train the same forest as VectorAssembler output."""

from featuresieve import ForestSettings, Layout
from featuresieve.operators import forest
from tests.support import get_query_plan

FEATURES = ["amount", "kind", "rare", "zero", "minus zero"]


def test_array_based_vectors_train_same_trees_as_vector_assembler(spark, capsys):
    """Most values are 0, so the assembler's vectors are sparse."""
    df = spark.range(300).selectExpr(
        "id",
        "int(id % 5 IN (1, 3) OR id % 7 = 0) AS y",
        "IF(id % 7 < 2, id % 7 - 0.5, 0) AS amount",
        "string(id % 5) AS kind",
        "id % 50 = 0 AS rare",
        "0 AS zero",
        "double('-0.0') AS `minus zero`",
    )
    with forest.training_set(
        df, FEATURES, Layout(("id",), "y"), ForestSettings(5)
    ) as training:
        model = training.fit(FEATURES)
        reference_model = training.estimator.fit(
            model.assembler.transform(training.rows)
        )
        plan = get_query_plan(training.predict(model), capsys)

    assert model.stages[0].toDebugString == reference_model.toDebugString
    assert "feature 1 in {" in reference_model.toDebugString
    assert "array(amount_imputed" in plan and "struct(amount_imputed" not in plan
