"""Spark ML random forests that skip PySpark's eager wrapping of every tree, which takes seconds.

Only the Python wrappers differ. The fitted and saved models are standard Spark ML models.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor


class _LazyTreesMixin:
    """Keeps ``trees`` lazy: PySpark evaluates cached properties when listing a new model's params."""

    @property
    def trees(self):
        return super().trees


class _ClassificationModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _RegressionModel(_LazyTreesMixin, RandomForestRegressionModel):
    pass


class Classifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ClassificationModel(java_model)


class Regressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _RegressionModel(java_model)
