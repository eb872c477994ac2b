"""Fit Spark ML random forests on successive subsets of raw feature columns.

Medians, dictionaries and weights do not depend on the feature subset, so they are computed once.
Each fit only assembles its columns from the cached, preprocessed rows, and can still be exported
as a self-contained pipeline that scores raw rows.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.concurrency import run_concurrently
from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import (
    array_of,
    literal,
    non_string_columns,
    quote,
    quote_all,
    string_columns,
    unquote,
)
from featuresieve.layout import DEFAULT_LAYOUT, LabelKind, Layout
from featuresieve.operators import profiling, scoring, weights
from featuresieve.operators.estimators import Classifier, Regressor
from featuresieve.operators.metrics import DECISION_THRESHOLD
from featuresieve.operators.quantiles import lower_medians
from featuresieve.settings import DEFAULT_SEED, ForestSettings
from featuresieve.sources.tables import create_summary_df

PREDICTED_CLASS = "predicted_class"

# See ``choose_num_partitions``.
SINGLE_PARTITION_ROWS = 1500
MAX_ROWS_PER_PARTITION = 500_000

# Spark ML rejects infinities. Trees only compare values, so they can be clipped to this bound.
_CLIP_BOUND = "1e300D"

_LABEL = "_label"
_IS_TRAIN = "_is_train"
_RESERVED_OUTPUT_NAMES = {
    name.lower()
    for name in (*profiling.RESERVED_NAMES, "rawPrediction", PREDICTED_CLASS)
}

# Parses the imputation SQL from ``Preparation``: feature name, fill value and output column.
_QUOTED_NAME_PATTERN = "(`(?:[^`]|``)*`)"
_FILL_EXPRESSION_RE = re.compile(
    rf"nanvl\(double\({_QUOTED_NAME_PATTERN}\), NULL\), CAST\('([^']*)' AS double\)[^`]*{_QUOTED_NAME_PATTERN}"
)


@dataclass(frozen=True)
class Forest:
    """A fitted forest: its feature importances, vector assembler and downstream stages."""

    importances: dict[str, float]
    assembler: VectorAssembler
    stages: list[Transformer]


@dataclass(frozen=True)
class Preparation:
    """Imputes numeric features with training medians and indexes strings by training frequency."""

    train: DataFrame
    medians: dict[str, float]
    strings: list[str]
    indexers: list[Transformer]

    @classmethod
    def learn(cls, train: DataFrame, features: Sequence[str]) -> "Preparation":
        """Fit on ``train``. Booleans count as 0 and 1; all-missing numeric features impute to 0."""
        numeric_cols = non_string_columns(train, features)
        string_cols = string_columns(train, features)
        numeric_df = train.selectExpr(
            *[f"double({name}) AS {name}" for name in quote_all(numeric_cols)]
        )
        medians, indexers = run_concurrently(
            train.sparkSession,
            [
                partial(lower_medians, numeric_df, numeric_cols),
                partial(_build_indexers, train, string_cols),
            ],
        )
        medians = {name: median or 0.0 for name, median in medians.items()}
        return cls(train, medians, string_cols, indexers)

    def column(self, feature: str) -> str:
        suffix = (
            profiling.IMPUTED_SUFFIX
            if feature in self.medians
            else profiling.INDEXED_SUFFIX
        )
        return _prepared_name(feature, suffix)

    def stages(self, features: Sequence[str]) -> list[Transformer]:
        """Return preprocessing stages for ``features`` that require no other input columns."""
        fill_exprs = [self._filled(name) for name in features if name in self.medians]
        imputer = SQLTransformer(
            statement=f"SELECT {', '.join(['*', *fill_exprs])} FROM __THIS__"
        )
        string_cols = [name for name in self.strings if name in features]
        indexers = (
            self.indexers
            if string_cols == self.strings
            else _build_indexers(self.train, string_cols)
        )
        return [imputer, *indexers]

    def _filled(self, name: str) -> str:
        fill_expr = f"coalesce(nanvl(double({quote(name)}), NULL), {literal(self.medians[name])})"
        return f"{clip_to_finite(fill_expr)} AS {quote(self.column(name))}"


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed, weighted rows from ``training_set``, reusable across fits."""

    rows: DataFrame
    preparation: Preparation
    estimator: Classifier | Regressor
    last_stages: list[Transformer]

    def fit(self, features: Sequence[str]) -> Forest:
        input_cols = [self.preparation.column(name) for name in features]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        train = self._assembled(assembler).filter(_IS_TRAIN)
        model = self.estimator.fit(train)
        importances = dict(zip(features, model.featureImportances.toArray().tolist()))
        return Forest(importances, assembler, [model, *self.last_stages])

    def predict(self, forest: Forest) -> DataFrame:
        """Return predictions for all cached rows, including those not used for training."""
        return scoring.transform(forest.stages, self._assembled(forest.assembler))

    def pipeline(self, forest: Forest) -> PipelineModel:
        """Build a pipeline that scores raw rows, preprocessing only the forest's features."""
        preprocessing_stages = self.preparation.stages(list(forest.importances))
        return PipelineModel([*preprocessing_stages, forest.assembler, *forest.stages])

    def _assembled(self, assembler: VectorAssembler) -> DataFrame:
        """Build the assembler's vectors from arrays to avoid converting each value separately.

        The assembler's metadata tells the forest which features are categorical.
        """
        input_cols = assembler.getInputCols()
        metadata = assembler.transform(self.rows).schema["features"].metadata
        vector = array_to_vector(F.expr(array_of(quote_all(input_cols))))
        return self.rows.select("*", vector.alias("features", metadata=metadata)).drop(
            *input_cols
        )


@contextmanager
def training_set(
    rows: DataFrame,
    features: Sequence[str],
    layout: Layout = DEFAULT_LAYOUT,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
    is_train: str = "true",
    is_checked: bool = False,
) -> Iterator[TrainingSet]:
    """Preprocess usable rows and cache them for the ``with`` block. They are read several times.

    Everything is fitted on the rows matching the SQL predicate ``is_train``, with balanced class
    weights. Columns other than ``features`` pass through. Rows are partitioned and sorted by key,
    so the same seed and data give the same forest on any cluster, even after executor loss.
    ``StringIndexer`` collects its categories on the driver, so cardinality is validated first,
    unless ``is_checked`` indicates that the caller has already done so.
    """
    train = rows.filter(is_train)
    profiling.raise_on_invalid_features(check_feature_schema(train, features))
    if not is_checked:
        profiling.validate_cardinality(train, features, settings.max_bins)
    target, preparation = run_concurrently(
        rows.sparkSession,
        [
            partial(_Target.of, train, layout),
            partial(Preparation.learn, train, features),
        ],
    )
    estimator = target.estimator(
        labelCol=_LABEL,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        cacheNodeIds=True,
        seed=seed,
    )

    keys = quote_all(layout.keys)
    n_partitions = choose_num_partitions(target.n_rows)
    sorted_df = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    prepared_df = PipelineModel(preparation.stages(features)).transform(sorted_df)
    output_cols = [
        preparation.column(name) if name in features else name for name in rows.columns
    ]
    select_exprs = map(F.expr, [f"{is_train} AS {_IS_TRAIN}", *quote_all(output_cols)])
    prepared_df = prepared_df.select(*target.columns, *select_exprs).persist()
    try:
        yield TrainingSet(prepared_df, preparation, estimator, target.last_stages)
    finally:
        prepared_df.unpersist()


def choose_num_partitions(n_rows: int) -> int:
    """Return the number of partitions to use for a forest's training data.

    Each partition shuffles a full set of histograms per tree level, so partition count and size
    both scale with the square root of the row count. Spark draws bootstrap samples per partition,
    so the count must not depend on the cluster.
    """
    sqrt_partitions = math.sqrt(n_rows / SINGLE_PARTITION_ROWS)
    return math.ceil(max(1, sqrt_partitions, n_rows / MAX_ROWS_PER_PARTITION))


def check_feature_schema(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return rejection reasons for features with an unsupported type or a reserved output name."""
    name_clashes = {
        name: "name_clash"
        for name in features
        if name.lower() in _RESERVED_OUTPUT_NAMES
    }
    return profiling.schema_verdicts(df, features) | name_clashes


def extract_fill_values(imputer: SQLTransformer) -> dict[str, tuple[str, float]]:
    """Map each imputed column in a pipeline's first stage to its source feature and fill value."""
    matches = _FILL_EXPRESSION_RE.findall(imputer.getStatement())
    return {
        unquote(column): (unquote(name), float(fill_value))
        for name, fill_value, column in matches
    }


def clip_to_finite(expr: str) -> str:
    """Return SQL that clips a non-null double to a finite range, as Spark ML requires."""
    return f"least(greatest({expr}, -{_CLIP_BOUND}), {_CLIP_BOUND})"


def importance_ranking(spark: SparkSession, importances: dict[str, float]) -> DataFrame:
    """Rank features by descending importance, breaking ties by name. ``place`` starts at 1."""
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_summary_df(
        spark, rows, "feature string, importance double, place int"
    )


def binary_scores(predictions_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``keep``, the class 1 ``probability`` and ``prediction`` from binary model output."""
    probability = vector_to_array("probability")[1].alias("probability")
    scores_df = predictions_df.select(*quote_all(keep), probability)
    return scores_df.selectExpr(
        "*", f"int(probability > {DECISION_THRESHOLD}) AS prediction"
    )


def _prepared_name(feature: str, suffix: str) -> str:
    """Replace characters that Spark ML cannot resolve in column names and append ``suffix``."""
    return feature.replace(".", "_dot_").replace("`", "_tick_") + suffix


def _build_indexers(train: DataFrame, strings: Sequence[str]) -> list[Transformer]:
    """Fit an indexer that maps strings to nominal categories, plus one for null and unseen values."""
    if not strings:
        return []
    output_cols = [_prepared_name(name, profiling.INDEXED_SUFFIX) for name in strings]
    indexer = StringIndexer(
        inputCols=quote_all(strings), outputCols=output_cols, handleInvalid="keep"
    )
    return [indexer.fit(train)]


@dataclass(frozen=True)
class _Target:
    """The estimator, training columns and post-processing stages for a label type."""

    n_rows: int
    estimator: Callable[..., Classifier | Regressor]
    columns: list[Column]
    last_stages: list[Transformer]

    @classmethod
    def of(cls, train: DataFrame, layout: Layout) -> "_Target":
        if layout.label_kind != LabelKind.CONTINUOUS:
            return cls._of_classes(train, layout)
        if not (n_rows := train.count()):
            raise SelectionError("there are no rows to train on")
        label = F.expr(f"double({quote(layout.label)}) AS {_LABEL}")
        return cls(n_rows, Regressor, [label], [])

    @classmethod
    def _of_classes(cls, train: DataFrame, layout: Layout) -> "_Target":
        """Index classes in ascending order; for multiclass, a final stage restores the labels."""
        counts = weights.count_by_class(train, layout.label).orderBy(
            quote(layout.label)
        )
        counts = dict(counts.collect())
        if layout.label_kind == LabelKind.BINARY:
            weights.require_both_classes(set(counts))
        if len(counts) < 2:
            raise SelectionError("the training rows need at least two classes")

        n_rows = sum(counts.values())
        sql_type = train.schema[layout.label].dataType.simpleString()
        classes = array_of(literal(value, sql_type) for value in counts)
        class_weights = array_of(
            map(literal, weights.compute_quantized_weights(list(counts.values())))
        )
        class_index = f"int(array_position({classes}, {quote(layout.label)})) - 1"
        # The metadata saves Spark a pass to count the classes.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(counts)}}
        columns = [
            F.expr(f"double({class_index})").alias(_LABEL, metadata=metadata),
            F.expr(f"get({class_weights}, {class_index}) AS {weights.SAMPLE_WEIGHT}"),
        ]
        decode_sql = (
            f"SELECT *, {classes}[int(prediction)] AS {PREDICTED_CLASS} FROM __THIS__"
        )
        is_multiclass = layout.label_kind == LabelKind.MULTICLASS
        last_stages = [SQLTransformer(statement=decode_sql)] if is_multiclass else []
        estimator = partial(Classifier, weightCol=weights.SAMPLE_WEIGHT)
        return cls(n_rows, estimator, columns, last_stages)
