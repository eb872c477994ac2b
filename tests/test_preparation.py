"""Check imputation and encoding against Spark ML stages and small hand-computed examples."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer

from featuresieve import SelectionError
from featuresieve.operators import preparation
from featuresieve.operators.preparation import Routing
from tests.support import make_df


def test_prepare_by_type_matches_spark_ml_indexer_and_imputer(
    spark, many_slices, either_join
):
    schema = "n int, word string, x double"
    train_df = make_df(
        spark, zip(range(5), ["b", "a", "c", "c", None], [1, 2, 3, 10, None]), schema
    )
    df = make_df(
        spark, zip(range(5), [*"abcz", None], [None, math.nan, 7, 0, -1]), schema
    )
    stages = [
        StringIndexer(inputCol="word", outputCol="index", handleInvalid="keep"),
        Imputer(inputCol="x", outputCol="filled", strategy="median", relativeError=0),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(df)
        .select("n", "index", "filled")
    )

    actual_df = preparation.prepare_by_type(train_df, df, ["word", "x"])

    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_prepare_by_name_applies_each_route(spark):
    schema = "n int, `the word.` string, a_qty int, b_amt double, c_nflag int"
    train_df = make_df(
        spark, [(0, "b", 5, 1, 1), (0, "a", 5, 2, 1), (0, None, 5, None, 1)], schema
    )
    df = make_df(
        spark,
        [(1, "b", -4, 9, 0), (2, "z", None, math.nan, None), (3, None, 1, None, 1)],
        schema,
    )
    routing = Routing.of(train_df, train_df.columns)

    prepared_df = preparation.prepare_by_name(train_df, df, routing)
    vectors_df = preparation.assemble_features(prepared_df, ["n"], routing.features)

    assert routing.unrouted == ["n"]
    slots = vectors_df.schema["features"].metadata["slots"]
    assert slots == ["c_nflag", "b_amt", "a_qty", "the word."]
    assert dict(vectors_df.collect()) == {
        1: [0, 9, -4, 1],
        2: [None, 1.5, 0, -1],
        3: [1, 1.5, 1, -2],
    }


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        ("fee_rate_qty double", "routes median, zero"),
        ("limit_amt string", "routes median, ordinal"),
        ("due_amt date", "named like a number"),
    ],
)
def test_rejects_column_with_ambiguous_or_incompatible_route(spark, column, complaint):
    df = make_df(spark, [], column)
    with pytest.raises(SelectionError, match=complaint):
        Routing.of(df, df.columns)
