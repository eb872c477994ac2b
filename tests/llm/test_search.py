import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuresieve.llm import search
from featuresieve.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from featuresieve.llm.search import (
    BlockIndex,
    SearchSettings,
    quantize,
    top_inner_products,
)
from tests.support import assert_same_rows, make_df, get_query_plan, run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in vectors.items():
        scores = {
            i: sum(map(math.prod, zip(query, vector))) for i, vector in vectors.items()
        }
        del scores[query_id]
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("largest", [1, 10**6, 10**9])
def test_sharded_search_matches_brute_force_and_breaks_ties_by_id(
    spark, largest, capsys
):
    random_matrix = np.random.default_rng(1).integers(-largest, largest + 1, (90, 3))
    vectors = dict(enumerate(random_matrix.tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    settings = SearchSettings(block_rows=4, shard_rows=40, batch_queries=25)
    hits_df = top_inner_products(vectors_df, vectors_df, 5, settings=settings)
    assert sorted(hits_df.collect()) == brute_force_top_k(vectors, 5)
    assert not any(
        node in get_query_plan(hits_df, capsys) for node in ("Broadcast", "Cartesian")
    )


def test_prunes_blocks_by_score_upper_bound():
    # Adjacent rows share one of 50 terms to simulate documents sorted by topic.
    vectors = np.repeat(np.eye(50), 160, axis=0)
    vectors *= np.random.default_rng(1).integers(1, 99, (8000, 1))
    index = BlockIndex(np.arange(8000), vectors, block_rows=16)
    _, _, scores = index.search(np.array([-1]), vectors[[500]], k=20)
    assert scores.tolist() == sorted(vectors @ vectors[500], reverse=True)[:20]
    assert index.blocks_scored <= 10


@pytest.mark.parametrize("cells", [1, 200, 1 << 19])
def test_ranking_with_duplicate_vectors_is_independent_of_memory_budget(
    cells, monkeypatch
):
    monkeypatch.setattr(search, "_CELLS_AT_ONCE", cells)
    vectors = np.random.default_rng(2).integers(-3, 4, (203, 4))
    vectors[::3] = 3
    ids = np.arange(len(vectors))
    actual = BlockIndex(ids, vectors, block_rows=8).search(ids, vectors, k=7)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), 7)
    assert actual.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_overflowing_scores_are_clamped_to_int64_and_retained():
    ids = np.arange(3)
    vectors = np.array([[2**62], [-(2**62)], [2**62]], object)
    actual = BlockIndex(ids, vectors, block_rows=2).search(ids[:1], vectors[:1], k=5)
    assert actual.T.tolist() == [[0, 2, 2**63 - 1], [0, 1, -(2**63)]]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 5, 9], 5: [2, 2]}
    excluded_rows = [
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
        (5, [2, 2]),
        (5, [1, 9]),
    ]
    vectors_df = make_df(
        spark, [*valid_vectors.items(), *excluded_rows], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("own") for name in ("id", "shard", "rank", "score")}
    )
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 20).collect()
    ) == brute_force_top_k(valid_vectors, 20)
    empty_df = vectors_df.filter("vec_id = 99")
    assert top_inner_products(vectors_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, empty_df, 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.01], [1.0, math.nan], [-math.inf], [None], None]
    embeddings_df = make_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    actual = sorted(
        embeddings_df.select("vec_id", quantize(F.col("embedding"), 64)).collect()
    )
    assert [row[1] for row in actual] == [[32, -1], None, None, None, None]


def test_job_matches_reference_sql(spark, sample_data):
    actual = nearest_embeddings(spark, sample_data).toArrow()
    assert_same_rows(actual, run_sql(NEAREST_EMBEDDINGS_SQL, sample_data))
