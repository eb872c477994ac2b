import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresieve.llm import near_duplicates
from featuresieve.llm.components import connected_components
from featuresieve.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from featuresieve.llm.queries import near_duplicate_groups
from featuresieve.llm.shingles import (
    cluster_by_jaccard,
    min_max_signatures,
    shingle_sets,
)
from featuresieve.operators import bitmap
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    apply_random_edits,
    make_random_text,
    get_shingles,
    cluster_similar_texts,
    read_document_texts,
)
from tests.support import make_df

SMALL_CHUNKS = NearDuplicateSettings(chunk_shingles=6000)


def expected_rows(texts: dict, shingle_size: int) -> list[tuple]:
    components = cluster_similar_texts(texts, shingle_size).items()
    return sorted(
        (i, len(get_shingles(texts[i], shingle_size)), root, i == root)
        for i, root in components
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    words = make_random_text(1, 104).split()
    shingles = shingle_sets(
        pa.array([" ".join(words[:94]), "", " ".join(words[10:])]), 5
    )
    signatures = min_max_signatures(shingles, 4000, seed=0)
    min_matches, max_matches = np.split(signatures[:, 0] == signatures[:, 2], 2)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.8, 0.8], abs=0.02
    )
    assert np.corrcoef(min_matches, max_matches)[0, 1] < 0.04


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12))
def test_jaccard_clustering_matches_all_pairs_comparison(sets):
    pairs = combinations(enumerate(sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 60 * len(a | b)]
    expanded_sets = [
        np.array([30 * x + y for x in values for y in range(30)], np.uint64)
        for values in sets
    ]
    assert dict(
        enumerate(cluster_by_jaccard(expanded_sets, 60))
    ) == find_connected_components(range(len(sets)), edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(30)), *pairwise(rng.sample(range(100, 130), 30))]
    edges += [(299, leaf) for leaf in range(200, 250)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    roots_df = connected_components(make_df(spark, edges, "a long, b long")).table
    expected = find_connected_components(range(400), edges).items()
    assert sorted(roots_df.collect()) == [
        (node, root) for node, root in expected if node != root
    ]


def test_finds_all_near_duplicates_in_large_buckets(spark):
    original = make_random_text(1, 150)
    words = make_random_text(2, 400).split()
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(120)]
    texts += [
        apply_random_edits(text, 500 + seed, 2) for seed, text in enumerate(texts[::3])
    ]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 100, 10)]
    texts += [
        " ".join(words[200:294]),
        " ".join(words[211:305]),
        texts[5].upper(),
        texts[5],
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(1).shuffle(texts)
    groups_df = group_near_duplicates(
        make_df(spark, enumerate(texts), DOCS_SCHEMA), SMALL_CHUNKS
    )
    assert sorted(groups_df.collect()) == expected_rows(dict(enumerate(texts)), 5)


@pytest.fixture
def n_rows_in_tiles(monkeypatch) -> list[int]:
    """Record the number of rows compared across chunks in each run."""
    make_tiles = near_duplicates._cross_chunk_tiles
    counts = []

    def make_tiles_spy(*args):
        tiles_df = make_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_cross_chunk_tiles", make_tiles_spy)
    return counts


def make_near_duplicate_clusters(n_copies: int) -> list[str]:
    """Generate three consecutive near-duplicate clusters with inter-cluster similarity of ~0.75."""
    templates = [
        f"{make_random_text(1, 172)} {make_random_text(2 + n, 27)}" for n in range(3)
    ]
    return [f"{template} copy{n}" for template in templates for n in range(n_copies)]


def test_large_clusters_sharing_buckets_skip_cross_chunk_comparison(
    spark, n_rows_in_tiles
):
    docs_df = make_df(spark, enumerate(make_near_duplicate_clusters(150)), DOCS_SCHEMA)
    actual = sorted(group_near_duplicates(docs_df, SMALL_CHUNKS).collect())
    assert [row.component_id for row in actual] == [0] * 150 + [150] * 150 + [300] * 150
    assert n_rows_in_tiles == [0]


def test_bridge_document_merges_two_large_clusters(spark):
    bridge_text = f"{make_random_text(1, 172)} {make_random_text(3, 27)} {make_random_text(4, 27)}"
    texts = dict(enumerate([*make_near_duplicate_clusters(60), bridge_text]))
    actual = sorted(
        group_near_duplicates(
            make_df(spark, texts.items(), DOCS_SCHEMA), SMALL_CHUNKS
        ).collect()
    )
    assert actual == expected_rows(texts, 5) and sum(row.kept for row in actual) == 2


def test_dense_cluster_and_shared_passage_skip_cross_chunk_comparison(
    spark, n_rows_in_tiles
):
    texts = [f"{make_random_text(1, 200)} copy{n}" for n in range(150)]
    texts += [
        f"{make_random_text(2, 150)} {make_random_text(10 + n, 50)}" for n in range(150)
    ]
    groups_df = group_near_duplicates(
        make_df(spark, enumerate(texts), DOCS_SCHEMA), SMALL_CHUNKS
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [0] * 150 + [
        *range(150, 300)
    ]
    assert n_rows_in_tiles == [0]


def test_deduplication_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(
    spark, either_join
):
    text = make_random_text(1, 80)
    shared_prefix = make_random_text(2, 50_000)
    expected = [(1, text), (None, text), (None, text), (4, None), (5, ""), (6, "a")]
    expected += [
        (7, f"{shared_prefix} {make_random_text(3, 20_000)}"),
        (8, f"{shared_prefix} {make_random_text(4, 20_000)}"),
    ]
    duplicates = [(1, text), (2, apply_random_edits(text, 1, 1)), (6, "b"), (9, "B")]
    docs_df = make_df(
        spark,
        [(*row, "x", 3) for row in expected + duplicates],
        f"{DOCS_SCHEMA}, root string, row int",
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, "x", 3) for row in expected], key=str
    )


@pytest.mark.parametrize("is_full", [False, True])
def test_prefilter_excludes_unique_texts_unless_bitmap_is_saturated(
    spark, monkeypatch, is_full
):
    prefilter = near_duplicates._maybe_filed
    candidate_dfs = []

    def prefilter_spy(*args):
        candidate_dfs.append(prefilter(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_maybe_filed", prefilter_spy)
    if is_full:
        monkeypatch.setattr(bitmap, "BITMAP_WORDS", 1)
    texts = {n: f"{make_random_text(n % 90, 80)} copy{n}" for n in range(100)}
    actual = sorted(
        group_near_duplicates(make_df(spark, texts.items(), DOCS_SCHEMA)).collect()
    )
    assert actual == expected_rows(texts, 5)
    assert (candidate_dfs[0].count() > 20) == is_full


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_job_matches_all_pairs_comparison(spark, sample_data):
    actual = sorted(near_duplicate_groups(spark, sample_data).collect())
    assert actual == expected_rows(read_document_texts(sample_data), 4)
    assert not all(row.kept for row in actual)
