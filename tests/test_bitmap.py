"""Tests for the bitmap filter that flags rows whose key may belong to a given set."""

import pytest

from featuresieve.operators import bitmap
from tests.support import make_df, get_query_plan


def get_flagged_rows(spark, keys):
    hashes_df = make_df(spark, [[key] for key in keys], "id long").selectExpr(
        "xxhash64(id)"
    )
    return bitmap.flag_members(
        spark.range(-500, 500), "xxhash64(id)", hashes_df, "hit"
    ).filter("hit")


@pytest.mark.parametrize("keys", [[], [-7, 0, 0, 499]])
def test_sparse_bitmap_flags_only_members_without_shuffle(spark, capsys, keys):
    flagged_df = get_flagged_rows(spark, keys)
    assert ") Exchange" not in get_query_plan(flagged_df, capsys)
    assert sorted(row.id for row in flagged_df.collect()) == sorted(set(keys))


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmap, "BITMAP_WORDS", 1)
    assert {row.id for row in get_flagged_rows(spark, range(20)).collect()} > set(
        range(20)
    )
