"""Tests for joining a lookup table with unique keys, with and without broadcasting."""

from collections import Counter

from featuresieve.operators import lookup
from featuresieve.operators.lookup import Lookup
from tests.support import make_df


def test_join_preserves_each_row_once_with_skewed_keys(spark, either_join):
    keys = ["hot"] * 60 + [None] * 20 + ["rare", "unlisted", ""]
    codes = {"hot": 1, "rare": 2, "": 3, "unused": 4}
    df = make_df(spark, enumerate(keys), "n int, key string")
    lookup_table = Lookup.of(make_df(spark, codes.items(), "key string, code int"))

    joined_df = lookup_table.attach_to(df, ["key"])

    assert joined_df.columns == ["n", "key", "code"]
    expected = [(n, key, codes.get(key)) for n, key in enumerate(keys)]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    assert Lookup.of(make_df(spark, [("x",)], "key string")).is_small
    assert not Lookup.of(make_df(spark, [("x" * 1000,)], "key string")).is_small
