import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featuresieve.llm import pieces
from featuresieve.llm.bpe import BytePairCodec, decode_ids, encode_texts
from featuresieve.llm.pieces import read_tokenizer
from featuresieve.llm.prefix_table import PrefixEncoder
from featuresieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    load_reference_tokenizer,
    pack_token_ids,
    sha256,
    read_document_texts,
)
from tests.support import make_df


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(read_tokenizer(name)), load_reference_tokenizer(name)


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(
    codec: BytePairCodec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    (ids,) = codec.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [round_trip(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference(*both(name), texts)


def test_merge_rank_takes_precedence_over_longest_match():
    vocab = {
        token: token_id for token_id, token in enumerate("a b c bc ab abc aa".split())
    }
    encoder = PrefixEncoder(
        vocab, [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a")], ""
    )
    assert encoder.encode("abc") == [vocab["a"], vocab["bc"]]
    assert encoder.encode("aaaab") == [vocab["aa"], vocab["a"], vocab["ab"]]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 100)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert_matches_reference(*both(WORD_TOKENIZER), [text])


def test_skips_text_splitting_when_pre_tokenizer_is_not_split_safe():
    spec = read_tokenizer(BYTE_TOKENIZER)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference(
        BytePairCodec(spec), Tokenizer.from_str(json.dumps(spec)), EDGE_CASE_TEXTS[1:]
    )
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spec | {"pre_tokenizer": None})


@pytest.mark.parametrize("is_packed", [False, True])
def test_handles_edge_cases_column_collisions_and_empty_input(spark, is_packed):
    texts = [*EDGE_CASE_TEXTS, "one", "a rather lengthy text, " * 50_000]
    docs_df = make_df(
        spark,
        [(None, text, "own") for text in texts],
        f"{DOCS_SCHEMA}, n_tokens string",
    )
    encoded_df = encode_texts(docs_df, WORD_TOKENIZER, packed=is_packed)
    rows = decode_ids(encoded_df, WORD_TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids, decoded = round_trip(both(WORD_TOKENIZER)[1], row.text)
        assert row[2:] == (len(ids), pack_token_ids(ids) if is_packed else ids, decoded)
    assert encoded_df.filter("doc_id = 1").collect() == []


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark):
    token_ids_df = make_df(
        spark, [[None], [[64, None, -1, 99_999, 65]], [[127]]], "token_ids array<int>"
    )
    decoded = {
        row.decoded for row in decode_ids(token_ids_df, BYTE_TOKENIZER).collect()
    }
    assert decoded == {"", "ab", "\ufffd"}


def test_job_returns_hashes_for_every_document(spark, sample_data):
    expected = [
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(decoded))
        for doc_id, text in read_document_texts(sample_data).items()
        for ids, decoded in [round_trip(both(WORD_TOKENIZER)[1], text)]
    ]
    assert sorted(map(tuple, token_round_trip(spark, sample_data).collect())) == sorted(
        expected
    )
