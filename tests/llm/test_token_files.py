import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from featuresieve.llm.pieces import read_tokenizer
from featuresieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_index
from featuresieve.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from featuresieve.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    load_reference_tokenizer,
    pack_token_ids,
    make_random_text,
    read_document_texts,
)
from tests.support import make_df


def make_stored_rows(documents: list[tuple]) -> list[tuple]:
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    rows = []
    offset = 0
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(ids), pack_token_ids(ids)))
        offset += len(ids)
    return rows


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ALPHABET - 1), max_size=40))
def test_arbitrary_token_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def test_each_context_order_achieves_expected_compression():
    rng, n_ids = np.random.default_rng(1), 200_001
    assert 16 < bits_per_id(rng.integers(0, 1 << 16, n_ids)) < 17.5
    assert bits_per_id(rng.choice([5, 700, 9000, 50_000], n_ids)) < 2.5
    assert bits_per_id(np.resize(rng.permutation(1021), n_ids)) < 0.6
    # No bigram of the 31 IDs repeats within this cycle, so prediction needs an order-2 context.
    # The cycle length is odd so that the coder lanes start at offsets spread across it.
    cycle = [0, 1]
    while len(cycle) < 959:
        cycle.append((2 * cycle[-1] - 3 * cycle[-2]) % 31)
    assert bits_per_id(np.resize(cycle, n_ids)) < 0.6


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(1000))
    # Deliberately corrupt the block by flipping a bit or truncating it.
    for offset in [0, 5, 17, len(block) // 2, len(block) - 1]:
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupt_block in (flipped, block[:offset]):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)
    with pytest.raises(ValueError, match="ids must be"):
        encode_block(np.array([MAX_ALPHABET]))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoders(request):
    return LibraryEncoder(read_tokenizer(request.param)), load_reference_tokenizer(
        request.param
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    (ids,) = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_writes_edge_case_rows_in_order_across_blocks_and_files(
    spark, tmp_path, many_slices
):
    documents = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents += [(20 + n, make_random_text(n, 30)) for n in range(40)] + [
        (99, "a long text, " * 100_000)
    ]
    docs_df = make_df(
        spark,
        [(*row, "own") for row in reversed(documents)],
        f"{DOCS_SCHEMA}, start string",
    )
    output_dir = tmp_path / "ids"
    write_token_files(docs_df, str(output_dir), BYTE_TOKENIZER, end_id=2, block_ids=300)

    expected = make_stored_rows(documents)
    assert (
        sorted(
            read_token_files(spark, str(output_dir)).collect(), key=lambda r: r.start
        )
        == expected
    )
    files = sorted((output_dir / "blocks").glob("part-*"))
    blocks = [
        block for file in files for block in pq.read_table(file)["code"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert b"".join(map(decode_block, blocks)) == b"".join(row[3] for row in expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(output_dir), BYTE_TOKENIZER, end_id=2)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_df(spark, [], DOCS_SCHEMA), str(tmp_path / "ids"), BYTE_TOKENIZER, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_job_returns_index_entry_for_every_document(spark, sample_data):
    expected = make_stored_rows(sorted(read_document_texts(sample_data).items()))
    actual = sorted(token_file_index(spark, sample_data).collect())
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
