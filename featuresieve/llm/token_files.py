"""Read and write a corpus as range-coded token ids, in ascending document id order.

A folder holds two Parquet tables, so Spark's commit protocol covers retried tasks on any store:

- ``blocks``: one row per ``range_coder`` block, with the ids and lengths of its documents, which
  never span blocks. Each file is a *shard* covering one range of document ids.
- ``shards``: each shard's starting token offset. It is written last and marks the folder complete.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from featuresieve.llm.batches import (
    from_byte_buffers,
    prefix_sums,
    slice_by_bytes,
    ship_package,
)
from featuresieve.llm.columns import column, text_or_empty
from featuresieve.llm.pieces import PieceCache, read_tokenizer, is_split_safe
from featuresieve.llm.range_coder import decode_block, encode_block
from featuresieve.operators.lookup import Lookup

IDS_PER_BLOCK = 1 << 21
_PIECES_PER_TEXT = 100

_BLOCK_SCHEMA = """shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>,
    code binary"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

# Rows are megabytes each, so Parquet must check its buffer sizes after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each full text with the ``tokenizers`` library, append ``end_id`` and write the ids.

    The folder must be new. A block ends with the document that brings it to at least ``block_ids``
    tokens, regardless of that document's length. A null or empty text is stored as ``end_id`` only.
    Rows with duplicate ids are all stored, ordered by text, and null ids sort first. Other columns
    are ignored, and an empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(
        LibraryEncoder(read_tokenizer(tokenizer_file))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_blocks(
            _encode_documents(batches, encoder.value, end_id), block_ids
        )

    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{folder}/blocks")

    # The unpartitioned window only processes one row per task of the write above.
    shard_sizes = (
        _read_blocks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``token_ids``.

    The token ids include the end id and are packed as little-endian unsigned 32-bit integers. A
    corrupt block fails the job with ``CorruptBlockError``.
    """
    ship_package(spark)
    shards = Lookup.of(spark.read.parquet(f"{folder}/shards"))
    return shards.attach_to(_read_blocks(spark, folder), ["shard"]).mapInArrow(
        _decode_blocks, _DOCUMENT_SCHEMA
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


class LibraryEncoder:
    """Encoder that lazily loads a ``tokenizers`` tokenizer, once per Python worker."""

    def __init__(self, spec: dict):
        self._spec = spec | {"truncation": None, "padding": None}
        self._cache = PieceCache(spec)
        model = spec["model"]
        self._spells_the_text = (
            is_split_safe(spec)
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
            and not spec["normalizer"]
            and model["type"] == "BPE"
            and not (model["end_of_word_suffix"] or model["continuing_subword_prefix"])
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Return the token ids of the texts in consecutive chunks."""
        encode_pieces = self._encode_joined if self._spells_the_text else self._encode
        return self._cache.encode(texts, encode_pieces)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(json.dumps(self._spec))

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._spec["model"]["vocab"].items()
        }
        sizes |= {
            tok["id"]: len(tok["content"].encode())
            for tok in self._spec["added_tokens"]
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_joined(self, pieces: list[str]) -> list[list[int]]:
        """Concatenate words with leading whitespace, encode them, and split the ids by byte offset.
        This amortizes the per-text overhead, which is half of the library's time for one piece.
        """
        words = [piece for piece in pieces if piece[0] in " \n" and piece[-1].isalnum()]
        starts = range(0, len(words), _PIECES_PER_TEXT)
        texts = ["".join(words[start : start + _PIECES_PER_TEXT]) for start in starts]
        ids = list(chain.from_iterable(self._encode(texts)))
        byte_offsets = prefix_sums([len(word.encode()) for word in words])
        offsets = np.searchsorted(
            prefix_sums(self._token_bytes[ids]), byte_offsets
        ).tolist()

        ids_by_piece = {
            word: ids[start:end] for word, (start, end) in zip(words, pairwise(offsets))
        }
        remaining = [piece for piece in pieces if piece not in ids_by_piece]
        ids_by_piece.update(zip(remaining, self._encode(remaining)))
        return [ids_by_piece[piece] for piece in pieces]


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: LibraryEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for chunk in encoder.encode(batch["text"]):
            ends = chunk.offsets.to_numpy()[1:]
            token_ids = np.insert(chunk.values.to_numpy(), ends, end_id)
            for doc_tokens in np.split(token_ids, ends[:-1] + np.arange(1, len(ends))):
                yield next(doc_ids), doc_tokens


def _encode_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    while True:
        doc_ids, token_arrays, n_ids = [], [], 0
        while n_ids < block_ids and (document := next(documents, None)):
            doc_ids.append(document[0])
            token_arrays.append(document[1])
            n_ids += len(document[1])
        if not token_arrays:
            return
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_ids": [n_ids],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(tokens) for tokens in token_arrays]],
                "code": [encode_block(np.concatenate(token_arrays))],
            }
        )
        offset += n_ids


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = row.as_py()
            offsets = prefix_sums(block["lengths"])
            packed_ids = from_byte_buffers(
                decode_block(block["code"]).view(np.uint8), 4 * offsets, pa.binary()
            )
            documents = pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["shard_start"] + block["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": packed_ids,
                }
            )
            for chunk in slice_by_bytes(packed_ids):
                yield documents[: len(chunk)]
                documents = documents[len(chunk) :]
