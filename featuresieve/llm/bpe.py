"""Byte-pair encoding and decoding of whole texts, matching the ``tokenizers`` library's output.

That library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
Token ids come from ``PrefixEncoder``. The tokenizer file is broadcast, and no shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuresieve.llm.batches import (
    make_batch_udf,
    to_byte_buffers,
    from_byte_buffers,
    prefix_sums,
    struct_array,
)
from featuresieve.llm.columns import column, text_or_empty
from featuresieve.llm.pieces import (
    PieceCache,
    PieceEncoder,
    is_matched_verbatim,
    read_tokenizer,
)
from featuresieve.llm.prefix_table import PrefixEncoder

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text and add ``n_tokens`` and ``token_ids``, without truncation or padding.

    Special tokens are not inserted, but any that appear in the text map to their ids. ``packed``
    returns the ids as little-endian uint32 bytes instead of an array. ``decode`` also adds
    ``decoded`` in the same pass, matching ``decode_ids``.

    Null or empty text produces no ids. Duplicate rows are preserved, empty input produces empty
    output, and result columns overwrite input columns of the same name.
    """
    codec = _broadcast_codec(docs, tokenizer_file)
    output_types = {
        "n_tokens": "long",
        "token_ids": "binary" if packed else "array<int>",
    }
    output_types |= {"decoded": "string"} if decode else {}

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.value.encode(texts):
            yield struct_array(
                n_tokens=ids.value_lengths().cast(pa.int64()),
                token_ids=_pack_ids(ids) if packed else ids,
                **({"decoded": codec.value.decode(ids)} if decode else {}),
            )

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in output_types.items())
    encoded = make_batch_udf(docs.sparkSession, encode_batch, schema)(
        text_or_empty(text_column)
    )
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, keeping special tokens.

    If the tokenizer file has no decoder, tokens are joined with spaces. A null input decodes to an
    empty string; null or unknown ids within a sequence are skipped.
    """
    codec = _broadcast_codec(df, tokenizer_file)
    ids = column(ids_column)
    if df.select(ids).dtypes[0][1] == "binary":
        ids = F.coalesce(ids, F.lit(b""))
    else:
        ids = F.coalesce(ids.cast("array<long>"), F.array())
    decode_udf = make_batch_udf(
        df.sparkSession, lambda batch: [codec.value.decode(batch)], "string"
    )
    return df.withColumn("decoded", decode_udf(ids))


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_tokenizer(tokenizer_file))
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return from_byte_buffers(
        data, 4 * prefix_sums(ids.value_lengths().to_numpy()), pa.binary()
    )


class BytePairCodec:
    """A byte-level BPE tokenizer. Lookup tables are built lazily, once per Python worker."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self._spec = spec
        self._cache = PieceCache(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if not (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
            and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
            and (not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel")
            and all(map(is_matched_verbatim, spec["added_tokens"]))
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode texts to token ids, yielding the results in ordered chunks."""
        return self._cache.encode(texts, self._piece_encoder)

    def decode(self, ids: pa.Array) -> pa.Array:
        if pa.types.is_list(ids.type):
            flat_ids = ids.flatten().fill_null(-1).to_numpy()
            offsets = prefix_sums(ids.value_lengths().to_numpy())
        else:
            data, byte_offsets = to_byte_buffers(ids)
            flat_ids = data.view("<u4")
            offsets = byte_offsets // 4
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        if not is_known.all():
            flat_ids = flat_ids[is_known]
            offsets = prefix_sums(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(flat_ids))
        joined = pc.binary_join(tokens, b"" if self._spec["decoder"] else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _piece_encoder(self) -> PieceEncoder:
        model = self._spec["model"]
        added_ids = self._added
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encoder = PrefixEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        empty_vocab_spec = self._spec | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(
            json.dumps(empty_vocab_spec | {"added_tokens": []})
        )
        normalize = (
            tokenizer.normalizer.normalize_str if self._spec["normalizer"] else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(added_ids, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode_piece(piece: str) -> list[int]:
            ids = []
            for part in added_token_pattern.split(piece):
                if part in added_ids:
                    ids.append(added_ids[part])
                else:
                    for word, _ in pre_tokenize(normalize(part)):
                        ids += encoder.encode(word)
            return ids

        return lambda pieces: [encode_piece(piece) for piece in pieces]

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table of decoded bytes, indexed by token id."""
        bytes_by_id = {
            token_id: (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if self._spec["decoder"]
                else token.encode()
            )
            for token, token_id in self._spec["model"]["vocab"].items()
            if token not in self._added
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )
