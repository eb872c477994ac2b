"""Load tokenizer files and cache token ids so each distinct piece of text is encoded only once.

Most words in a corpus are repeated. Texts are therefore split at boundaries that no token can span,
and the tokenizer only runs on pieces that the task's Python worker has not already cached.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from featuresieve.llm.batches import to_byte_buffers, from_byte_buffers, slice_by_bytes

CACHE_BYTES = 40 << 20
_ENCODE_BATCH_BYTES = 1 << 14
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

PieceEncoder = Callable[[list[str]], Sequence[Sequence[int]]]

# Tokenizer pipeline steps known to preserve the boundaries from ``_find_split_points``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_SAFE_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)
_SPLIT_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer(file: str) -> dict:
    """Read a ``tokenizers`` JSON file, resolving relative paths against ``TOKENIZER_DIR``."""
    return json.loads(
        Path(os.environ.get("TOKENIZER_DIR", "."), file).read_text(encoding="utf-8")
    )


def is_matched_verbatim(added_token: dict) -> bool:
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )


class PieceCache:
    """Encodes texts piece by piece, caching up to ``CACHE_BYTES`` of pieces and token ids.

    If the tokenizer is not known to be split-safe, each text is treated as a single piece.
    """

    def __init__(self, spec: dict):
        self._may_cut = is_split_safe(spec)
        self._pieces = pa.array([""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)

    def encode(
        self, texts: pa.Array, encode_pieces: PieceEncoder
    ) -> Iterator[pa.ListArray]:
        """Yield the token ids of the texts in batches, preserving input order."""
        batches = [self._cut(batch) for batch in slice_by_bytes(texts)]
        cache_indices = self._learn([pieces for pieces, _ in batches], encode_pieces)
        # Arrow would otherwise retain the memory of the dictionary-encoding hash table.
        pa.default_memory_pool().release_unused()
        for pieces, text_offsets in batches:
            ids = self._ids.take(cache_indices[: len(pieces)].combine_chunks())
            cache_indices = cache_indices[len(pieces) :]
            yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
        # Frequent pieces tend to be cached early, so evict the newer half.
        while (
            self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES
            and len(self._pieces) > 1
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts, returning the pieces and the index of each text's first piece."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.append(
            _find_split_points(data) if self._may_cut else np.zeros(len(data), bool),
            True,
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffers(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _learn(
        self, pieces: list[pa.Array], encode_pieces: PieceEncoder
    ) -> pa.ChunkedArray:
        """Encode and cache any new pieces, and return the cache index of every input piece."""
        n_cached = len(self._pieces)
        dict_chunks = (
            pa.chunked_array([self._pieces, *pieces]).dictionary_encode().chunks
        )
        unique_pieces = dict_chunks[-1].dictionary
        new_ids = [
            pa.array(
                encode_pieces(batch.to_numpy(zero_copy_only=False).tolist()),
                _TOKEN_IDS_TYPE,
            )
            for batch in slice_by_bytes(unique_pieces[n_cached:], _ENCODE_BATCH_BYTES)
        ]
        self._pieces, self._ids = unique_pieces, pa.concat_arrays([self._ids, *new_ids])
        return pa.chunked_array([chunk.indices for chunk in dict_chunks])[n_cached:]


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a new piece: a space or newline after a visible
    character, or a period or comma after an ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_visible = (prev1 > 0x20) & ~maybe_whitespace
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


def is_split_safe(spec: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            spec[component].get(sequence_key, [spec[component]])
            if spec[component]
            else []
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _SPLIT_SAFE_PRE_TOKENIZERS
        and all(
            step in _SPLIT_SAFE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_matched_verbatim, spec["added_tokens"]))
        and not any(
            set(token["content"]) & set(" \n.,") for token in spec["added_tokens"]
        )
    )
