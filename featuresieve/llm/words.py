"""Split batches of texts into 64-bit word hashes and compute rolling hashes of their n-grams.

Words are delimited by ASCII whitespace: the space and the characters from tab to carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from featuresieve.llm.batches import to_byte_buffers, from_byte_buffers, prefix_sums

# 2**64 divided by the golden ratio, an odd number with well-distributed bits.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word hashes and byte offsets. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    in_word, is_continuation = _word_byte_masks(data, offsets)
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

    encoded = from_byte_buffers(
        data[in_word], prefix_sums(ends - starts), pa.binary()
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return Words(
        hashes[encoded.indices.to_numpy()],
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def count_words(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    in_word, is_continuation = _word_byte_masks(data, offsets)
    return pa.array(
        np.diff(
            np.searchsorted(np.flatnonzero(in_word & ~is_continuation[:-1]), offsets)
        )
    )


def extend_rolling_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash (modulo 2**64) by one element."""
    return hashes * _HASH_BASE + next_values


def _word_byte_masks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes inside a word and of those continuing the previous byte's word."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    return in_word, is_continuation
