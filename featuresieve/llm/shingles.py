"""Word shingling, min-max hash signatures, and exact Jaccard clustering of bounded-size groups."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from featuresieve.llm.batches import to_byte_buffers, prefix_sums, struct_array
from featuresieve.llm.words import extend_rolling_hash, split_words


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``n_words`` words has one shingle, and a text without words has none.
    """
    data, offsets = to_byte_buffers(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = split_words(data | (is_upper.view(np.uint8) << 5), offsets)
    ngram_hashes = [words.hashes]
    for step in range(1, n_words):
        ngram_hashes.append(
            extend_rolling_hash(ngram_hashes[-1][:-1], words.hashes[step:])
        )

    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        length = min(n_words, max(1, end - start))
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def shingle_lists(texts: pa.Array, n_words: int) -> pa.Array:
    sets = shingle_sets(texts, n_words)
    offsets = prefix_sums([len(shingles) for shingles in sets])
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def min_max_signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return one column per set: its minimum under each permutation, then its maximum under each.

    Two sets share a minimum (or maximum) with probability equal to their Jaccard similarity, so one
    hashing pass gives two unbiased estimates. They come from different elements, which lowers the
    variance of their mean.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = prefix_sums(sizes)[non_empty]
    elements = (np.concatenate(sets) >> 32).astype(np.uint32)
    signatures = np.zeros((2, n_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for i in range(n_permutations):
        multiplier, increment = divmod(
            xxh3_64_intdigest(f"{seed} {i}".encode()), 1 << 32
        )
        np.multiply(elements, np.uint32(multiplier | 1), out=permuted)
        permuted += np.uint32(increment)
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(sets))


def sketch_texts(
    texts: pa.Array, n_words: int, n_permutations: int, band_rows: int, seed: int
) -> pa.StructArray:
    """Return each shingle set's size, its 128-bit digest, and an LSH key per signature band."""
    sets = shingle_sets(texts, n_words)
    bands = min_max_signatures(sets, n_permutations, seed).reshape(
        -1, band_rows, len(sets)
    )
    band_keys = np.arange(len(bands), dtype=np.uint64)[:, None]
    for row in range(band_rows):
        band_keys = extend_rolling_hash(band_keys, bands[:, row])
    return struct_array(
        n_shingles=[len(shingles) for shingles in sets],
        digest=[xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        bands=pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * len(bands), band_keys.T.ravel().view(np.int64)
        ),
    )


def cluster_by_jaccard(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the smallest index in its connected component. Sets must be non-empty.

    Two sets are connected if their Jaccard similarity is at least ``min_percent`` percent.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids, word_idx, masks = _build_sparse_bitsets(sets, sizes)
    offsets = np.searchsorted(set_ids, np.arange(len(sets) + 1))
    n_shared = np.bincount(set_ids, np.bitwise_count(masks), len(sets))

    labels = np.arange(len(sets))
    bitset = np.zeros(word_idx.max(initial=0) + 1, np.uint64)
    for i in np.flatnonzero(100 * n_shared >= min_percent * sizes)[1:]:
        current = slice(offsets[i], offsets[i + 1])
        earlier = slice(offsets[i])
        bitset[word_idx[current]] = masks[current]
        popcounts = np.bitwise_count(bitset[word_idx[earlier]] & masks[earlier])
        bitset[word_idx[current]] = 0
        intersection = np.bincount(set_ids[earlier], popcounts, i)
        is_similar = 100 * intersection >= min_percent * (
            sizes[:i] + sizes[i] - intersection
        )
        if len(neighbor_labels := labels[:i][is_similar]):
            labels[np.isin(labels, neighbor_labels)] = labels[i] = neighbor_labels.min()
    return labels


def _build_sparse_bitsets(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the sets as sparse bitsets over shared shingles: set index, word index, 64-bit mask.

    Bits are numbered in order of first appearance, so each set's bits span only a few words.
    """
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    bit_idx = prefix_sums(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    packed_keys, key_idx = np.unique(set_ids << 32 | bit_idx >> 6, return_inverse=True)
    masks = np.zeros(len(packed_keys), np.uint64)
    np.add.at(masks, key_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64))
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, masks
