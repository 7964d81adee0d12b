"""Word shingle sets and their exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genoloom.llm.support.arrays import (
    hash_strings,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    splitmix64,
    split_words,
)


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, and the number of shingles per text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_size` words has a
    single shingle containing all of them, and a text without words has none.
    """
    vocabulary, word_ids, n_words = split_words(pc.ascii_lower(texts.combine_chunks()))
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    offsets = lengths_to_offsets(n_words + shingle_size - 1)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes[concat_ranges(offsets[:-1], n_words)] = hash_strings(vocabulary)[
        word_ids
    ]
    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = splitmix64(hashes[:-1]) + word_hashes[shift:]
    hashes = splitmix64(hashes)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    for start, count in zip(offsets, n_shingles):
        hashes[start : start + count].sort()
    hashes = hashes[concat_ranges(offsets[:-1], n_shingles)]
    row_indices = lengths_to_row_indices(n_shingles)
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return hashes[is_distinct], np.bincount(
        row_indices[is_distinct], minlength=len(texts)
    )


def compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets over the shingles that occur more than once."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]].astype(np.uint64)
    bitsets = np.zeros(
        (len(sizes), int(bit_indices.max(initial=0)) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (lengths_to_row_indices(sizes)[is_shared], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63),
    )
    result = np.empty(len(left), np.int64)
    batch_size = max(1, 2**17 // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return result
