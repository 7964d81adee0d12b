"""Task-local helpers for ragged arrays and strings, stored as a flat buffer with a length or offset per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat buffer."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each row's values with `ufunc`, returning 0 for empty rows."""
    is_nonempty = lengths > 0
    reduced = ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1][is_nonempty])
    result = np.zeros((len(lengths), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric lists and each list's length. Null lists are treated as empty."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def concatenate_rows(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate each group of `counts[i]` consecutive lists into one list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's length in bytes, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.string()).fill_null("")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array without copying the bytes. The inverse of `text_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each byte flagged in `split_mask`, returning all substrings and their count per text."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, returning the distinct words, each word's index into them, and words per text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = byte_lengths(tokens.flatten()) > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    counts = reduce_rows(np.add, is_word, np.asarray(tokens.value_lengths()))
    return words.dictionary, np.asarray(words.indices), counts


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. A reused Python worker would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
