"""Packed dosage vectors: binary values with one signed byte per cell.

Spark copies, shuffles and concatenates a binary value in one operation, whereas it processes an array element by
element, and numpy can view a batch of them as a zero-copy matrix. The first half of this module converts Arrow
batches inside tasks; the second half provides column functions on packed vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoloom.functions.text import strip_prefix_bytes

MISSING = -128
# Lower-case tokens that denote a missing cell.
MISSING_CELLS = ("", ".", "<na>", "n/a", "na", "nan", "none", "null")
CELLS_PER_BLOCK = 2**20
# Floating-point tolerance: 1.1 - 1 evaluates to slightly more than 0.1.
_ROUNDING_ERROR = 1e-12

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def pack(dosages: pa.Array) -> pa.BinaryArray:
    """Convert lists of dosages to packed vectors. Already packed vectors pass through."""
    if not pa.types.is_list(dosages.type):
        return dosages.cast(pa.binary())
    offsets = dosages.offsets.to_numpy()
    cells = dosages.flatten().cast(pa.int8()).fill_null(MISSING).to_numpy()
    return _cells_to_arrow(pa.binary(), cells, offsets - offsets[0])


def _cells_to_arrow(
    data_type: pa.DataType, cells: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(cells)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _arrow_to_cells(vectors: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, cell_buffer = vectors.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(vectors) + 1, 4 * vectors.offset
    ).astype(np.int64)
    return (
        np.frombuffer(cell_buffer or b"", np.int8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack vectors as the rows of a matrix, padding short ones with missing cells."""
    cells, offsets = _arrow_to_cells(pack(vectors))
    lengths = np.diff(offsets)
    width = lengths.max(initial=min_width)
    if (lengths == width).all():
        return cells.reshape(len(lengths), width)
    matrix = np.full((len(lengths), width), MISSING, np.int8)
    matrix[np.arange(width) < lengths[:, None]] = cells
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert the rows of an int8 matrix to packed vectors."""
    return _cells_to_arrow(
        pa.binary(), matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def to_records(
    packed: pa.Array, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of fixed-size records and the record count per value."""
    cells, offsets = _arrow_to_cells(pack(packed))
    return cells.view(record_dtype), np.diff(offsets) // record_dtype.itemsize


def from_records(records: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Pack records into one binary value per group, given each group's start index in `starts`."""
    return _cells_to_arrow(
        pa.binary(),
        records.view(np.int8),
        np.append(starts, len(records)) * records.itemsize,
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a numeric matrix to an Arrow list column."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix. Every list must have `width` elements."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def iter_row_blocks(
    n_rows: int, width: int, max_cells: int = CELLS_PER_BLOCK
) -> Iterator[slice]:
    """Yield row slices that are small enough to upcast to floats in one step."""
    step = max(1, max_cells // max(1, width))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def fill_missing_cells(matrix: np.ndarray, fill_values: np.ndarray | int) -> np.ndarray:
    """Return `matrix` with each missing cell replaced by its column's fill value."""
    return np.where(matrix == MISSING, np.asarray(fill_values, np.int8), matrix)


def to_fields(vectors: pa.Array) -> pa.StringArray:
    """Serialize each vector as comma-prefixed CSV fields, leaving missing cells empty."""
    cells, offsets = _arrow_to_cells(pack(vectors))
    values = np.arange(256, dtype=np.uint8).view(np.int8)
    token_lookup = np.array(
        [b"," if value == MISSING else b",%d" % value for value in values]
    )
    if ((cells.view(np.uint8) < 10) | (cells == MISSING)).all():
        token_lookup = token_lookup.astype("S2")
    padded = token_lookup.take(cells.view(np.uint8)).view(np.uint8)
    return pc.replace_substring(
        _cells_to_arrow(pa.string(), padded, offsets * token_lookup.itemsize), "\0", ""
    )


def _parse_numeric_fields(tokens: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Parse CSV fields into trimmed strings and floats (null and NaN if missing). Raises on other non-numeric text."""
    trimmed = pc.utf8_trim(tokens, ',\t "')
    numeric_text = pc.if_else(
        pc.is_in(pc.utf8_lower(trimmed), pa.array(MISSING_CELLS)), None, trimmed
    )
    try:
        return numeric_text, numeric_text.cast(pa.float64()).to_numpy(
            zero_copy_only=False
        )
    except pa.ArrowInvalid as exc:
        raise ValueError(f"A cell is not a dosage. {exc}") from None


def to_hard_calls(dosages: np.ndarray, call_within: float | None = None) -> np.ndarray:
    """Convert dosages to int8 hard calls, treating NaN as missing.

    An estimate within `call_within` of an integer is rounded to it, with halves rounded up. Other estimates are
    too uncertain and become missing. Without `call_within`, a fractional dosage raises an error.
    """
    nearest = np.floor(dosages + 0.5)
    if (too_large := np.abs(nearest) > 127).any():
        raise ValueError(f"{dosages[too_large][0]} is not a dosage.")
    distance = np.abs(dosages - nearest)
    if call_within is None and (distance > 0).any():
        raise ValueError(
            f"{dosages[distance > 0][0]} is not a dosage. To round estimates, set call_within."
        )
    return np.where(
        distance <= (call_within or 0) + _ROUNDING_ERROR, nearest, MISSING
    ).astype(np.int8)


def from_fields(fields: pa.Array, call_within: float | None = None) -> pa.BinaryArray:
    """Parse CSV fields into packed vectors, rounding estimates with `to_hard_calls`. Inverse of `to_fields`.

    Single digits are decoded directly; every other distinct token is parsed only once.
    """
    text, offsets = _arrow_to_cells(fields.cast(pa.binary()))
    cell_offsets = np.append(np.flatnonzero(text == ord(",")), len(text))
    cells = text[cell_offsets[1:] - 1] - ord("0")
    slow_path_indices = np.flatnonzero(
        (np.diff(cell_offsets) != 2) | (cells.view(np.uint8) > 9)
    )
    tokens = (
        _cells_to_arrow(pa.string(), text, cell_offsets)
        .take(slow_path_indices)
        .dictionary_encode()
    )
    _, dosages = _parse_numeric_fields(tokens.dictionary)
    cells[slow_path_indices] = to_hard_calls(dosages, call_within)[
        tokens.indices.to_numpy()
    ]
    return _cells_to_arrow(pa.binary(), cells, cell_offsets.searchsorted(offsets))


def take_fields(fields: pa.Array, columns: np.ndarray) -> pa.StringArray:
    """Select CSV fields by column index. Numbers keep their format, missing cells become empty, and others raise."""
    text, offsets = _arrow_to_cells(fields.cast(pa.binary()))
    cell_offsets = np.append(np.flatnonzero(text == ord(",")), len(text))
    row_starts = cell_offsets.searchsorted(offsets)
    indices = row_starts[:-1, None] + columns
    indices = pa.array(indices.ravel(), mask=(indices >= row_starts[1:, None]).ravel())
    cells = (
        _cells_to_arrow(pa.string(), text, cell_offsets)
        .take(indices)
        .fill_null(",")
        .dictionary_encode()
    )
    numeric_text, _ = _parse_numeric_fields(cells.dictionary)
    tokens = pc.binary_join_element_wise(",", numeric_text.fill_null(""), "")
    text, offsets = _arrow_to_cells(tokens.take(cells.indices).cast(pa.binary()))
    return _cells_to_arrow(
        pa.string(), text, offsets[np.arange(len(fields) + 1) * len(columns)]
    )


def split_into_slices(batch: Sliceable) -> list[Sliceable]:
    """Split an Arrow batch or column into row slices to keep temporary arrays small."""
    return [
        batch[rows]
        for rows in iter_row_blocks(len(batch), batch.nbytes // max(1, len(batch)))
    ] or [batch]


def map_batches(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, data_type: str
) -> Column:
    """Apply `kernel` to a column as a vectorized Arrow UDF. Nulls bypass the kernel and stay null."""

    def apply(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(chunk) for chunk in split_into_slices(values.drop_null())]
        )
        if not values.null_count:
            return results
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, data_type)(column)


def fill_missing(vector: Column | str, fill_values: Broadcast[np.ndarray]) -> Column:
    """Replace each missing cell in the vector with the fill value for its position."""

    def fill(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            fill_missing_cells(
                to_matrix(vectors, len(fill_values.value)), fill_values.value
            )
        )

    return map_batches(fill, vector, "binary")


def count_called(dosages: Column | str) -> Column:
    """Count the non-missing cells in a packed vector or an array."""

    def count(vectors: pa.Array) -> pa.Array:
        cells, offsets = _arrow_to_cells(pack(vectors))
        cumulative_missing = np.flatnonzero(cells == MISSING).searchsorted(offsets)
        return pa.array(np.diff(offsets - cumulative_missing))

    return map_batches(count, dosages, "bigint")


def count_changed(before: Column | str, after: Column | str) -> Column:
    """Count the positions where two equal-length vectors differ, treating missing cells as 0."""

    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        differs = fill_missing_cells(to_matrix(left), 0) != fill_missing_cells(
            to_matrix(right), 0
        )
        return pa.array(differs.sum(axis=1), pa.int32())

    return F.arrow_udf(count, "int")(before, after)


def as_text(vector: Column | str) -> Column:
    """Format the vector as a comma-separated string, leaving missing cells empty."""
    return strip_prefix_bytes(map_batches(to_fields, vector, "string"), 1)


def unpack(vector: Column | str) -> Column:
    """Unpack the vector into an array of dosages, with null for missing cells."""

    def to_lists(vectors: pa.Array) -> pa.Array:
        cells, offsets = _arrow_to_cells(vectors)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(cells, mask=cells == MISSING)
        )

    return map_batches(to_lists, vector, "array<tinyint>")


def as_array(vector: Column | str) -> Column:
    """Convert the vector to an array of integers, with 0 for missing cells."""

    def to_int_lists(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            fill_missing_cells(to_matrix(vectors), 0).astype(np.int32)
        )

    return map_batches(to_int_lists, vector, "array<int>")
