"""Exact integer inner products by the method of the Four Russians, inside a task.

A vector is kept as the bit planes of its components in two's complement, sign plane first. Each plane has a byte per
group of eight dimensions, which names a subset of that group. An anchor's table lists the sum of its components over
all 256 subsets of each group. So one lookup does eight dimensions of a plane, and shifts add up the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from genoloom.functions.vectors import from_matrix, to_matrix
from genoloom.llm.support.arrays import flatten_lists, lengths_to_offsets, reduce_rows

PACKED_SCHEMA = "struct<n_groups: int, n_planes: int, norm: double, planes: binary>"
_GROUP_SIZE = 8


def group_indices_by_keys(*keys: np.ndarray) -> Iterator[np.ndarray]:
    """The ascending places of the rows that agree in all `keys`, for each combination that occurs."""
    order = np.lexsort(keys)
    changes = np.flatnonzero(np.any([np.diff(key[order]) for key in keys], axis=0))
    return (places for places in np.split(order, changes + 1) if len(places))


def pack_bit_planes(vectors: pa.ListArray, scale: int) -> pa.StructArray:
    """Finite vectors as `PACKED`, with floor(scale * x) for each component x and as few planes as each one needs."""
    values, lengths = flatten_lists(vectors)
    values = np.floor(values.astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 2.0**63:
        raise OverflowError("A component is too large for 64-bit scores.")
    norms = np.sqrt(reduce_rows(np.add, np.square(values), lengths))
    n_planes = (
        np.frexp(reduce_rows(np.maximum, np.maximum(values, -1 - values), lengths))[1]
        + 1
    )
    values = values.astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    order = [np.empty(0, np.int64)]
    packed = [pa.array([], pa.binary())]
    for rows in group_indices_by_keys(lengths, n_planes):
        matrix = values[offsets[rows, None] + np.arange(lengths[rows[0]])]
        bits = (
            (matrix >> plane & 1).astype(bool)
            for plane in reversed(range(n_planes[rows[0]]))
        )
        packed.append(
            from_matrix(
                np.hstack(
                    [np.packbits(plane, axis=1, bitorder="little") for plane in bits]
                )
            )
        )
        order.append(rows)
    planes = pa.concat_arrays(packed).take(np.argsort(np.concatenate(order)))
    columns = [
        (-(-lengths // _GROUP_SIZE)).astype(np.int32),
        n_planes.astype(np.int32),
        norms,
        planes,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_groups", "n_planes", "norm", "planes"]
    )


def group_by_shape(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the `PACKED` rows of each shape, and their bytes as rows by planes by groups."""
    n_groups = np.asarray(rows["n_groups"])
    n_planes = np.asarray(rows["n_planes"])
    for places in group_indices_by_keys(n_groups, n_planes):
        flat = to_matrix(rows["planes"].take(places).combine_chunks()).view(np.uint8)
        yield places, flat.reshape(
            len(places), n_planes[places[0]], n_groups[places[0]]
        )


def _smallest_int_dtype(magnitude: float) -> type:
    return (
        np.int16 if magnitude < 2**15 else np.int32 if magnitude < 2**31 else np.int64
    )


class SubsetSums:
    """The tables of some anchors of one shape, as groups by subsets by anchors."""

    def __init__(self, planes: np.ndarray):
        n_anchors, n_planes, n_groups = planes.shape
        bits = np.unpackbits(planes, axis=2, bitorder="little")
        values = -bits[:, 0].astype(np.int64)
        for plane in range(1, n_planes):
            values = 2 * values + bits[:, plane]
        # No sum over a plane exceeds this, so narrow tables, which stay in the cache, are exact.
        self._magnitude = np.abs(values).sum(axis=1, dtype=np.float64).max()
        members = values.T.reshape(n_groups, _GROUP_SIZE, n_anchors).astype(
            _smallest_int_dtype(self._magnitude)
        )
        self._tables = np.zeros((n_groups, 2**_GROUP_SIZE, n_anchors), members.dtype)
        for bit in range(_GROUP_SIZE):
            self._tables[:, 2**bit : 2 ** (bit + 1)] = (
                self._tables[:, : 2**bit] + members[:, bit, None]
            )

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """The inner products of candidates by anchors. The shorter of two vectors counts as padded with zeros."""
        n_candidates, n_planes, _ = planes.shape
        shape = n_candidates, self._tables.shape[2]
        scores = np.zeros(shape, _smallest_int_dtype(self._magnitude * 2.0**n_planes))
        for plane, groups in enumerate(planes.transpose(1, 2, 0)):
            total = np.zeros(shape, self._tables.dtype)
            for table, subsets in zip(self._tables, groups):
                total += table.take(subsets, axis=0)
            scores <<= 1
            scores += total if plane else -total
        return scores
