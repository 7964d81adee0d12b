"""Hard negative mining: find rows with a different label that score nearly as high as an anchor's positives.

Each vector is quantized and packed into bit planes once. Anchor blocks are then scored against all candidate blocks in
two passes: first for positives, then for negatives within the score band derived from each positive. All scores are
exact. Each task emits only its top k per search and a window merges them, so the data is never grouped by label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.functions.vectors import map_batches, iter_row_blocks
from genoloom.llm.retrieval.bit_planes import (
    PACKED_SCHEMA,
    SubsetSums,
    group_by_shape,
    pack_bit_planes,
)
from genoloom.llm.support.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from genoloom.llm.support.frames import materialize
from genoloom.llm.support.tiles import Blocks, count_blocks, apply_in_tiles

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BYTES_PER_ROW = 48
_MIN_BLOCK_BYTES = 2**18
# Lookup table entries per anchor batch, and scores per candidate chunk. Both are sized to fit in a core's cache.
_TABLE_ENTRIES = 2**18
_SCORES_AT_ONCE = 2**16


@dataclass(frozen=True)
class MiningSettings:
    """The number of positives and negatives to mine, and a negative's score range as a percentage of its positive's.

    The upper bound excludes rows so similar that they may be mislabelled positives; the lower excludes easy negatives.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError(
                "The numbers of positives and negatives, and the scale, must be at least 1."
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must ascend, and lie between 0 and 100.")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    *,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Mine triplets from a table of vec_id, label and embedding, using the rows that match `is_anchor` as anchors.

    Each component x is quantized to floor(scale * x). Rows are ranked by descending inner product with the anchor, with
    ties broken by ascending id. An anchor's positives are the top-ranked other rows with the same label. For each
    positive, the result has the top-ranked rows with a different label within its score band: anchor_id, positive_id,
    rank (1-based), negative_id, positive_score and negative_score. The band is empty if positive_score is below zero.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Vectors of different lengths
    are treated as zero-padded. Rows are deduplicated by id, keeping one with the smallest label. Other columns are
    ignored, and an empty table yields no rows. Raises instead of overflowing if the product of two rows' norms reaches
    2^63. Each task holds about `block_bytes` of anchors and the same amount of candidates.
    """
    spark = df.sparkSession
    packed = materialize(_pack_embeddings(df, is_anchor, settings.scale), "bit-planes")
    row_bytes = F.octet_length("planes") + _BYTES_PER_ROW
    byte_totals = packed.agg(
        F.sum(row_bytes), F.sum(F.when(F.col("is_anchor"), row_bytes))
    ).first()
    candidates = Blocks(
        packed,
        "id",
        count_blocks(spark, byte_totals[0] or 0, block_bytes, _MIN_BLOCK_BYTES),
    )
    anchors = packed.filter("is_anchor")
    n_anchor_blocks = count_blocks(spark, byte_totals[1] or 0, block_bytes)

    def search(banded_anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        search_fn = partial(_search_tile, k=k, same_label=same_label)
        schema = "anchor_id bigint, band int, id bigint, score bigint"
        hits = apply_in_tiles(
            Blocks(banded_anchors, "id", n_anchor_blocks), candidates, search_fn, schema
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    unbounded_anchors = anchors.withColumns(
        {"low": F.array(F.lit(_LOWEST)), "high": F.array(F.lit(_HIGHEST))}
    )
    positives = search(unbounded_anchors, settings.n_positives, same_label=True).filter(
        "score >= 0"
    )
    positives = positives.selectExpr(
        "anchor_id", "rank - 1 AS band", "id AS positive_id", "score AS positive_score"
    )
    positives = materialize(positives, "positives")

    low = F.expr(
        f"({settings.min_percent} * CAST(positive_score AS decimal(19)) + 99) div 100"
    ).alias("low")
    high = F.expr(
        f"({settings.max_percent} * CAST(positive_score AS decimal(19))) div 100"
    ).alias("high")
    bands = F.sort_array(F.collect_list(F.struct("band", low, high))).alias("bands")
    banded_anchors = anchors.join(
        positives.groupBy(F.col("anchor_id").alias("id")).agg(bands), "id"
    )
    negatives = search(
        banded_anchors.select(*anchors.columns, "bands.low", "bands.high"),
        settings.n_negatives,
        same_label=False,
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _pack_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Pack the valid rows and deduplicate by id, returning id, label, is_anchor and the `PACKED_SCHEMA` fields."""

    def to_bit_planes(vectors: pa.Array) -> pa.Array:
        return pack_bit_planes(vectors, scale)

    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    row = F.struct(
        "label",
        map_batches(to_bit_planes, vector, PACKED_SCHEMA).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    by_id = valid_rows.select(
        F.col("vec_id").cast("bigint").alias("id"), row.alias("row")
    ).groupBy("id")
    return by_id.agg(F.min("row").alias("row")).select(
        "id", "row.label", "row.is_anchor", "row.vector.*"
    )


class _TopKCandidates:
    """The running top `k` candidates per search. Once a search has `k`, its threshold rises to the k-th best score."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors, self._k = thresholds.copy(), k
        self._entries = [np.empty((3, 0), np.int64)]
        self._n_entries = 0

    def offer(
        self, search_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self._entries.append(np.stack([search_indices, ids, scores]))
        self._n_entries += len(ids)
        if self._n_entries > 2 * self._k * self.floors.size:
            self.best()

    def best(self) -> np.ndarray:
        """Prune each search to its top `k`, and return the search indices (into flattened `floors`), ids and scores."""
        entries = np.hstack(self._entries)
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        search_indices, _, scores = entries
        ranks = np.arange(len(search_indices)) - search_indices.searchsorted(
            search_indices
        )
        self.floors.put(
            search_indices[ranks == self._k - 1], scores[ranks == self._k - 1]
        )
        self._entries = [entries[:, ranks < self._k]]
        self._n_entries = self._entries[0].shape[1]
        return self._entries[0]


def _get_score_bands(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper score bounds as (band, anchor) matrices, padded with empty bands."""
    (lows, counts), (highs, _) = flatten_lists(anchors["low"]), flatten_lists(
        anchors["high"]
    )
    anchor_indices = lengths_to_row_indices(counts)
    indices = (
        np.arange(len(anchor_indices)) - lengths_to_offsets(counts)[anchor_indices],
        anchor_indices,
    )
    low, high = (
        np.full((counts.max(initial=0), len(counts)), bound)
        for bound in (_HIGHEST, _LOWEST)
    )
    low[indices], high[indices] = lows, highs
    return low, high


def _iter_anchor_batches(anchors: pa.Table) -> Iterator[tuple[np.ndarray, SubsetSums]]:
    for indices, planes in group_by_shape(anchors):
        for block in iter_row_blocks(
            len(indices), 256 * max(1, planes.shape[2]), _TABLE_ENTRIES
        ):
            yield indices[block], SubsetSums(planes[block])


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the top `k` candidates per anchor and band, among other rows with the same or with a different label."""
    anchor_labels = pc.unique(anchors["label"])
    anchors, candidates = (
        table.append_column(
            "code", pc.index_in(table["label"], anchor_labels).fill_null(-1)
        ).sort_by("code")
        for table in (anchors, candidates)
    )
    anchor_ids, anchor_codes, anchor_norms = (
        np.asarray(anchors[name]) for name in ("id", "code", "norm")
    )
    ids, codes, norms = (
        np.asarray(candidates[name]) for name in ("id", "code", "norm")
    )
    shape_groups, (low, high) = list(group_by_shape(candidates)), _get_score_bands(
        anchors
    )

    def iter_candidate_chunks(
        batch: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate indices and planes. Both sides are sorted by label, so a batch's positives lie in one slice."""
        for indices, planes in shape_groups:
            if same_label:
                label_range = slice(
                    *codes[indices].searchsorted(
                        [anchor_codes[batch[0]], anchor_codes[batch[-1]] + 1]
                    )
                )
                indices, planes = indices[label_range], planes[label_range]
            yield from (
                (indices[block], planes[block])
                for block in iter_row_blocks(len(indices), len(batch), _SCORES_AT_ONCE)
            )

    hits = [np.empty((4, 0), np.int64)]
    for batch, subset_sums in _iter_anchor_batches(anchors):
        top_candidates = _TopKCandidates(low[:, batch], k)
        for indices, planes in iter_candidate_chunks(batch):
            is_eligible = (
                (codes[indices, None] == anchor_codes[batch]) == same_label
            ) & (ids[indices, None] != anchor_ids[batch])
            if norms[indices].max() * anchor_norms[batch].max() >= _HIGHEST:
                if (
                    np.outer(norms[indices], anchor_norms[batch])[is_eligible]
                    >= _HIGHEST
                ).any():
                    raise OverflowError("Two vectors are too large for a 64-bit score.")
            scores = subset_sums.scores(planes).astype(np.int64)
            for band, upper_bounds in enumerate(high[:, batch]):
                matches = np.flatnonzero(
                    (scores >= top_candidates.floors[band])
                    & (scores <= upper_bounds)
                    & is_eligible
                )
                row, anchor = np.divmod(matches, len(batch))
                top_candidates.offer(
                    band * len(batch) + anchor, ids[indices[row]], scores.take(matches)
                )
        search_indices, best_ids, best_scores = top_candidates.best()
        band, anchor = np.divmod(search_indices, len(batch))
        hits.append(np.stack([anchor_ids[batch[anchor]], band, best_ids, best_scores]))
    hit_anchor_ids, bands, hit_ids, scores = np.hstack(hits)
    return pa.table(
        {
            "anchor_id": hit_anchor_ids,
            "band": bands.astype(np.int32),
            "id": hit_ids,
            "score": scores,
        }
    )
