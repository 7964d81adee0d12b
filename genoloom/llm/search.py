"""Exact top-k inner product search, using term-at-a-time scoring over an inverted index."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoloom.llm.support.arrays import flatten_lists, lengths_to_row_indices
from genoloom.llm.support.frames import materialize
from genoloom.llm.support.tiles import Blocks, count_blocks, apply_in_tiles

_HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})
# Score accumulators per query batch and corpus chunk, sized to fit in a core's cache.
_MAX_ACCUMULATORS = 2**17
_ROWS_PER_CHUNK = 2**12
_MIN_ROW_POSTINGS = 32
_MIN_BLOCK_POSTINGS = 2**18


def quantize(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse rows (id, terms, weights), quantizing each component x to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    dense = F.transform(vector, lambda x: F.floor(x * scale)).alias("dense")
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    quantized = vectors.filter(is_finite).select(F.col(id_column).alias("id"), dense)
    return quantized.select(
        "id", terms.alias("terms"), F.array_remove("dense", 0).alias("weights")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_postings: int = 2**22,
) -> DataFrame:
    """Return each query's top `k` corpus rows by inner product, as query_id, rank (1-based), id and score.

    Both tables hold sparse rows: an integer `id` and equal-length integer arrays `terms` and `weights`. Both are
    partitioned into blocks of up to about `block_postings` entries. Each task scores one query block against one
    corpus block and emits `k` hits per query to be merged. A row is shuffled once per block of the other table, so
    doubling the block size halves the shuffle volume and makes each task four times as long.

    Every row is a candidate, scoring 0 if it shares no term with the query, and ties are broken by ascending id.
    A query gets fewer than `k` hits only if there are fewer candidates; an empty table yields none. Rows with a
    null id, array or element, or with arrays of unequal length, are dropped. Duplicate queries count once, queries
    with the same id share a ranking, and duplicate corpus rows are separate candidates. Other columns are ignored.
    Raises instead of overflowing if the product of a query's norm and a row's norm reaches 2^63.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    # Count each query as at least k postings, so that the block size also bounds a task's output.
    query_blocks = _partition_into_blocks(
        _filter_valid_sparse_rows(queries).distinct(),
        max(k, _MIN_ROW_POSTINGS),
        block_postings,
    )
    corpus_blocks = _partition_into_blocks(
        _filter_valid_sparse_rows(corpus),
        _MIN_ROW_POSTINGS,
        block_postings,
        _MIN_BLOCK_POSTINGS,
    )
    search_fn = partial(_search_block, k=k, skip_own_id=skip_own_id)
    hits = apply_in_tiles(
        query_blocks,
        corpus_blocks,
        search_fn,
        "query_id bigint, id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_sparse_rows(df: DataFrame) -> DataFrame:
    array_columns = [F.col(name).cast("array<bigint>") for name in ("terms", "weights")]
    df = df.select(F.col("id").cast("bigint"), *array_columns)
    has_valid_arrays = ~F.exists(F.concat("terms", "weights"), F.isnull) & (
        F.size("terms") == F.size("weights")
    )
    return df.filter(F.col("id").isNotNull() & has_valid_arrays)


def _partition_into_blocks(
    df: DataFrame,
    min_row_postings: int,
    max_block_size: int,
    min_block_size: int | None = None,
) -> Blocks:
    """Partition rows into blocks, counting each row as at least `min_row_postings` postings.

    The partition key is a materialized surrogate id, which also spreads duplicate rows across blocks.
    """
    df = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "search-rows"
    )
    n_postings = (
        df.agg(F.sum(F.greatest(F.size("terms"), F.lit(min_row_postings)))).first()[0]
        or 1
    )
    return Blocks(
        df,
        "serial",
        count_blocks(df.sparkSession, n_postings, max_block_size, min_block_size),
    )


@dataclass(frozen=True)
class _InvertedIndex:
    """A mapping from each distinct term to the rows that contain it and their weights."""

    terms: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    largest_square: float

    @classmethod
    def of(cls, table: pa.Table) -> _InvertedIndex:
        (terms, lengths), (weights, _) = flatten_lists(table["terms"]), flatten_lists(
            table["weights"]
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = lengths_to_row_indices(lengths)[order]
        weights = weights[order]
        # Merge duplicate terms within a row into one posting by summing their weights.
        run_starts = np.flatnonzero(
            (np.diff(terms, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)
        )
        terms = terms[run_starts]
        rows = rows[run_starts]
        weights = np.add.reduceat(weights, run_starts)
        max_squared_norm = np.bincount(rows, weights.astype(np.float64) ** 2).max(
            initial=0
        )
        terms, starts = np.unique(terms, return_index=True)
        return cls(terms, np.append(starts, len(rows)), rows, weights, max_squared_norm)

    def postings(self, term_index: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[term_index], self.offsets[term_index + 1])
        return self.rows[span], self.weights[span].astype(dtype)


def _accumulate_scores(
    queries: _InvertedIndex, corpus: _InvertedIndex, n_queries: int, n_rows: int
) -> np.ndarray:
    """Return a dense (query, row) score matrix, scatter-adding each term's postings for all queries at once."""
    # By the Cauchy-Schwarz inequality no partial sum exceeds the product of the two norms.
    score_bound = np.sqrt(queries.largest_square * corpus.largest_square)
    if score_bound >= 2**63:
        raise OverflowError("The weights are too large for 64-bit scores.")
    dtype = np.int32 if score_bound < 2**30 else np.int64
    scores = np.zeros((n_rows, n_queries), dtype)
    corpus_term_indices = np.searchsorted(corpus.terms, queries.terms)
    for term_index in np.flatnonzero(
        corpus_term_indices < np.searchsorted(corpus.terms, queries.terms, "right")
    ):
        query_indices, query_weights = queries.postings(term_index, dtype)
        rows, row_weights = corpus.postings(corpus_term_indices[term_index], dtype)
        dense_query_weights = np.zeros(n_queries, dtype)
        dense_query_weights[query_indices] = query_weights
        scores[rows] = scores.take(rows, axis=0) + np.einsum(
            "r,q->rq", row_weights, dense_query_weights
        )
    return scores.T.astype(np.int64, order="C")


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each query's top `k` scores without sorting, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [_HIT_SCHEMA.empty_table()]
    if not len(corpus):
        return hits[0]
    corpus = corpus.sort_by("id")
    ids = np.asarray(corpus["id"])
    chunks = (
        corpus.slice(start, _ROWS_PER_CHUNK)
        for start in range(0, len(ids), _ROWS_PER_CHUNK)
    )
    indexed_chunks = [(_InvertedIndex.of(chunk), len(chunk)) for chunk in chunks]
    batch_size = _MAX_ACCUMULATORS // min(len(ids), _ROWS_PER_CHUNK)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids, query_index = np.asarray(batch["id"]), _InvertedIndex.of(batch)
        scores = np.hstack(
            [
                _accumulate_scores(query_index, chunk_index, len(batch), n_rows)
                for chunk_index, n_rows in indexed_chunks
            ]
        )
        is_excluded = (query_ids[:, None] == ids) & skip_own_id
        scores[is_excluded] = np.iinfo(np.int64).min
        query, row = np.nonzero(_top_k_mask(scores, k) & ~is_excluded)
        hits.append(
            pa.table(
                [query_ids[query], ids[row], scores[query, row]], schema=_HIT_SCHEMA
            )
        )
    return pa.concat_tables(hits).combine_chunks()
