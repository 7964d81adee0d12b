"""Accumulator-limited term-at-a-time evaluation, inside the task that holds one block of an index.

A query's terms are taken rarest first. While the terms still to come could lift an unseen document to the k-th partial
score, each posting may open an accumulator. After that none is opened, and the common terms' long lists are only
probed for the accumulators that can still make it. The result is that of scoring every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoloom.llm.support.arrays import flatten_lists, lengths_to_offsets, reduce_rows

# No term is empty, so this one can stand for the list of all documents.
DOC_LIST_TERM = ""
_POSTINGS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Bm25:
    """BM25 in integers, with k1 in tenths and b in hundredths. A score is the sum of weight times impact per term."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    @staticmethod
    def weight(df: Column, n_documents: int) -> Column:
        """The inverse document frequency in thousandths; never negative."""
        return F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * df + 1)))

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """k1 * (1 - b + b * length / mean length) in thousandths. On the way, the product can exceed 64 bits."""
        relative = lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        return self.k1_tenths * (100 - self.b_percent + relative.astype(np.int64))

    @staticmethod
    def impact(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """count / (count + damping) in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + damping)


@dataclass(frozen=True)
class PostingLists:
    """Per term, the ascending `places` of its documents and its `impacts` there, with the highest as its peak."""

    offsets: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    peaks: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray
    ) -> PostingLists:
        """From the terms' postings end to end, and how many each term has."""
        return cls(
            lengths_to_offsets(sizes),
            places,
            impacts,
            reduce_rows(np.maximum, impacts, sizes),
        )

    def __getitem__(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[term], self.offsets[term + 1])
        return self.places[span], self.impacts[span]


def _kth_highest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def accumulate_scores(
    lists: PostingLists,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
    board: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The places and full scores of the surviving accumulators, among them all that reach the k-th highest score.

    `board` has a 0 for each document, before and after. A bound that only equals the k-th score excludes nothing, as
    the document might win the tie.
    """
    still_to_come = np.append(np.cumsum((weights * lists.peaks[terms])[::-1])[::-1], 0)
    opened, step = np.empty(0, lists.places.dtype), 0
    while step < len(terms) and still_to_come[step] >= _kth_highest(board[opened], k):
        places, impacts = lists[terms[step]]
        before = board[places]
        opened = np.append(opened, places[(before == 0) & (impacts > 0)])
        board[places] = before + weights[step] * impacts
        step += 1

    opened.sort()
    scores = board[opened]
    board[opened] = 0
    for step in range(step, len(terms)):
        hopeful = scores + still_to_come[step] >= _kth_highest(scores, k)
        opened, scores = opened[hopeful], scores[hopeful]
        places, impacts = lists[terms[step]]
        probes = places[:-1].searchsorted(opened)
        scores += weights[step] * impacts[probes] * (places[probes] == opened)
    return opened, scores


def _merge_segments(
    rows: pa.Table, scoring: Bm25, n_documents: int, n_terms: int
) -> tuple[pa.Array, pa.ChunkedArray, PostingLists]:
    """The rows of whole segments as one index: its terms, its doc_ids by place, and its lists."""
    is_roster = pc.equal(rows["term"], DOC_LIST_TERM)
    rosters = rows.filter(is_roster).sort_by("segment")
    lengths, segment_sizes = flatten_lists(rosters["counts"])
    damping = scoring.damping(lengths, n_documents, n_terms)

    # The roster's empty term sorts first.
    rows = rows.sort_by([("term", "ascending"), ("segment", "ascending")]).slice(
        len(rosters)
    )
    shifts = lengths_to_offsets(segment_sizes)[
        np.asarray(rosters["segment"]).searchsorted(rows["segment"])
    ]
    (places, sizes), (counts, _) = flatten_lists(rows["places"]), flatten_lists(
        rows["counts"]
    )
    places = places + np.repeat(shifts.astype(np.int32), sizes)
    impacts = np.empty_like(counts)
    for start in range(0, len(places), _POSTINGS_PER_BATCH):
        some = slice(start, start + _POSTINGS_PER_BATCH)
        impacts[some] = scoring.impact(counts[some], damping[places[some]])
    terms = rows["term"].combine_chunks().dictionary_encode()
    term_sizes = np.bincount(terms.indices, sizes).astype(np.int64)
    return (
        terms.dictionary,
        pc.list_flatten(rosters["doc_ids"]),
        PostingLists.of(term_sizes, places, impacts),
    )


def search_block(
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
) -> pa.Table:
    """query_id, doc_id and score of the `k` best documents in some segments, for each query's lists of terms."""
    known, doc_ids, lists = _merge_segments(rows, scoring, n_documents, n_terms)
    id_order = np.asarray(pc.rank(doc_ids.combine_chunks()))
    board = np.zeros(len(doc_ids), np.int64)
    terms = np.asarray(
        pc.index_in(pc.list_flatten(queries["term"]), known).fill_null(-1)
    )
    weights, sizes = flatten_lists(queries["weight"])
    offsets = lengths_to_offsets(sizes)
    hits = [np.empty((3, 0), np.int64)]
    for query in range(len(queries)):
        present = offsets[query] + np.flatnonzero(
            terms[offsets[query] : offsets[query + 1]] >= 0
        )
        places, scores = accumulate_scores(
            lists, terms[present], weights[present], k, board
        )
        reach = scores >= _kth_highest(scores, k)
        places, scores = places[reach], scores[reach]
        best = np.lexsort((id_order[places], -scores))[:k]
        hits.append(np.stack([np.full_like(best, query), places[best], scores[best]]))
    askers, places, scores = np.hstack(hits)
    return pa.table(
        {
            "query_id": queries["query_id"].take(askers),
            "doc_id": doc_ids.take(places),
            "score": scores,
        }
    )
