"""Ranked lexical search: exact BM25 over a document-partitioned inverted index.

Texts are read once and never shuffled. Every few megabytes of text form a segment with its own posting lists, so rows
stay short even for a term that occurs in every document. Term weights come from counts over all segments. Each task
scores one query block against one block of segments and emits its top `k` per query; a window merges the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoloom.llm.retrieval.accumulators import DOC_LIST_TERM, Bm25, search_block
from genoloom.llm.support.arrays import (
    iter_bounded_slices,
    byte_lengths,
    to_list_array,
    lengths_to_row_indices,
    split_words,
    to_string_array,
    text_bytes,
)
from genoloom.llm.support.frames import materialize
from genoloom.llm.support.tiles import Blocks, count_blocks, apply_in_tiles
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import get_shuffle_partitions
from genoloom.plans.staging import create_local_dataframe

_POSTING_LIST_SCHEMA = "segment bigint, term string, places array<int>, counts array<int>, doc_ids array<bigint>"
_MIN_BLOCK_SIZE = 2**17
# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space, which separates terms.
_CASE_FOLD_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Run `LexicalIndex.search` for a single set of queries, indexing only the terms they contain."""
    return LexicalIndex.build(docs, only_for=queries).search(queries, k, scoring)


@dataclass(frozen=True)
class LexicalIndex:
    """The materialized posting `lists` of a corpus, with its document count and total term count (including repeats).

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row of `lists`
    describes the `n_docs` documents of a `segment` that contain `term`: `places` holds their indices in the segment and
    `counts` their term frequencies. The `DOC_LIST_TERM` row holds all of the segment's `doc_ids`, with the document
    lengths in `counts`.
    """

    lists: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        only_for: DataFrame | None = None,
        segment_bytes: int = 4 * 2**20,
    ) -> LexicalIndex:
        """Index the full `text` of every row, optionally keeping only the terms of the queries in `only_for`.

        Null texts and texts without terms are skipped. Each text is one document regardless of length, duplicate rows
        are separate documents, and a null doc_id is treated like any other id. Other columns are ignored.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
        posting_lists = texts.mapInArrow(
            lambda batches: _build_index_segments(batches, segment_bytes),
            _POSTING_LIST_SCHEMA,
        )
        if only_for is not None:
            terms = (
                _count_query_terms(only_for)
                .select("term")
                .union(
                    create_local_dataframe(
                        spark, [{"term": DOC_LIST_TERM}], "term string"
                    )
                )
            )
            posting_lists = lookup_join(
                posting_lists,
                materialize(terms.distinct(), "search-terms"),
                ["term"],
                salt_by=["segment"],
            )
        posting_lists = materialize(
            posting_lists.withColumn("n_docs", F.size("counts")), "inverted-lists"
        )
        doc_lengths = posting_lists.filter(F.col("term") == DOC_LIST_TERM).select(
            F.explode("counts").alias("length")
        )
        return cls(
            posting_lists,
            *doc_lengths.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first(),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        *,
        block_postings: int = 2**22,
        block_terms: int = 2**19,
    ) -> DataFrame:
        """Return the top `k` documents for each (query_id, text) row as query_id, rank (1-based), doc_id and score.

        Terms are weighted by their frequency in the query. Only positive scores are returned, so a null or empty query,
        or an empty table on either side, yields no rows. Ties are broken by ascending doc_id, nulls last. Duplicate
        queries count once, different texts with the same query_id (including null) are merged into one query, and other
        columns are ignored. Each task holds about `block_postings` postings and `block_terms` query terms.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        spark = queries.sparkSession
        doc_frequencies = self.lists.groupBy("term").agg(F.sum("n_docs").alias("df"))
        weight = F.col("repeats") * scoring.weight(F.col("df"), self.n_documents)
        query_terms = (
            _count_query_terms(queries)
            .join(doc_frequencies, "term")
            .withColumn("weight", weight)
        )
        query_terms = materialize(query_terms.filter("weight > 0"), "query-terms")

        doc_list_term = create_local_dataframe(
            spark,
            [{"term": DOC_LIST_TERM, "df": self.n_documents}],
            "term string, df bigint",
        )
        required_terms = (
            query_terms.groupBy("term", "df")
            .count()
            .unionByName(doc_list_term, allowMissingColumns=True)
        )
        size_aggs = (
            F.sum("df"),
            F.zeroifnull(F.sum("count")),
            F.sum(F.octet_length("term") + 32),
        )
        n_postings, n_query_terms, term_bytes = required_terms.agg(*size_aggs).first()
        posting_lists = lookup_join(
            self.lists,
            required_terms.select("term"),
            ["term"],
            salt_by=["segment"],
            lookup_bytes=term_bytes,
        )

        rarest_first = F.sort_array(
            F.collect_list(F.struct("df", "term", "weight"))
        ).alias("terms")
        query_vectors = (
            query_terms.repartition(get_shuffle_partitions(spark), "query_id")
            .groupBy("query_id")
            .agg(rarest_first)
        )
        query_vectors = query_vectors.select("query_id", "terms.term", "terms.weight")
        hits = apply_in_tiles(
            Blocks(
                query_vectors,
                "query_id",
                count_blocks(spark, n_query_terms, block_terms),
            ),
            Blocks(
                posting_lists.drop("n_docs"),
                "segment",
                count_blocks(spark, n_postings, block_postings, _MIN_BLOCK_SIZE),
            ),
            partial(
                search_block,
                k=k,
                scoring=scoring,
                n_documents=self.n_documents,
                n_terms=self.n_terms,
            ),
            f"{query_vectors.select('query_id').schema.toNullable().toDDL()}, doc_id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
            F.col("rank") <= k
        )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct terms, each token's index into them, and the number of tokens per text."""
    data, offsets = text_bytes(texts)
    return split_words(to_string_array(_CASE_FOLD_TABLE[data], offsets))


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per (query_id, term), with the term's frequency in `repeats`."""

    def tokenize(texts: pa.Array) -> pa.Array:
        vocabulary, term_ids, lengths = _tokenize_texts(texts)
        return to_list_array(vocabulary.take(term_ids), lengths)

    texts = queries.select(
        "query_id", F.make_valid_utf8("text").alias("text")
    ).distinct()
    terms = texts.select(
        "query_id",
        F.explode_outer(F.arrow_udf(tokenize, "array<string>")("text")).alias("term"),
    )
    return (
        terms.dropna(subset="term")
        .groupBy("query_id", "term")
        .agg(F.count("*").alias("repeats"))
    )


def _build_index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's posting lists. Segment ids vary across task attempts, so materialize them before use."""
    segments = (
        batch[span]
        for batch in batches
        for span in iter_bounded_slices(byte_lengths(batch["text"]), segment_bytes)
    )
    for segment_id, rows in enumerate(segments, TaskContext.get().partitionId() << 32):
        vocabulary, term_ids, lengths = _tokenize_texts(rows["text"])
        doc_ids = rows["doc_id"].filter(lengths > 0)
        lengths = lengths[lengths > 0]
        if not len(lengths):
            continue
        postings, counts = np.unique(
            term_ids.astype(np.int64) << 32 | lengths_to_row_indices(lengths),
            return_counts=True,
        )
        list_sizes = np.bincount(postings >> 32)
        empty_sizes = np.zeros(len(vocabulary), np.int64)
        yield pa.record_batch(
            {
                "segment": np.full(len(vocabulary) + 1, segment_id),
                "term": pa.concat_arrays([vocabulary, pa.array([DOC_LIST_TERM])]),
                "places": to_list_array(
                    (postings % 2**32).astype(np.int32), np.append(list_sizes, 0)
                ),
                "counts": to_list_array(
                    np.append(counts, lengths).astype(np.int32),
                    np.append(list_sizes, len(lengths)),
                ),
                "doc_ids": to_list_array(doc_ids, np.append(empty_sizes, len(lengths))),
            }
        )
