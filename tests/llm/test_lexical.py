"""Tests for BM25 lexical search against exhaustive scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from genoloom.llm import queries, queries_sql
from genoloom.llm.retrieval.accumulators import Bm25, PostingLists, accumulate_scores
from genoloom.llm.retrieval.lexical import LexicalIndex, rank_documents
from genoloom.plans.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

QUERY_SCHEMA = "query_id bigint, text string"


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_bm25_ranking(docs, query_rows, k, k1=8, b=75):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    n_docs = len(docs)
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }

    def score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // total_terms
        matches = (
            (query_tf * idf[term], terms[term])
            for term, query_tf in query_terms.items()
            if term in terms
        )
        return sum(
            weight * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for weight, tf in matches
        )

    hits = []
    for query_id, text in query_rows:
        query_terms = count_terms(text)
        ranking = sorted(
            (-score(query_terms, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in docs
        )
        hits += [
            (query_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(ranking[:k], 1)
            if hit[0]
        ]
    return hits


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic (doc_id, text) rows.

    The base texts all share one term and a third of them are duplicates. The remaining rows cover
    edge-case texts, a very long text, a duplicate row and a null ID.
    """
    rng = random.Random(0)
    texts = [
        f"all {generate_text(rng.randint(1, 60), seed)}" if seed % 3 else "all an ber"
        for seed in range(400)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                generate_text(200_000, 1) + " Needle_in-HAY42 ÉCOLE",
            ],
            -5,
        )
    )
    return [*rows, rows[9], (None, texts[3])]


@pytest.fixture(scope="module")
def asked():
    texts = [
        *(generate_text(seed, seed) for seed in range(30)),
        "an an AN ber",
        "all",
        "hay42 École",
        "unheard",
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate([*texts, generate_text(20_000, 2)]), (None, "co da")]


def test_hits_match_reference_ranking(spark, corpus, asked):
    tables = with_conflicting_columns(
        documents(spark, corpus)
    ), with_conflicting_columns(make_dataframe(spark, QUERY_SCHEMA, [*asked, asked[7]]))
    assert collect_sorted_rows(rank_documents(*tables, 10)) == reference_bm25_ranking(
        corpus, asked, 10
    )


def test_blocked_index_search_matches_reference_without_broadcast(spark, corpus, asked):
    index = LexicalIndex.build(
        documents(spark, corpus).repartition(3), segment_bytes=2000
    )
    assert index.n_terms == sum(count_terms(text).total() for _, text in corpus)
    with settings(
        spark, {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        hits_df = index.search(
            make_dataframe(spark, QUERY_SCHEMA, asked),
            200,
            Bm25(12, 40),
            block_postings=4000,
            block_terms=2500,
        )
        assert "Broadcast" not in get_physical_plan(hits_df)
        assert collect_sorted_rows(hits_df) == reference_bm25_ranking(
            corpus, asked, 200, 12, 40
        )


def test_merges_texts_with_same_query_id(spark, corpus):
    queries_df = make_dataframe(
        spark, "query_id string, text string", [("q", "an co"), ("q", "co da")]
    )
    assert collect_sorted_rows(
        rank_documents(documents(spark, corpus[:50]), queries_df, 3)
    ) == reference_bm25_ranking(corpus[:50], [("q", "an co co da")], 3)


def test_empty_inputs_return_no_hits(spark):
    docs = documents(spark, [(1, "an ber"), (2, "co")])
    queries_df = make_dataframe(spark, QUERY_SCHEMA, [(1, "an")])
    assert (
        collect_sorted_rows(rank_documents(docs.limit(0), queries_df, 3))
        == collect_sorted_rows(rank_documents(docs, queries_df.limit(0), 3))
        == []
    )


def test_common_term_adds_to_scores_without_creating_accumulators():
    rare_postings = np.array([3, 500, 900], np.int32)
    common_postings = np.arange(1000, dtype=np.int32)
    posting_lists = PostingLists.of(
        np.array([3, 1000]),
        np.append(rare_postings, common_postings),
        np.append([50, 50, 5], common_postings % 7),
    )
    accumulators = np.zeros(1000, np.int64)
    doc_indices, scores = accumulate_scores(
        posting_lists, np.arange(2), np.array([10, 1]), 2, accumulators
    )
    assert (
        dict(zip(doc_indices, scores)) == {3: 503, 500: 503} and not accumulators.any()
    )


def test_tied_upper_bound_still_creates_accumulators():
    posting_lists = PostingLists.of(
        np.array([1, 2]), np.array([2, 0, 1], np.int32), np.array([5, 5, 4])
    )
    doc_indices, scores = accumulate_scores(
        posting_lists, np.arange(2), np.array([1, 1]), 1, np.zeros(3, np.int64)
    )
    assert dict(zip(doc_indices, scores)) == {0: 5, 1: 4, 2: 5}


def test_length_normalization_is_exact_beyond_int64_range():
    assert Bm25().damping(
        np.array([10**8], np.int32), 10**11, 10**14
    ).tolist() == [8 * (25 + 75 * 10**5)]


def test_benchmark_query_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(queries_sql.BEST_BM25_MATCHES, supplied_tables)
    assert_same_rows(
        queries.benchmark_matches(spark, supplied_tables).toArrow(), expected
    )
