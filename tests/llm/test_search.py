"""Tests for top-k search against a brute-force reference."""

import random

import pytest

from genoloom.llm import queries, queries_sql
from genoloom.llm.search import quantize, top_k
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

SPARSE_VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def reference_top_k(query_rows, corpus, k, skip_own_id):
    hits = []
    for query_id, *query in query_rows:
        scores = [
            (
                -sum(
                    x * y
                    for query_term, x in zip(*query)
                    for doc_term, y in zip(terms, weights)
                    if query_term == doc_term
                ),
                doc_id,
            )
            for doc_id, terms, weights in corpus
            if not (skip_own_id and doc_id == query_id)
        ]
        hits += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "scale, block_postings, skip_own_id", [(1, 1000, True), (10**8, 10**6, False)]
)
def test_top_k_matches_brute_force_with_many_ties(
    spark, scale, block_postings, skip_own_id
):
    rng = random.Random(0)
    sizes = [rng.randint(0, 5) for _ in range(200)]
    corpus = [
        (
            doc_id,
            rng.choices(range(-3, 12), k=n),
            rng.choices([-scale, scale, 2 * scale], k=n),
        )
        for doc_id, n in enumerate(sizes, -20)
    ]
    query_rows = corpus[::4]
    corpus = [*corpus, corpus[7], (999, list(range(5000)), [1] * 5000)]
    input_dfs = make_dataframe(
        spark, SPARSE_VECTOR_SCHEMA, [*query_rows, query_rows[1]]
    ), with_conflicting_columns(make_dataframe(spark, SPARSE_VECTOR_SCHEMA, corpus))
    result = top_k(
        *input_dfs, 7, skip_own_id=skip_own_id, block_postings=block_postings
    )
    assert collect_sorted_rows(result) == reference_top_k(
        query_rows, corpus, 7, skip_own_id
    )


def test_ranks_across_all_segments_of_a_block(spark):
    rng = random.Random(1)
    corpus = [
        (doc_id, rng.sample(range(40), 3), rng.choices(range(-4, 5), k=3))
        for doc_id in range(9000)
    ]
    query_rows = corpus[::1000]
    result = top_k(
        make_dataframe(spark, SPARSE_VECTOR_SCHEMA, query_rows),
        make_dataframe(spark, SPARSE_VECTOR_SCHEMA, corpus),
        40,
        skip_own_id=True,
    )
    assert collect_sorted_rows(result) == reference_top_k(
        query_rows, corpus, 40, skip_own_id=True
    )


def test_skips_invalid_vectors_and_allows_fewer_than_k_hits(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [0.25, 1.0, 9.0]),
        (3, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors = quantize(
        with_conflicting_columns(
            make_dataframe(spark, "vec_id bigint, embedding array<float>", rows)
        ),
        256,
    )
    result = top_k(vectors.filter("id % 4 = 0"), vectors, 5, skip_own_id=True)
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 128 * 64 - 256),
        (0, 2, 1, 0),
        (0, 3, 3, 0),
    ]


def test_handles_empty_tables_and_rows_without_terms(spark):
    empty_df = make_dataframe(spark, SPARSE_VECTOR_SCHEMA, [])
    degenerate_df = make_dataframe(
        spark, SPARSE_VECTOR_SCHEMA, [(1, [], []), (2, [1], None), (3, [1, 2], [1])]
    )
    assert (
        collect_sorted_rows(top_k(empty_df, degenerate_df, 3))
        == collect_sorted_rows(top_k(degenerate_df, empty_df, 3))
        == []
    )
    assert collect_sorted_rows(top_k(degenerate_df, degenerate_df, 3)) == [(1, 1, 1, 0)]


def test_scores_never_overflow_silently(spark):
    large_weight_df = make_dataframe(spark, SPARSE_VECTOR_SCHEMA, [(1, [1], [2**40])])
    assert collect_sorted_rows(
        top_k(
            make_dataframe(spark, SPARSE_VECTOR_SCHEMA, [(2, [1], [2**22])]),
            large_weight_df,
            1,
        )
    ) == [(2, 1, 1, 2**62)]
    with pytest.raises(Exception, match="too large"):
        top_k(large_weight_df, large_weight_df, 1).collect()


def test_query_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(queries_sql.HIGHEST_INNER_PRODUCTS, supplied_tables)
    assert_same_rows(
        queries.nearest_embeddings(spark, supplied_tables).toArrow(), expected
    )
