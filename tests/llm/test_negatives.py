"""Tests for hard-negative mining against a brute-force reference."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genoloom.llm import queries, queries_sql
from genoloom.llm.retrieval import negatives
from genoloom.llm.retrieval.bit_planes import (
    SubsetSums,
    group_by_shape,
    pack_bit_planes,
)
from genoloom.llm.retrieval.negatives import MiningSettings, mine_hard_negatives
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, label string, embedding array<double>"
EVERY_FIFTH_ROW_FILTER = "vec_id % 5 = 0"


def dot_product(left, right):
    return sum(x * y for x, y in zip(left, right))


def reference_triplets(rows, mining):
    rows = [
        (vec_id, label, [math.floor(mining.scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triplets = []
    for anchor_id, label, vector in (row for row in rows if row[0] % 5 == 0):
        ranking = sorted(
            (-dot_product(vector, candidate), vec_id, candidate_label == label)
            for vec_id, candidate_label, candidate in rows
            if vec_id != anchor_id
        )
        for positive_id, positive_score in [
            (vec_id, -score) for score, vec_id, same_label in ranking if same_label
        ][: mining.n_positives]:
            low, high = (
                mining.min_percent * positive_score,
                mining.max_percent * positive_score,
            )
            in_band = [
                (vec_id, -score)
                for score, vec_id, same_label in ranking
                if not same_label and low <= -100 * score <= high
            ]
            ranked = enumerate(in_band[: mining.n_negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in ranked
            ]
    return sorted(triplets)


components = st.one_of(
    st.integers(-3, 3),
    st.sampled_from([-129, -128, 127, 128, 2**15]),
    st.integers(-(2**28), 2**28),
)


@given(st.lists(st.lists(components, max_size=20), min_size=1, max_size=6))
def test_lookup_tables_compute_exact_dot_products(vectors):
    packed = pa.Table.from_struct_array(
        pack_bit_planes(pa.array(vectors, pa.list_(pa.float64())), 1)
    )
    for anchors, anchor_planes in group_by_shape(packed):
        for candidates, candidate_planes in group_by_shape(packed):
            expected = [
                [dot_product(vectors[anchor], vectors[candidate]) for anchor in anchors]
                for candidate in candidates
            ]
            assert (
                SubsetSums(anchor_planes).scores(candidate_planes).tolist() == expected
            )


@pytest.mark.parametrize(
    ("values", "mining", "block_bytes"),
    [
        ([-0.3, -0.001, 0.0, 0.2, 0.51], MiningSettings(), 2**20),
        ([-1.0, 0.0, 1.0, 2.0], MiningSettings(2, 3, 50, 100, 1), 3000),
    ],
)
def test_triplets_match_brute_force_with_ties_and_label_skew(
    spark, monkeypatch, values, mining, block_bytes
):
    monkeypatch.setattr(negatives, "_TABLE_ENTRIES", 2**12)
    monkeypatch.setattr(negatives, "_SCORES_AT_ONCE", 2**7)
    rng = random.Random(0)
    vectors = [
        rng.choices(values, k=rng.choice([0, 3, 11, 11, 11, 16])) for _ in range(300)
    ]
    vectors += [vectors[5]] * 100 + [[0.5] * 3000]
    rows = [
        (vec_id, rng.choice(["hot", "hot", *"abcd"]), vector)
        for vec_id, vector in enumerate(vectors, -20)
    ]
    rows.append((1000, "alone", [1.0]))
    embeddings_df = with_conflicting_columns(
        make_dataframe(spark, EMBEDDING_SCHEMA, [*rows, *rows[:30]])
    )
    result = collect_sorted_rows(
        mine_hard_negatives(
            embeddings_df,
            F.expr(EVERY_FIFTH_ROW_FILTER),
            mining,
            block_bytes=block_bytes,
        )
    )
    assert result == reference_triplets(rows, mining) and len(result) > 300


def test_invalid_rows_are_skipped_and_score_bounds_are_inclusive(spark):
    scores = {1: 100, 2: -4, 11: 91, 12: 90, 13: 30, 14: 29, 16: -2}
    rows = [
        (0, "a", [1.0]),
        (0, "b", [7.0]),
        *((vec_id, "ab"[vec_id > 9], [float(x)]) for vec_id, x in scores.items()),
    ]
    invalid_vectors = [None, [50.0, None], [50.0, float("nan")], [50.0, float("-inf")]]
    rows += [
        (None, "b", [50.0]),
        (20, None, [50.0]),
        *((vec_id, "b", vector) for vec_id, vector in enumerate(invalid_vectors, 30)),
    ]
    result = mine_hard_negatives(
        make_dataframe(spark, EMBEDDING_SCHEMA, rows),
        F.expr(EVERY_FIFTH_ROW_FILTER),
        MiningSettings(scale=1),
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 13, 100, 30),
    ]


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(0, "a", [2.0**40]), (1, "a", [2.0**22]), (2, "b", [2.0**21 + 1])]
    mining = MiningSettings(scale=1)
    result = mine_hard_negatives(
        make_dataframe(spark, EMBEDDING_SCHEMA, rows),
        F.expr(EVERY_FIFTH_ROW_FILTER),
        mining,
    )
    assert (
        collect_sorted_rows(result)
        == reference_triplets(rows, mining)
        == [(0, 1, 1, 2, 2**62, 2**61 + 2**40)]
    )
    with pytest.raises(Exception, match="too large"):
        mine_hard_negatives(
            make_dataframe(spark, EMBEDDING_SCHEMA, rows),
            F.expr(EVERY_FIFTH_ROW_FILTER),
            MiningSettings(scale=2),
        ).collect()


def test_returns_no_triplets_without_anchors(spark):
    assert (
        collect_sorted_rows(
            mine_hard_negatives(
                make_dataframe(spark, EMBEDDING_SCHEMA, [(1, "a", [1.0])]),
                F.lit(None).cast("boolean"),
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, large_tables):
    expected = run_sql(queries_sql.NEGATIVES_WITHIN_BAND, large_tables)
    assert len(expected) == 1000
    assert_same_rows(queries.hard_negatives(spark, large_tables).toArrow(), expected)
